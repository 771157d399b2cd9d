"""Reversible removal of lines that many documents share.

Lines are compared by key: blanks stripped at both ends, A-Z lower-cased.
A key of at least ``MIN_LENGTH`` characters that at least ``MIN_DOCS``
documents hold loses all its lines but those in the largest document id.

``LineIndex`` keeps three tables: which document holds which key, exact
reference counts per key, and cuckoo filters, one per shard of keys, of the
keys to drop.  Inserting or deleting documents recounts only the keys they
hold and adds or removes filter entries as keys cross the threshold, so a
deletion brings lines back.  Once repeated keys outgrow their shards, the
filters are built anew from the exact counts, with more shards.  To clean
documents, the keys they were inserted with are tested against the filters
where they are read; only hits, verified with the exact counts, are shuffled.
Filters are broadcast in passes of bounded size.  Documents that the index
does not hold stay whole: insert them first.

A null text counts as one empty line.  Rows that repeat an id count as one
document, as do all rows without an id, whose id orders before any other.
Ids are whole numbers.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecleaner.llm.cuckoo import CuckooFilter
from pipecleaner.llm.words import mix, slices
from pipecleaner.session import materialize

MIN_LENGTH = 40
MIN_DOCS = 5
KEYS_PER_SHARD = 20_000
BYTES_PER_PASS = 64 << 20
KEY = ["key_a", "key_b"]
_NO_ID = -(2**63)


def _lines(texts: pa.StringArray) -> tuple[pa.ListArray, np.ndarray, np.ndarray, np.ndarray]:
    """All lines; of those long enough their place among all lines, their text and their 128-bit key."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=" \t\n\v\f\r"))
    at = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), MIN_LENGTH).to_numpy(zero_copy_only=False))
    digests = b"".join(xxhash.xxh3_128_digest(key) for key in keys.take(pa.array(at)).to_pylist())
    return lines, at, pc.list_parent_indices(lines).to_numpy()[at], np.frombuffer(digests, np.uint64).reshape(-1, 2)


def _held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each document."""
    for batch in slices(batches, "text"):
        _, _, row, keys = _lines(batch.column("text"))
        table = pa.table({"row": row, "key_a": keys[:, 0].view(np.int64), "key_b": keys[:, 1].view(np.int64)})
        table = table.group_by(["row", *KEY]).aggregate([])
        ids = batch.column("id").take(table.column("row").combine_chunks())
        yield from pa.table({"key_a": table["key_a"], "key_b": table["key_b"], "id": ids}).to_batches()


def _cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines whose keys are listed beside them."""
    for batch in slices(batches, "text"):
        lines, at, row, keys = _lines(batch.column("text"))
        drops = batch.column("drops")
        of = pc.list_parent_indices(drops).to_numpy()
        name = lambda a, b, row: mix(a ^ mix(b ^ mix(row.astype(np.uint64))))
        listed = [drops.flatten().field(k).to_numpy().view(np.uint64) for k in KEY]
        keep = np.ones(len(lines.flatten()), bool)
        keep[at[np.isin(name(keys[:, 0], keys[:, 1], row), name(*listed, of))]] = False
        starts = lines.offsets.to_numpy() - lines.offsets[0].as_py()
        ends = np.append(0, np.cumsum(keep))[starts]
        kept = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), lines.flatten().filter(pa.array(keep)))
        total = np.diff(starts).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(total), pa.array(total - np.diff(ends)), pc.binary_join(kept, "\n")],
            ["id", "n_lines", "n_dropped", "kept_text"],
        )


def _refilter(shard: tuple, filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """The shard's filter after adding and removing keys."""
    keys, added = changes["key_a"].to_numpy(np.int64).view(np.uint64), changes["added"].to_numpy(bool)
    held = pickle.loads(filters["filter"].iloc[0]) if len(filters) else CuckooFilter(max(KEYS_PER_SHARD, len(keys)))
    held.remove(keys[~added])
    held.add(keys[added])
    return pd.DataFrame({"shard": [shard[0]], "filter": [pickle.dumps(held)]})


def _named(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        F.coalesce(F.col(id_column), F.lit(_NO_ID)).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY).agg(F.count_distinct("id").alias("n_docs"), F.max("id").alias("keep_id"))


@dataclass(frozen=True)
class LineIndex:
    """Which lines the inserted documents share; updates return a new index."""

    references: DataFrame  # key_a, key_b, id
    counts: DataFrame  # key_a, key_b, n_docs, keep_id
    filters: DataFrame  # shard, filter
    shards: int
    id_column: str = "doc_id"
    text_column: str = "text"

    @classmethod
    def of(cls, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LineIndex:
        """An index of ``docs``."""
        held = _named(docs, id_column, text_column).mapInArrow(_held, "key_a long, key_b long, id long")
        references = materialize(held)
        counts = materialize(_counted(references))
        none = docs.sparkSession.createDataFrame([], "shard long, filter binary")
        index = cls(references, counts, none, 0, id_column, text_column)
        return index._sharded(counts.where(F.col("n_docs") >= MIN_DOCS).count())

    def _sharded(self, repeated: int) -> LineIndex:
        """With new filters for all keys to drop, whose number is ``repeated``."""
        keys = self.counts.where(F.col("n_docs") >= MIN_DOCS).select(*KEY, F.lit(True).alias("added"))
        index = replace(self, filters=self.filters.limit(0), shards=1 + repeated // KEYS_PER_SHARD)
        return replace(index, filters=index._refiltered(keys))

    def insert(self, docs: DataFrame) -> LineIndex:
        """With further documents; a document that is already held gains the lines."""
        held = _named(docs, self.id_column, self.text_column).mapInArrow(_held, "key_a long, key_b long, id long")
        new = materialize(held)
        return self._recounted(self.references.union(new), new.select(*KEY).distinct())

    def delete(self, ids: DataFrame) -> LineIndex:
        """Without the documents that ``ids`` names."""
        gone = ids.select(F.coalesce(F.col(self.id_column), F.lit(_NO_ID)).alias("id")).distinct()
        touched = self.references.join(gone, "id", "left_semi").select(*KEY).distinct()
        return self._recounted(materialize(self.references.join(gone, "id", "left_anti").select(*KEY, "id")), touched)

    def _recounted(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        touched = materialize(touched)
        recounted = materialize(_counted(references.join(touched, KEY, "left_semi")))
        counts = materialize(self.counts.join(touched, KEY, "left_anti").unionByName(recounted))
        often = F.col("n_docs") >= MIN_DOCS
        index, repeated = replace(self, references=references, counts=counts), counts.where(often).count()
        if repeated > 2 * self.shards * KEYS_PER_SHARD:
            return index._sharded(repeated)
        before, now = self.counts.where(often).join(touched, KEY, "left_semi"), recounted.where(often)
        added = now.join(before, KEY, "left_anti").select(*KEY, F.lit(True).alias("added"))
        removed = before.join(now, KEY, "left_anti").select(*KEY, F.lit(False).alias("added"))
        return replace(index, filters=self._refiltered(added.union(removed)))

    def _refiltered(self, changes: DataFrame) -> DataFrame:
        sharded = changes.withColumn("shard", F.pmod("key_b", F.lit(self.shards)).cast("long"))
        return materialize(
            self.filters.groupBy("shard")
            .cogroup(sharded.groupBy("shard"))
            .applyInPandas(_refilter, "shard long, filter binary")
        )

    def _hits(self) -> DataFrame:
        """References that pass the filters: all to keys that repeat, and few others."""
        sizes = self.filters.select("shard", F.length("filter").alias("bytes")).orderBy("shard").collect()
        passes, room = [], 0
        for shard, size in sizes:
            if not passes or room < size:
                passes.append([])
                room = BYTES_PER_PASS
            passes[-1].append(shard)
            room -= size
        hits = self.references.limit(0)
        for part in passes:
            low, high = part[0], part[-1]
            blobs = self.filters.where(F.col("shard").between(low, high)).collect()
            held = self.references.sparkSession.sparkContext.broadcast({r.shard: bytes(r.filter) for r in blobs})
            shard = F.pmod("key_b", F.lit(self.shards))
            hits = hits.union(
                self.references.where(shard.between(low, high)).mapInArrow(
                    _passing(held, self.shards), "key_a long, key_b long, id long"
                )
            )
        return hits

    def clean(self, docs: DataFrame) -> DataFrame:
        """One row per document: id, ``n_lines`` before dropping, ``n_dropped`` and ``kept_text``."""
        repeated = self.counts.where(F.col("n_docs") >= MIN_DOCS)
        drops = (
            self._hits()
            .join(repeated, KEY)
            .where("id != keep_id")
            .groupBy("id")
            .agg(F.collect_set(F.struct(*KEY)).alias("drops"))
        )
        none = F.array().cast("array<struct<key_a:bigint,key_b:bigint>>")
        rows = _named(docs, self.id_column, self.text_column).join(drops, "id", "left")
        out = rows.select("id", "text", F.coalesce("drops", none).alias("drops")).mapInArrow(
            _cleaned, "id long, n_lines long, n_dropped long, kept_text string"
        )
        return out.select(F.nullif("id", F.lit(_NO_ID)).alias(self.id_column), "n_lines", "n_dropped", "kept_text")


def _passing(held, shards: int):
    """References whose key the filter of its shard may hold."""

    def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {shard: pickle.loads(blob) for shard, blob in held.value.items()}
        for batch in batches:
            keys = batch.column("key_a").to_numpy().view(np.uint64)
            of = np.mod(batch.column("key_b").to_numpy(), shards)
            passed = np.zeros(len(keys), bool)
            for shard in np.unique(of):
                if shard in filters:
                    here = np.flatnonzero(of == shard)
                    passed[here] = filters[shard].contains(keys[here])
            yield batch.filter(pa.array(passed))

    return passing
