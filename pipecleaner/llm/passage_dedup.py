"""Removal of word passages that occur earlier in the corpus.

Every window of ``width`` consecutive words is hashed (Rabin-Karp).  A word
goes when some window that covers it has the same words as a window that
starts earlier: in a document with a smaller id, or earlier in the same one.

Windows are counted where they meet: each window is filed under the smallest
hash among the shorter grams inside it.  Equal windows share that anchor,
and neighbouring windows mostly do too, so one row carries a run of windows.
Within a task only the first of equal windows travels on; the others are
known to repeat.  Repeated windows then merge into maximal intervals, which
are cut out of the text.

Null ids order after all others, rows that repeat an id and text are cut
alike, and a null or short text is left as it is.  Words are joined by one
space in what is kept.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecleaner.llm.words import mix, rolling, runs, slices, word_hashes

GRAM = 8
_NO_ID = 2**63 - 1
_HALF = np.uint64(32)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _stretches(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches that begin where ``breaks`` is true."""
    at = np.flatnonzero(breaks)
    return at, np.diff(np.append(at, len(breaks)))


def _filed(width: int):
    """Rows of (spot, document, run of window hashes), or (.., null) for repeated windows.

    A spot is the upper half of an anchor, which is enough to bring windows together, and the start.
    """

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.take(pc.sort_indices(batch, [("id", "ascending")]))
            words, offsets = word_hashes(batch.column("text"))
            counts = np.maximum(np.diff(offsets) - width + 1, 0)
            if not counts.sum():
                continue
            at, row = runs(offsets[:-1], counts), np.repeat(np.arange(len(counts)), counts)
            window = rolling(words, width)[at]
            anchor = _smallest(rolling(words, GRAM), width - GRAM + 1)[at]
            start, ids, tag = at - offsets[row], batch.column("id").to_numpy(), batch.column("tag").to_numpy()
            first = np.unique(window, return_index=True, return_inverse=True)
            first = first[1][first[2]]
            repeated = (ids[row] != ids[row[first]]) | (start != start[first])
            anchor = np.where(repeated, mix(ids[row].view(np.uint64)), anchor)  # these need not meet any others
            breaks = np.ones(len(at), bool)
            breaks[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])
            run, length = _stretches(breaks)
            ends = np.append(run, len(at)).astype(np.int32) * 8
            blobs = pa.Array.from_buffers(pa.binary(), len(run), [None, pa.py_buffer(ends), pa.py_buffer(window.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((anchor[run] >> _HALF << _HALF | start[run].astype(np.uint64)).view(np.int64)),
                    pa.array(ids[row[run]]),
                    pa.array(tag[row[run]]),
                    pa.array(length.astype(np.int32)),
                    pc.if_else(pa.array(repeated[run]), pa.scalar(None, pa.binary()), blobs),
                ],
                ["spot", "id", "tag", "length", "windows"],
            )

    return file


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows, from rows sorted by anchor, document and start."""
    names = ["id", "tag", "start", "length"]
    seen = np.zeros((4, 0), np.int64)  # anchor, window, document, start of first windows under the last anchor
    for batch in batches:
        spot = batch.column("spot").to_numpy()
        batch = batch.append_column("anchor", pa.array(spot >> 32))
        batch = batch.append_column("start", pa.array((spot & 0xFFFFFFFF).astype(np.int32)))
        known = pc.is_null(batch.column("windows"))
        yield batch.filter(known).select(names)
        batch = batch.filter(pc.invert(known))
        if not batch.num_rows:
            continue
        column = {name: batch.column(name).to_numpy() for name in ["anchor", *names]}
        length = column["length"].astype(np.int64)
        window = np.frombuffer(b"".join(batch.column("windows").to_pylist()), np.int64)
        row, start = np.repeat(np.arange(len(length)), length), runs(column["start"].astype(np.int64), length)
        here = np.stack([column["anchor"][row], window, column["id"][row], start])
        every = np.concatenate([seen, here], axis=1)
        _, first, of = np.unique(every[1], return_index=True, return_inverse=True)  # equal windows share their anchor
        repeated = ((every[2] != every[2][first[of]]) | (every[3] != every[3][first[of]]))[seen.shape[1] :]
        firsts = every[:, np.sort(first)]
        seen = firsts[:, firsts[0] == column["anchor"][-1]]
        row, start = row[repeated], start[repeated]
        breaks = np.ones(len(row), bool)
        breaks[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
        run, count = _stretches(breaks)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(column["id"][row[run]]),
                pa.array(column["tag"][row[run]]),
                pa.array(start[run].astype(np.int32)),
                pa.array(count.astype(np.int32)),
            ],
            names,
        )


def _cut(width: int):
    """Texts without the words that repeated windows cover."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").fill_null("")
            words = pc.ascii_split_whitespace(texts)
            row, words = pc.list_parent_indices(words).to_numpy(), words.flatten()
            real = pc.greater(pc.binary_length(words), 0)
            row, words = row[real.to_numpy(zero_copy_only=False)], words.filter(real)
            offsets = np.searchsorted(row, np.arange(batch.num_rows + 1))
            gaps = batch.column("gaps")
            of = pc.list_parent_indices(gaps).to_numpy()
            start = offsets[of] + gaps.flatten().field("start").to_numpy()
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + gaps.flatten().field("length").to_numpy() + width - 1, -1)
            keep = np.cumsum(depth)[:-1] == 0
            ends = np.searchsorted(row[keep], np.arange(batch.num_rows + 1)).astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(ends), words.filter(pa.array(keep)))
            total = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total), pa.array(total - np.diff(ends)), pc.binary_join(kept, " ")],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    return cut


def remove_repeated_passages(
    docs: DataFrame, width: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept_text``; ``width`` is over 8 words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    # the tag tells apart rows that repeat an id with another text
    named = docs.select(F.coalesce(F.col(id_column), F.lit(_NO_ID)).alias("id"), F.hash(text).alias("tag"), text.alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchor = F.shiftright("spot", 32)
    gaps = (
        named.mapInArrow(_filed(width), "spot long, id long, tag int, length int, windows binary")
        .repartition(partitions, anchor)
        .sortWithinPartitions(anchor, "id", "spot")
        .mapInArrow(_repeats, "id long, tag int, start int, length int")
        .groupBy("id", "tag")
        .agg(F.collect_list(F.struct("start", "length")).alias("gaps"))
    )
    none = F.array().cast("array<struct<start:int,length:int>>")
    cut = named.join(gaps, ["id", "tag"], "left").withColumn("gaps", F.coalesce("gaps", none))
    out = cut.select("id", "text", "gaps").mapInArrow(
        _cut(width), "id long, n_words long, n_removed long, kept_text string"
    )
    return out.select(F.nullif("id", F.lit(_NO_ID)).alias(id_column), "n_words", "n_removed", "kept_text")
