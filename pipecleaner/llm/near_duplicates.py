"""Near-duplicate documents by Jaccard similarity of their word shingles.

Two documents link when their shingle sets have at least ``percent`` percent
in common; a group is everything reachable by links.  No pair is missed:

* A document's parity sketch has as many 64-bit blocks as its size band.
  Each shingle falls into one block and is XORed into it, so the number of
  blocks in which two sketches differ is at most the symmetric difference of
  the sets, which for a linked pair is at most ``d = (100 - percent) / percent``
  of either size, and ``(100 - percent) / (100 + percent)`` of both together.
* By the pigeonhole principle linked documents then share one of the first
  ``d + 1`` filled blocks in any order common to all.  Blocks made only of
  widespread shingles come last, so boilerplate rarely makes candidates.
  Documents near the lower edge of their band are sketched for both bands;
  below 64 shingles every shingle is a block of its own.
* Pairs that share a block are first compared by bit sketches, whose Hamming
  distance is at most the symmetric difference too, then verified.  A sketch has
  as many bits as its set has shingles or more, so that those of different long
  texts differ as clearly as those of short ones; the longer of two is folded.
* A block is not paired in full at once.  Its members are first verified
  against the least changed of them; only members still in different groups are
  then compared with one another, by folded sketches while they are joined.
  Blocks with the same members are compared once.

Texts with equal sets are compared once.  A null or blank text has no
shingles and stays alone.  Rows that repeat an id count as one document.
Rows without an id belong to a group only as copies of a set, else to none.
Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecleaner.llm.components import connected_components
from pipecleaner.llm.id_filter import flag_possible
from pipecleaner.llm.words import mix, shingles, slices, word_hashes
from pipecleaner.session import materialize

SMALL = 64
SKETCH_WORDS = 32  # 64-bit words of a sketch, at least
FOLDED_WORDS = 16  # of the same sketch folded: enough to tell apart most texts of up to 1,000 words while they are joined
WIDESPREAD_SHARE = 0.001  # of all documents; only orders the blocks and changes no result
MOST_WIDESPREAD = 100_000
_NO_ID = 2**63 - 1


def _sets(batch: pa.RecordBatch, width: int):
    """Shingles of a batch, their texts, where each text with shingles starts, and a 128-bit name per set."""
    words, offsets = word_hashes(batch.column("text"), lower=True)
    found, text = shingles(words, offsets, width)
    at = np.flatnonzero(np.diff(text, prepend=-1))
    if not len(at):
        return found, text, at, np.zeros((2, 0), np.uint64)
    return found, text, at, np.stack([np.bitwise_xor.reduceat(mix(found), at), np.add.reduceat(found, at)])


def _parities(found: np.ndarray, text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The texts' sketches one after another: shingles flip the bit that their last digits name."""
    sketch = np.zeros(words.sum(), np.uint64)
    bit = found & (64 * words[text] - 1).astype(np.uint64)
    start = np.cumsum(words) - words
    np.bitwise_xor.at(sketch, start[text] + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return sketch


def _measured(width: int):
    """Size, name and sketches of each document's set, and (with a null id) shingles that many texts of a slice share."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, text, at, names = _sets(batch, width)
            table = np.zeros((3, batch.num_rows), np.int64)
            table[0] = np.bincount(text, minlength=batch.num_rows)
            table[1:, text[at]] = names.view(np.int64)
            words = np.maximum(SKETCH_WORDS, 1 << np.ceil(np.log2(np.maximum(table[0], 1) / 64)).clip(0).astype(np.int64))
            few = np.full_like(words, FOLDED_WORDS)
            shared, times = np.unique(found, return_counts=True)
            often = times >= max(3, 2 * WIDESPREAD_SHARE * batch.num_rows)
            shared, times = shared[often].view(np.int64), times[often]
            ids = pa.concat_arrays([batch.column("id"), pa.nulls(len(times), pa.int64())])
            lists = [
                pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(np.append(n, np.zeros_like(times)))).astype(np.int32),
                    _parities(found, text, n).view(np.int64),
                )
                for n in (words, few)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(np.append(table[0], times)),
                    pa.array(np.append(table[1], shared)),
                    pa.array(np.append(table[2], np.zeros_like(times))),
                    *lists,
                ],
                ["id", "n", "set_a", "set_b", "sketch", "folded"],
            )

    return measure


def _blocks(found: np.ndarray, text: np.ndarray, widespread: np.ndarray, band: int):
    """Filled blocks of the sketches of one band: keys, texts and whether all shingles are widespread."""
    block = found if band < SMALL else found & np.uint64(band - 1)
    order = np.lexsort((block, text))
    block, text = block[order], text[order]
    new = np.ones(len(block), bool)
    new[1:] = (block[1:] != block[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    parity = np.bitwise_xor.reduceat(found[order], at)
    keys = mix(parity + mix(block[at] ^ np.uint64(band << 32)))
    return keys, text[at], np.logical_and.reduceat(widespread[order], at)


def _sketched(width: int, percent: int, common):
    """The block keys under which each document looks for partners."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = common.value
        for batch in slices(batches, "text"):
            found, text, at, names = _sets(batch, width)
            if not len(at):
                continue
            ids = batch.column("id").to_numpy()
            # of equal sets in this slice only the smallest id looks for partners
            of = text[at]
            order = np.lexsort((ids[of], names[1], names[0]))
            first = np.ones(len(at), bool)
            first[1:] = (np.diff(names[:, order], axis=1) != 0).any(axis=0)
            looks = np.zeros(batch.num_rows, bool)
            looks[of[order[first]]] = True
            n = np.bincount(text, minlength=batch.num_rows)
            band_of = lambda size: np.where(size < SMALL, 1, 1 << np.log2(np.maximum(size, 1)).astype(np.int64))
            own, lower = band_of(n), band_of(-(-percent * n // 100))
            place = np.searchsorted(spread, found) if len(spread) else np.zeros(len(found), np.int64)
            widespread = spread[np.minimum(place, len(spread) - 1)] == found if len(spread) else np.zeros(len(found), bool)
            keys, texts = [], []
            for band in np.unique(np.append(own[looks], lower[looks])):
                here = (looks & ((own == band) | (lower == band)))[text]
                key, doc, last = _blocks(found[here], text[here], widespread[here], int(band))
                order = np.lexsort((key, last, doc))
                start = np.flatnonzero(np.diff(doc, prepend=-1))
                rank = np.arange(len(doc)) - np.repeat(start, np.diff(np.append(start, len(doc))))
                used = rank <= (100 - percent) * n[doc] // percent
                keys.append(key[order][used])
                texts.append(doc[used])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids[np.concatenate(texts)])], ["key", "id"]
            )

    return sketch


def _listed(width: int):
    """Whole shingle sets."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, text, _, _ = _sets(batch, width)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "shingles"])

    return listed


def _close(distance: Column, one: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can be linked if they differ in ``distance`` shingles or more."""
    sizes = 100 * F.least(one, other) >= percent * F.greatest(one, other)
    return sizes & ((100 + percent) * distance <= (100 - percent) * (F.col(one) + F.col(other)))


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sizes and sketches are as close as those of linked documents."""
    side = lambda name: sketches.select(F.col("id").alias(name), F.struct("n", "sketch").alias(f"{name}_of"))
    sizes = pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * F.least("a_of.n", "b_of.n") >= percent * F.greatest("a_of.n", "b_of.n")
    )
    # sizes this close differ by one doubling of the sketch at most
    words = F.least(F.size("a_of.sketch"), F.size("b_of.sketch"))

    def level(sketch: str) -> Column:
        halves = [F.slice(sketch, start, words) for start in (F.lit(1), words + 1)]
        return F.when(F.size(sketch) == words, F.col(sketch)).otherwise(F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y)))

    differ = F.zip_with(level("a_of.sketch"), level("b_of.sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    distance = F.aggregate(differ, F.lit(0), lambda total, bits: total + bits)
    return sizes.where(_close(distance, "a_of.n", "b_of.n", percent)).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both))
        .select("a", "b")
    )


def _shared(keys: DataFrame) -> DataFrame:
    """Rows whose block others hold too."""
    block = Window.partitionBy("key").orderBy("id")
    return (
        keys.withColumn("next", F.lead("id").over(block))
        .withColumn("previous", F.lag("id").over(block))
        .where("previous IS NOT NULL OR next IS NOT NULL")
        .select("key", "id")
    )


def _widespread(measured: DataFrame) -> np.ndarray:
    """Sorted shingles found in many documents; at most ``MOST_WIDESPREAD``."""
    docs = measured.where("id IS NOT NULL").count()
    counts = measured.where("id IS NULL").groupBy("set_a").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= max(10, WIDESPREAD_SHARE * docs)).orderBy(F.desc("n"), "set_a")
    return np.sort(np.array([r.set_a for r in top.limit(MOST_WIDESPREAD).collect()], np.int64).view(np.uint64))


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id of its group.

    ``percent`` is 75 or more; below that sketches have too few blocks for the guarantee.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be between 75 and 100")
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    named = docs.select(F.coalesce(F.col(id_column), F.lit(_NO_ID)).alias("id"), text)
    measured = materialize(named.mapInArrow(_measured(width), "id long, n long, set_a long, set_b long, sketch array<long>, folded array<long>"))
    common = spark.sparkContext.broadcast(_widespread(measured))

    of_set = ["set_a", "set_b"]
    sizes = measured.where("id IS NOT NULL")
    sets = materialize(sizes.where("n > 0").groupBy(*of_set).agg(F.min("id").alias("first")))

    keys = named.where(F.col("id") != _NO_ID).mapInArrow(_sketched(width, percent, common), "key long, id long")
    firsts = sets.select(F.col("first").alias("id")).distinct()
    # copies of a set meet in all their blocks; only its first document goes on
    shared = materialize(_shared(_shared(keys).join(firsts, "id", "left_semi")))
    sketches = materialize(sizes.join(shared.select("id").distinct(), "id", "left_semi").select("id", "n", "sketch", "folded"))

    def links(pairs: DataFrame) -> DataFrame:
        near = materialize(_plausible(pairs, sketches, percent))
        ids = near.select("a").union(near.select("b")).toDF("id").distinct()
        # texts are picked where they are read, so that only the sets of documents in pairs are shuffled
        asked = flag_possible(named, ids).where("possible").select("id", "text")
        listed = asked.mapInArrow(_listed(width), "id long, shingles array<long>").join(ids, "id", "left_semi")
        return materialize(_verified(near, materialize(listed), percent))

    first_links = links(_to_hubs(shared))
    groups = connected_components(first_links)
    more_links = links(_still_apart(_apart(shared, groups, _folded(sketches)), percent))
    if not more_links.isEmpty():
        groups = connected_components(first_links.union(more_links))
    component = F.coalesce("component", "first", "id")
    return (
        sizes.join(sets, of_set, "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select(
            F.nullif("id", F.lit(_NO_ID)).alias(id_column),
            F.col("n").alias("n_shingles"),
            F.nullif(component, F.lit(_NO_ID)).alias("component_id"),
        )
    )


def _folded(sketches: DataFrame) -> DataFrame:
    """Size and folded sketch of each document: still a parity sketch, small enough to travel with every block."""
    return sketches.select("id", "n", *[F.col("folded")[i].alias(f"fold_{i}") for i in range(FOLDED_WORDS)])


def _apart(members: DataFrame, groups: DataFrame, folded: DataFrame) -> DataFrame:
    """Members of blocks that still hold several groups, with their own and the block's ``main`` group.

    Of blocks with the same members one is kept: long near copies meet in hundreds of them.
    """
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # sums and not only XOR, in which a repeated id would vanish; halves of a hash cannot overflow their sum
    name = F.xxhash64("id")
    sizes = placed.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("count"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("mixed"),
        F.sum(F.shiftright(name, 32)).alias("high"), F.sum(name.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
    )
    blocks = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("groups"),
        F.sum("count").alias("count"), F.bit_xor("mixed").alias("mixed"), F.sum("high").alias("high"), F.sum("low").alias("low"),
    )
    main = blocks.where("groups > 1").dropDuplicates(["count", "mixed", "high", "low"]).select("key", "main")
    return materialize(placed.join(main, "key").join(folded, "id"))


def _to_hubs(members: DataFrame) -> DataFrame:
    """Each member of a block with the one that meets most others over all its blocks: the least changed copy."""
    held = members.groupBy("key").agg(F.count(F.lit(1)).alias("held"))
    met = members.join(held, "key").groupBy("id").agg(F.sum("held").alias("met"))
    ranked = members.join(met, "id")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("met", "id")).getField("id").alias("hub"))
    pairs = members.join(hubs, "key").where("id != hub")
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _still_apart(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a block but no group yet, and whose folded sketches are close enough."""
    side = lambda name: apart.select("key", *[F.col(c).alias(f"{name}_{c}") for c in apart.columns if c != "key"])
    one, other = side("a").where("a_component != a_main"), side("b")
    new = (F.col("a_component") != F.col("b_component")) & (
        (F.col("b_component") == F.col("b_main")) | (F.col("a_id") < F.col("b_id"))
    )
    differ = [F.bit_count(F.col(f"a_fold_{i}").bitwiseXOR(F.col(f"b_fold_{i}"))) for i in range(FOLDED_WORDS)]
    pairs = one.join(other, "key").where(new & _close(reduce(Column.__add__, differ), "a_n", "b_n", percent))
    return pairs.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents that stay, with all their columns: the smallest id of each group, and rows without an id."""
    groups = near_duplicate_groups(docs, width, percent, id_column, text_column)
    dropped = groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("id")).distinct()
    rows = flag_possible(docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id")), materialize(dropped))
    # most documents stay where they are read; only those that may go are shuffled
    return rows.where("NOT possible").select("doc.*").union(
        rows.where("possible").join(dropped, "id", "left_anti").select("doc.*")
    )
