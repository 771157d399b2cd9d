"""Reproducible shuffling into shards by a permutation that can be computed.

Documents are numbered 0 to n-1 in id order.  A Feistel network over
``left x right`` cells, with ``left * right`` just above n, permutes the
numbers; a number that leaves 0..n-1 is sent through the network again until
it returns (cycle walking).  Position p then lies in shard ``p % shards`` at
slot ``p // shards``, so shard sizes differ by one row at most and any
document's place follows from its number, n and the seed alone.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecleaner.session import materialize

ROUNDS = 4
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the position within a task in its low bits


def _sides(n: int) -> tuple[int, int]:
    """Sides of the smallest grid near a square that holds n cells."""
    root = isqrt(max(n - 1, 0)) + 1
    left = min(range(root, root + 4096), key=lambda side: (-n % side, side))
    return left, max(1, -(-n // left))


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """Where a seeded permutation of 0..n-1 sends ``number``."""
    left, right = _sides(n)
    rounds = F.array(*[F.lit(seed * ROUNDS + r) for r in range(ROUNDS)])

    def network(x: Column) -> Column:
        def step(s: Column, key: Column) -> Column:
            a = F.pmod(s["a"] + F.pmod(F.xxhash64(s["b"], key), F.lit(left)), F.lit(left))
            b = F.pmod(s["b"] + F.pmod(F.xxhash64(key, a), F.lit(right)), F.lit(right))
            return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

        halves = F.struct(F.floor(x / right).cast("long").alias("a"), F.pmod(x, F.lit(right)).cast("long").alias("b"))
        return F.aggregate(rounds, halves, step, lambda s: s["a"] * right + s["b"])

    outside = left * right - n  # a walk meets each cell outside at most once
    first = network(number.cast("long"))
    if not outside:
        return first
    walk = F.sequence(F.lit(1), F.lit(outside))
    return F.transform(
        F.array(first),
        lambda x: F.when(x < n, x).otherwise(
            F.aggregate(walk, x, lambda y, _: F.when(y < n, y).otherwise(network(y)))
        ),
    )[0]


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``number``, 0 to n-1 in the given order, without gathering rows in one task.

    Each range partition numbers its own rows; offsets, one row per partition, are broadcast.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = F.monotonically_increasing_id()
    ranged = materialize(
        rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order).withColumn("_at", local)
    ).withColumn("_part", F.shiftright("_at", _LOCAL_BITS))
    sizes = sorted(ranged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, size in sizes:
        offsets.append((part, total))
        total += size
    spark = rows.sparkSession
    starts = spark.createDataFrame(offsets, "_part long, _start long")
    at = F.col("_at") - F.shiftleft("_part", _LOCAL_BITS) + F.col("_start")
    return ranged.join(F.broadcast(starts), "_part").withColumn("number", at).drop("_at", "_part", "_start")


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus an 8-byte record header.  A null
    text counts as empty and null ids are numbered first.  Rows that repeat
    an id are ordered by their text, so equal rows are interchangeable.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = numbered(
        docs.select(
            F.col(id_column).alias("id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "id",
        "text_crc32",
        "size",
    )
    place = rows.withColumn("place", permuted(F.col("number"), rows.count(), seed))
    return place.select(
        F.col("id").alias(id_column),
        "size",
        "text_crc32",
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )
