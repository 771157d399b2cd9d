"""A filter of fixed size that tells where rows are read which ids may be in a set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18  # of 64 bits each: the filter has at most as many rows, so it can be broadcast whatever the set


def _places(rows: DataFrame, id_column: str) -> DataFrame:
    place = F.pmod(F.xxhash64(id_column), F.lit(64 * WORDS))
    return rows.withColumns({"_word": F.shiftright(place, 6), "_bit": (place % 64).cast("int")})


def flag_possible(rows: DataFrame, ids: DataFrame, id_column: str = "id") -> DataFrame:
    """``rows`` with ``possible``: true for every row whose id is in ``ids``, and for few others.

    The more ids, the more others are flagged; an exact join of the flagged rows settles them.
    """
    words = _places(ids, id_column).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    placed = _places(rows, id_column).join(F.broadcast(words), "_word", "left")
    possible = F.coalesce(F.getbit("_bits", F.col("_bit")) == 1, F.lit(False))
    return placed.withColumn("possible", possible).drop("_word", "_bit", "_bits")
