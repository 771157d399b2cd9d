"""Exact deduplication with frequent texts resolved before the shuffle.

Texts are compared by SHA-256.  A Misra-Gries sketch (``approx_top_k``) finds
digests that many documents share; their exact winners and sizes, at most
``tracked`` rows, are broadcast, so copies of a frequent text are settled
where they are read.  Only the remaining digests, each rare, are shuffled.

A null text counts as empty.  The copy with the largest id stays; null ids
lose to all others, and among rows that repeat an id exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecleaner.session import materialize

FREQUENT = 1024  # digests settled by broadcast; the sketch itself holds eight times as many


def _digest(text_column: str) -> F.Column:
    return F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)


def _winners(digests: DataFrame, best: F.Column, frequent: int) -> DataFrame:
    """Exact winner and size of each frequent digest: at most ``frequent`` rows."""
    sketch = F.expr(f"approx_top_k(digest, {frequent}, {8 * frequent})")
    candidates = digests.agg(sketch.alias("top")).select(F.inline("top").alias("digest", "_estimate"))
    return (
        digests.join(F.broadcast(candidates.select("digest")), "digest")
        .groupBy("digest")
        .agg(F.max(best).alias("winner"), F.count(F.lit(1)).alias("size"))
    )


def label_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", frequent: int = FREQUENT
) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Other columns are ignored.  An empty table gives an empty result.
    """
    digests = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            _digest(text_column).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    best = F.struct("id", "row")
    winners = _winners(digests, best, frequent)
    marked = digests.join(F.broadcast(winners), "digest", "left")
    group = Window.partitionBy("digest")
    settled = marked.where(F.col("winner").isNotNull())
    rare = (
        marked.where(F.col("winner").isNull())
        .withColumn("winner", F.max(best).over(group))
        .withColumn("size", F.count(F.lit(1)).over(group))
    )
    return settled.unionByName(rare).select(
        F.col("id").alias(id_column),
        F.col("winner.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", frequent: int = FREQUENT
) -> DataFrame:
    """The documents that stay, with all their columns."""
    digests = docs.select(F.col(id_column).alias("id"), _digest(text_column).alias("digest"))
    winners = _winners(digests, F.struct("id"), frequent)
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), _digest(text_column).alias("digest"))
    survivors = rows.join(F.broadcast(winners), "digest", "left").where(
        F.col("winner").isNull() | F.col("id").eqNullSafe(F.col("winner.id"))
    )
    order = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return survivors.withColumn("place", F.row_number().over(order)).where("place = 1").select("doc.*")
