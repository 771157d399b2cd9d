"""Dense ranks within groups, without sending a whole group to one task.

``row_number() over (partition by g order by k)`` puts every row of ``g`` in
one task, so one large group serialises the job.  Here the rows are range
partitioned on ``(g, k)`` instead: every task then holds a contiguous slice
of the global order and numbers its rows locally (the position that
``monotonically_increasing_id`` encodes).  A tiny table with one row per
(task, group) run gives each run the number of rows of its group in earlier
tasks, and the rank is that offset plus the local position.

The numbered rows are written once (``materialize``) before the offsets are
derived: range bounds are sampled with a seed tied to the RDD, so two
separately executed copies of the same range exchange may cut the order at
different places, and the offsets must come from the very rows they are
added to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecleaner.session import materialize, measured

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each group, ascending by ``order_cols``.

    Rows must be distinct on ``group_cols + order_cols`` and those columns
    must not be null; string order is by code point (binary), as in Spark.
    """
    keys = list(group_cols) + list(order_cols)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *[F.col(k).asc() for k in keys])
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_task", F.shiftright(F.col("_mid"), _ROW_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_task"), _ROW_BITS))
    )
    ranged = materialize(ranged)
    runs = ranged.groupBy("_task", *group_cols).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    out = ranged.join(measured(runs), on=["_task", *group_cols], how="inner")
    out = out.withColumn(out_col, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("long"))
    return out.drop("_mid", "_task", "_local", "_first", "_offset")
