"""Outputs that readers see only once they are whole.

A run writes its rows under ``rows/run=<run>`` and then one record per key (a dataset, say)
under ``finished/run=<run>``.  Readers take, for each key, the newest run whose records are
complete, so a run that fails or is stopped shows nothing, a key that is now empty reads as
empty, and keys that a run leaves out keep what they had.  Earlier runs stay on disk.

Rows are rebalanced over the keys: adaptive execution gives a large key several writers and
lets small ones share a task.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def complete_runs(spark: SparkSession, folder: str) -> list[int]:
    """Runs under ``folder`` whose write was committed, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/run=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(status.getPath().getParent().getName().removeprefix("run=")) for status in found or [])


def write_snapshot(rows: DataFrame, folder: str) -> int:
    """Write a table as a new run next to the earlier ones; returns the run."""
    run = time.time_ns() // 1000
    rows.write.parquet(f"{folder}/run={run}")
    return run


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete snapshot, or None."""
    runs = complete_runs(spark, folder)
    return spark.read.parquet(f"{folder}/run={runs[-1]}") if runs else None


def publish(rows: DataFrame, finished: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Replace what ``folder`` holds for every key in ``finished`` by its rows, as JSON.

    ``finished`` has one row per key, also for keys without rows; its other columns are kept with it.
    """
    run = time.time_ns() // 1000
    spread = rows.hint("rebalance", *keys)
    spread.write.option("ignoreNullFields", "false").partitionBy(*keys).json(f"{folder}/rows/run={run}")
    finished.write.parquet(f"{folder}/finished/run={run}")


def finished_keys(spark: SparkSession, folder: str) -> DataFrame | None:
    """The records of all complete runs, with their ``run``, or None."""
    runs = complete_runs(spark, f"{folder}/finished")
    if not runs:
        return None
    return spark.read.option("basePath", f"{folder}/finished").parquet(*[f"{folder}/finished/run={run}" for run in runs])


def read_published(spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The rows that each key's newest complete run has written; ``schema`` names the keys too."""
    records = finished_keys(spark, folder)
    if records is None:
        return spark.createDataFrame([], schema)
    newest = records.groupBy(*keys).agg(F.max("run").cast("long").alias("run"))
    written = T.StructType([*schema.fields, T.StructField("run", T.LongType())])
    rows = spark.read.schema(written).json(f"{folder}/rows")
    return rows.join(newest, [*keys, "run"], "left_semi").select(*schema.names)
