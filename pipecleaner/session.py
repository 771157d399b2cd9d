"""Session and checkpoint helpers."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "pipecleaner",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings these jobs assume.

    Adaptive execution stays on so that small derived tables are broadcast
    only after their real size is measured, skewed join partitions are split,
    and shuffle partitions are coalesced.  Time stamps are rendered in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "16g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback_prefix: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    and the session runs in local mode is a new temporary folder named with
    ``fallback_prefix`` installed as the checkpoint folder.  A cluster
    session must name a shared folder: a folder on one machine is not
    visible to executors elsewhere.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if fallback_prefix is None or not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder for this session")
        import tempfile

        current = tempfile.mkdtemp(prefix=fallback_prefix)
        spark.conf.set(CHECKPOINT_CONF, current)
        spark.sparkContext.setCheckpointDir(current)
    return current


def output_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the session's checkpoint folder."""
    base = checkpoint_dir(spark, fallback_prefix="pipecleaner-")
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where a shared intermediate feeds several branches: the written
    copy cuts the lineage, so later plans stay small and a lost executor
    re-reads the copy instead of recomputing everything before it.
    """
    checkpoint_dir(df.sparkSession, fallback_prefix="pipecleaner-checkpoint-")
    return df.checkpoint(eager=True)


def measured(df: DataFrame) -> DataFrame:
    """Keep a table that is joined with a much larger one, so that Spark plans the join by its real size.

    Estimates make a table as large as what it was derived from, and then all rows of the larger one are shuffled,
    even if the table is small enough to be sent to every task.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
