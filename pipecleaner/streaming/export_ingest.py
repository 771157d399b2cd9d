"""Continuous ingestion of export lines into repaired, cleaned records.

Lines arrive in any order: deliveries interleave, some lines come days
after the rest of their file and re-sent chunks repeat lines.  Every
micro-batch

1. lands its lines under ``lines/epoch=<id>`` and notes whose they are (the
   epoch folders are overwritten if the batch is replayed, so a restart never
   lands a batch twice),
2. runs the export reader over all lines of the deliveries it touched, which
   are its own and those of earlier epochs that had lines of them, and
3. writes those deliveries' records and load statuses, and then a note that
   they are finished.  Readers take each delivery from the newest epoch that
   has finished it; what that replaces stays on disk.

Because a delivery's records are always recomputed from all of its lines,
late lines are applied to records already reported, repeats never add
records, and once every line has arrived the records equal a batch read of
the whole table.  Epochs, not deliveries, have folders of their own, so the
number of files does not grow with the number of deliveries.  Progress is
kept in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipecleaner.operators import tables as tb
from pipecleaner.plans.export_jobs import ExportRead

LINE_COLUMNS = ("batch_id", "dataset", "file_name", "line_no", "line", "received_at")
LINE_SCHEMA = "batch_id long, dataset string, file_name string, line_no int, line string, received_at timestamp"


RECORD_SCHEMA = "batch_id long, dataset string, file_name string, record_no int, cells array<string>, epoch long"
STATUS_SCHEMA = "batch_id long, dataset string, file_name string, table_name string, status string, rows long, epoch long"
EPOCH_SCHEMA = "batch_id long, epoch long"


def write_epoch(rows: DataFrame, path: str, epoch_id: int) -> None:
    """Write what a micro-batch has to say; a replay replaces it."""
    rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def land(batch: DataFrame, work_dir: str, epoch_id: int) -> DataFrame:
    """Write a micro-batch's lines; returns the deliveries (``batch_id``) that they belong to."""
    spark = batch.sparkSession
    write_epoch(batch.select(*LINE_COLUMNS), f"{work_dir}/lines", epoch_id)
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{work_dir}/lines/epoch={epoch_id}")
    write_epoch(lines.select("batch_id").distinct(), f"{work_dir}/touched", epoch_id)
    return spark.read.schema("batch_id long").parquet(f"{work_dir}/touched/epoch={epoch_id}")


def landed_lines(spark: SparkSession, work_dir: str, deliveries: DataFrame) -> DataFrame:
    """All landed lines of some deliveries, from the epochs that have any."""
    touched = spark.read.schema(EPOCH_SCHEMA).parquet(f"{work_dir}/touched")
    epochs = touched.join(deliveries, "batch_id", "left_semi").select("epoch").distinct().collect()
    folders = [f"{work_dir}/lines/epoch={row.epoch}" for row in epochs]
    return spark.read.schema(LINE_SCHEMA).parquet(*folders).join(deliveries, "batch_id", "left_semi").select(*LINE_COLUMNS)


def ingest_batch(batch: DataFrame, epoch_id: int, work_dir: str, spec: tb.DatasetSpec) -> None:
    """Apply one micro-batch of lines (see the module notes)."""
    spark = batch.sparkSession
    touched = land(batch, work_dir, epoch_id)
    if touched.isEmpty():
        return
    read = ExportRead(landed_lines(spark, work_dir, touched))
    write_epoch(read.scrubbed(), f"{work_dir}/records", epoch_id)
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{work_dir}/records").where(F.col("epoch") == epoch_id)
    write_epoch(tb.load_status(read.export_lines, read.stripped, records, spec), f"{work_dir}/load_status", epoch_id)
    write_epoch(touched, f"{work_dir}/finished", epoch_id)


def start_ingest(
    lines_stream: DataFrame, spec: tb.DatasetSpec, work_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingestion query; ``available_now`` drains what has arrived and stops."""
    writer = lines_stream.writeStream.foreachBatch(lambda df, eid: ingest_batch(df, eid, work_dir, spec))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _newest(spark: SparkSession, work_dir: str, table: str, schema: str) -> DataFrame:
    """Each delivery's rows from the newest epoch that has finished it."""
    finished = spark.read.schema(EPOCH_SCHEMA).parquet(f"{work_dir}/finished")
    newest = finished.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
    return spark.read.schema(schema).parquet(f"{work_dir}/{table}").join(newest, ["batch_id", "epoch"], "left_semi").drop("epoch")


def ingested_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """The records the ingestion has produced so far."""
    return _newest(spark, work_dir, "records", RECORD_SCHEMA).select("batch_id", "dataset", "file_name", "record_no", "cells")


def ingested_load_status(spark: SparkSession, work_dir: str) -> DataFrame:
    return _newest(spark, work_dir, "load_status", STATUS_SCHEMA)
