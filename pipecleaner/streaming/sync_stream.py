"""The version gate applied to deliveries as they arrive.

Per dataset, deliveries are taken in arrival order and the state starts at
the stored version.  A delivery whose version is blank or differs from the
state is processed when both input tables load and its catalog succeeds,
and the state becomes its version; if it cannot be converted it fails and
the state stays; otherwise it is skipped.

Walking that rule forward shows that the state before a delivery is always
the version of the latest earlier delivery that did not fail (a skipped
delivery carries the state's own version), or the stored version if there
is none.  So the state is a "last non-failed version" window over the
dataset's deliveries -- no sequential fold.

What a decision needs to know of a delivery (arrival, version and whether it
converts) fits in one row, written per micro-batch for the deliveries that got
lines.  Only these are converted; decisions are then taken over the rows of all
deliveries.  A late line can change the decision on a later delivery, so
catalogs are written for all processed deliveries that have none yet or got new
lines.  Decisions and the state are written as new snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipecleaner.operators import deliveries as dl
from pipecleaner.operators import sync_state as ss
from pipecleaner.operators import tables as tb
from pipecleaner.plans.convert_jobs import DEFINITIONS_FILE, LINKS_FILE, catalog_inputs, converted
from pipecleaner.plans.export_jobs import ExportRead
from pipecleaner.session import materialize
from pipecleaner.sources.catalog_json import write_catalog_json
from pipecleaner.sources.published import finished_keys, read_snapshot, write_snapshot
from pipecleaner.streaming.export_ingest import land, landed_lines, write_epoch

PROCESSED = "processed"
SKIPPED = "skipped"
FAILED = "failed"
KEYS = ("dataset", "batch_id")


DELIVERY_SCHEMA = "batch_id long, dataset string, arrived_at timestamp, version string, ok boolean, epoch long"


def convert_deliveries(lines: DataFrame, spec: tb.DatasetSpec) -> tuple[DataFrame, DataFrame]:
    """The catalogs of all convertible deliveries, and ``batch_id, dataset`` of these; reads the two tables they need."""
    needed = lines.where(F.col("file_name").isin(DEFINITIONS_FILE, LINKS_FILE))
    return converted(catalog_inputs(ExportRead(needed), spec))


def decide(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """``batch_id, dataset, version, action, arrived_at`` for every delivery.

    ``deliveries`` are ``batch_id, dataset, arrived_at, version, ok``, where ``ok`` tells whether the delivery converts;
    ``stored`` is ``read_sync_state`` (``dataset, source_version``).
    """
    d = deliveries.join(stored.select("dataset", F.col("source_version").alias("_stored")), "dataset", "left")
    earlier = Window.partitionBy("dataset").orderBy("arrived_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    state = F.coalesce(
        F.last(F.when(F.col("ok"), F.col("version")), ignorenulls=True).over(earlier),
        F.coalesce(F.col("_stored"), F.lit(ss.NEVER_SYNCED)),
    )
    d = d.withColumn("_state", state)
    gate = (F.col("version") == "") | (F.col("version") != F.col("_state"))
    action = F.when(~gate, F.lit(SKIPPED)).when(F.col("ok"), F.lit(PROCESSED)).otherwise(F.lit(FAILED))
    return d.select("batch_id", "dataset", "version", action.alias("action"), "arrived_at")


def _known_deliveries(spark: SparkSession, work_dir: str) -> DataFrame:
    """What the newest epoch with lines of a delivery has noted of it."""
    noted = spark.read.schema(DELIVERY_SCHEMA).parquet(f"{work_dir}/deliveries")
    newest = noted.groupBy("batch_id").agg(F.max_by(F.struct("dataset", "arrived_at", "version", "ok"), "epoch").alias("of"))
    return newest.select("batch_id", "of.*")


def sync_batch(batch: DataFrame, epoch_id: int, work_dir: str, spec: tb.DatasetSpec, stored: DataFrame) -> None:
    spark = batch.sparkSession
    touched = land(batch, work_dir, epoch_id)
    if touched.isEmpty():
        return
    lines = landed_lines(spark, work_dir, touched)
    catalog, done = convert_deliveries(lines, spec)
    noted = (
        dl.arrivals(lines)
        .join(dl.read_version(lines).select("batch_id", "version"), "batch_id", "left")
        .join(done.select("batch_id", F.lit(True).alias("ok")), "batch_id", "left")
        .select("batch_id", "dataset", "arrived_at", F.coalesce("version", F.lit("")).alias("version"), F.coalesce("ok", F.lit(False)).alias("ok"))
    )
    write_epoch(noted, f"{work_dir}/deliveries", epoch_id)
    decisions = materialize(decide(_known_deliveries(spark, work_dir), stored))
    processed = decisions.where(F.col("action") == PROCESSED).select(*KEYS)
    # a catalog is written again only if lines of its own delivery have arrived
    due = processed.join(touched, "batch_id", "left_semi")
    others = processed.join(touched, "batch_id", "left_anti")
    earlier = finished_keys(spark, f"{work_dir}/catalog")
    if earlier is not None:
        others = others.join(earlier.select("batch_id"), "batch_id", "left_anti")
    others = materialize(others)
    if not others.isEmpty():
        late, _ = convert_deliveries(landed_lines(spark, work_dir, others.select("batch_id")), spec)
        catalog, due = catalog.unionByName(late), due.unionByName(others)
    due = materialize(due)
    write_catalog_json(catalog.join(due, [*KEYS], "left_semi"), f"{work_dir}/catalog", KEYS, due)
    latest = Window.partitionBy("dataset").orderBy(F.col("arrived_at").desc(), F.col("batch_id").desc())
    state = (
        decisions.where(F.col("action") == PROCESSED)
        .withColumn("_r", F.row_number().over(latest))
        .where("_r = 1")
        .select("dataset", F.col("version").alias("source_version"), F.col("arrived_at"))
    )
    write_snapshot(state, f"{work_dir}/state")
    write_snapshot(decisions, f"{work_dir}/decisions")


def start_sync(
    lines_stream: DataFrame, spec: tb.DatasetSpec, stored: DataFrame, work_dir: str, checkpoint: str
) -> StreamingQuery:
    stored = materialize(stored.select("dataset", "source_version"))
    writer = lines_stream.writeStream.foreachBatch(lambda df, eid: sync_batch(df, eid, work_dir, spec, stored))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def sync_decisions(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest decisions on all deliveries."""
    return read_snapshot(spark, f"{work_dir}/decisions").select("batch_id", "dataset", "version", "action")
