"""Conversion jobs: raw export lines to the entity catalog as JSON.

``convert`` takes each dataset's current delivery; ``backfill`` takes every
delivery; ``sync`` adds the version gate in front and records the new
state behind.  Each dataset (or delivery) succeeds or fails on its own: a
missing or unloadable input table, or a generated id that equals a real id,
fails only that dataset, which keeps its previous output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecleaner.functions.formatting import format_run_time
from pipecleaner.operators import catalog as cat
from pipecleaner.operators import deliveries as dl
from pipecleaner.operators import sync_state as ss
from pipecleaner.operators import tables as tb
from pipecleaner.plans.export_jobs import (
    LINES_TABLE,
    MANIFESTS_TABLE,
    SCHEMAS_TABLE,
    ExportRead,
    default_run_time,
)
from pipecleaner.session import materialize, output_root
from pipecleaner.sources.catalog_json import read_catalog_json, write_catalog_json
from pipecleaner.sources.export_files import read_export_folders
from pipecleaner.sources.published import finished_keys, write_snapshot
from pipecleaner.sources.tables import read_table

DEFINITIONS_FILE = "Abilities.csv"
LINKS_FILE = "Datasheets_abilities.csv"
DEFINITION_FIELDS = ("id", "name", "description", "faction_id")
LINK_FIELDS = ("datasheet_id", "ability_id", "name", "description", "type")

PROCESSED = "processed"
SKIPPED = "skip"
FAILED = "failed"


@dataclass(frozen=True)
class CatalogInputs:
    """What the catalogs of a set of deliveries are built from."""

    definitions: DataFrame
    links: DataFrame
    ready: DataFrame  # batch_id, dataset, ready: whether both tables are loaded
    status: DataFrame  # load status of every configured table


def catalog_inputs(read: ExportRead, spec: tb.DatasetSpec, files: DataFrame | None = None) -> CatalogInputs:
    """Definitions and links of the deliveries that have loaded both tables; only these two are scrubbed."""
    status = materialize(tb.load_status(read.export_lines, read.stripped, read.data, spec, files))
    needed = status.where(F.col("file_name").isin(DEFINITIONS_FILE, LINKS_FILE))
    ready = needed.groupBy("batch_id", "dataset").agg(
        (F.sum(F.when(F.col("status") == tb.LOADED, 1).otherwise(0)) == 2).alias("ready")
    )
    ok = ready.where("ready").select("batch_id")
    projected = tb.read_contract_cells(read.stripped, spec, names=(DEFINITIONS_FILE, LINKS_FILE))
    projected = materialize(projected.join(ok, "batch_id", "left_semi"))
    defs = tb.table_frame(projected, DEFINITIONS_FILE, spec.files.get(DEFINITIONS_FILE, DEFINITION_FIELDS))
    links = tb.table_frame(projected, LINKS_FILE, spec.files.get(LINKS_FILE, LINK_FIELDS))
    return CatalogInputs(defs, links, ready, status)


def converted(inputs: CatalogInputs) -> tuple[DataFrame, DataFrame]:
    """The catalogs (``CATALOG_OUT``) and the deliveries (``batch_id, dataset``) that have one, maybe an empty one."""
    built, clashed = delivery_catalog(inputs.definitions, inputs.links)
    done = inputs.ready.where("ready").select("batch_id", "dataset").join(clashed, "batch_id", "left_anti")
    done = materialize(done)
    return materialize(_attach_dataset(built, done).select(*CATALOG_OUT)), done


def delivery_catalog(defs: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalog per delivery, and the deliveries whose catalog failed.

    The catalog rules apply within each delivery, so the delivery id is the
    catalog's grouping key and generated ids restart for every delivery.
    A delivery whose generated ids clash with its real ids fails alone.
    """
    d = defs.withColumn("dataset", F.col("batch_id").cast("string")).select("dataset", *DEFINITION_FIELDS)
    lk = links.withColumn("dataset", F.col("batch_id").cast("string")).select("dataset", *LINK_FIELDS)
    out = cat.build_catalog(d, lk, cleaned=True, on_collision="drop_dataset")
    failed = cat.colliding_datasets(d, lk).select(F.col("dataset").cast("long").alias("batch_id"))
    return out.withColumn("batch_id", F.col("dataset").cast("long")).drop("dataset"), failed


def _attach_dataset(catalog: DataFrame, batches: DataFrame) -> DataFrame:
    return catalog.join(batches.select("batch_id", "dataset"), "batch_id", "inner")


CATALOG_OUT = ("dataset", "batch_id", "id", "name", "description", "type", "faction_ids")


def _written(catalog: DataFrame, done: DataFrame, status: DataFrame, out_dir: str, keys: tuple[str, ...]) -> DataFrame:
    """Publish the catalogs, keep the load status beside them, and read back what this run has written."""
    write_snapshot(status, f"{out_dir}/load_status")
    write_catalog_json(catalog, f"{out_dir}/catalog", keys, done)
    back = read_catalog_json(catalog.sparkSession, f"{out_dir}/catalog", keys)
    return back.join(done, list(keys)).select(*CATALOG_OUT)


def convert_lines(
    export_lines: DataFrame, spec: tb.DatasetSpec, out_dir: str | None = None
) -> DataFrame:
    """Each dataset's current delivery converted into its catalog.

    With ``out_dir``, ``catalog`` in it holds the current catalog of every dataset as JSON, and ``load_status`` the
    status of every configured table, run by run.  A dataset that fails keeps its previous catalog; only what this
    run has written is returned.
    """
    current = dl.latest_batch(export_lines).select("batch_id")
    inputs = catalog_inputs(ExportRead(export_lines.join(current, "batch_id", "left_semi")), spec)
    catalog, done = converted(inputs)
    return catalog if out_dir is None else _written(catalog, done, inputs.status, out_dir, ("dataset",))


def backfill_lines(export_lines: DataFrame, spec: tb.DatasetSpec, out_dir: str | None = None) -> DataFrame:
    """Every delivery converted into its own catalog (ids restart per delivery).

    With ``out_dir``, what this run has written there is returned.
    """
    inputs = catalog_inputs(ExportRead(export_lines), spec)
    catalog, done = converted(inputs)
    catalog = catalog if out_dir is None else _written(catalog, done, inputs.status, out_dir, ("dataset", "batch_id"))
    return catalog.select("batch_id", *[c for c in CATALOG_OUT if c != "batch_id"])


def convert_folders(spark: SparkSession, path: str, schemas: DataFrame, out_dir: str) -> DataFrame:
    """Folders of export files, ``<path>/<batch_id>/``, each converted into its own catalog.

    All folders are read in one job.  A file that is not UTF-8 is reported as unreadable and stops nothing else.
    The catalogs and the load status of every configured table are written under ``out_dir``, and each configured
    table can be queried under its lower-cased name.
    """
    spec = tb.DatasetSpec.from_table(schemas)
    found = read_export_folders(spark, path)
    read = ExportRead(found.lines)
    inputs = catalog_inputs(read, spec, found.files)
    tb.register_tables(tb.read_contract_cells(read.stripped, spec), inputs.status, spec)
    catalog, done = converted(inputs)
    return _written(catalog, done, inputs.status, out_dir, ("batch_id",)).drop("dataset")


def convert_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every dataset's current delivery to JSON and read it back."""
    spec = tb.DatasetSpec.from_table(read_table(spark, folder, SCHEMAS_TABLE))
    return convert_lines(read_table(spark, folder, LINES_TABLE), spec, output_root(spark, "catalog"))


def backfill_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the catalog of every past delivery, written per delivery."""
    spec = tb.DatasetSpec.from_table(read_table(spark, folder, SCHEMAS_TABLE))
    return backfill_lines(read_table(spark, folder, LINES_TABLE), spec, output_root(spark, "backfill"))


def catalog_sizes_lines(export_lines: DataFrame, spec: tb.DatasetSpec) -> DataFrame:
    """Catalog rows by type for every delivery, with the delivery's arrival.

    A conversion whose shape jumps between deliveries (a type vanishing,
    far fewer rows, factions lost) points at a damaged export or a changed
    layout.  Deliveries that fail to convert have no rows.  The counts are
    partial aggregates combined map-side, so the shuffle carries one row
    per delivery, type and task.
    """
    catalog = backfill_lines(export_lines, spec)
    sizes = catalog.groupBy("dataset", "batch_id", "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.size("faction_ids") > 0, True)).alias("rows_with_factions"),
    )
    arrived = dl.arrivals(export_lines)
    return sizes.join(arrived, ["dataset", "batch_id"], "inner").select(
        "dataset", "batch_id", "arrived_at", "type", "rows", "rows_with_factions"
    )


def catalog_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and delivery, catalog rows by type, to watch a conversion's shape over time."""
    spec = tb.DatasetSpec.from_table(read_table(spark, folder, SCHEMAS_TABLE))
    return catalog_sizes_lines(read_table(spark, folder, LINES_TABLE), spec)


def write_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog of the loaded tables written as JSON per dataset and read back."""
    from pipecleaner.plans.catalog_jobs import catalog

    out = output_root(spark, "catalog_tables")
    write_catalog_json(materialize(catalog(spark, folder)), out)
    return read_catalog_json(spark, out).select(*cat.CATALOG_COLUMNS)


WAVES = 2


def sync_lines(
    export_lines: DataFrame,
    spec: tb.DatasetSpec,
    manifests: DataFrame,
    out_dir: str,
    run_ts: Column | None = None,
    waves: int = WAVES,
) -> DataFrame:
    """Version-gated conversion; the new state is part of what is written for each dataset.

    The stored state comes from ``manifests`` and from earlier runs into ``out_dir``.  Every dataset's current delivery
    goes through the gate, and those that pass are converted in ``waves``, dealt by dataset.  A dataset's catalog
    counts once its record, with the new state, is written after it.  A run that is stopped keeps the waves it has
    finished: the next run skips their datasets and converts the others.
    """
    spark = export_lines.sparkSession
    state_rows = manifests.select("run_id", "dataset", "written_at", "manifest")
    earlier = recorded_state(spark, out_dir)
    if earlier is not None:
        state_rows = state_rows.unionByName(earlier)
    state = ss.read_sync_state(state_rows, export_lines)
    current = dl.latest_batch(export_lines).select("dataset", "batch_id")
    versions = dl.read_version(export_lines)
    gate = ss.changed_datasets(current, versions, state).select("dataset", F.lit(True).alias("gated"))
    every = materialize(
        current.join(versions.select("batch_id", F.col("version").alias("incoming_version")), "batch_id", "left")
        .join(state.select("dataset", F.col("source_version").alias("stored_version")), "dataset", "left")
        .join(gate, "dataset", "left")
        .withColumn("wave", F.when(F.col("gated"), F.pmod(F.xxhash64("dataset"), F.lit(waves))))
    )
    ts = run_ts if run_ts is not None else default_run_time(export_lines)
    counts = [_sync_wave(export_lines, every.where(F.col("wave") == wave), spec, out_dir, ts) for wave in range(waves)]
    written = reduce(DataFrame.union, counts)
    action = F.when(F.col("gated").isNull(), SKIPPED).when(F.col("rows").isNull(), FAILED).otherwise(PROCESSED)
    return every.join(written, "dataset", "left").select(
        "dataset", "batch_id", "incoming_version", "stored_version", action.alias("action"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("catalog_rows"),
    )


def _sync_wave(
    export_lines: DataFrame, gated: DataFrame, spec: tb.DatasetSpec, out_dir: str, run_ts: Column
) -> DataFrame:
    """Convert the gated deliveries and write their catalogs, then their new state; ``dataset, rows`` of those that succeed."""
    lines = export_lines.join(gated.select("batch_id"), "batch_id", "left_semi")
    catalog, done = converted(catalog_inputs(ExportRead(lines), spec))
    counts = catalog.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
    state = F.struct(F.col("incoming_version").alias("source_version"), format_run_time(run_ts).alias("last_sync_run"))
    records = materialize(
        done.join(counts, "dataset", "left")
        .join(gated.select("dataset", "incoming_version"), "dataset")
        .select(
            "dataset", "batch_id", F.coalesce("rows", F.lit(0)).alias("rows"),
            F.current_timestamp().alias("written_at"), F.to_json(state).alias("manifest"),
        )
    )
    write_catalog_json(catalog, f"{out_dir}/catalog", ("dataset",), records)
    return records.select("dataset", "rows")


def recorded_state(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The state that finished conversions into ``out_dir`` have left, in the form of manifests."""
    records = finished_keys(spark, f"{out_dir}/catalog")
    return records and records.select(F.col("run").cast("long").alias("run_id"), "dataset", "written_at", "manifest")


def sync_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the version-gated sync over the tables in ``folder``."""
    spec = tb.DatasetSpec.from_table(read_table(spark, folder, SCHEMAS_TABLE))
    return sync_lines(
        read_table(spark, folder, LINES_TABLE), spec, read_table(spark, folder, MANIFESTS_TABLE),
        output_root(spark, "sync"),
    )

