"""Jobs over raw export lines: reading, repair reports, loading, versions, state.

All jobs read ``export_lines`` (one row per physical line of every
delivered file) and, where needed, ``export_schemas`` (the configured files
and required columns) and ``sync_manifests`` (past sync state) from a
folder of parquet tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecleaner.functions.formatting import format_run_time, parse_run_time
from pipecleaner.operators import deliveries as dl
from pipecleaner.operators import repair as rp
from pipecleaner.operators import sync_state as ss
from pipecleaner.operators import tables as tb
from pipecleaner.session import materialize, output_root
from pipecleaner.sources.published import read_snapshot, write_snapshot
from pipecleaner.sources.tables import read_table

LINES_TABLE = "export_lines"
SCHEMAS_TABLE = "export_schemas"
MANIFESTS_TABLE = "sync_manifests"


class ExportRead:
    """One read of a set of export lines, sharing its intermediate tables.

    The logical lines, the terminated records and the cleaned records feed
    several reports, so each is written once to the checkpoint folder the
    first time it is used (see :func:`pipecleaner.session.materialize`).
    Column pruning makes each consumer's copy of a shared subplan slightly
    different, so Spark would otherwise recompute it for every consumer.
    """

    def __init__(self, export_lines: DataFrame, fanouts: Sequence[int] | None = None):
        self.export_lines = export_lines
        self.fanouts = tuple(fanouts) if fanouts else None

    @cached_property
    def lines(self) -> DataFrame:
        return materialize(rp.scan_lines(self.export_lines))

    @cached_property
    def shaped(self) -> DataFrame:
        return rp.line_shape(self.lines)

    @cached_property
    def expected(self) -> DataFrame:
        return rp.infer_delimiter_count(self.shaped)

    @cached_property
    def records(self) -> DataFrame:
        return rp.reassemble_records(self.lines, self.expected, fanouts=self.fanouts)

    @cached_property
    def stripped(self) -> DataFrame:
        return materialize(rp.strip_terminator(self.records))

    @cached_property
    def data(self) -> DataFrame:
        """Data records as text, for those who only count them."""
        return rp.data_records(self.stripped)

    @cached_property
    def parsed(self) -> DataFrame:
        return rp.parse_delimited(self.stripped)

    @cached_property
    def cleaned(self) -> DataFrame:
        """Scrubbed records of the table files (the marker file is not a table)."""
        return materialize(self.scrubbed())

    def scrubbed(self, *file_names: str) -> DataFrame:
        """Scrubbed records, not yet written, of the named files or of all table files."""
        chosen = F.col("file_name").isin(*file_names) if file_names else F.col("file_name") != rp.MARKER_FILE
        return rp.clean_cells(self.parsed.where(chosen))

    @cached_property
    def truncated(self) -> DataFrame:
        return rp.truncated_records(self.stripped)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES_TABLE)


def _spec(spark: SparkSession, folder: str) -> tb.DatasetSpec:
    return tb.DatasetSpec.from_table(read_table(spark, folder, SCHEMAS_TABLE))


def logical_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered file split into ordered logical lines."""
    return rp.scan_lines(_lines(spark, folder)).select("batch_id", "file_name", "pos", "line")


def line_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Pipes and terminator of every logical line."""
    shaped = rp.line_shape(rp.scan_lines(_lines(spark, folder)))
    return shaped.select("batch_id", "file_name", "pos", "pipes", "ends_with_pipe")


def delimiter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Header pipes and the expected pipes of a complete record, per file."""
    counts = rp.infer_delimiter_count(rp.line_shape(rp.scan_lines(_lines(spark, folder))))
    return counts.select(*rp.FILE_KEY, "header_pipes", "expected")


def repaired_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records rejoined across stray newlines, record 0 being the header."""
    rec = ExportRead(_lines(spark, folder)).records
    return rec.select("batch_id", "file_name", "record_no", "first_pos", "last_pos", "text")


def terminated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with trailing whitespace and the terminating pipe removed."""
    return ExportRead(_lines(spark, folder)).stripped.select("batch_id", "file_name", "record_no", "text")


def parsed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Data records split into header-width cells, uncleaned."""
    return ExportRead(_lines(spark, folder)).parsed.select("batch_id", "file_name", "record_no", "cells")


def surplus_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with more fields than their header, and what the loader drops."""
    return ExportRead(_lines(spark, folder)).truncated


def export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every export file read into repaired, cleaned records."""
    return ExportRead(_lines(spark, folder)).cleaned


def file_repair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, records, merges and truncations."""
    read = ExportRead(_lines(spark, folder))
    key = list(rp.FILE_KEY)
    phys = read.export_lines.groupBy(*key).agg(F.countDistinct("line_no").alias("physical_lines"))
    logical = read.lines.groupBy(*key).agg(F.count(F.lit(1)).alias("logical_lines"))
    recs = read.records.groupBy(*key).agg(
        F.sum(F.when((F.col("record_no") > 0) & (F.col("last_pos") > F.col("first_pos")), 1).otherwise(0)).alias(
            "merged_records"
        )
    )
    parsed = read.data.groupBy(*key).agg(F.count(F.lit(1)).alias("records"))
    trunc = read.truncated.groupBy(*key).agg(F.count(F.lit(1)).alias("truncated"))
    out = (
        phys.join(logical, key, "left")
        .join(read.expected, key, "left")
        .join(parsed, key, "left")
        .join(recs, key, "left")
        .join(trunc, key, "left")
    )
    return out.select(
        *key,
        F.col("physical_lines").cast("long"),
        F.coalesce("logical_lines", F.lit(0)).cast("long").alias("logical_lines"),
        F.coalesce("header_pipes", F.lit(0)).cast("int").alias("header_pipes"),
        F.coalesce("expected", F.lit(0)).cast("int").alias("expected"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("merged_records", F.lit(0)).cast("long").alias("merged_records"),
        F.coalesce("truncated", F.lit(0)).cast("long").alias("truncated"),
    )


def header_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered configured file's header against its required columns."""
    read = ExportRead(_lines(spark, folder))
    checks = tb.validate_headers(read.stripped, _spec(spark, folder))
    return checks.select(*rp.FILE_KEY, "header", "missing_columns", "extra_columns")


def table_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Load status and row count of every configured table of every delivery.

    Each configured table can then be queried under its lower-cased name (see ``register_tables``).
    """
    read, spec = ExportRead(_lines(spark, folder)), _spec(spark, folder)
    status = materialize(tb.load_status(read.export_lines, read.stripped, read.data, spec))
    tb.register_tables(tb.read_contract_cells(read.stripped, spec), status, spec)
    return status.select("batch_id", "dataset", "table_name", "status", "rows")


def contract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of loaded tables with only their required columns, in order."""
    read = ExportRead(_lines(spark, folder))
    spec = _spec(spark, folder)
    status = tb.load_status(read.export_lines, read.stripped, read.data, spec)
    loaded = status.where(F.col("status") == tb.LOADED).select(*rp.FILE_KEY)
    projected = tb.read_contract_cells(read.stripped, spec, loaded)
    return projected.select("batch_id", "table_name", "record_no", "cells")


def nonempty_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered configured tables with at least one record, and their size."""
    read = ExportRead(_lines(spark, folder))
    spec = _spec(spark, folder)
    rows = read.data.where(F.col("file_name").isin(list(spec.files)))
    counts = rows.groupBy(*rp.FILE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("batch_id", tb.table_name_col(F.col("file_name")).alias("table_name"), "rows")


def current_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's current delivery, its arrival and how many it has."""
    return dl.latest_batch(_lines(spark, folder))


def delivery_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The source version each delivery's marker file carries."""
    return dl.read_version(_lines(spark, folder))


def stored_sync_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's stored version and last run, with defaults."""
    state = ss.read_sync_state(read_table(spark, folder, MANIFESTS_TABLE), _lines(spark, folder))
    return state.select("dataset", "source_version", "last_sync_run")


NO_STATE = "never_synced"
UNREADABLE_RUN_TIME = "unreadable_run_time"
BEHIND_DELIVERY = "behind_delivery"


def stale_lines(export_lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Datasets whose last recorded sync predates their current delivery.

    Such a dataset still serves the output of an older delivery, usually
    because its conversion failed or was never run.  ``reason`` says which:
    no sync state at all, a last run time that does not parse, or a last
    run before the current delivery arrived.  A delivery that carries the
    stored version again needs no sync, so it leaves nothing behind.  Both
    inputs are reduced to one row per dataset before they meet.
    """
    current = dl.latest_batch(export_lines)
    state = ss.read_sync_state(manifests, export_lines)
    versions = dl.read_version(export_lines).select("batch_id", "version")
    joined = current.join(state, "dataset", "left").join(versions, "batch_id", "left")
    joined = joined.withColumn("_run", parse_run_time("last_sync_run"))
    changed = (F.col("version") == "") | (F.col("version") != F.col("source_version"))
    reason = (
        F.when(~F.coalesce(F.col("has_state"), F.lit(False)), F.lit(NO_STATE))
        .when(F.col("_run").isNull(), F.lit(UNREADABLE_RUN_TIME))
        .when((F.col("_run") < F.col("arrived_at")) & changed, F.lit(BEHIND_DELIVERY))
    )
    out = joined.select(
        "dataset", "batch_id", "arrived_at",
        F.coalesce(F.col("last_sync_run"), F.lit("")).alias("last_sync_run"),
        reason.alias("reason"),
    )
    return out.where(F.col("reason").isNotNull())


def stale_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets whose kept output is older than their newest delivery."""
    return stale_lines(_lines(spark, folder), read_table(spark, folder, MANIFESTS_TABLE))


def gated_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets whose current delivery the version gate lets through."""
    lines = _lines(spark, folder)
    state = ss.read_sync_state(read_table(spark, folder, MANIFESTS_TABLE), lines)
    return ss.changed_datasets(dl.latest_batch(lines), dl.read_version(lines), state)


def default_run_time(export_lines: DataFrame) -> Column:
    """When no run time is given: the moment the last line arrived.

    This keeps a rerun on the same input deterministic.
    """
    latest = export_lines.agg(F.max("received_at").alias("t"))
    return F.lit(latest.first()["t"]).cast("timestamp")


def next_sync_state(spark: SparkSession, folder: str, run_ts: Column | None = None) -> DataFrame:
    """The state after a run in which every gated dataset succeeds, written as a new snapshot and read back."""
    lines = _lines(spark, folder)
    state = ss.read_sync_state(read_table(spark, folder, MANIFESTS_TABLE), lines)
    gate = ss.changed_datasets(dl.latest_batch(lines), dl.read_version(lines), state)
    ts = run_ts if run_ts is not None else default_run_time(lines)
    snapshots = output_root(spark, "state")
    write_snapshot(ss.upsert_sync_state(state, gate, ts), snapshots)
    return read_snapshot(spark, snapshots)


def manifest_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each manifest write's time as the state file's whole-second text."""
    m = read_table(spark, folder, MANIFESTS_TABLE)
    return m.select("run_id", format_run_time(F.col("written_at")).alias("run_time"))


def line_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: line numbers seen, missing and re-sent.

    A file's text is its lines in ``line_no`` order, so a missing line
    number silently joins its neighbours; re-sent copies are harmless but
    show a flaky transfer.  ``missing_lines`` counts numbers absent between
    0 and the highest one; ``copies`` counts rows beyond the first per line.
    """
    lines = _lines(spark, folder)
    per_line = lines.groupBy(*rp.FILE_KEY, "line_no").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_line.groupBy(*rp.FILE_KEY).agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.max("line_no").alias("max_line_no"),
        F.sum(F.col("_n") - 1).alias("copies"),
    )
    return per_file.select(
        *rp.FILE_KEY,
        F.col("distinct_lines").cast("long"),
        F.col("max_line_no").cast("int"),
        (F.col("max_line_no") + 1 - F.col("distinct_lines")).cast("long").alias("missing_lines"),
        F.col("copies").cast("long"),
    )
