"""Load the configured tables of every delivery and report a status per table.

A dataset spec names each configured file and its required columns in
order.  For every delivery the loader reads each configured file through
the export reader, checks the header against the required names (exactly,
case included) and keeps only the required columns in configured order.
A missing, empty or wrongly shaped table is reported, never raised, so one
bad file does not stop the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecleaner.functions.text import scrub_where_needed
from pipecleaner.operators.repair import FILE_KEY, data_records, header_fields
from pipecleaner.operators.scan import LAST_ORDER, bind, join_spread

# Load statuses, in the order they are tested.
UNREADABLE = "unreadable"
MISSING = "missing"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
LOADED = "loaded"

@dataclass(frozen=True)
class DatasetSpec:
    """The configured files of an export and their required columns, in order."""

    files: Mapping[str, tuple[str, ...]]

    @staticmethod
    def from_table(schemas: DataFrame) -> "DatasetSpec":
        """Build from rows ``(file_name, position, column_name)``; copies count once."""
        rows = schemas.select("file_name", "position", "column_name").distinct().collect()
        by_file: dict[str, list[tuple[int, str]]] = {}
        for r in rows:
            by_file.setdefault(r.file_name, []).append((r.position, r.column_name))
        return DatasetSpec({f: tuple(c for _, c in sorted(cols)) for f, cols in sorted(by_file.items())})

    def table_name(self, file_name: str) -> str:
        return table_name_of(file_name)

    def required_map(self) -> Column:
        """A literal map from file name to its required columns."""
        items: list[Column] = []
        for f, cols in self.files.items():
            items += [F.lit(f), F.array(*[F.lit(c) for c in cols])]
        return F.create_map(*items)

    def file_names(self) -> Column:
        return F.array(*[F.lit(f) for f in self.files])


def table_name_of(file_name: str) -> str:
    name = file_name[:-4] if file_name.lower().endswith(".csv") else file_name
    return name.lower()


def table_name_col(file_name: Column) -> Column:
    return F.lower(F.regexp_replace(file_name, "(?i)\\.csv\\z", ""))


def deliveries(export_lines: DataFrame) -> DataFrame:
    """One row per delivery: ``batch_id, dataset``."""
    return export_lines.select("batch_id", "dataset").distinct()


def validate_headers(stripped: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Per delivered configured file: header, missing and extra columns.

    ``stripped`` is the output of ``strip_terminator``.  Missing columns
    follow the configured order; extra columns follow the header, repeats
    kept.  Comparison is exact, so a re-cased name is both missing and extra.
    """
    heads = header_fields(stripped)
    heads = heads.where(F.col("file_name").isin(list(spec.files)))
    required = spec.required_map()[F.col("file_name")]
    return heads.select(
        *FILE_KEY,
        "header",
        F.filter(required, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing_columns"),
        F.filter("header", lambda h: ~F.array_contains(required, h)).alias("extra_columns"),
        *[c for c in heads.columns if c == LAST_ORDER],
    )


def load_status(
    export_lines: DataFrame, stripped: DataFrame, records: DataFrame, spec: DatasetSpec, files: DataFrame | None = None
) -> DataFrame:
    """Status and row count for every delivery and configured file.

    ``records`` has one row per data record.  ``files`` (``batch_id, dataset, file_name, readable``) lists what was
    delivered; by default, every file that has lines.  Statuses are tested in order: missing, unreadable, empty,
    missing_columns, loaded.
    """
    if files is None:
        files = export_lines.select("batch_id", "dataset", "file_name").distinct().withColumn("readable", F.lit(True))
    expected = deliveries(files).select("batch_id", "dataset", F.explode(spec.file_names()).alias("file_name"))
    present = files.select(*FILE_KEY, F.col("readable").alias("_present"))
    counts = records.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    checks = validate_headers(stripped, spec).select(*FILE_KEY, (F.size("missing_columns") > 0).alias("_bad"))
    out = (
        expected.join(present, list(FILE_KEY), "left")
        .join(counts, list(FILE_KEY), "left")
        .join(checks, list(FILE_KEY), "left")
    )
    status = (
        F.when(F.col("_present").isNull(), F.lit(MISSING))
        .when(~F.col("_present"), F.lit(UNREADABLE))
        .when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit(EMPTY))
        .when(F.coalesce(F.col("_bad"), F.lit(False)), F.lit(MISSING_COLUMNS))
        .otherwise(F.lit(LOADED))
    )
    return out.select(
        "batch_id", "dataset", "file_name", table_name_col(F.col("file_name")).alias("table_name"),
        status.alias("status"),
        F.when(status == LOADED, F.col("_rows")).otherwise(F.lit(0)).cast("long").alias("rows"),
    )


def project_contract_cells(
    records: DataFrame, stripped: DataFrame, spec: DatasetSpec, files: DataFrame | None = None
) -> DataFrame:
    """Records of configured files reordered to the required columns.

    For each required column the cell under the first header field with
    exactly that name is taken; extra columns are dropped.  Files missing a
    required column drop out (an inner join on the header check), and so do
    those not in ``files`` (``batch_id, file_name``), if it is given.
    """
    checks = validate_headers(stripped, spec).where(F.size("missing_columns") == 0)
    if files is not None:
        checks = checks.join(files, list(FILE_KEY), "left_semi")
    required = spec.required_map()[F.col("file_name")]
    headers = checks.select(*FILE_KEY, "header", *[c for c in checks.columns if c == LAST_ORDER])
    joined = join_spread(records, headers, FILE_KEY, "record_no")
    cells = F.transform(required, lambda c: F.get(F.col("cells"), F.array_position(F.col("header"), c) - 1))
    return joined.select(
        "batch_id", "dataset", "file_name", table_name_col(F.col("file_name")).alias("table_name"),
        "record_no", cells.alias("cells"),
    )


def read_contract_cells(
    stripped: DataFrame, spec: DatasetSpec, files: DataFrame | None = None, names: Sequence[str] = ()
) -> DataFrame:
    """The same rows as ``project_contract_cells`` of all scrubbed records, read straight from ``stripped``.

    Records meet their header once, and only the required columns are scrubbed.  ``names`` may limit the files.
    """
    checks = validate_headers(stripped, spec).where(F.size("missing_columns") == 0)
    if files is not None:
        checks = checks.join(files, list(FILE_KEY), "left_semi")
    places = F.transform(spec.required_map()[F.col("file_name")], lambda c: F.array_position("header", c).cast("int"))
    chosen = data_records(stripped).where(F.col("file_name").isin(list(names or spec.files)))
    headers = checks.select(*FILE_KEY, places.alias("_places"), *[c for c in checks.columns if c == LAST_ORDER])
    joined = join_spread(chosen, headers, FILE_KEY, "record_no")
    required = bind(
        F.split("text", "\\|", -1), lambda fields: F.transform("_places", lambda place: F.get(fields, place - 1))
    )
    return joined.select(
        "batch_id", "dataset", "file_name", table_name_col(F.col("file_name")).alias("table_name"),
        "record_no", F.transform(required, scrub_where_needed).alias("cells"),
    )


def table_frame(projected: DataFrame, file_name: str, columns: Sequence[str]) -> DataFrame:
    """One configured table as named columns: ``batch_id, dataset, <columns>``."""
    rows = projected.where(F.col("file_name") == file_name)
    return rows.select(
        "batch_id", "dataset", *[F.col("cells")[i].alias(c) for i, c in enumerate(columns)]
    )


def register_tables(projected: DataFrame, status: DataFrame, spec: DatasetSpec) -> list[str]:
    """Register every configured table as a view under its lower-cased name; returns the names.

    A view holds ``batch_id``, ``dataset`` and the required columns in configured order, with the rows of the
    deliveries whose table is loaded.  A table that no delivery has loaded is an empty view.
    """
    loaded = status.where(F.col("status") == LOADED).select(*FILE_KEY)
    rows = projected.join(loaded, list(FILE_KEY), "left_semi")
    for file_name, columns in spec.files.items():
        table_frame(rows, file_name, columns).createOrReplaceTempView(table_name_of(file_name))
    return [table_name_of(file_name) for file_name in spec.files]
