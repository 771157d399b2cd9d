"""Deliveries: which one is current per dataset, and which version it carries.

A delivery (``batch_id``) is one download of one dataset's export folder.
Its arrival is the earliest ``received_at`` of its lines, so lines that
arrive late do not move it.  The version marker file holds a header and one
row whose first cell is the source version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecleaner.operators.repair import MARKER_FILE, TRAILING_WHITESPACE


def arrivals(export_lines: DataFrame) -> DataFrame:
    """``dataset, batch_id, arrived_at`` per delivery."""
    return export_lines.groupBy("dataset", "batch_id").agg(F.min("received_at").alias("arrived_at"))


def latest_batch(export_lines: DataFrame) -> DataFrame:
    """Each dataset's current delivery: the latest arrival, ties to the greater id."""
    per_batch = arrivals(export_lines)
    best = per_batch.groupBy("dataset").agg(
        F.max(F.struct("arrived_at", "batch_id")).alias("_best"), F.count(F.lit(1)).alias("deliveries")
    )
    return best.select("dataset", "_best.batch_id", "_best.arrived_at", F.col("deliveries").cast("long"))


def _first_cell(row: Column) -> Column:
    """First '|'-separated cell of a row, honouring double-quote quoting.

    A quoted cell runs to the closing quote (``""`` is a literal quote);
    text after the closing quote up to the delimiter is appended, and an
    unclosed quote runs to the end of the row.
    """
    quoted = F.regexp_extract(row, '^"((?:[^"]|"")*+)"([^|]*+)', 1)
    tail = F.regexp_extract(row, '^"((?:[^"]|"")*+)"([^|]*+)', 2)
    closed = row.rlike('^"(?:[^"]|"")*+"')
    unclosed = F.regexp_extract(row, '^"(.*)\\z', 1)
    plain = F.split(row, "\\|", 2)[0]
    return (
        F.when(~row.startswith('"'), plain)
        .when(closed, F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), tail))
        .otherwise(F.replace(unclosed, F.lit('""'), F.lit('"')))
    )


def read_version(export_lines: DataFrame) -> DataFrame:
    """``batch_id, dataset, version`` for every delivery; '' when there is none.

    The marker's text is split into rows at LF, CR and CRLF (copies of a
    line count once) and the version is the trimmed first cell of row two.
    Lines follow in ``line_no`` order, whichever numbers are missing.
    """
    marker = (
        export_lines.where(F.col("file_name") == MARKER_FILE)
        .select("batch_id", "line_no", "line")
        .dropDuplicates(["batch_id", "line_no"])
        .withColumn("row", F.row_number().over(Window.partitionBy("batch_id").orderBy("line_no")))
        .where("row <= 2")
    )
    two = marker.groupBy("batch_id").agg(
        F.max(F.when(F.col("row") == 1, F.col("line"))).alias("l0"),
        F.max(F.when(F.col("row") == 2, F.col("line"))).alias("l1"),
    )
    rows0 = F.split(F.col("l0"), "\\r", -1)
    rows0 = F.when(F.col("l0").endswith("\r"), F.slice(rows0, 1, F.size(rows0) - 1)).otherwise(rows0)
    second = F.when(F.size(rows0) >= 2, rows0[1]).otherwise(F.split(F.col("l1"), "\\r", -1)[0])
    version = F.btrim(_first_cell(F.coalesce(second, F.lit(""))), F.lit(TRAILING_WHITESPACE))
    versions = two.select("batch_id", F.coalesce(version, F.lit("")).alias("version"))
    out = export_lines.select("batch_id", "dataset").distinct().join(versions, "batch_id", "left")
    return out.select("batch_id", "dataset", F.coalesce(F.col("version"), F.lit("")).alias("version"))
