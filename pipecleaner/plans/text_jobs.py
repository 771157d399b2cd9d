"""Scrub jobs: per-step reports over rule text, and whole-table cleans.

The per-step reports show, for every distinct text value of the rule
tables, what one scrub step alone does to it.  They are how a change to a
step is reviewed: the report before and after the change is diffed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecleaner.functions import text as T
from pipecleaner.sources.tables import read_table

# (table, column) pairs whose values the per-step reports cover.
RULE_TEXT_COLUMNS = (
    ("abilities", "name"),
    ("abilities", "description"),
    ("unit_abilities", "name"),
    ("unit_abilities", "description"),
)


def distinct_rule_text(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of the rule text columns; null counts as one value."""
    parts = [read_table(spark, folder, t).select(F.col(c).alias("raw")) for t, c in RULE_TEXT_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def step_report(
    spark: SparkSession, folder: str, step: Callable[[Column], Column], out_col: str = "result"
) -> DataFrame:
    """``raw`` and ``step(raw)`` for every distinct rule text value."""
    return distinct_rule_text(spark, folder).select("raw", step(F.col("raw")).alias(out_col))


def fill_blank_report(spark: SparkSession, folder: str) -> DataFrame:
    return step_report(spark, folder, T.fill_blank)


def decode_entities_report(spark: SparkSession, folder: str) -> DataFrame:
    return step_report(spark, folder, T.decode_entities)


def br_to_newline_report(spark: SparkSession, folder: str) -> DataFrame:
    return step_report(spark, folder, T.br_to_newline)


def strip_tags_report(spark: SparkSession, folder: str) -> DataFrame:
    return step_report(spark, folder, T.strip_tags)


def normalize_punctuation_report(spark: SparkSession, folder: str) -> DataFrame:
    return step_report(spark, folder, T.normalize_punctuation)


def strip_non_ascii_report(spark: SparkSession, folder: str) -> DataFrame:
    return step_report(spark, folder, T.strip_non_ascii)


def normalize_newlines_report(spark: SparkSession, folder: str) -> DataFrame:
    return step_report(spark, folder, T.normalize_newlines)


def trim_line_edges_report(spark: SparkSession, folder: str) -> DataFrame:
    return step_report(spark, folder, T.trim_line_edges)


def collapse_blank_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return step_report(spark, folder, T.collapse_blank_lines)


def trim_edges_report(spark: SparkSession, folder: str) -> DataFrame:
    return step_report(spark, folder, T.trim_edges)


def scrub_report(spark: SparkSession, folder: str) -> DataFrame:
    """``raw`` and the full ten-step ``cleaned`` text for every distinct value."""
    return step_report(spark, folder, T.scrub_text, out_col="cleaned")


def scrub_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages' HTML cleaned into plain ASCII text."""
    return read_table(spark, folder, "pages").select("page_id", T.scrub_text(F.col("html")).alias("cleaned"))


def scrub_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cleaned, with how many code points the scrub removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = docs.select("doc_id", "text", T.scrub_text(F.col("text")).alias("cleaned"))
    removed = F.coalesce(F.char_length("text"), F.lit(0)) - F.char_length("cleaned")
    return cleaned.select("doc_id", "cleaned", removed.cast("long").alias("removed_chars"))
