"""Jobs for what lasts beyond one delivery: records in force at any time, lasting ids, and names in rule texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipecleaner.operators import deliveries as dl
from pipecleaner.operators import history as hs
from pipecleaner.operators import name_links as nl
from pipecleaner.operators.documents import LoadedTables
from pipecleaner.plans.convert_jobs import DEFINITIONS_FILE, LINKS_FILE
from pipecleaner.plans.document_jobs import current_deliveries, load_tables, read_inputs
from pipecleaner.plans.export_jobs import ExportRead
from pipecleaner.session import materialize, output_root
from pipecleaner.sources.published import publish, read_snapshot, write_snapshot


def update_ability_ids(tables: LoadedTables, arrivals: DataFrame, store: str) -> DataFrame:
    """Number the inline abilities that are new since the last run on ``store``, and return all of them.

    Each run writes a new snapshot of the given ids there.  ``tables`` needs to hold only deliveries that are new.
    """
    spark = tables.rows.sparkSession
    write_snapshot(hs.extend_ability_ids(tables, arrivals, LINKS_FILE, DEFINITIONS_FILE, read_snapshot(spark, store)), store)
    return hs.lasting_ids(read_snapshot(spark, store))


def link_texts(tables: LoadedTables, out_dir: str) -> DataFrame:
    """Texts with the names in them; who bears a name is written per dataset as JSON under ``out_dir``."""
    entries = materialize(nl.named_entries(tables))
    publish(entries, tables.status.select("dataset", "batch_id").distinct(), out_dir, ["dataset"])
    return nl.link_names(nl.described_texts(tables), entries).select("dataset", "batch_id", "text", "links")


def records_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """The full history of every table, to look up the rules and points in force at any past time."""
    lines, spec = read_inputs(spark, folder)
    return hs.record_history(load_tables(ExportRead(lines), spec), dl.arrivals(lines))


def lasting_ability_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One lasting id per inline ability, so that saved lists point to the right rule after an update."""
    lines, spec = read_inputs(spark, folder)
    return update_ability_ids(load_tables(ExportRead(lines), spec), dl.arrivals(lines), output_root(spark, "ability-ids"))


def linked_rule_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule texts of current deliveries with the abilities, units and other entries that they name."""
    lines, spec = read_inputs(spark, folder)
    return link_texts(load_tables(ExportRead(current_deliveries(lines)), spec), output_root(spark, "names"))
