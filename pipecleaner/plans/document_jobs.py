"""Documents for an army-list builder, and checks of the tables that they are built from.

Each kind of document starts from one table of a delivery.  Documents are published as JSON per
dataset: a dataset that has not loaded the table keeps what it had, and the load status is written
beside the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecleaner.operators import catalog as cat
from pipecleaner.operators import deliveries as dl
from pipecleaner.operators import documents as dc
from pipecleaner.operators import tables as tb
from pipecleaner.operators.documents import Children, LoadedTables
from pipecleaner.plans.convert_jobs import DEFINITIONS_FILE, LINKS_FILE, catalog_inputs, converted
from pipecleaner.plans.export_jobs import LINES_TABLE, SCHEMAS_TABLE, ExportRead
from pipecleaner.session import materialize, output_root
from pipecleaner.sources.published import publish, read_published, write_snapshot
from pipecleaner.sources.tables import read_table


def load_tables(read: ExportRead, spec: tb.DatasetSpec) -> LoadedTables:
    """The loaded tables of a set of deliveries, written once for all that is built from them."""
    status = materialize(tb.load_status(read.export_lines, read.stripped, read.data, spec))
    loaded = status.where(F.col("status") == tb.LOADED).select("batch_id", "file_name")
    rows = tb.read_contract_cells(read.stripped, spec, loaded)
    return LoadedTables(materialize(rows.drop("record_no")), status, spec)


def current_deliveries(export_lines: DataFrame) -> DataFrame:
    return export_lines.join(dl.latest_batch(export_lines).select("batch_id"), "batch_id", "left_semi")


def _with_catalog_ids(tables: LoadedTables) -> tuple[LoadedTables, DataFrame]:
    """Links from units name the ability's id in the catalog, or are gone; and the deliveries whose catalog fails."""
    spec, of = tables.spec, lambda name: tables.cell(LINKS_FILE, name)
    links = tables.rows.where(F.col("file_name") == LINKS_FILE).withColumns({c: of(c) for c in ("ability_id", *cat.CONTENT_KEY)})
    ids = tables.rows.where(F.col("file_name") == DEFINITIONS_FILE).select("batch_id", tables.cell(DEFINITIONS_FILE, "id").alias("ability_id")).distinct()
    # ids are generated within a delivery, so it stands in for the dataset
    within = lambda rows: rows.withColumn("dataset", F.col("batch_id").cast("string"))
    generated = materialize(cat.assign_ids(cat.inline_groups(within(links)))).select(
        F.col("dataset").cast("long").alias("batch_id"), F.col("id").alias("new_id"), *cat.CONTENT_KEY
    )
    clashed = generated.join(ids, (generated.batch_id == ids.batch_id) & (generated.new_id == ids.ability_id), "left_semi")
    keyed = links.join(ids, ["batch_id", "ability_id"], "left_semi").withColumn("new_id", F.col("ability_id"))
    inline = links.where("ability_id = ''").join(generated, ["batch_id", *cat.CONTENT_KEY])
    place = spec.files[LINKS_FILE].index("ability_id")
    cells = F.transform("cells", lambda cell, i: F.when(i == place, F.col("new_id")).otherwise(cell)).alias("cells")
    named = keyed.unionByName(inline).select(*[c for c in tables.rows.columns if c != "cells"], cells)
    others = tables.rows.where(F.col("file_name") != LINKS_FILE)
    return LoadedTables(others.unionByName(named), tables.status, spec), clashed.select("batch_id").distinct()


def units(tables: LoadedTables) -> DataFrame:
    """One document per unit, with everything that is linked to it."""
    named, clashed = _with_catalog_ids(tables)
    child = lambda table, value=None: Children(f"Datasheets_{table}.csv", "datasheet_id", value)
    found = dc.nest_documents(named, "Datasheets.csv", {
        "models": child("models"),
        "wargear": child("wargear"),
        "composition": child("unit_composition"),
        "costs": child("models_cost"),
        "keywords": child("keywords"),
        "stratagem_ids": child("stratagems", "stratagem_id"),
        "enhancement_ids": child("enhancements", "enhancement_id"),
        "detachment_ability_ids": child("detachment_abilities", "detachment_ability_id"),
        "leads": Children("Datasheets_leader.csv", "leader_id", "attached_id"),
        "ability_ids": child("abilities", "ability_id"),
    })
    known = tables.loaded(DEFINITIONS_FILE).join(clashed, "batch_id", "left_anti").select("batch_id", F.lit(True).alias("known"))
    return found.join(known, "batch_id", "left").select(
        *[c for c in found.columns if c != "ability_ids"], F.when(F.col("known"), F.col("ability_ids")).alias("ability_ids")
    )


def detachments(tables: LoadedTables) -> DataFrame:
    """One document per detachment, with its abilities, enhancements and stratagems."""
    return dc.nest_documents(tables, "Detachments.csv", {
        "abilities": Children("Detachment_abilities.csv", "detachment_id"),
        "enhancements": Children("Enhancements.csv", "detachment_id"),
        "stratagems": Children("Stratagems.csv", "detachment_id"),
    })


def enhancements(tables: LoadedTables) -> DataFrame:
    """One document per enhancement, with its detachment's name and faction and the units that may take it."""
    found = dc.nest_documents(
        tables, "Enhancements.csv", {"datasheet_ids": Children("Datasheets_enhancements.csv", "enhancement_id", "datasheet_id")}, repeats=False
    )
    place = tables.spec.files["Detachments.csv"].index
    owners = dc.document_roots(tables, "Detachments.csv").select(
        "batch_id", F.col("id").alias("detachment_id"),
        F.col("root")[place("name")].alias("detachment_name"), F.col("root")[place("faction_id")].alias("faction_id"),
    )
    columns = [c for c in found.columns if c != "datasheet_ids"]
    return found.join(owners, ["batch_id", "detachment_id"], "left").select(*columns, "detachment_name", "faction_id", "datasheet_ids")


def factions(tables: LoadedTables) -> DataFrame:
    """One document per faction, with the ids of its detachments, units and shared abilities."""
    child = lambda file: Children(file, "faction_id", "id")
    return dc.nest_documents(tables, "Factions.csv", {
        "detachment_ids": child("Detachments.csv"),
        "datasheet_ids": child("Datasheets.csv"),
        "ability_ids": child("Abilities.csv"),
    }, repeats=False)


#: Kinds of documents: the file that each starts from, and how it is built.
KINDS: dict[str, tuple[str, Callable[[LoadedTables], DataFrame]]] = {
    "enhancements": ("Enhancements.csv", enhancements),
    "detachments": ("Detachments.csv", detachments),
    "keywords": ("Datasheets_keywords.csv", dc.keyword_index),
    "factions": ("Factions.csv", factions),
    "units": ("Datasheets.csv", units),
}


def publish_kind(tables: LoadedTables, kind: str, out_dir: str) -> DataFrame:
    """Write one kind of document for every dataset that has loaded its file; returns them read back."""
    file_name, build = KINDS[kind]
    return _published(materialize(build(tables)), tables.loaded(file_name), f"{out_dir}/{kind}")


def _published(documents: DataFrame, finished: DataFrame, folder: str) -> DataFrame:
    publish(documents, finished, folder, ["dataset"])
    back = read_published(documents.sparkSession, folder, documents.schema, ["dataset"])
    return back.join(finished, ["dataset", "batch_id"], "left_semi").select(*documents.columns)


def publish_all(export_lines: DataFrame, spec: tb.DatasetSpec, out_dir: str) -> DataFrame:
    """Write every kind of document for each dataset's current delivery; one row per dataset and kind."""
    read = ExportRead(current_deliveries(export_lines))
    tables = load_tables(read, spec)
    catalog, done = converted(catalog_inputs(read, spec))
    write_snapshot(tables.status, f"{out_dir}/load_status")
    written = {"abilities": (done, _published(catalog, done, f"{out_dir}/abilities"))}
    written |= {kind: (tables.loaded(KINDS[kind][0]), publish_kind(tables, kind, out_dir)) for kind in KINDS}
    every = tables.status.select("dataset", "batch_id").distinct()

    def report(kind: str, finished: DataFrame, documents: DataFrame) -> DataFrame:
        counts = documents.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))
        kept = finished.select("dataset", F.lit("written").alias("status"))
        return every.join(kept, "dataset", "left").join(counts, "dataset", "left").select(
            "dataset", "batch_id", F.lit(kind).alias("kind"), F.coalesce("status", F.lit("failed")).alias("status"),
            F.coalesce("n", F.lit(0)).cast("long").alias("documents"),
        )

    return reduce(DataFrame.union, [report(kind, *found) for kind, found in written.items()])


def read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, tb.DatasetSpec]:
    return read_table(spark, folder, LINES_TABLE), tb.DatasetSpec.from_table(read_table(spark, folder, SCHEMAS_TABLE))


def _build(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    lines, spec = read_inputs(spark, folder)
    tables, out = load_tables(ExportRead(current_deliveries(lines)), spec), output_root(spark, "documents")
    write_snapshot(tables.status, f"{out}/load_status")
    return publish_kind(tables, kind, out)


def build_units(spark: SparkSession, folder: str) -> DataFrame:
    """A complete document per unit of each dataset's current delivery."""
    return _build(spark, folder, "units")


def build_detachments(spark: SparkSession, folder: str) -> DataFrame:
    """A document per detachment, as a list builder shows it."""
    return _build(spark, folder, "detachments")


def build_enhancements(spark: SparkSession, folder: str) -> DataFrame:
    """A document per enhancement, with who may take it."""
    return _build(spark, folder, "enhancements")


def build_factions(spark: SparkSession, folder: str) -> DataFrame:
    """A document per faction, with what belongs to it."""
    return _build(spark, folder, "factions")


def build_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword index, so that rules that name a keyword can be resolved."""
    return _build(spark, folder, "keywords")


def publish_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All kinds of documents for every dataset, and what was written or failed."""
    return publish_all(*read_inputs(spark, folder), output_root(spark, "documents"))


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Links between the tables of each delivery that lead nowhere and would leave holes in the documents."""
    lines, spec = read_inputs(spark, folder)
    return dc.dangling_references(load_tables(ExportRead(lines), spec))


def changes_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivery added, removed or changed, so that users see which rules and points an update touched."""
    lines, spec = read_inputs(spark, folder)
    return dc.delivery_changes(load_tables(ExportRead(lines), spec), dl.arrivals(lines))
