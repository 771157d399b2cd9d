"""Catalog jobs over the loaded definition and link tables.

Each job reads ``abilities`` (definitions) and ``unit_abilities`` (links)
from a folder of parquet tables and returns one DataFrame.  The jobs are
the catalog and the intermediate views a data team inspects when a catalog
looks wrong: the nested definitions, the inline groups and their ids, the
links that name nothing, the ids whose links disagree on type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecleaner.functions.formatting import id_to_string
from pipecleaner.operators import catalog as cat
from pipecleaner.sources.tables import read_table

DEFINITIONS_TABLE = "abilities"
LINKS_TABLE = "unit_abilities"


def _defs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DEFINITIONS_TABLE)


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINKS_TABLE)


def _clean_defs(spark: SparkSession, folder: str) -> DataFrame:
    return cat.clean_definitions(_defs(spark, folder))


def _clean_links(spark: SparkSession, folder: str) -> DataFrame:
    return cat.clean_links(_links(spark, folder))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated ability catalog per dataset (blank link keys are inline)."""
    return cat.build_catalog(_defs(spark, folder), _links(spark, folder), blank_key_is_null=True)


def catalog_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with blank link keys treated as ordinary keys (no inline entities)."""
    return cat.build_catalog(_defs(spark, folder), _links(spark, folder), blank_key_is_null=False)


def cleaned_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Definitions with every text column scrubbed in place."""
    return _clean_defs(spark, folder).select("dataset", *cat.DEFINITION_COLUMNS)


def nested_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct definitions with the list of factions carrying each."""
    return cat.nest_members(_clean_defs(spark, folder))


def keyed_links(spark: SparkSession, folder: str) -> DataFrame:
    """Raw link rows that name a shared definition."""
    return cat.filter_keyed(_links(spark, folder)).select("dataset", *cat.LINK_COLUMNS)


def unkeyed_links(spark: SparkSession, folder: str) -> DataFrame:
    """Raw link rows that define their ability inline."""
    return cat.filter_unkeyed(_links(spark, folder)).select("dataset", *cat.LINK_COLUMNS)


def keyed_link_types(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed links narrowed to dataset, key and type."""
    return cat.project_keyed_types(_clean_links(spark, folder))


def inline_content_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Inline abilities grouped by content, with their units."""
    return cat.group_by_content(_clean_links(spark, folder))


def inline_groups_with_empty_factions(spark: SparkSession, folder: str) -> DataFrame:
    """Inline groups carrying a typed empty faction list."""
    groups = cat.inline_groups(_clean_links(spark, folder))
    return cat.add_empty_list(groups).select("dataset", *cat.CONTENT_KEY, "faction_ids")


def generated_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Inline groups as catalog entities with dense generated ids."""
    return cat.assign_ids(cat.inline_groups(_clean_links(spark, folder)))


def generated_id_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each inline group's rank and the text id derived from it."""
    ranked = cat.rank_groups(cat.inline_groups(_clean_links(spark, folder)))
    return ranked.select("dataset", "rank", id_to_string("rank", cat.GENERATED_ID_OFFSET).alias("id"))


def definition_link_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every nested definition paired with every link that names it."""
    nested = cat.nest_members(_clean_defs(spark, folder))
    return cat.join_definitions(nested, _clean_links(spark, folder))


def catalog_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Linked pairs and generated entities stacked before deduplication."""
    links = _clean_links(spark, folder)
    joined = cat.join_definitions(cat.nest_members(_clean_defs(spark, folder)), links)
    generated = cat.assign_ids(cat.inline_groups(links))
    return cat.union_entities(joined, generated)


def deduplicated_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """One definition row per id with a fixed tie-break and its row count."""
    return cat.dedupe_by_key(_clean_defs(spark, folder))


def id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Generated ids that clash with real definition ids."""
    generated = cat.assign_ids(cat.inline_groups(_clean_links(spark, folder)))
    return cat.generated_id_collisions(generated, _clean_defs(spark, folder))


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link keys that name no definition of their dataset."""
    links = _clean_links(spark, folder).where(F.col("ability_id") != "")
    ids = cat.definition_ids(_clean_defs(spark, folder)).withColumnRenamed("id", "ability_id")
    orphans = links.join(ids, on=["dataset", "ability_id"], how="left_anti")
    return orphans.groupBy("dataset", "ability_id").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("datasheet_id").alias("datasheets")
    )


def type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Linked ids whose links disagree on type, with the type the catalog keeps.

    Distinct (key, type) pairs are taken first, so a hot key contributes
    only its few types to the shuffle.
    """
    links = _clean_links(spark, folder).where(F.col("ability_id") != "")
    pairs = links.select("dataset", F.col("ability_id").alias("id"), "type").distinct()
    linked = pairs.join(cat.definition_ids(_clean_defs(spark, folder)), on=["dataset", "id"], how="left_semi")
    types = linked.groupBy("dataset", "id").agg(F.array_sort(F.collect_list("type")).alias("types"))
    return types.where(F.size("types") > 1).select("dataset", "id", "types", F.col("types")[0].alias("kept_type"))


def catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: loaded definition and link rows, inline groups, catalog rows."""
    defs = _defs(spark, folder).groupBy("dataset").agg(F.count(F.lit(1)).alias("definition_rows"))
    links = _links(spark, folder).groupBy("dataset").agg(F.count(F.lit(1)).alias("link_rows"))
    groups = (
        cat.inline_groups(cat.map_columns(_links(spark, folder), ("ability_id", *cat.CONTENT_KEY)))
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("inline_groups"))
    )
    rows = catalog(spark, folder).groupBy("dataset").agg(F.count(F.lit(1)).alias("catalog_rows"))
    out = defs.join(links, "dataset", "full").join(groups, "dataset", "full").join(rows, "dataset", "full")
    return out.select(
        "dataset",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("definition_rows", "link_rows", "inline_groups", "catalog_rows")],
    )
