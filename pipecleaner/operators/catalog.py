"""The entity catalog: shared definitions that units link to, plus inline ones.

Inputs are two tables of text cells, both carrying a ``dataset`` column so
that many export sources are processed in one job:

* definitions: ``dataset, id, name, description, faction_id`` -- one row
  per faction that carries a definition;
* links: ``dataset, datasheet_id, line, ability_id, model, name,
  description, type, parameter`` -- a unit either names a shared definition
  by ``ability_id`` or, with a blank key, defines the ability inline.

The catalog holds one row per ``(dataset, id)``: every shared definition
that some link names (with the list of factions carrying it and the link's
type), plus every distinct inline ability, which gets a generated id.  When
an id has several candidates the smallest ``(type, name, description)``
wins, which makes the result deterministic.

Scale notes.  A few core abilities are linked by a large share of all link
rows, so the catalog never joins definitions to raw links: links are first
reduced to the smallest type per key (a partial aggregation that combines
hot keys map-side), and only that one row per key meets the definitions.
Generated ids come from a range-partitioned rank, so a big dataset is
numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecleaner.functions.formatting import id_to_string
from pipecleaner.functions.text import scrub_text
from pipecleaner.operators.columns import map_columns
from pipecleaner.operators.ranking import rank_within

DEFINITION_COLUMNS = ("id", "name", "description", "faction_id")
LINK_COLUMNS = ("datasheet_id", "line", "ability_id", "model", "name", "description", "type", "parameter")
CONTENT_KEY = ("name", "description", "type")

# Generated ids are the decimal text of this offset plus the group's rank,
# so the first inline ability of a dataset is 111000001.
GENERATED_ID_OFFSET = 111000000

CATALOG_COLUMNS = ("dataset", "id", "name", "description", "type", "faction_ids")


def _empty_list():
    return F.array().cast("array<string>")


def clean_definitions(defs: DataFrame) -> DataFrame:
    """Scrub every definition cell once; ``dataset`` is left as it is."""
    return map_columns(defs, DEFINITION_COLUMNS)


def clean_links(links: DataFrame) -> DataFrame:
    """Scrub every link cell once; ``dataset`` is left as it is."""
    return map_columns(links, LINK_COLUMNS)


def nest_members(defs_clean: DataFrame) -> DataFrame:
    """One row per distinct ``(dataset, id, name, description)``.

    ``faction_ids`` lists the faction of every row of the group, repeats and
    blanks kept; it is sorted so that output is reproducible.
    """
    return defs_clean.groupBy("dataset", "id", "name", "description").agg(
        F.array_sort(F.collect_list("faction_id")).alias("faction_ids"),
        F.count(F.lit(1)).alias("member_rows"),
    )


def filter_keyed(links: DataFrame, key: str = "ability_id") -> DataFrame:
    """Raw link rows whose key, once scrubbed, is not blank."""
    return links.where(scrub_text(F.col(key)) != "")


def filter_unkeyed(links: DataFrame, key: str = "ability_id") -> DataFrame:
    """Raw link rows with no key: null, or blank once scrubbed (inline abilities)."""
    return links.where(scrub_text(F.col(key)) == "")


def project_keyed_types(links_clean: DataFrame) -> DataFrame:
    """Keyed links narrowed to what the catalog join needs: dataset, key, type."""
    return links_clean.where(F.col("ability_id") != "").select("dataset", "ability_id", "type")


def group_by_content(links_clean: DataFrame) -> DataFrame:
    """Inline links grouped by content, with the units that carry each group."""
    return (
        links_clean.where(F.col("ability_id") == "")
        .groupBy("dataset", *CONTENT_KEY)
        .agg(
            F.array_sort(F.collect_list("datasheet_id")).alias("datasheet_ids"),
            F.count(F.lit(1)).alias("links"),
        )
    )


def inline_groups(links_clean: DataFrame) -> DataFrame:
    """Distinct inline contents per dataset (the groups without their unit lists)."""
    return links_clean.where(F.col("ability_id") == "").select("dataset", *CONTENT_KEY).distinct()


def rank_groups(groups: DataFrame) -> DataFrame:
    """Rank groups 1, 2, ... per dataset in ascending content order."""
    return rank_within(groups, ["dataset"], list(CONTENT_KEY), out_col="rank")


def add_empty_list(groups: DataFrame) -> DataFrame:
    """Give groups a typed, empty ``faction_ids`` so they stack with definitions."""
    return groups.withColumn("faction_ids", _empty_list())


def assign_ids(groups: DataFrame, offset: int = GENERATED_ID_OFFSET) -> DataFrame:
    """Generated catalog entities: dense ids per dataset in content order."""
    ranked = rank_groups(groups.select("dataset", *CONTENT_KEY))
    return add_empty_list(ranked.withColumn("id", id_to_string("rank", offset))).select(
        "dataset", "id", *CONTENT_KEY, "faction_ids"
    )


def join_definitions(nested: DataFrame, links_clean: DataFrame, blank_key_is_null: bool = True) -> DataFrame:
    """Every pair of a nested definition and a link that names it.

    This is the full fan-out (one row per link); the catalog itself uses the
    reduced form in :func:`linked_entities`.  Hot keys are left to adaptive
    execution, which splits skewed join partitions.
    """
    keyed = links_clean.where(F.col("ability_id") != "") if blank_key_is_null else links_clean
    keyed = keyed.select("dataset", F.col("ability_id").alias("id"), "type")
    return nested.join(keyed, on=["dataset", "id"], how="inner").select(
        "dataset", "id", "name", "description", "faction_ids", "type"
    )


def linked_entities(nested: DataFrame, links_clean: DataFrame, blank_key_is_null: bool = True) -> DataFrame:
    """One catalog row per linked definition id.

    Of all (group, link) pairs of an id the smallest ``(type, name,
    description)`` wins.  Every group of an id pairs with every link of it,
    so that is the smallest link type with the smallest group, and links can
    be reduced to their smallest type per key before the join.
    """
    keyed = links_clean.where(F.col("ability_id") != "") if blank_key_is_null else links_clean
    key_types = keyed.groupBy("dataset", F.col("ability_id").alias("id")).agg(F.min("type").alias("type"))
    pairs = nested.join(key_types, on=["dataset", "id"], how="inner")
    best = pairs.groupBy("dataset", "id").agg(
        F.min(F.struct("type", "name", "description", "faction_ids")).alias("_best")
    )
    return best.select("dataset", "id", "_best.name", "_best.description", "_best.type", "_best.faction_ids")


def union_entities(joined: DataFrame, generated: DataFrame) -> DataFrame:
    """Stack linked and generated candidates (``UNION ALL``, by column name)."""
    cols = list(CATALOG_COLUMNS)
    return joined.select(*cols).unionByName(generated.select(*cols))


def dedupe_by_key(defs_clean: DataFrame) -> DataFrame:
    """One definition row per ``(dataset, id)``: the smallest (name, description, faction_id)."""
    best = defs_clean.groupBy("dataset", "id").agg(
        F.min(F.struct("name", "description", "faction_id")).alias("_best"),
        F.count(F.lit(1)).alias("rows"),
    )
    return best.select("dataset", "id", "_best.name", "_best.description", "_best.faction_id", "rows")


def definition_ids(defs_clean: DataFrame) -> DataFrame:
    return defs_clean.select("dataset", "id").distinct()


def generated_id_collisions(generated: DataFrame, defs_clean: DataFrame) -> DataFrame:
    """Generated ids that equal a real definition id of the same dataset."""
    return generated.join(definition_ids(defs_clean), on=["dataset", "id"], how="left_semi").select(
        "dataset", "id", F.col("name").alias("generated_name")
    )


def _fail_on_collision(generated: DataFrame, defs_clean: DataFrame) -> DataFrame:
    """Pass generated rows through a filter that raises on a clash.

    The check lives inside the plan, so the job fails when the catalog is
    computed, whatever action computes it.
    """
    clashes = definition_ids(defs_clean).withColumn("_clash", F.lit(True))
    checked = generated.join(clashes, on=["dataset", "id"], how="left")
    message = F.concat(
        F.lit("generated id "), F.col("id"), F.lit(" equals a definition id in dataset "), F.col("dataset")
    )
    guard = F.when(F.col("_clash"), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return checked.where(guard).drop("_clash")


def build_catalog(
    defs: DataFrame,
    links: DataFrame,
    blank_key_is_null: bool = True,
    id_offset: int = GENERATED_ID_OFFSET,
    cleaned: bool = False,
    on_collision: str = "raise",
) -> DataFrame:
    """The deduplicated catalog, one row per ``(dataset, id)``.

    ``blank_key_is_null=True`` treats a blank link key as "no key": those
    links become generated entities.  ``False`` keeps the literal behaviour
    in which a blank key is an ordinary key that only matches a blank
    definition id, so no inline entity ever appears.

    ``cleaned`` says the cells were already scrubbed (files read through the
    export reader are), so they are not scrubbed twice.  ``on_collision`` is
    ``"raise"`` to fail the job on a generated id equal to a real id, or
    ``"drop_dataset"`` to leave the colliding datasets out of the result.
    """
    d = defs if cleaned else clean_definitions(defs)
    d = d.select("dataset", *DEFINITION_COLUMNS)
    lk = links if cleaned else map_columns(links, ("ability_id", "datasheet_id", *CONTENT_KEY))
    lk = lk.select("dataset", "ability_id", *CONTENT_KEY)
    linked = linked_entities(nest_members(d), lk, blank_key_is_null)
    if not blank_key_is_null:
        return linked.select(*CATALOG_COLUMNS)
    generated = assign_ids(inline_groups(lk), id_offset)
    if on_collision == "raise":
        generated = _fail_on_collision(generated, d)
        return union_entities(linked, generated)
    if on_collision == "drop_dataset":
        bad = generated_id_collisions(generated, d).select("dataset").distinct()
        return union_entities(linked, generated).join(bad, on="dataset", how="left_anti")
    raise ValueError(f"unknown on_collision mode: {on_collision}")


def colliding_datasets(defs_clean: DataFrame, links_clean: DataFrame, id_offset: int = GENERATED_ID_OFFSET) -> DataFrame:
    """Datasets whose generated ids clash with a real id (their catalog fails)."""
    generated = assign_ids(inline_groups(links_clean), id_offset)
    return generated_id_collisions(generated, defs_clean).select("dataset").distinct()
