"""Nested documents from the loaded tables of deliveries.

The tables are kept as one long table, one row per record with its required cells, so that all
children of a document are nested in one grouped pass, however many tables they come from, and
all links between tables are checked in another.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecleaner.operators import tables as tb
from pipecleaner.session import measured

#: Columns that name a row of another file by its ``id``, whichever file they stand in.
REFERENCES = {
    "datasheet_id": "Datasheets.csv",
    "leader_id": "Datasheets.csv",
    "attached_id": "Datasheets.csv",
    "ability_id": "Abilities.csv",
    "stratagem_id": "Stratagems.csv",
    "enhancement_id": "Enhancements.csv",
    "detachment_id": "Detachments.csv",
    "detachment_ability_id": "Detachment_abilities.csv",
    "faction_id": "Factions.csv",
    "source_id": "Source.csv",
}


@dataclass(frozen=True)
class LoadedTables:
    """Records of loaded tables: ``batch_id, dataset, file_name, table_name, cells``, and the status of every table."""

    rows: DataFrame
    status: DataFrame
    spec: tb.DatasetSpec

    def cell(self, file_name: str, column: str) -> Column:
        return F.col("cells")[self.spec.files[file_name].index(column)]

    def loaded(self, file_name: str) -> DataFrame:
        """The deliveries (``dataset, batch_id``) that have loaded a file."""
        return self.status.where((F.col("status") == tb.LOADED) & (F.col("file_name") == file_name)).select("dataset", "batch_id")


@dataclass(frozen=True)
class Children:
    """A list of a document: the rows of ``file_name`` whose ``owner`` column holds the document's id.

    The list holds the values of ``value``, or without one a struct of all columns but ``owner``.
    """

    file_name: str
    owner: str
    value: str | None = None

    def columns(self, spec: tb.DatasetSpec) -> list[str]:
        return [self.value] if self.value else [c for c in spec.files[self.file_name] if c != self.owner]


def _by_file(cases: Mapping[str, Column]) -> Column:
    """The expression for the row's file."""
    return reduce(lambda found, case: found.when(F.col("file_name") == case[0], case[1]), cases.items(), F)


def document_roots(tables: LoadedTables, file_name: str) -> DataFrame:
    """``dataset, batch_id, id, root``: the smallest row of each id that is not blank."""
    return (
        tables.rows.where(F.col("file_name") == file_name)
        .withColumn("id", tables.cell(file_name, "id"))
        .where("id != ''")
        .groupBy("dataset", "batch_id", "id")
        .agg(F.min("cells").alias("root"))
    )


def nest_documents(
    tables: LoadedTables,
    file_name: str,
    lists: Mapping[str, Children],
    repeats: bool = True,
) -> DataFrame:
    """One document per delivery and id of ``file_name``, with its required columns and its lists.

    Of rows that share an id the smallest counts; blank ids are left out.  A list is empty without matches and null if
    its file is not loaded.  Without ``repeats``, lists hold distinct values that are not blank.
    """
    spec = tables.spec
    columns = spec.files[file_name]
    cell = lambda child, column: tables.cell(child.file_name, column)
    items = tables.rows.where(F.col("file_name").isin(*[child.file_name for child in lists.values()])).select(
        "batch_id",
        _by_file({child.file_name: cell(child, child.owner) for child in lists.values()}).alias("owner"),
        _by_file({child.file_name: F.lit(name) for name, child in lists.items()}).alias("list"),
        _by_file({c.file_name: F.array(*[cell(c, x) for x in c.columns(spec)]) for c in lists.values()}).alias("item"),
    )
    if not repeats:
        items = items.where(F.col("item")[0] != "").distinct()
    nested = items.where("owner != ''").groupBy("batch_id", F.col("owner").alias("id")).agg(
        F.collect_list(F.struct("list", "item")).alias("items")
    )
    present = tables.status.where(F.col("status") == tb.LOADED).groupBy("batch_id").agg(F.collect_set("file_name").alias("present"))
    whole = document_roots(tables, file_name).join(nested, ["batch_id", "id"], "left").join(present, "batch_id")

    def listed(name: str, child: Children) -> Column:
        own = F.filter(F.coalesce("items", F.array().cast("array<struct<list:string,item:array<string>>>")), lambda x: x["list"] == name)
        if child.value:
            made = F.transform(own, lambda x: x["item"][0])
        else:
            fields = child.columns(spec)
            made = F.transform(own, lambda x: F.struct(*[x["item"][i].alias(c) for i, c in enumerate(fields)]))
        return F.when(F.array_contains("present", child.file_name), made).alias(name)

    return whole.select(
        "dataset", "batch_id",
        *[F.col("root")[i].alias(column) for i, column in enumerate(columns)],
        *[listed(name, child) for name, child in lists.items()],
    )


def keyword_index(tables: LoadedTables) -> DataFrame:
    """Units by keyword: one row per ``dataset, batch_id, keyword, is_faction_keyword`` with its ``datasheet_ids``.

    Repeated rows are reduced where they are read, and what is left of a very common keyword is spread by unit, before
    its units are listed.
    """
    file = "Datasheets_keywords.csv"
    names = ("keyword", "is_faction_keyword", "datasheet_id")
    rows = tables.rows.where(F.col("file_name") == file)
    carried = rows.select("dataset", "batch_id", *[tables.cell(file, c).alias(c) for c in names]).where("keyword != ''").distinct()
    return carried.groupBy("dataset", "batch_id", "keyword", "is_faction_keyword").agg(
        F.collect_list(F.nullif("datasheet_id", F.lit(""))).alias("datasheet_ids")
    )


def dangling_references(tables: LoadedTables) -> DataFrame:
    """Values that name no row of the table they refer to, with the number of rows that hold them.

    Only loaded tables take part.  References are counted per value before they are looked up, so a value that very
    many rows hold is one row there.
    """
    spec = tables.spec
    held = {
        file: [F.struct(F.lit(c).alias("column_name"), F.lit(REFERENCES[c]).alias("target"), tables.cell(file, c).alias("value"))
               for c in columns if REFERENCES.get(c) in spec.files]
        for file, columns in spec.files.items()
    }
    found = _by_file({file: F.array(*links) for file, links in held.items() if links})
    values = (
        tables.rows.select("batch_id", "dataset", "table_name", F.inline(found))
        .where("value != ''")
        .groupBy("batch_id", "dataset", "table_name", "column_name", "target", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    targets = {file: tables.cell(file, "id") for file in set(REFERENCES.values()) if file in spec.files}
    ids = tables.rows.where(F.col("file_name").isin(*targets)).select("batch_id", F.col("file_name").alias("target"), _by_file(targets).alias("value"))
    loaded = tables.status.where(F.col("status") == tb.LOADED).select("batch_id", F.col("file_name").alias("target"))
    return (
        values.join(loaded, ["batch_id", "target"], "left_semi")
        .join(ids.distinct(), ["batch_id", "target", "value"], "left_anti")
        .select("batch_id", "dataset", "table_name", "column_name", "value", "rows")
    )


def delivery_changes(tables: LoadedTables, arrivals: DataFrame) -> DataFrame:
    """What each delivery added, removed or changed in its tables, by the value of their first required column.

    A loaded table is compared with the one in the nearest earlier delivery of the dataset that has loaded it.  The
    distinct rows under a key are compared by their number and two 64-bit fingerprints of the set, so neither order
    nor repeats matter and no set is gathered.
    """
    order = Window.partitionBy("dataset", "table_name").orderBy("arrived_at", "batch_id")
    steps = (
        tables.status.where(F.col("status") == tb.LOADED)
        .join(arrivals.select("batch_id", "arrived_at"), "batch_id")
        .withColumn("previous_batch_id", F.lag("batch_id").over(order))
        .where("previous_batch_id IS NOT NULL")
        .select("dataset", "table_name", "batch_id", "previous_batch_id")
    )
    prints = {"one": F.xxhash64("cells"), "two": F.xxhash64(F.lit("two"), "cells")}
    rows = tables.rows.select("batch_id", "table_name", F.col("cells")[0].alias("key_value"), *[c.alias(n) for n, c in prints.items()])
    sets = rows.distinct().groupBy("batch_id", "table_name", "key_value").agg(
        F.struct(F.count(F.lit(1)).alias("rows"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")).alias("held")
    )
    # each set is read once, whether its delivery is the later one of a step, the earlier one, or both in turn
    sides = F.array(*[F.struct(F.col(batch).alias("holder"), F.lit(name).alias("side")) for batch, name in (("previous_batch_id", "before"), ("batch_id", "after"))])
    sides = measured(steps.select("*", F.inline(sides)))
    held = lambda name: F.max(F.when(F.col("side") == name, F.col("held"))).alias(name)
    key = ["dataset", "batch_id", "previous_batch_id", "table_name", "key_value"]
    met = sets.withColumnRenamed("batch_id", "holder").join(sides, ["holder", "table_name"]).groupBy(*key).agg(held("before"), held("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return met.where("NOT (before <=> after)").select(
        *key, change.alias("change"),
        F.coalesce("before.rows", F.lit(0)).alias("rows_before"), F.coalesce("after.rows", F.lit(0)).alias("rows_after"),
    )
