"""What has been in force over all deliveries: records with their time, and ids that outlast an update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecleaner.operators import tables as tb
from pipecleaner.operators.catalog import CONTENT_KEY, GENERATED_ID_OFFSET
from pipecleaner.operators.documents import LoadedTables
from pipecleaner.operators.ranking import rank_within
from pipecleaner.session import materialize, measured


def record_history(tables: LoadedTables, arrivals: DataFrame) -> DataFrame:
    """Every record of every table with the time it was in force, one row per unbroken run of versions that hold it.

    A table's versions are the deliveries that have loaded it, by arrival; a delivery that has not neither starts nor
    ends anything.  ``end_batch_id`` and ``valid_to`` are those of the first version without the record, null while it
    is in force.  Repeated rows count once.  A record's versions meet in one row, reduced where they are read, so there
    are never more of them than deliveries.
    """
    order = Window.partitionBy("dataset", "table_name").orderBy("arrived_at", "batch_id")
    versions = (
        tables.status.where(F.col("status") == tb.LOADED)
        .join(arrivals.select("batch_id", "arrived_at"), "batch_id")
        .select(
            "batch_id", "table_name",
            F.struct(
                F.row_number().over(order).alias("number"), "batch_id", "arrived_at",
                F.lead("batch_id").over(order).alias("next_batch_id"), F.lead("arrived_at").over(order).alias("next_arrived_at"),
            ).alias("version"),
        )
    )
    held = (
        tables.rows.select("dataset", "batch_id", "table_name", F.concat_ws("|", "cells").alias("record"))
        .join(measured(versions), ["batch_id", "table_name"])
        .groupBy("dataset", "table_name", "record")
        .agg(F.array_sort(F.collect_set("version")).alias("held"))
    )

    def without_neighbour(step: int) -> Column:
        neighbour = lambda i: F.get("held", i + step)["number"]
        return F.filter("held", lambda version, i: ~neighbour(i).eqNullSafe(version["number"] + step))

    runs = F.arrays_zip(without_neighbour(-1).alias("first"), without_neighbour(1).alias("last"))
    return held.select("dataset", "table_name", "record", F.explode(runs).alias("run")).select(
        "dataset", "table_name", "record",
        F.col("run.first.batch_id").alias("first_batch_id"), F.col("run.first.arrived_at").alias("valid_from"),
        F.col("run.last.next_batch_id").alias("end_batch_id"), F.col("run.last.next_arrived_at").alias("valid_to"),
    )


def extend_ability_ids(
    tables: LoadedTables, arrivals: DataFrame, links_file: str, definitions_file: str, given: DataFrame | None = None
) -> DataFrame:
    """The ids of all inline abilities ever delivered: ``given`` ones as they were, new ones numbered after them.

    New abilities follow their first delivery by arrival, then their content.  The result is the next run's ``given``.
    ``first`` and ``last`` hold the deliveries between which an ability was seen.  Rows without a name are ids of shared
    definitions that a generated id could clash with.
    """
    of = lambda file, names: [tables.cell(file, name).alias(name) for name in names]
    delivery = F.struct("arrived_at", "batch_id").alias("delivery")
    rows = tables.rows.join(measured(arrivals.select("batch_id", "arrived_at")), "batch_id")
    links = rows.where((F.col("file_name") == links_file) & (tables.cell(links_file, "ability_id") == ""))
    seen = links.select("dataset", *of(links_file, CONTENT_KEY), F.lit(None).cast("long").alias("number"), delivery.alias("first"), delivery.alias("last"))
    shared = rows.where(F.col("file_name") == definitions_file).select("dataset", *of(definitions_file, ["id"])).where("id RLIKE '^[1-9][0-9]{8,}$'")
    if given is not None:
        number = (F.col("id").cast("long") - GENERATED_ID_OFFSET).alias("number")
        seen = seen.unionByName(given.where("name IS NOT NULL").select("dataset", *CONTENT_KEY, number, "first", "last"))
        shared = shared.unionByName(given.where("name IS NULL").select("dataset", "id"))
    abilities = materialize(
        seen.groupBy("dataset", *CONTENT_KEY).agg(F.max("number").alias("number"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    most = abilities.groupBy("dataset").agg(F.coalesce(F.max("number"), F.lit(0)).alias("most"))
    new = rank_within(abilities.where("number IS NULL"), ["dataset"], ["first", *CONTENT_KEY]).join(most, "dataset")
    numbered = abilities.where("number IS NOT NULL").unionByName(new.withColumn("number", F.col("most") + F.col("rank")).drop("most", "rank"))
    ids = numbered.select("dataset", (F.col("number") + GENERATED_ID_OFFSET).cast("string").alias("id"), *CONTENT_KEY, "first", "last")
    return ids.unionByName(shared.distinct(), allowMissingColumns=True)


def lasting_ids(ids: DataFrame) -> DataFrame:
    """One row per inline ability from what ``extend_ability_ids`` returns; ``clash`` if a shared definition has its id."""
    shared = ids.where("name IS NULL").select("dataset", "id", F.lit(True).alias("clash"))
    return ids.where("name IS NOT NULL").join(shared, ["dataset", "id"], "left").select(
        "dataset", "id", *CONTENT_KEY, F.col("first.batch_id").alias("first_batch_id"), F.col("last.batch_id").alias("last_batch_id"),
        F.coalesce("clash", F.lit(False)).alias("clash"),
    )
