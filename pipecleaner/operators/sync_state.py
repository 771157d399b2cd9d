"""Sync state: the stored source version per dataset, and the version gate.

The state is a table of manifest writes ``(run_id, dataset, written_at,
manifest)`` where ``manifest`` is JSON text with ``source_version`` and
``last_sync_run``.  A dataset's state is its newest readable manifest; a
new state is written as a new snapshot, never over the one being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecleaner.functions.formatting import format_run_time

# Stored version of a dataset that was never synced.
NEVER_SYNCED = "0000-00-00 00:00:00"


def _object_fields(text: Column) -> Column:
    """The manifest's two fields if the text is one JSON object and nothing else, else null.

    The text is parsed as the first item of a list, before an end mark: text after the object breaks the
    list or moves the mark.  Of a repeated key the last value counts.
    """
    end = '{"last_sync_run":"end"}'
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{end}]")),
        "array<struct<source_version:variant,last_sync_run:variant>>",
        {"allowSingleQuotes": "false"},
    )
    last = F.try_variant_get(F.get(items, F.lit(1))["last_sync_run"], "$", "string")
    return F.when((F.size(items) == 2) & (last == "end"), items[0])


def _if_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Readable manifests only: ``run_id, dataset, written_at, source_version, last_sync_run``."""
    parsed = manifests.select("run_id", "dataset", "written_at", _object_fields(F.col("manifest")).alias("_v"))
    return parsed.where("_v IS NOT NULL").select(
        "run_id", "dataset", "written_at",
        _if_string(F.col("_v.source_version")).alias("source_version"),
        _if_string(F.col("_v.last_sync_run")).alias("last_sync_run"),
    )


def read_sync_state(manifests: DataFrame, datasets: DataFrame) -> DataFrame:
    """``dataset, source_version, last_sync_run, has_state`` for every dataset.

    ``datasets`` adds datasets that have no manifest at all.  The newest
    readable manifest wins (ties to the greater run id); missing or
    non-string fields take the defaults.
    """
    parsed = parse_manifests(manifests)
    newest = parsed.groupBy("dataset").agg(
        F.max(F.struct("written_at", "run_id", "source_version", "last_sync_run")).alias("_s")
    )
    names = datasets.select("dataset").unionByName(manifests.select("dataset")).distinct()
    out = names.join(newest, "dataset", "left")
    return out.select(
        "dataset",
        F.coalesce(F.col("_s.source_version"), F.lit(NEVER_SYNCED)).alias("source_version"),
        F.coalesce(F.col("_s.last_sync_run"), F.lit("")).alias("last_sync_run"),
        F.col("_s").isNotNull().alias("has_state"),
    )


def changed_datasets(current: DataFrame, versions: DataFrame, state: DataFrame) -> DataFrame:
    """Datasets whose current delivery must be processed.

    ``current`` is ``latest_batch``; ``versions`` is ``read_version``;
    ``state`` is ``read_sync_state``.  A blank incoming version is always
    processed; otherwise the gate is exact string inequality, so an older
    version is processed too.
    """
    gate = (
        current.select("dataset", "batch_id")
        .join(versions.select("batch_id", F.col("version").alias("incoming_version")), "batch_id", "left")
        .join(state.select("dataset", F.col("source_version").alias("stored_version")), "dataset", "left")
        .select(
            "dataset", "batch_id",
            F.coalesce(F.col("incoming_version"), F.lit("")).alias("incoming_version"),
            F.coalesce(F.col("stored_version"), F.lit(NEVER_SYNCED)).alias("stored_version"),
        )
    )
    return gate.where((F.col("incoming_version") == "") | (F.col("incoming_version") != F.col("stored_version")))


def upsert_sync_state(state: DataFrame, processed: DataFrame, run_ts: Column) -> DataFrame:
    """New state rows: processed datasets take the incoming version and run time.

    ``processed`` has ``dataset, incoming_version``.  Datasets that were not
    processed keep their stored state; only datasets with a stored state or
    a processed run appear.
    """
    done = processed.select(
        "dataset", F.col("incoming_version").alias("source_version"),
        format_run_time(run_ts).alias("last_sync_run"),
    )
    kept = state.where(F.col("has_state")).select("dataset", "source_version", "last_sync_run")
    kept = kept.join(done.select("dataset"), "dataset", "left_anti")
    return done.unionByName(kept)
