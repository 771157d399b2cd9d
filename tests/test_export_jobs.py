"""Export jobs over a whole table, checked against the plain-Python model."""

import collections
import csv
import io

from pyspark.sql import functions as F
from pipecleaner.operators import tables as tb
from pipecleaner.plans import convert_jobs as cv
from pipecleaner.plans import export_jobs as ej


def _files(spark, folder):
    rows = spark.read.parquet(f"{folder}/export_lines.parquet").select(
        "batch_id", "dataset", "file_name", "line_no", "line"
    ).collect()
    files = collections.defaultdict(list)
    datasets = {}
    for r in rows:
        files[(r.batch_id, r.file_name)].append((r.line_no, r.line))
        datasets[r.batch_id] = r.dataset
    return files, datasets


def _spec(spark, folder):
    return tb.DatasetSpec.from_table(spark.read.parquet(f"{folder}/export_schemas.parquet"))


def test_backfill_restricted_to_current_equals_convert(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    spec = _spec(spark, folder)
    current = ej.current_deliveries(spark, folder).select("batch_id")
    back = cv.backfill_lines(lines, spec).join(current, "batch_id", "left_semi")
    conv = cv.convert_lines(lines, spec)
    cols = ["batch_id", "dataset", "id", "name", "description", "type", "faction_ids"]
    assert back.select(*cols).exceptAll(conv.select(*cols)).count() == 0
    assert conv.select(*cols).exceptAll(back.select(*cols)).count() == 0
    assert conv.where(F.size("faction_ids") == 0).count() > 0


def test_catalog_sizes_count_the_backfill(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    spec = _spec(spark, folder)
    back = cv.backfill_lines(lines, spec).toPandas()
    sizes = cv.catalog_sizes_lines(lines, spec).toPandas()
    want = {}
    for r in back.itertuples(index=False):
        key = (r.dataset, r.batch_id, r.type)
        n, f = want.get(key, (0, 0))
        want[key] = (n + 1, f + (len(r.faction_ids) > 0))
    got = {(r.dataset, r.batch_id, r.type): (r.rows, r.rows_with_factions) for r in sizes.itertuples(index=False)}
    assert got == want
    assert len(want) > 0
    assert sizes["arrived_at"].notna().all()


def test_sync_rerun_processes_only_blank_versions(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    manifests = spark.read.parquet(f"{folder}/sync_manifests.parquet")
    spec = _spec(spark, folder)
    out = str(tmp_path / "sync")
    ts = F.lit("2027-01-01 00:00:00").cast("timestamp")
    first = {r.dataset: r for r in cv.sync_lines(lines, spec, manifests, out, ts).collect()}
    gate = {r.dataset for r in ej.gated_datasets(spark, folder).collect()}
    assert {d for d, r in first.items() if r.action != "skip"} == gate
    second = {r.dataset: r for r in cv.sync_lines(lines, spec, manifests, out, ts).collect()}
    rerun = {d for d, r in second.items() if r.action != "skip"}
    blank = {d for d, r in first.items() if r.incoming_version == ""}
    failed = {d for d, r in first.items() if r.action == "failed"}
    assert rerun == blank | failed
    assert all(second[d].action == "failed" for d in failed)
