"""Records in force, lasting ids and names in texts against plain Python over the smallest tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pipecleaner.operators import deliveries as dl
from pipecleaner.operators import history as hs
from pipecleaner.operators import name_links as nl
from pipecleaner.operators import tables as tb
from pipecleaner.plans import document_jobs as dj
from pipecleaner.plans import history_jobs as hj
from pipecleaner.plans.export_jobs import ExportRead


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    """All deliveries; a late one repeats the oldest of a dataset, so records vanish and return."""
    found = spark.read.parquet(f"{data_dir}/sf0.001/export_lines.parquet")
    oldest = dl.arrivals(found).where("dataset = 'ds-0000000'").orderBy("arrived_at").first().batch_id
    late = found.where(F.col("batch_id") == oldest).withColumns(
        {"batch_id": F.lit(5).cast("long"), "received_at": F.expr("received_at + INTERVAL 900 DAYS")}
    )
    return found.union(late.select(found.columns))


@pytest.fixture(scope="module")
def tables(spark, data_dir, lines):
    spec = tb.DatasetSpec.from_table(spark.read.parquet(f"{data_dir}/sf0.001/export_schemas.parquet"))
    return dj.load_tables(ExportRead(lines), spec)


@pytest.fixture(scope="module")
def versions(lines, tables):
    """Loaded deliveries by dataset and table, in order of arrival, as (arrival, batch)."""
    arrived = {r.batch_id: r.arrived_at for r in dl.arrivals(lines).collect()}
    found = defaultdict(list)
    for r in tables.status.where("status = 'loaded'").collect():
        found[r.dataset, r.table_name].append((arrived[r.batch_id], r.batch_id))
    return {key: sorted(batches) for key, batches in found.items()}


def test_records_in_force(lines, tables, versions):
    held = defaultdict(set)
    for r in tables.rows.collect():
        held[r.dataset, r.table_name, "|".join(r.cells)].add(r.batch_id)
    want = []
    for (dataset, table, record), batches in held.items():
        run = None
        for arrived, batch in [*versions[dataset, table], (None, None)]:
            if batch in batches:
                run = run or (batch, arrived)
            elif run:
                want.append((dataset, table, record, *run, batch, arrived))
                run = None
    found = sorted(map(tuple, hs.record_history(tables, dl.arrivals(lines)).collect()), key=repr)
    assert found == sorted(want, key=repr)
    assert len(want) > len(held) and any(row[5] for row in want)


def test_lasting_ids_do_not_change(lines, tables, tmp_path):
    arrived = {r.batch_id: (r.arrived_at, r.batch_id) for r in dl.arrivals(lines).collect()}
    seen, shared = defaultdict(set), set()
    for r in tables.rows.collect():
        row = dict(zip(tables.spec.files[r.file_name], r.cells))
        if r.file_name == "Datasheets_abilities.csv" and not row["ability_id"]:
            seen[r.dataset, row["name"], row["description"], row["type"]].add(arrived[r.batch_id])
        if r.file_name == "Abilities.csv":
            shared.add((r.dataset, row["id"]))
    numbers, want = defaultdict(int), set()
    for (dataset, *content), batches in sorted(seen.items(), key=lambda a: (min(a[1]), a[0])):
        numbers[dataset] += 1
        name = str(111000000 + numbers[dataset])
        want.add((dataset, name, *content, min(batches)[1], max(batches)[1], (dataset, name) in shared))
    arrivals = dl.arrivals(lines)
    assert set(map(tuple, hj.update_ability_ids(tables, arrivals, f"{tmp_path}/once").collect())) == want
    # the same in two runs, the second of which reads later deliveries only
    middle = sorted(arrived.values())[len(arrived) // 2][0]
    for part in (F.col("arrived_at") <= middle, F.col("arrived_at") > middle):
        rows = tables.rows.join(arrivals.where(part).select("batch_id"), "batch_id", "left_semi")
        got = hj.update_ability_ids(dj.LoadedTables(rows, tables.status, tables.spec), arrivals, f"{tmp_path}/twice")
    assert set(map(tuple, got.collect())) == want and len(want) > 20


def links(text, names):
    text, found, at = text.lower(), [], 0
    whole = lambda a, b: not (a and text[a - 1].isalnum()) and not text[b : b + 1].isalnum()
    while at < len(text):
        here = [n for n in names if text.startswith(n, at) and whole(at, at + len(n))]
        if here:
            found.append((at, max(here, key=len)))
        at += len(max(here, key=len)) if here else 1
    return found


def test_names_in_texts(spark):
    # made-up names and texts: names inside others, with spaces, signs at their edges, and overlaps
    names = ["fire", "fire storm", "storm of war", "'ere we go", "(aura)", "-x", "a", "war", "storm  of"]
    texts = ["Fire storm of war", "FIRE STORM, fire-x misfire fires", "'Ere we go 'ere we gone", "b'ere we go (Aura)(aura)x", "-x --x a-x",
             "storm  of war\nfire", "nothing", "a" * 50_000, "war " * 5_000, " "]
    table = spark.createDataFrame([("one", t) for t in texts] + [("two", "fire"), ("three", "fire")], "dataset string, text string")
    held = spark.createDataFrame([("one", n) for n in [*names, "fire"]] + [("two", "storm")], "dataset string, name string")
    got = {(r.dataset, r.text): [tuple(x) for x in r.links] for r in nl.link_names(table, held).collect()}
    assert got == {("one", t): links(t, names) for t in texts if links(t, names)}
    assert nl.link_names(table.limit(0), held).count() == 0 == nl.link_names(table, held.limit(0)).count()


def test_rule_texts_of_deliveries(spark, tables, tmp_path):
    names, texts, bearers = defaultdict(set), set(), defaultdict(set)
    for r in tables.rows.where("batch_id = 5").collect():
        row = dict(zip(tables.spec.files[r.file_name], r.cells))
        if row.get("description"):
            texts.add(row["description"])
        if "id" in row and row.get("name"):
            bearers[row["name"].lower()].add((r.table_name, row["id"]))
    one = dj.LoadedTables(tables.rows.where("batch_id = 5"), tables.status.where("batch_id = 5"), tables.spec)
    got = {r.text: [tuple(x) for x in r.links] for r in hj.link_texts(one, str(tmp_path)).collect()}
    assert got == {t: found for t in texts if (found := links(t, bearers))}
    for r in spark.read.json(f"{tmp_path}/rows").collect():
        names[r.name].add((r.table_name, r.id))
    assert names == bearers and names
