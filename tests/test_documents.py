"""Documents, references and changes against plain Python over all deliveries of the smallest tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pipecleaner.operators import deliveries as dl
from pipecleaner.operators import documents as dc
from pipecleaner.operators import tables as tb
from pipecleaner.plans import document_jobs as dj
from pipecleaner.plans.export_jobs import ExportRead

FIRST_GENERATED = 111000001


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    """All deliveries; one more repeats the newest of a dataset with its rows in another order."""
    found = spark.read.parquet(f"{data_dir}/sf0.001/export_lines.parquet")
    again = found.where("dataset = 'ds-0000000'").join(dl.latest_batch(found).select("batch_id"), "batch_id", "left_semi")
    # an extra row at the end that repeats the first data row changes nothing
    copy = again.where("line_no = 1").withColumn("line_no", F.lit(1_000_000))
    late = again.union(copy.select(again.columns)).withColumns({"batch_id": F.lit(5).cast("long"), "received_at": F.expr("received_at + INTERVAL 400 DAYS")})
    return found.union(late.select(found.columns))


@pytest.fixture(scope="module")
def tables(spark, data_dir, lines):
    spec = tb.DatasetSpec.from_table(spark.read.parquet(f"{data_dir}/sf0.001/export_schemas.parquet"))
    return dj.load_tables(ExportRead(lines), spec)


@pytest.fixture(scope="module")
def held(tables):
    """Rows by delivery and file; only loaded files are there."""
    rows = {(r.batch_id, r.file_name): [] for r in tables.status.where("status = 'loaded'").collect()}
    for r in tables.rows.collect():
        rows[r.batch_id, r.file_name].append(dict(zip(tables.spec.files[r.file_name], r.cells)))
    return rows


def roots(held, file):
    """The smallest row of each id, by delivery and id."""
    found = {}
    for (batch, name), rows in held.items():
        for row in rows if name == file else []:
            if row["id"]:
                found[batch, row["id"]] = min(found.get((batch, row["id"]), row), row, key=lambda r: list(r.values()))
    return found


def children(held, batch, file, owner, value, column=None):
    """Items of a list as a counter, or None if the file is not loaded."""
    if (batch, file) not in held:
        return None
    rows = [r for r in held[batch, file] if r[owner] == value]
    return Counter(r[column] if column else tuple(v for c, v in r.items() if c != owner) for r in rows)


def counted(items):
    return None if items is None else Counter(i if isinstance(i, str) else tuple(i) for i in items)


def distinct(items):
    return None if items is None else Counter({i: 1 for i in items if i})


def test_units(tables, held):
    want = roots(held, "Datasheets.csv")
    found = {(r.batch_id, r.id): r for r in dj.units(tables).collect()}
    assert found.keys() == want.keys() and len(want) > 50
    child = lambda table: f"Datasheets_{table}.csv"
    for (batch, unit), row in found.items():
        assert {c: row[c] for c in want[batch, unit]} == want[batch, unit]
        for name, table in {"models": "models", "wargear": "wargear", "composition": "unit_composition", "costs": "models_cost", "keywords": "keywords"}.items():
            assert counted(row[name]) == children(held, batch, child(table), "datasheet_id", unit)
        for name, table in {"stratagem": "stratagems", "enhancement": "enhancements", "detachment_ability": "detachment_abilities"}.items():
            assert counted(row[f"{name}_ids"]) == children(held, batch, child(table), "datasheet_id", unit, f"{name}_id")
        assert counted(row.leads) == children(held, batch, "Datasheets_leader.csv", "leader_id", unit, "attached_id")
        links, definitions = held.get((batch, child("abilities"))), held.get((batch, "Abilities.csv"))
        if links is None or definitions is None:
            assert row.ability_ids is None
            continue
        known, content = {d["id"] for d in definitions}, lambda r: (r["name"], r["description"], r["type"])
        inline = sorted({content(r) for r in links if not r["ability_id"]})
        ids = [r["ability_id"] or str(FIRST_GENERATED + inline.index(content(r))) for r in links if r["datasheet_id"] == unit]
        generated = {str(FIRST_GENERATED + i) for i in range(len(inline))}
        want_ids = None if generated & known else Counter(i for i in ids if i in known or i in generated)
        assert counted(row.ability_ids) == want_ids


def test_factions_detachments_and_enhancements(tables, held):
    for row in (found := dj.factions(tables).collect()):
        for name, file in {"detachment_ids": "Detachments.csv", "datasheet_ids": "Datasheets.csv", "ability_ids": "Abilities.csv"}.items():
            assert counted(row[name]) == distinct(children(held, row.batch_id, file, "faction_id", row.id, "id"))
    assert {(r.batch_id, r.id) for r in found} == roots(held, "Factions.csv").keys()
    owners = roots(held, "Detachments.csv")
    for row in (found := dj.detachments(tables).collect()):
        for name, file in {"abilities": "Detachment_abilities.csv", "enhancements": "Enhancements.csv", "stratagems": "Stratagems.csv"}.items():
            assert counted(row[name]) == children(held, row.batch_id, file, "detachment_id", row.id)
    assert {(r.batch_id, r.id) for r in found} == owners.keys()
    for row in (found := dj.enhancements(tables).collect()):
        owner = owners.get((row.batch_id, row.detachment_id), {"name": None, "faction_id": None})
        assert (row.detachment_name, row.faction_id) == (owner["name"], owner["faction_id"])
        units = children(held, row.batch_id, "Datasheets_enhancements.csv", "enhancement_id", row.id, "datasheet_id")
        assert counted(row.datasheet_ids) == distinct(units)
    assert {(r.batch_id, r.id) for r in found} == roots(held, "Enhancements.csv").keys()


def test_keywords(tables, held):
    want = defaultdict(set)
    for (batch, file), rows in held.items():
        for r in rows if file == "Datasheets_keywords.csv" else []:
            if r["keyword"]:
                want[batch, r["keyword"], r["is_faction_keyword"]] |= {r["datasheet_id"]} - {""}
    found = dc.keyword_index(tables).collect()
    assert {(r.batch_id, r.keyword, r.is_faction_keyword): set(r.datasheet_ids) for r in found} == want
    assert all(len(set(r.datasheet_ids)) == len(r.datasheet_ids) for r in found) and len(found) == len(want)


def test_dangling_references(tables, held):
    want = Counter()
    for (batch, file), rows in held.items():
        for column, target in dc.REFERENCES.items():
            if (batch, target) in held and rows and column in rows[0]:
                ids = {r["id"] for r in held[batch, target]}
                want.update((batch, file[:-4].lower(), column, r[column]) for r in rows if r[column] and r[column] not in ids)
    found = dc.dangling_references(tables).collect()
    assert {(r.batch_id, r.table_name, r.column_name, r.value): r.rows for r in found} == want and want


def test_changes(lines, tables, held):
    arrived = {r.batch_id: (r.dataset, r.arrived_at, r.batch_id) for r in dl.arrivals(lines).collect()}
    sets = lambda batch, file: {
        key: {tuple(r.values()) for r in held[batch, file] if next(iter(r.values())) == key}
        for key in {next(iter(r.values())) for r in held[batch, file]}
    }
    want = {}
    for batch, file in held:
        earlier = [b for b, f in held if f == file and arrived[b][0] == arrived[batch][0] and arrived[b] < arrived[batch]]
        if earlier:
            previous = max(earlier, key=arrived.get)
            before, after = sets(previous, file), sets(batch, file)
            for key in before.keys() | after.keys():
                old, new = before.get(key, set()), after.get(key, set())
                if old != new:
                    change = "changed" if old and new else "added" if new else "removed"
                    want[batch, file[:-4].lower(), key] = (previous, change, len(old), len(new))
    found = dc.delivery_changes(tables, dl.arrivals(lines)).collect()
    assert len(found) == len(want) > 100
    assert {(r.batch_id, r.table_name, r.key_value): (r.previous_batch_id, r.change, r.rows_before, r.rows_after) for r in found} == want
    assert 5 not in {r.batch_id for r in found}


def test_published_documents(spark, data_dir, lines, tables, held, tmp_path):
    found = {(r.batch_id, r.kind): r for r in dj.publish_all(lines, tables.spec, str(tmp_path)).collect()}
    current = {r.batch_id for r in dl.latest_batch(lines).collect()}
    assert found.keys() == {(batch, kind) for batch in current for kind in ("abilities", *dj.KINDS)}
    for kind, file in {"units": "Datasheets.csv", "factions": "Factions.csv"}.items():
        counts = Counter(batch for batch, _ in roots(held, file))
        for batch in current:
            status = "written" if (batch, file) in held else "failed"
            assert (found[batch, kind].status, found[batch, kind].documents) == (status, counts[batch])
