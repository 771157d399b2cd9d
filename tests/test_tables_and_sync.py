import datetime as dt

import pytest
from pyspark.sql import functions as F

from pipecleaner.operators import deliveries as dl
from pipecleaner.operators import sync_state as ss
from pipecleaner.operators import tables as tb
from pipecleaner.plans import convert_jobs as cv
from pipecleaner.plans.export_jobs import ExportRead
from pipecleaner.sources.published import read_snapshot

SCHEMA = "batch_id long, dataset string, file_name string, line_no int, line string, received_at timestamp"
T0 = dt.datetime(2026, 1, 1)
SPEC = tb.DatasetSpec({
    "Abilities.csv": ("id", "name", "description", "faction_id"),
    "Datasheets_abilities.csv": ("datasheet_id", "line", "ability_id", "model", "name", "description", "type",
                                 "parameter"),
    "Factions.csv": ("id", "name", "link"),
})


def _rows(batch, dataset, files, minutes=0):
    out = []
    for name, lines in files.items():
        for n, line in enumerate(lines):
            out.append((batch, dataset, name, n, line, T0 + dt.timedelta(minutes=minutes + n)))
    return out


def _delivery(batch, dataset, version, minutes=0, abilities=True):
    files = {
        "Last_update.csv": ["last_update|", f"{version}|"],
        "Datasheets_abilities.csv": [
            "datasheet_id|line|ability_id|model|name|description|type|parameter|",
            "U1|1|A1|||||Core||", "U1|2||Sarge|Rally|Heals|Unit||",
        ],
        "Factions.csv": ["id|Name|link|extra|", "F1|One|x|y|"],
    }
    if abilities:
        files["Abilities.csv"] = ["id|name|description|faction_id|", "A1|Cover|Hard|F1|"]
    return _rows(batch, dataset, files, minutes)


def test_load_status_and_header_checks(spark):
    rows = _delivery(1, "ds-a", "2024-01-02 00:00:00", abilities=False)
    rows += _rows(2, "ds-b", {"Abilities.csv": ["id|name|description|faction_id|"], "Factions.csv": ["id|name|link|", "F|n|l|"]})
    lines = spark.createDataFrame(rows, SCHEMA)
    read = ExportRead(lines)
    status = {(r.batch_id, r.table_name): (r.status, r.rows) for r in tb.load_status(lines, read.stripped, read.cleaned, SPEC).collect()}
    assert status[(1, "abilities")] == ("missing", 0)
    assert status[(1, "datasheets_abilities")] == ("loaded", 2)
    assert status[(1, "factions")] == ("missing_columns", 0)
    assert status[(2, "abilities")] == ("empty", 0)
    assert status[(2, "factions")] == ("loaded", 1)
    assert status[(2, "datasheets_abilities")] == ("missing", 0)
    checks = {r.batch_id: r for r in tb.validate_headers(read.stripped, SPEC).where("file_name = 'Factions.csv'").collect()}
    assert checks[1].missing_columns == ["name"] and checks[1].extra_columns == ["Name", "extra"]
    assert checks[2].missing_columns == [] and checks[2].extra_columns == []


def test_files_are_chosen_before_their_records_are_joined(spark):
    rows = _delivery(1, "a", "v1") + _delivery(2, "a", "v2", minutes=60)
    read = ExportRead(spark.createDataFrame(rows, SCHEMA))
    files = spark.createDataFrame([(2, "Abilities.csv"), (1, "Datasheets_abilities.csv")], "batch_id long, file_name string")
    got = tb.project_contract_cells(read.scrubbed(), read.stripped, SPEC, files)
    found = sorted((r.batch_id, r.table_name, r.record_no) for r in got.collect())
    assert found == [(1, "datasheets_abilities", 1), (1, "datasheets_abilities", 2), (2, "abilities", 1)]


def test_records_meet_their_header_once(spark):
    # made-up records: columns in another order, one to drop, cells missing, empty, surplus and to be scrubbed
    lines = ["extra|faction_id|name|id|description|", "x|F1| Co&amp;ver |A1|<b>Hard</b>|", "x||Cover|", "|", "y|F2|n|A2|d|more|"]
    rows = _rows(1, "a", {"Abilities.csv": lines}) + _delivery(2, "a", "v2", minutes=60)
    read = ExportRead(spark.createDataFrame(rows, SCHEMA))
    got = tb.read_contract_cells(read.stripped, SPEC)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
    found = {(r.batch_id, r.table_name, r.record_no): list(r.cells) for r in got.collect()}
    assert found[1, "abilities", 1] == ["A1", "Co&ver", "Hard", "F1"]
    two_steps = tb.project_contract_cells(read.scrubbed(), read.stripped, SPEC)
    assert found == {(r.batch_id, r.table_name, r.record_no): list(r.cells) for r in two_steps.collect()}


def test_version_is_in_the_second_line_present(spark):
    markers = {1: [(1, "h|"), (2, "V2|"), (5, "V5|")], 2: [(1, "V1|")], 3: [(0, "h|"), (7, " V7 |")], 4: [(3, "h|\rV|x")]}
    rows = [(b, "ds-a", "Last_update.csv", n, line, T0) for b, lines in markers.items() for n, line in lines]
    versions = {r.batch_id: r.version for r in dl.read_version(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert versions == {1: "V2", 2: "", 3: "V7", 4: "V"}


def test_versions_and_latest_delivery(spark):
    rows = _delivery(1, "ds-a", "2024-01-02 00:00:00", minutes=0) + _delivery(2, "ds-a", '"2024-01-03 00:00:00"', minutes=60)
    rows += _rows(3, "ds-b", {"Last_update.csv": ["last_update|\r", "  2024-02-01 10:00:00 |\r"]})
    rows += _rows(4, "ds-b", {"Factions.csv": ["id|name|link|"]}, minutes=-30)
    rows.append((1, "ds-a", "Abilities.csv", 9, "late|line|", T0 + dt.timedelta(days=9)))
    lines = spark.createDataFrame(rows, SCHEMA)
    versions = {r.batch_id: r.version for r in dl.read_version(lines).collect()}
    assert versions == {1: "2024-01-02 00:00:00", 2: "2024-01-03 00:00:00", 3: "2024-02-01 10:00:00", 4: ""}
    latest = {r.dataset: (r.batch_id, r.deliveries) for r in dl.latest_batch(lines).collect()}
    assert latest == {"ds-a": (2, 2), "ds-b": (3, 2)}


def _manifests(spark, rows):
    return spark.createDataFrame(rows, "run_id long, dataset string, written_at timestamp, manifest string")


def test_read_sync_state_defaults_and_newest_readable(spark):
    # Made-up manifests, some deliberately corrupt.
    m = _manifests(spark, [
        (1, "a", T0, '{"source_version": "v1", "last_sync_run": "t1"}'),
        (2, "a", T0 + dt.timedelta(days=1), '{"source_version": "v2", '),
        (3, "b", T0, '{"source_version": 5, "last_sync_run": "t3", "x": 1}'),
        (4, "c", T0, '[1, 2]'),
    ])
    names = spark.createDataFrame([("d",)], "dataset string")
    got = {r.dataset: (r.source_version, r.last_sync_run) for r in ss.read_sync_state(m, names).collect()}
    assert got == {"a": ("v1", "t1"), "b": (ss.NEVER_SYNCED, "t3"), "c": (ss.NEVER_SYNCED, ""), "d": (ss.NEVER_SYNCED, "")}


def test_version_gate(spark):
    v = "2024-01-02 00:00:00"
    cases = {"none": (None, v, True), "same": (v, v, False), "newer": (v, "2024-01-03 00:00:00", True),
             "older": (v, "2024-01-01 00:00:00", True), "blank": (v, "", True)}
    current = spark.createDataFrame([(k, i) for i, k in enumerate(cases)], "dataset string, batch_id long")
    versions = spark.createDataFrame([(i, k, c[1]) for i, (k, c) in enumerate(cases.items())], "batch_id long, dataset string, version string")
    stored = spark.createDataFrame([(k, c[0] or ss.NEVER_SYNCED) for k, c in cases.items()], "dataset string, source_version string")
    gated = {r.dataset for r in ss.changed_datasets(current, versions, stored).collect()}
    assert gated == {k for k, c in cases.items() if c[2]}


def test_folders_with_files_that_are_not_utf8(spark, tmp_path):
    # made-up deliveries; some bytes are damaged on purpose, far behind the start of a file
    rows = [row for i in range(4) for row in _delivery(i, f"ds-{i}", "v1")]
    texts = {}
    for batch, _, name, number, line, _ in rows:
        texts.setdefault((batch, name), []).append((number, line))
    for (batch, name), lines in texts.items():
        data = "\n".join(line for _, line in sorted(lines)).encode()
        if (batch, name) in ((1, "Abilities.csv"), (2, "Factions.csv")):
            data += b"\n" * 3000 + b"\xff"
        (tmp_path / "in" / str(batch)).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / str(batch) / name).write_bytes(data)
    (tmp_path / "in" / "3" / "Factions.csv").write_bytes(b"\n")
    schemas = spark.createDataFrame([(f, i, c) for f, cols in SPEC.files.items() for i, c in enumerate(cols)], "file_name string, position int, column_name string")
    out = str(tmp_path / "out")
    found = cv.convert_folders(spark, str(tmp_path / "in"), schemas, out).collect()
    same = cv.backfill_lines(spark.createDataFrame(rows, SCHEMA), SPEC).where("batch_id <> 1").drop("dataset").collect()
    key = lambda r: (r.batch_id, r.id, r.name, r.description, r.type, sorted(r.faction_ids))
    assert sorted(map(key, found)) == sorted(map(key, same)) and {r.batch_id for r in found} == {0, 2, 3}
    status = {(r.batch_id, r.table_name): r.status for r in read_snapshot(spark, f"{out}/load_status").collect()}
    assert status[1, "abilities"] == "unreadable" and status[1, "datasheets_abilities"] == "loaded"
    assert status[3, "factions"] == "empty" and status[2, "factions"] == "unreadable"
    assert {r.batch_id for r in spark.sql("SELECT DISTINCT batch_id FROM abilities").collect()} == {0, 2, 3}


def test_manifests_are_whole_json_objects(spark):
    # Made-up manifests: trailing text is not readable, a repeated key is (the last one counts).
    texts = {
        "whole": '{"source_version": "v1"}', "junk": '{"source_version": "v1"} junk', "bracket": '{"source_version": "v1"}]',
        "two": '{"source_version": "v1"}, {"source_version": "v1"}', "repeated": '{"source_version": "v0", "source_version": "v1"}',
        "quotes": "{'source_version': 'v1'}", "null": "null", "empty": "", "spaced": ' \n{"source_version": "v1", "x": {"a": 1, "a": 2}} ',
    }
    m = _manifests(spark, [(1, name, T0, text) for name, text in texts.items()])
    state = {r.dataset for r in ss.read_sync_state(m, m).collect() if r.has_state and r.source_version == "v1"}
    assert state == {"whole", "repeated", "spaced"}


def test_unchanged_version_is_not_stale(spark):
    from pipecleaner.plans import export_jobs as ej

    lines = spark.createDataFrame(_delivery(1, "same", "v1") + _delivery(2, "new", "v2"), SCHEMA)
    state = '{"source_version": "v1", "last_sync_run": "2000-01-01 00:00:00"}'
    got = ej.stale_lines(lines, _manifests(spark, [(1, "same", T0, state), (2, "new", T0, state)])).collect()
    assert [(r.dataset, r.reason) for r in got] == [("new", ej.BEHIND_DELIVERY)]


def test_stale_outputs_reasons(spark):
    from pipecleaner.plans import export_jobs as ej

    rows = _rows(1, "fresh", {"Factions.csv": ["id|name|link|"]})
    rows += _rows(2, "behind", {"Factions.csv": ["id|name|link|"]}, minutes=120)
    rows += _rows(3, "garbled", {"Factions.csv": ["id|name|link|"]})
    rows += _rows(4, "unseen", {"Factions.csv": ["id|name|link|"]})
    lines = spark.createDataFrame(rows, SCHEMA)
    # Made-up manifests; one run time is deliberately not a time.
    m = _manifests(spark, [
        (1, "fresh", T0, '{"source_version": "v", "last_sync_run": "2026-01-01 01:00:00"}'),
        (2, "behind", T0, '{"source_version": "v", "last_sync_run": "2026-01-01 01:00:00"}'),
        (3, "garbled", T0, '{"source_version": "v", "last_sync_run": "yesterday"}'),
    ])
    got = {r.dataset: (r.batch_id, r.reason) for r in ej.stale_lines(lines, m).collect()}
    assert got == {"behind": (2, ej.BEHIND_DELIVERY), "garbled": (3, ej.UNREADABLE_RUN_TIME), "unseen": (4, ej.NO_STATE)}


def test_stale_outputs_follow_state_and_deliveries(spark, data_dir):
    from pipecleaner.plans import export_jobs as ej

    for scale in ("sf0.01", "odd"):
        folder = f"{data_dir}/{scale}"
        state = {r.dataset: r for r in ss.read_sync_state(
            spark.read.parquet(f"{folder}/sync_manifests.parquet"),
            spark.read.parquet(f"{folder}/export_lines.parquet"),
        ).collect()}
        versions = {r.batch_id: r.version for r in ej.delivery_versions(spark, folder).collect()}
        want = {}
        for cur in ej.current_deliveries(spark, folder).collect():
            s = state[cur.dataset]
            try:
                run = dt.datetime.strptime(s.last_sync_run, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                run = None
            if not s.has_state:
                want[cur.dataset] = ej.NO_STATE
            elif run is None:
                want[cur.dataset] = ej.UNREADABLE_RUN_TIME
            elif run < cur.arrived_at and (not versions[cur.batch_id] or versions[cur.batch_id] != s.source_version):
                want[cur.dataset] = ej.BEHIND_DELIVERY
        got = {r.dataset: r.reason for r in ej.stale_outputs(spark, folder).collect()}
        assert got == want
