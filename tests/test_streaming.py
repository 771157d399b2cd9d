import datetime as dt

from pyspark.sql import functions as F

from pipecleaner.operators import repair
from pipecleaner.operators import sync_state as ss
from pipecleaner.operators import tables as tb
from pipecleaner.streaming import export_ingest as ing
from pipecleaner.streaming import sync_stream as sy

SCHEMA = "batch_id long, dataset string, file_name string, line_no int, line string, received_at timestamp"
T0 = dt.datetime(2026, 3, 1)
SPEC = tb.DatasetSpec({
    "Abilities.csv": ("id", "name", "description", "faction_id"),
    "Datasheets_abilities.csv": ("datasheet_id", "line", "ability_id", "model", "name", "description", "type",
                                 "parameter"),
})


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _arrivals():
    """Three arrival chunks; the last holds a late line and a re-sent chunk."""
    first = [
        (1, "ds-a", "Abilities.csv", 0, "id|name|description|faction_id|", _at(0)),
        (1, "ds-a", "Abilities.csv", 1, "A1|Cover|Hard to", _at(1)),
        (1, "ds-a", "Last_update.csv", 0, "last_update|", _at(1)),
        (1, "ds-a", "Last_update.csv", 1, "2026-03-01 00:00:00|", _at(1)),
        (2, "ds-b", "Abilities.csv", 0, "id|name|description|faction_id|", _at(2)),
    ]
    second = [
        (1, "ds-a", "Datasheets_abilities.csv", 0, "datasheet_id|line|ability_id|model|name|description|type|parameter|", _at(5)),
        (1, "ds-a", "Datasheets_abilities.csv", 1, "U1|1|A1|||||Core||", _at(6)),
        (2, "ds-b", "Abilities.csv", 1, "B1|Haste|Fast|F2|", _at(7)),
    ]
    third = [
        (1, "ds-a", "Abilities.csv", 2, " see|F1|", _at(3000)),
        (2, "ds-b", "Abilities.csv", 1, "B1|Haste|Fast|F2|", _at(3001)),
        (1, "ds-a", "Datasheets_abilities.csv", 2, "U2|1||Sarge|Rally|Heals|Unit||", _at(3002)),
    ]
    return [first, second, third]


def _land(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _stream(spark, path):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)


def test_ingest_survives_restart_and_matches_batch(spark, tmp_path):
    landing, work, ckpt = str(tmp_path / "landing"), str(tmp_path / "work"), str(tmp_path / "ckpt")
    chunks = _arrivals()
    for rows in chunks[:2]:
        _land(spark, rows, landing)
    ing.start_ingest(_stream(spark, landing), SPEC, work, ckpt).awaitTermination()
    early = {r.record_no: list(r.cells) for r in ing.ingested_records(spark, work).where("file_name = 'Abilities.csv' AND batch_id = 1").collect()}
    assert early == {1: ["A1", "Cover", "Hard to", ""]}

    _land(spark, chunks[2], landing)
    ing.start_ingest(_stream(spark, landing), SPEC, work, ckpt).awaitTermination()
    streamed = ing.ingested_records(spark, work)
    everything = spark.createDataFrame([r for c in chunks for r in c], SCHEMA)
    batch = repair.read_export(everything)
    cols = ["batch_id", "file_name", "record_no", "cells"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0
    late = {r.record_no: list(r.cells) for r in streamed.where("file_name = 'Abilities.csv' AND batch_id = 1").collect()}
    assert late == {1: ["A1", "Cover", "Hard to see", "F1"]}
    epochs = spark.read.parquet(f"{work}/lines").select("epoch").distinct().count()
    assert epochs == 3


def test_streamed_gate_decisions(spark, tmp_path):
    landing, work, ckpt = str(tmp_path / "landing"), str(tmp_path / "work"), str(tmp_path / "ckpt")
    chunks = _arrivals()
    for rows in chunks:
        _land(spark, rows, landing)
    manifests = spark.createDataFrame(
        [(1, "ds-a", T0, '{"source_version": "2026-03-01 00:00:00", "last_sync_run": ""}')],
        "run_id long, dataset string, written_at timestamp, manifest string",
    )
    everything = spark.createDataFrame([r for c in chunks for r in c], SCHEMA)
    stored = ss.read_sync_state(manifests, everything)
    sy.start_sync(_stream(spark, landing), SPEC, stored, work, ckpt).awaitTermination()
    got = {r.batch_id: (r.version, r.action) for r in sy.sync_decisions(spark, work).collect()}
    assert got == {1: ("2026-03-01 00:00:00", "skipped"), 2: ("", "failed")}


def test_files_do_not_grow_with_the_number_of_deliveries(spark, tmp_path):
    rows = [
        (batch, f"ds-{batch}", "Abilities.csv", number, line, _at(batch))
        for batch in range(60) for number, line in enumerate(["id|name|description|faction_id|", "A1|Cover|Hard|F1|"])
    ]
    ing.ingest_batch(spark.createDataFrame(rows, SCHEMA), 0, str(tmp_path), SPEC)
    assert ing.ingested_records(spark, str(tmp_path)).count() == 60
    assert {r.status for r in ing.ingested_load_status(spark, str(tmp_path)).where("table_name = 'abilities'").collect()} == {"loaded"}
    assert all(len(list((tmp_path / table).rglob("*.parquet"))) < 60 for table in ("lines", "records", "load_status"))
