import collections

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pipecleaner.operators import repair
from repaired import check_records
from pipecleaner.operators.scan import LAST_ORDER, join_spread

# Worked repair cases: physical lines of one file and the expected rows.
CASES = [
    ("clean", ["id|name|text|", "1|a|x|", "2|b|y|"], 3, [["1", "a", "x"], ["2", "b", "y"]]),
    ("newline in a field", ["id|name|text|", "1|a|hello", "world|", "2|b|y|"], 3,
     [["1", "a", "helloworld"], ["2", "b", "y"]]),
    ("break after a pipe", ["id|name|text|", "1|a|", "", "x|"], 3, [["1", "a", "x"]]),
    ("header lacks terminator", ["id|name|text", "1|a|x|"], 3, [["1", "a", "x"]]),
    ("one stray pipe", ["id|name|text|", "1|a|x|y|", "2|b|y|", "3|c|z|"], 4, [["1", "a", "x"], ["2", "b", "y"]]),
    ("two stray pipes", ["id|name|text|", "1|a|x|y|z|", "2|b|y|"], 3, [["1", "a", "x"], ["2", "b", "y"]]),
    ("short row swallows next", ["id|name|text|", "1|a|", "2|b|y|"], 3, [["1", "a", "2"]]),
    ("no terminators", ["id|name|text", "1|a|x", "2|b|y"], 2, [["1", "a", "x2"]]),
    ("cut-off last row", ["id|name|text|", "1|a|x|", "2|b"], 3, [["1", "a", "x"], ["2", "b", ""]]),
    ("quote, empty cell, padding", ["id|name|text|", '007|"a||  '], 3, [["007", '"a', ""]]),
    ("blank tail", ["id|name|text|", "1|a|x|", "", " "], 3, [["1", "a", "x"]]),
]

SCHEMA = "batch_id long, dataset string, file_name string, line_no int, line string, received_at timestamp"


def _lines_df(spark, files):
    rows = []
    for b, (lines) in enumerate(files):
        for n, line in enumerate(lines):
            rows.append((b, f"ds-{b}", "T.csv", n, line, None))
    return spark.createDataFrame(rows, SCHEMA)


def _read(spark, files, fanouts=(2, 2)):
    out = repair.read_export(_lines_df(spark, files), fanouts=fanouts)
    got = collections.defaultdict(list)
    for r in out.orderBy("batch_id", "record_no").collect():
        got[r.batch_id].append(list(r.cells))
    return [got.get(i, []) for i in range(len(files))]


def test_worked_cases_lf_and_crlf(spark):
    files = [c[1] for c in CASES] + [[ln + "\r" for ln in c[1]] for c in CASES]
    got = _read(spark, files)
    want = [c[3] for c in CASES] * 2
    assert got == want


def test_expected_pipes_per_file(spark):
    df = _lines_df(spark, [c[1] for c in CASES])
    e = repair.infer_delimiter_count(repair.line_shape(repair.scan_lines(df)))
    got = {r.batch_id: r.expected for r in e.collect()}
    assert [got[i] for i in range(len(CASES))] == [c[2] for c in CASES]


line_kinds = st.sampled_from(["1|a|x|", "1|a|", "x|", "|", "2|b|y|z|", "tail", "", " ", "p|q|r|s|t|", "a|b|c\r"])


def test_record_check_notices_a_broken_repair():
    lines = ["id|name|text|", "1|a|hello", "world|", "2|b|y|"]
    right = [(0, 0, lines[0]), (1, 2, "1|a|helloworld|"), (3, 3, lines[3])]
    check_records(lines, right, 3)
    joined_too_much = [right[0], (1, 3, "".join(lines[1:]))]
    closed_too_early = [right[0], (1, 1, lines[1]), (2, 3, "world|2|b|y|")]
    for wrong in (joined_too_much, closed_too_early, right[:2], right[::-1]):
        with pytest.raises(AssertionError):
            check_records(lines, wrong, 3)


def test_result_does_not_depend_on_block_sizes(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/export_lines.parquet")
    a = repair.read_export(lines, fanouts=(3,)).select("batch_id", "file_name", "record_no", "cells")
    b = repair.read_export(lines, fanouts=(64, 1024, 1024)).select("batch_id", "file_name", "record_no", "cells")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_no_python_in_reader_plan(spark, data_dir):
    el = spark.read.parquet(f"{data_dir}/sf0.001/export_lines.parquet")
    shaped = repair.line_shape(repair.scan_lines(el))
    plan = repair.reassemble_records(repair.scan_lines(el), repair.infer_delimiter_count(shaped))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    # the plan above starts from written fragments, so theirs is looked at too
    plan = repair.record_fragments(shaped, repair.infer_delimiter_count(shaped))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Python" not in plan and "ArrowEval" not in plan


def test_rows_of_one_file_are_joined_in_many_tasks(spark):
    rows = spark.range(600_000).select(F.lit("f").alias("file"), F.col("id").alias("pos"))
    per_file = spark.createDataFrame([("f", 7), ("g", 8)], "file string, expected int")
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in off}
    try:
        for name, value in off.items():
            spark.conf.set(name, value)
        joined = join_spread(rows, per_file, ["file"], "pos").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    counts = [r["count"] for r in joined]
    assert sum(counts) == 600_000 and len(counts) > 1 and max(counts) < 400_000


def test_files_get_copies_by_their_size_for_a_join(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") < 10, "small").otherwise("large").alias("file"), F.col("id").alias("pos"))
    per_file = spark.createDataFrame([("small", 9), ("large", 99_999)], f"file string, {LAST_ORDER} int")
    assert join_spread(rows, per_file, ["file"], "pos").count() == 100_000
    # the large file's rows are claimed to end early, so those behind find no copy
    short = per_file.withColumn(LAST_ORDER, F.lit(9))
    assert join_spread(rows.where("pos < 100000"), short, ["file"], "pos").count() == 4096


def test_records_are_not_shuffled_for_a_small_table_of_headers(spark):
    lines = _lines_df(spark, [c[1] for c in CASES])
    stripped = repair.strip_terminator(repair.reassemble_records(repair.scan_lines(lines))).checkpoint()
    parsed = repair.parse_delimited(stripped)
    parsed.collect()
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan.split("InMemoryRelation")[0]
