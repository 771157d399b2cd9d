import time

import pytest
from pyspark.sql import functions as F

from conftest import as_rows, duck
from pipecleaner.functions import text as T
from pipecleaner.plans import duckdb_sql, text_jobs

# Worked scrub cases: input and the expected fully cleaned text.
SCRUB_CASES = [
    (None, ""),
    ("a &amp; b", "a & b"),
    ("&amp;nbsp;x", "x"),
    ("&amp;amp;", "&amp;"),
    ("&lt;b&gt;", "&lt;b&gt;"),
    ("&quot;a&apos;&#39;", "\"a''"),
    ("a<BR />b<br>c", "a\nb\nc"),
    ("a<br\u00a0/>b", "a\nb"),
    ('a<br class="x">b', "ab"),
    ("<li>a</li><li>b</li>", "ab"),
    ("1 < 2 and 3 > 2", "1  2"),
    ("a<>b <c", "a<>b <c"),
    ("<script>f()</script>x", "f()x"),
    ("\u201cD6\u00d72\u201d \u2013 it\u2019s\u2026", '"D6x2" - it\'s...'),
    ("caf\u00e9 \u00fcber", "caf ber"),
    ("a \u00e9<br>b", "a\nb"),
    ("a\r\nb\rc", "a\nb\nc"),
    ("a \t<br>  b", "a\nb"),
    ("a<br> <br><br><br>b", "a\n\nb"),
    ("\t a  b \n", "a  b"),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["o"] for r in df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()]


def test_scrub_golden_cases(spark):
    got = _apply(spark, T.scrub_text, [c[0] for c in SCRUB_CASES])
    assert got == [c[1] for c in SCRUB_CASES]


def test_scrub_where_needed_leaves_out_no_step_that_matters(spark):
    texts = [c[0] for c in SCRUB_CASES] + ["", " ", " plain ", "a\n\n\n\nb", "tab\t", "x\x7f", "\x1fy", "a > b", "a\u2003", "&amp;\u2019"]
    assert _apply(spark, T.scrub_where_needed, texts) == _apply(spark, T.scrub_text, texts)


def test_each_punctuation_character(spark):
    srcs = [s for s, _ in T.PUNCTUATION_REPLACEMENTS]
    assert len(srcs) == 17
    got = _apply(spark, T.normalize_punctuation, [f"a{s}b" for s in srcs])
    assert got == [f"a{d}b" for _, d in T.PUNCTUATION_REPLACEMENTS]


def test_steps_keep_null_except_fill(spark):
    for step in T.SCRUB_STEPS[1:]:
        assert _apply(spark, step, [None]) == [None]
    assert _apply(spark, T.fill_blank, [None]) == [""]


def test_single_steps(spark):
    assert _apply(spark, T.decode_entities, ["&amp;nbsp;", "&amp;amp;", "&lt;"]) == [" ", "&amp;", "&lt;"]
    assert _apply(spark, T.strip_tags, ["<a<b>c", "<>", "x<y"]) == ["c", "<>", "x<y"]
    assert _apply(spark, T.normalize_newlines, ["\r\r\n"]) == ["\n\n"]
    assert _apply(spark, T.collapse_blank_lines, ["a\n\n\n\nb", "a\n \n\nb"]) == ["a\n\nb", "a\n \n\nb"]
    assert _apply(spark, T.trim_line_edges, ["a \t\n \tb", "a\u00a0\nb"]) == ["a\nb", "a\u00a0\nb"]
    assert _apply(spark, T.trim_edges, ["\u3000 a \u2029", "\x1ca\x1f"]) == ["a", "\x1ca\x1f"]
    assert _apply(spark, T.strip_non_ascii, ["caf\u00e9 \u00fcber\U0001F600"]) == ["caf ber"]


def test_long_runs_finish_quickly(spark):
    # Made-up worst cases for a backtracking regex engine.
    values = ["<" * 40000, " " * 40000, "<" * 40000 + ">", "a" + " " * 40000 + "\n"]
    t0 = time.time()
    got = _apply(spark, T.scrub_text, values)
    assert time.time() - t0 < 60
    assert got == ["<" * 40000, "", "", "a"]


@pytest.mark.parametrize(
    "job,sql",
    [
        (text_jobs.scrub_pages, duckdb_sql.SCRUBBED_PAGES_SQL),
        (text_jobs.scrub_documents, duckdb_sql.SCRUBBED_DOCUMENTS_SQL),
        (text_jobs.scrub_report, duckdb_sql.SCRUBBED_RULE_TEXT_SQL),
    ],
)
def test_scrub_jobs_match_duckdb(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.01"
    got = job(spark, folder).toPandas()
    cols = list(got.columns)
    want = duck(folder).execute(sql).df()[cols]
    assert as_rows(got, cols) == as_rows(want, cols)


def test_scrubbed_pages_laws(spark, data_dir):
    out = text_jobs.scrub_pages(spark, f"{data_dir}/sf0.01")
    bad = out.where(
        F.col("cleaned").rlike("[^\\x00-\\x7F]|\\r|\\n\\n\\n|^\\s|\\s$")
    ).count()
    assert bad == 0
