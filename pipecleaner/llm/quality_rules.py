"""Heuristic quality rules, compiled from a threshold table into one projection.

Each rule bounds one ratio of a document; a document is kept when it passes
the base rules (length, repeated passages) and every row of ``THRESHOLDS``.
All ratios are built-in expressions over the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and as at be by for from he in is it of on or that the this to was were with "
    "das der die ein eine ist mit nicht sich und von zu für den des im "
    "dans de des du en est et la le les ou par pas pour que qui sur un une au "
    "al como con del el es los las no para por se su una y lo"
).split()

#: ratio, lowest and highest value that is kept
THRESHOLDS = (
    ("word_length", 2.0, 20.0),
    ("symbols_per_word", 0.0, 0.25),
    ("stop_word_share", 0.02, 1.0),
    ("duplicate_line_share", 0.0, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, n: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in ``words``."""

    def covered(starts: Column) -> Column:
        gap = lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW)))
        return F.aggregate(F.transform(starts, gap), F.lit(0), lambda total, words_here: total + words_here)

    def repeats(ordered: Column) -> Column:
        same = lambda x, i: (F.get(ordered, i - 1)["window"] == x["window"]) | (
            F.get(ordered, i + 1)["window"] == x["window"]
        )
        return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["start"]))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("start")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _let(_let(F.sort_array(placed), repeats), covered)
        )

    windows = F.transform(words, lambda word: F.xxhash64(word))
    for width in (1, 2, 4):  # hashes of 2, 4 and then 8 words
        windows = _let(windows, lambda h: F.zip_with(h, F.slice(h, width + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))
    return F.when(n <= WINDOW, 0).otherwise(_let(F.slice(windows, 1, n - WINDOW + 1), count))


def measure_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``quality``, a struct of the counts, ``base_failed`` and ``kept``, to every row.

    A null or blank text has no words and fails the base rules.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    split = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("_text")).select(
        "doc",
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
    )
    n = F.size("words")
    counted = split.select(
        "doc",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), n).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))).alias("n_stop_words"),
    )
    ratios = {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "stop_word_share": F.try_divide("n_stop_words", "n_words"),
        "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines"),
    }
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    kept = ~base_failed
    for name, low, high in THRESHOLDS:
        kept = kept & F.coalesce(ratios[name].between(low, high), F.lit(False))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select(
        "doc.*", F.struct(*counts, base_failed.alias("base_failed"), kept.alias("kept")).alias("quality")
    )
