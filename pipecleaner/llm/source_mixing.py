"""Mixing sources to target weights along a training curriculum.

Each source gets a share of all words by its weight, at most ``MOST_PASSES``
times its own size.  Its rate over training time t in 0..1 is a straight
line with mean 1: integrated, it gives the words demanded up to t, and the
inverse gives the time at which the word at any place of the source's
sequence is used.  A source that is asked for more than it has repeats whole
passes; the last pass ends where the target is met, inside one document.

Within a source documents follow in hashed order, however many there are.
Their places come from a running sum over small ranges of the hash plus the
ranges' totals, so a large source is spread over many tasks.  One row per
source reaches the driver.

A null text has no words and is never taken.  Null sources form one source,
last in order.  Rows that repeat an id, and rows without one, are mixed on
their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecleaner.session import materialize

WEIGHTS = (1, 2, 3)
#: rate at t = 0 for each weight; the rate at t = 1 is 2 less this, so heavy sources come late
FIRST_RATES = (1.5, 1.0, 0.5)
MOST_PASSES = 3
DOCS_PER_BUCKET = 20_000
SPACE = "[ \\t-\\r]+"


def target_sizes(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Shares of the total by weight, none above ``most`` times its size; the excess is shared again."""
    targets = [float(most * size) for size in sizes]
    open_ = [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > targets[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def _when(share: Column, first: Column) -> Column:
    """The time by which a source has used a share of its words."""
    return 2 * share / (first + F.sqrt(first * first + 4 * (1 - first) * share))


def _bucketed(words: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``place``: words of the same source before each row, in hashed order."""
    buckets = 1 + words.count() // DOCS_PER_BUCKET
    upper = F.shiftright("order", 32) + 2**31  # 0 to 2**32 - 1, in the order of the hash
    rows = words.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "bucket", F.shiftright(upper * buckets, 32)
    )
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("number", "bucket").agg(F.sum("size").alias("total"))
    before = totals.select("number", "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("number", "bucket").orderBy("order", "id", "row")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return rows.withColumn("running", running).join(before, ["number", "bucket"]).withColumn(
        "place", F.col("running") + F.col("before")
    )


def _content(text_column: str, source_column: str) -> Column:
    """Tells apart rows that repeat an id."""
    return F.xxhash64(F.coalesce(F.col(text_column), F.lit("")), F.col(source_column))


def _mixed(docs: DataFrame, seed: int, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """What ``mix_sources`` returns, unsorted, with ``id`` and ``row``, which name the document."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.size(F.array_remove(F.split(text, SPACE), "")).cast("long").alias("size"),
            F.xxhash64(F.col(id_column), F.lit(seed)).alias("order"),
            _content(text_column, source_column).alias("row"),
        )
    )
    found = words.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    kinds = [i % len(WEIGHTS) for i in range(len(found))]
    targets = target_sizes([r.size for r in found], [WEIGHTS[k] for k in kinds])
    sources = docs.sparkSession.createDataFrame(
        [(r.source, i, r.size, targets[i], FIRST_RATES[kinds[i]]) for i, r in enumerate(found)],
        "name string, number int, source_size long, target double, first double",
    )
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    partial = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("place")))
    uses = passes + F.when(partial > 0, 1).otherwise(0)
    share = lambda use: F.least(F.lit(1.0), F.try_divide(use * F.col("source_size") + F.col("place"), "target"))
    times = F.transform(F.sequence(F.lit(0).cast("long"), uses - 1), lambda use: _when(share(use), F.col("first")))
    never = F.array().cast("array<double>")
    return _bucketed(words, sources).select(
        "id",
        "row",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, passes * F.col("size") + partial).otherwise(0).cast("long").alias("taken"),
        F.when((F.col("size") > 0) & (uses > 0), times).otherwise(never).alias("positions"),
    )


def mix_sources(
    docs: DataFrame, seed: int = 0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``positions`` holds the training time of each use of the document, so it
    is empty for one that is not taken.  Rows are sorted by first use.
    """
    mixed = _mixed(docs, seed, id_column, text_column, source_column)
    first = F.get("positions", F.lit(0))
    return (
        mixed.select(F.col("id").alias(id_column), "size", "source_size", "target", "taken", "positions")
        .repartitionByRange(first, id_column)
        .sortWithinPartitions(first, id_column)
    )


def training_order(docs: DataFrame, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source") -> DataFrame:
    """The mixed documents with all their columns, once for each use, sorted by training time.

    Documents that are not taken are left out; one that a target ends in
    stays whole.  Rows that agree in id, text and source have the uses of all
    of them together; which of them stands for a use is left open.
    """
    used = (
        _mixed(docs, seed, id_column, text_column, source_column)
        .where(F.size("positions") > 0)
        .groupBy(F.col("id").alias("used_id"), F.col("row").alias("used_row"))
        .agg(F.array_sort(F.flatten(F.collect_list("positions"))).alias("positions"))
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), _content(text_column, source_column).alias("row"))
    use = ["time", "id", "row", "number"]
    return (
        rows.join(used, (F.col("row") == F.col("used_row")) & F.col("id").eqNullSafe(F.col("used_id")))
        .select("doc", "id", "row", F.posexplode("positions").alias("number", "time"))
        .repartitionByRange(*use)
        .dropDuplicates(use)  # equal rows have each met the uses of all; they lie side by side
        .sortWithinPartitions(*use)
        .select("doc.*")
    )
