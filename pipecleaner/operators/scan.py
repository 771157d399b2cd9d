"""Ordered scans within keys, spread over many tasks.

Two building blocks for computations that are sequential along an order:

* :func:`exclusive_prefix_sum` -- running totals along an integer order.
* :func:`fsm_scan` -- run a finite-state machine along an integer order and
  report, for every element, the state before it and how many "events" the
  machine emitted before it.

A window partitioned by the key alone would put a whole key (one big file,
say) into one task.  Both scans instead cut the order into fixed-size
blocks.  Each block is summarised on its own (a total, or a transition
function: for every possible entry state, the exit state and the number of
events), the summaries are combined across blocks, and each block then
replays its elements from its known entry state.  For the state machine the
summaries are themselves grouped into blocks of blocks, so the only per-key
sequential step runs over a handful of top-level summaries.  This is the
classic parallel prefix over function composition (Ladner and Fischer,
"Parallel Prefix Computation", JACM 1980), written with Spark's higher-order
array functions so that it stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecleaner.session import measured

# A step maps (state, element) to (next_state, emitted events).
Step = Callable[[Column, Column], tuple[Column, Column]]

DEFAULT_BLOCK = 1 << 16
# Positions are 32-bit integers, so these two levels leave at most 32,768
# summaries for the sequential pass per key, whatever the key's size.
DEFAULT_FANOUTS = (64, 1024)
# Copies of a per-key table that share the rows of one key between them, at most.
SPREAD = 32
# A column of such a table: no row of the key has a greater order.
LAST_ORDER = "_last_order"


def join_spread(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Inner join of ``rows`` with a table of one row per key, without gathering a key's rows.

    Each key's rows are dealt over ``SPREAD`` join keys by blocks of their
    order, and ``per_key`` is repeated for each, so that a key with most of
    the rows still reaches many tasks when the join shuffles.  Where
    ``per_key`` has ``LAST_ORDER``, keys get only as many copies as they have
    such blocks.
    """
    block = lambda order: F.floor(order / F.lit(DEFAULT_BLOCK // 16))
    most = F.lit(SPREAD - 1)
    if LAST_ORDER in per_key.columns:
        most = F.least(most, block(F.col(LAST_ORDER))).cast("int")
    copies = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0), most))).drop(LAST_ORDER)
    part = F.pmod(block(F.col(order_col)), F.lit(SPREAD)).cast("int")
    return rows.drop(LAST_ORDER).withColumn("_part", part).join(measured(copies), [*keys, "_part"]).drop("_part")


def in_blocks(rows: DataFrame, keys: Sequence[str], order_col: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``_blk``, the block that a row's order falls into, and bring each block into one task."""
    return rows.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)).cast("long")).repartition(*keys, "_blk")


def exclusive_prefix_sum(
    blocks: DataFrame, numbers: DataFrame, keys: Sequence[str], order_col: str, value_col: str, out_col: str, last_col: str
) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over earlier rows of the same key.

    ``blocks`` are rows dealt by :func:`in_blocks`.  ``order_col`` must be an integer column, unique within a key;
    its greatest value in the key is added as ``last_col``.  ``numbers`` has the same keys, ``_blk``, orders and values
    without the other columns, so that the totals of the blocks are found without moving whole rows again.
    """
    keys = [*keys]
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = blocks.withColumn("_local", F.coalesce(F.sum(value_col).over(inner), F.lit(0)))
    totals = numbers.groupBy(*keys, "_blk").agg(F.sum(value_col).alias("_tot"), F.max(order_col).alias("_top"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_blk",
        F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"),
        F.max("_top").over(Window.partitionBy(*keys)).alias(last_col),
    )
    out = d.join(offsets, on=[*keys, "_blk"], how="inner")
    return out.withColumn(out_col, (F.col("_off") + F.col("_local")).cast("long")).drop("_blk", "_local", "_off")


def _identity(m: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), m - 1), lambda s: F.struct(s.alias("st"), F.lit(0).cast("long").alias("c")))


def _apply(fn: Column, a: Column) -> Column:
    """Follow one summary from the (state, count) pair ``a``."""
    hop = fn[a["st"]]
    return F.struct(hop["st"].alias("st"), (a["c"] + hop["c"]).alias("c"))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _compose_elements(items: Column, m: Column, step: Step, resets: str | None = None) -> Column:
    """Summary of a block: where each entry state leads, and the events on the way.

    ``resets`` names the payload that tells which elements lead every state to the same next state.  From the first of
    them on, all entry states go the same way, so the rest of the block is followed once instead of once per state.
    """
    def advance(acc: Column, it: Column) -> Column:
        def one(a: Column) -> Column:
            nxt, emit = step(a["st"], it)
            return F.struct(nxt.alias("st"), (a["c"] + emit.cast("long")).alias("c"))

        return F.transform(acc, one)

    if resets is None:
        return F.aggregate(items, _identity(m), advance)
    size, reset_at = F.size(items), F.array_position(items[resets], F.lit(True)).cast("int")

    def follow_rest(head: Column) -> Column:
        rest = F.slice(items, reset_at + 1, size)
        ends = F.aggregate(rest, F.slice(head, 1, 1), advance)[0]
        gone = lambda end: F.transform(
            head, lambda a: F.struct(end["st"].alias("st"), (a["c"] + end["c"] - head[0]["c"]).alias("c"))
        )
        return F.when((reset_at == 0) | (reset_at == size), head).otherwise(bind(ends, gone))

    until = F.slice(items, F.lit(1), F.when(reset_at == 0, size).otherwise(reset_at))
    return bind(F.aggregate(until, _identity(m), advance), follow_rest)


def _compose_summaries(children: Column, m: Column) -> Column:
    return F.aggregate(children, _identity(m), lambda acc, ch: F.transform(acc, lambda a: _apply(ch["fn"], a)))


def _entries(children: Column, start: Column, follow: Callable[[Column, Column], Column]) -> Column:
    """Entry (state, count) of every child, folding from ``start``.

    The output array grows by one per child; children per group are bounded
    by the block fanout, so the copying stays small.
    """
    init = F.struct(start.alias("cur"), F.array().cast("array<struct<i:long,st:int,c:long>>").alias("out"))

    def advance(acc: Column, ch: Column) -> Column:
        cur = acc["cur"]
        here = F.struct(ch["i"].alias("i"), cur["st"].alias("st"), cur["c"].alias("c"))
        return F.struct(follow(ch, cur).alias("cur"), F.concat(acc["out"], F.array(here)).alias("out"))

    return F.aggregate(children, init, advance)["out"]


def fsm_block_entries(
    elements: DataFrame,
    keys: Sequence[str],
    order_col: str,
    states_col: str,
    payload_cols: Sequence[str],
    step: Step,
    initial_state: int = 0,
    fanouts: Sequence[int] = DEFAULT_FANOUTS,
    persist: bool = True,
    resets: str | None = None,
) -> DataFrame:
    """Run a state machine along ``order_col`` within each key, one row per block.

    ``elements`` has one row per element: the key columns, an integer
    ``order_col`` (unique within the key), ``states_col`` (the number of
    machine states for that key, the same on all its rows) and the payload
    columns that ``step`` reads from the element struct.  States are
    ``0 .. states - 1``.  ``resets`` may name a payload column that tells which
    elements lead every state to the same next one, which saves following all.

    Returns one row per lowest-level block: the keys, ``block``, ``items``
    (the block's elements in order, each a struct of ``i``, the order value,
    and the payload), ``entry_state``, ``events_before`` and ``exit_state``.
    """
    keys = list(keys)
    payload = list(payload_cols)
    f0 = fanouts[0]
    base = elements.withColumn("_b", F.floor(F.col(order_col) / F.lit(f0)).cast("long"))
    item = F.struct(F.col(order_col).cast("long").alias("i"), *[F.col(c) for c in payload])
    level0 = base.groupBy(*keys, "_b").agg(
        F.max(states_col).alias("_m"), F.array_sort(F.collect_list(item)).alias("_items")
    )
    level0 = level0.withColumn("_fn", _compose_elements(F.col("_items"), F.col("_m"), step, resets))
    if persist:
        level0 = level0.persist(StorageLevel.MEMORY_AND_DISK)

    # Upward: summaries of blocks, then of blocks of blocks.
    summaries = [level0.select(*keys, F.col("_b").alias("_i"), "_m", "_fn")]
    groups = []
    for f in fanouts[1:]:
        child = summaries[-1]
        g = child.groupBy(*keys, F.floor(F.col("_i") / F.lit(f)).cast("long").alias("_b")).agg(
            F.max("_m").alias("_m"),
            F.array_sort(F.collect_list(F.struct(F.col("_i").alias("i"), F.col("_fn").alias("fn")))).alias("_ch"),
        )
        g = g.withColumn("_fn", _compose_summaries(F.col("_ch"), F.col("_m")))
        groups.append(g)
        summaries.append(g.select(*keys, F.col("_b").alias("_i"), "_m", "_fn"))

    # The top: one short sequential pass per key over the highest summaries.
    top = summaries[-1].groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_i").alias("i"), F.col("_fn").alias("fn")))).alias("_ch")
    )
    start = F.struct(F.lit(initial_state).alias("st"), F.lit(0).cast("long").alias("c"))
    entries = top.select(
        *keys, F.explode(_entries(F.col("_ch"), start, lambda ch, cur: _apply(ch["fn"], cur))).alias("_e")
    ).select(*keys, F.col("_e.i").alias("_i"), F.col("_e.st").alias("_st"), F.col("_e.c").alias("_c"))

    # Downward: every group replays its children from its own entry.
    for g in reversed(groups):
        joined = g.join(entries.withColumnRenamed("_i", "_b"), on=[*keys, "_b"], how="inner")
        start = F.struct(F.col("_st").alias("st"), F.col("_c").alias("c"))
        entries = joined.select(
            *keys, F.explode(_entries(F.col("_ch"), start, lambda ch, cur: _apply(ch["fn"], cur))).alias("_e")
        ).select(*keys, F.col("_e.i").alias("_i"), F.col("_e.st").alias("_st"), F.col("_e.c").alias("_c"))

    joined = level0.join(entries.withColumnRenamed("_i", "_b"), on=[*keys, "_b"], how="inner")
    exit_state = F.col("_fn")[F.col("_st")]["st"]
    return joined.select(
        *keys,
        F.col("_b").alias("block"),
        F.col("_items").alias("items"),
        F.col("_st").alias("entry_state"),
        F.col("_c").alias("events_before"),
        exit_state.alias("exit_state"),
    )


def fsm_scan_blocks(
    elements: DataFrame,
    keys: Sequence[str],
    order_col: str,
    states_col: str,
    payload_cols: Sequence[str],
    step: Step,
    initial_state: int = 0,
    fanouts: Sequence[int] = DEFAULT_FANOUTS,
    persist: bool = True,
    resets: str | None = None,
) -> DataFrame:
    """Run a state machine along ``order_col`` within each key, one row per block, with the state at every element.

    Returns the keys, ``block``, ``exit_state`` and ``elements``, the block's
    elements in order, each a struct of ``it`` (``i`` = the order value, plus
    the payload) and ``en`` (``st`` = state before the element, ``c`` =
    events before it).  See :func:`fsm_block_entries` for the arguments.
    """
    def follow_item(it: Column, cur: Column) -> Column:
        nxt, emit = step(cur["st"], it)
        return F.struct(nxt.alias("st"), (cur["c"] + emit.cast("long")).alias("c"))

    blocks = fsm_block_entries(elements, keys, order_col, states_col, payload_cols, step, initial_state, fanouts, persist, resets)
    start = F.struct(F.col("entry_state").alias("st"), F.col("events_before").alias("c"))
    entered = _entries(F.col("items"), start, follow_item)
    return blocks.select(
        *keys, "block", "exit_state",
        F.zip_with("items", entered, lambda a, b: F.struct(a.alias("it"), b.alias("en"))).alias("elements"),
    )


def fsm_scan(
    elements: DataFrame,
    keys: Sequence[str],
    order_col: str,
    states_col: str,
    payload_cols: Sequence[str],
    step: Step,
    initial_state: int = 0,
    fanouts: Sequence[int] = DEFAULT_FANOUTS,
    persist: bool = True,
) -> DataFrame:
    """Run a state machine along ``order_col`` within each key, one row per element.

    Returns the elements with ``state_before`` (int), ``events_before``
    (long: events emitted by all earlier elements of the key, starting from
    ``initial_state``), ``block`` and the block's ``exit_state``.  See
    :func:`fsm_scan_blocks` for the arguments.
    """
    blocks = fsm_scan_blocks(elements, keys, order_col, states_col, payload_cols, step, initial_state, fanouts, persist)
    out = blocks.select(*keys, "block", "exit_state", F.explode("elements").alias("_z"))
    return out.select(
        *keys,
        F.col("_z.it.i").alias(order_col),
        *[F.col(f"_z.it.{c}").alias(c) for c in payload_cols],
        F.col("_z.en.st").alias("state_before"),
        F.col("_z.en.c").alias("events_before"),
        "block",
        "exit_state",
    )
