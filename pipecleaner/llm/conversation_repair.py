"""Conversation structure repair: the cheapest edits that make turns alternate.

A good conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  Turns are taken by ``turn`` (nulls first), then role and text.  A turn is
kept (K, free), given the role that is due (R, 2) or deleted (D, 3); an empty turn of the
role that is due can be inserted anywhere (I, 2).  Turns that are blank, or whose role and
text the conversation has had before, must be deleted.  A turn that does not end in ``.``,
``!`` or ``?`` is cut short and costs 1 more unless it is deleted.  Of the cheapest lists of
edits, the one whose letters come first in ASCII is taken.

What is due next is one of four states.  As in Hirschberg's algorithm, costs from the front
and from the back meet in the middle of a conversation, fix the state there, and each half
is solved in the same way, so memory grows with the turns and not with the choices.

Turns are sorted over all tasks, and a long conversation may spread over many: each of its
pieces is first summed up as costs between states, which decides where the pieces meet.

A null role or text counts as a space.  Rows that repeat others are repeated turns.  Rows
without a conversation id form one conversation.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecleaner.session import materialize

START, SYSTEM, USER, ASSISTANT = STATES = range(4)  # what was said last
DUE = ("user", "user", "assistant", "user")  # the role that may follow each state
AFTER = (USER, USER, ASSISTANT, USER)  # and the state that it leads to
TAILS = {START: (0, ""), SYSTEM: (4, "II"), USER: (2, "I"), ASSISTANT: (0, "")}  # insertions that end a conversation

MUST_GO, OTHER = "x", "o"  # how a turn enters the search: "x", or the initial of its role, upper case if cut short
_SPACE = "\\x20\\x09-\\x0D"


@lru_cache(None)
def _steps(turn: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits, with insertions before the turn, that lead from one state to another."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        state, paid, letters = start, 0, ""
        for _ in range(3):
            options = [(state, 3, "D")]
            if turn != MUST_GO:
                cut = int(turn.isupper())
                options.append((AFTER[state], 2 + cut, "R"))
                if turn.lower() == DUE[state][0]:
                    options.append((AFTER[state], cut, "K"))
                if turn.lower() == "s" and state == START:
                    options.append((SYSTEM, cut, "K"))
            for end, cost, letter in options:
                step = (paid + cost, letters + letter)
                found[start, end] = min(step, found.get((start, end), step))
            state, paid, letters = AFTER[state], paid + 2, letters + "I"
    return found


Front = dict[int, tuple[int, int]]  # by state: cost so far, and the place of its edits among those of all states


def _forward(turns: str, front: Front) -> Front:
    """Costs and order after more turns.

    Lists of edits that end in an edit of the same turn never begin with one another, so their order is final.
    """
    for turn in turns:
        best: dict[int, tuple[int, int, str]] = {}
        for (start, end), (cost, letters) in _steps(turn).items():
            if start in front:
                way = (front[start][0] + cost, front[start][1], letters)
                best[end] = min(way, best.get(end, way))
        order = sorted(best, key=lambda state: best[state][1:])
        front = {state: (best[state][0], order.index(state)) for state in best}
    return front


def _backward(turns: str, end: int) -> dict[int, int]:
    """Cheapest cost from each state before the turns to the state ``end`` after them."""
    back = {end: 0}
    for turn in reversed(turns):
        costs: dict[int, int] = {}
        for (start, after), (cost, _) in _steps(turn).items():
            if after in back:
                costs[start] = min(costs.get(start, cost + back[after]), cost + back[after])
        back = costs
    return back


def _edits(turns: str, start: int, end: int) -> list[str]:
    """Letters for each turn, its insertions first, of the best edits between two states."""
    if len(turns) < 2:
        return [_steps(turns)[start, end][1]] if turns else []
    half = len(turns) // 2
    front, back = _forward(turns[:half], {start: (0, 0)}), _backward(turns[half:], end)
    meet = min((s for s in front if s in back), key=lambda s: (front[s][0] + back[s], front[s][1]))
    return _edits(turns[:half], start, meet) + _edits(turns[half:], meet, end)


@lru_cache(1 << 14)
def _short_edits(turns: str, start: int, end: int) -> list[str]:
    """The same for short conversations, most of which are alike."""
    return _edits(turns, start, end)


def _end(front: Front) -> int:
    """The state in which the best edits leave the last turn."""
    return min(front, key=lambda state: (front[state][0] + TAILS[state][0], front[state][1]))


def _join_pieces(pieces: list[dict[int, Front]]) -> list[tuple[int, int]]:
    """First and last state of each piece of a conversation, from each piece's costs by its first state."""
    front: Front = {START: (0, 0)}
    came_from = []
    for piece in pieces:
        best: dict[int, tuple[int, int, int, int]] = {}
        for start, (paid, place) in front.items():
            for end, (cost, order) in piece[start].items():
                way = (paid + cost, place, order, start)
                best[end] = min(way, best.get(end, way))
        order = sorted(best, key=lambda state: best[state][1:3])
        front = {state: (best[state][0], order.index(state)) for state in best}
        came_from.append({state: best[state][3] for state in best})
    state, met = _end(front), []
    for origins in reversed(came_from):
        met.append((origins[state], state))
        state = origins[state]
    return met[::-1]


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows of one conversation, together also where batches part them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column("id").to_pylist()
        cuts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]] + [len(ids)]
        for start, stop in zip(cuts, cuts[1:]):
            if held and held[-1].column("id")[0].as_py() != ids[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _letters(piece: pa.Table) -> str:
    return "".join(piece.column("letter").to_pylist())


def _unlike(initials: str) -> int:
    """Neighbouring roles that may not follow one another."""
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in pairwise(initials))


_SUMMARY = "task int, id {id}, turns array<long>, initials string, costs array<struct<start:int,end:int,cost:long,place:int>>"


def _ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's first and last piece, the only ones that other tasks may continue, as costs between states."""
    first = last = None
    for piece in _pieces(batches):
        first, last = first or piece, piece
    for piece in [first, last] if first is not last else [first] if first else []:
        costs = [
            {"start": start, "end": end, "cost": cost, "place": place}
            for start in STATES
            for end, (cost, place) in _forward(_letters(piece), {start: (0, 0)}).items()
        ]
        at = [0, len(piece) - 1]
        row = piece.select(["task", "id"]).slice(0, 1)
        turns = [piece.column("turn")[i].as_py() for i in at]
        initials = "".join((piece.column("role")[i].as_py() + " ")[0] for i in at)
        state = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("place", pa.int32())])
        yield pa.RecordBatch.from_arrays(
            [
                row.column("task").combine_chunks(), row.column("id").combine_chunks(),
                pa.array([turns], pa.list_(pa.int64())), pa.array([initials]), pa.array([costs], pa.list_(state)),
            ],
            ["task", "id", "turns", "initials", "costs"],
        )


def _shared(ends: DataFrame) -> dict[tuple, tuple[int, int, bool, int, int]]:
    """Pieces of conversations that lie in several tasks, by task and id; at most two rows a task are gathered.

    For each: first and last state, whether it is the last piece, and what it shares with the piece before:
    unlike neighbours and a turn number.
    """
    by_id: dict = {}
    for row in ends.collect():
        by_id.setdefault(row.id, []).append(row)
    found = {}
    for pieces in by_id.values():
        pieces.sort(key=lambda row: row.task)
        if len(pieces) < 2:
            continue
        costs = [{s: {c.end: (c.cost, c.place) for c in row.costs if c.start == s} for s in STATES} for row in pieces]
        for i, (row, (start, end)) in enumerate(zip(pieces, _join_pieces(costs))):
            earlier = pieces[i - 1] if i else None
            unlike = _unlike(earlier.initials[1] + row.initials[0]) if earlier else 0
            same = int(earlier is not None and row.turns[0] is not None and earlier.turns[1] == row.turns[0])
            found[row.task, row.id] = (start, end, i == len(pieces) - 1, unlike, same)
    return found


def _mended(piece: pa.Table, edits: list[str], state: int, tail: str) -> tuple[int, list[dict]]:
    """Cost of the edits and the turns that they leave."""
    cost, turns = 0, []
    for letters, letter, role, text in zip(
        [*edits, tail], [*_letters(piece), ""], [*piece.column("role").to_pylist(), ""], [*piece.column("text").to_pylist(), ""]
    ):
        for edit in letters:
            if edit == "D":
                cost += 3
                continue
            cost += (edit != "K") * 2 + (edit != "I" and letter.isupper())
            turns.append({"role": role if edit == "K" else DUE[state], "text": "" if edit == "I" else text})
            state = SYSTEM if edit == "K" and letter.lower() == "s" else AFTER[state]
    return cost, turns


_COUNTS = ("distinct_turns", "blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _repaired(shared: dict):
    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            task, key = piece.column("task")[0].as_py(), piece.column("id")[0].as_py()
            letters = _letters(piece)
            whole = (START, None, True, 0, 0)
            start, end, last, unlike, same = shared.get((task, key), whole)
            if end is None:
                end = _end(_forward(letters, {start: (0, 0)}))
            edits = (_short_edits if len(letters) <= 64 else _edits)(letters, start, end)
            cost, turns = _mended(piece, edits, start, TAILS[end][1] if last else "")
            numbers = [n for n in piece.column("turn").to_pylist() if n is not None]
            faults = piece.column("fault").to_pylist()
            initials = "".join((role + " ")[0] for role in piece.column("role").to_pylist())
            row = {
                "task": task, "id": key, "cut": (task, key) in shared,
                "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
                "distinct_turns": len(set(numbers)) - same,
                **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                "illegal": _unlike(initials) + unlike, "cost": cost,
                "audit": "".join(edits) + (TAILS[end][1] if last else ""),
            }
            kinds = {"task": pa.int32(), "id": piece.schema.field("id").type, "cut": pa.bool_(), "audit": pa.string()}
            columns = [pa.array([value], kinds.get(name, pa.int64())) for name, value in row.items()]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([turns], _TURNS)], [*row, "turns"])

    return repaired


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (the id, ``turn``, ``role``, ``text``), with its faults and its repair.

    Columns: the id; ``first_turn``, ``last_turn`` and ``distinct_turns`` (of the turn numbers that are not null); the
    number of ``blank``, ``duplicate`` and ``truncated`` turns, each turn counted for its first fault; ``illegal``
    (neighbouring roles that may not follow one another); ``cost``; ``audit``, the letters of the edits in order; and
    ``turns``, the repaired conversation.
    """
    kind = dict(turns.dtypes)[id_column]
    told = lambda column: F.coalesce(F.col(column), F.lit(" ")).alias(column)
    rows = turns.select(F.col(id_column).alias("id"), F.col("turn").cast("long").alias("turn"), told("role"), told("text"))
    before = Window.partitionBy("id", "role", F.sha2("text", 256)).orderBy("turn")
    end = F.regexp_extract("text", f"([^{_SPACE}])[{_SPACE}]*+\\z", 1)
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank")
        .when(F.row_number().over(before) > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
    )
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise(OTHER)
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.upper(initial))
        .otherwise(initial)
    )
    # of equal turns the one that repeats no other comes first
    order = ["id", "turn", "role", "text", F.coalesce(F.col("fault") == "duplicate", F.lit(False))]
    ranged = rows.withColumn("fault", fault).withColumn("letter", letter).repartitionByRange(*order)
    placed = materialize(ranged.sortWithinPartitions(*order).withColumn("task", F.spark_partition_id()))

    shared = _shared(placed.mapInArrow(_ends, _SUMMARY.format(id=kind)))
    numbers = ", ".join(f"{name} long" for name in ("first_turn", "last_turn", *_COUNTS))
    columns = f"task int, id {kind}, cut boolean, {numbers}, audit string, turns array<struct<role:string,text:string>>"
    pieces = materialize(placed.mapInArrow(_repaired(shared), columns))

    result = ["id", "first_turn", "last_turn", *_COUNTS, "audit", "turns"]
    in_order = F.sort_array(F.collect_list(F.struct("task", "audit", "turns")))
    joined = pieces.where("cut").groupBy("id").agg(
        F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"),
        *[F.sum(name).alias(name) for name in _COUNTS], in_order.alias("parts"),
    )
    joined = joined.withColumn("audit", F.array_join("parts.audit", "")).withColumn("turns", F.flatten("parts.turns"))
    return pieces.where("NOT cut").select(*result).union(joined.select(*result)).withColumnRenamed("id", id_column)
