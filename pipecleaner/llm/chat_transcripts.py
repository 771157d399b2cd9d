"""Recovery of speakers in plain-text transcripts by a hidden Markov model.

Every line of a transcript is in one of two states per role: it opens a turn
or continues one.  What is seen of a line is its speaker marker ("Human:",
"[assistant]", "A:" and the like), whether a blank line precedes it and
whether it is long.  ``fit_roles`` counts states, steps and features over
labelled transcripts; ``parse_transcripts`` finds the likeliest states of a
whole transcript (Viterbi) and renders its turns in one canonical form.

Blank lines inside a turn are part of its text.  Text that looks like the
form's own markers is escaped: ``<|`` becomes ``<\\|``, and each backslash
already there is kept with one more (``plain`` reverses it).

A null or blank text has no turns.  Rows are parsed one by one, whatever
their ids, and lines before the first opening belong to the first turn.
Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Words that name a speaker, by role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "customer", "me", "q"),
    "assistant": ("assistant", "ai", "bot", "answer", "agent", "model", "a"),
}
LONG_LINE = 200
EXPECTED = 5  # lines with the right marker that the model starts from
TURN = "<|{role}|>\n{text}\n<|end|>\n"

_NAMES = {name: i for i, role in enumerate(ROLES) for name in SPEAKERS[role]}
# a name in closed brackets, or before a colon; "a)" numbers a list
_NAME = "(?:" + "|".join(_NAMES) + ")"
_MARKER = re.compile(
    rf"^\s*(?:\[\s*{_NAME}\s*\]\s*:?|<\s*{_NAME}\s*>\s*:?|\(\s*{_NAME}\s*\)\s*:?|[*#\s]*{_NAME}[*\s]*:\**)\s*", re.IGNORECASE
)
_LETTERS = re.compile("[a-z]+")
_STATES, _FEATURES = 2 * len(ROLES), 4 * (len(ROLES) + 1)


class RoleModel(NamedTuple):
    """Log probabilities: first state, state after state, feature in state."""

    first: np.ndarray
    step: np.ndarray
    feature: np.ndarray


def escaped(text: str) -> str:
    """Text that holds none of the canonical form's markers."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def plain(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def line_features(text: str) -> tuple[list[tuple[str, str]], np.ndarray]:
    """The lines that are not blank, each with the blank lines before it, and a feature number for each."""
    lines, features, blank = [], [], ""
    for line in text.split("\n"):
        if line.strip():
            marker = _MARKER.match(line)
            speaker = _NAMES[_LETTERS.search(marker[0].lower())[0]] + 1 if marker else 0
            apart = not lines or bool(blank)  # nothing precedes the first line either
            lines.append((blank, line))
            features.append(4 * speaker + 2 * apart + (len(line) > LONG_LINE))
            blank = ""
        else:
            blank += line + "\n"
    return lines, np.array(features, np.int64)


def fit_roles(transcripts: DataFrame) -> RoleModel:
    """A model from transcripts with ``text`` and ``turns`` (role and number of lines that are not blank).

    Transcripts in which others than ``ROLES`` speak, or whose lines don't add up, are left out.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = []
            for text, turns in zip(batch["text"], batch["turns"]):
                features = line_features(text or "")[1]
                if turns is None or any(t["role"] not in ROLES for t in turns):
                    continue
                states = [2 * ROLES.index(t["role"]) + (i > 0) for t in turns for i in range(t["lines"])]
                if states and len(states) == len(features):
                    seen += [("first", states[0], 0), *(("step", a, b) for a, b in zip(states, states[1:]))]
                    seen += [("feature", state, feature) for state, feature in zip(states, features)]
            yield pd.DataFrame(seen, columns=["kind", "state", "to"]).value_counts().reset_index(name="n")

    counted = transcripts.select("text", "turns").mapInPandas(count, "kind string, state int, to int, n long")
    tables = {
        "first": np.full((_STATES, 1), 0.1),
        "step": np.full((_STATES, _STATES), 0.1),
        "feature": np.full((_STATES, _FEATURES), 0.1),
    }
    for row in counted.groupBy("kind", "state", "to").agg(F.sum("n").alias("n")).collect():
        tables[row.kind][row.state, row.to] += row.n
    first = tables["first"][:, 0]
    share = lambda table: np.log(table / table.sum(axis=1, keepdims=True))
    # marker and shape of a line are counted apart, so that a marker counts on a line of any shape
    seen = tables["feature"].reshape(_STATES, -1, 4)
    markers = seen.sum(axis=2)
    for role in range(len(ROLES)):  # what is expected of a role that was never seen
        markers[2 * role, role + 1] += EXPECTED
        markers[2 * role + 1, 0] += EXPECTED
    marker, shape = share(markers), share(seen.sum(axis=1))
    feature = (marker[:, :, None] + shape[:, None, :]).reshape(_STATES, _FEATURES)
    return RoleModel(np.log(first / first.sum()), share(tables["step"]), feature)


def likeliest_states(features: np.ndarray, model: RoleModel) -> np.ndarray:
    """The best sequence of states for a sequence of features."""
    score = model.first + model.feature[:, features[0]]
    back = np.zeros((len(features), _STATES), np.int8)
    for i, feature in enumerate(features[1:], 1):
        reached = score[:, None] + model.step
        back[i] = reached.argmax(axis=0)
        score = reached.max(axis=0) + model.feature[:, feature]
    states = np.zeros(len(features), np.int64)
    states[-1] = score.argmax()
    for i in range(len(features) - 1, 0, -1):
        states[i - 1] = back[i, states[i]]
    return states


def _turns(text: str | None, model: RoleModel) -> list[dict[str, str]]:
    lines, features = line_features(text or "")
    turns: list[dict[str, str]] = []
    for (blank, line), state in zip(lines, likeliest_states(features, model) if lines else []):
        if state % 2 == 0 or not turns:
            turns.append({"role": ROLES[state // 2], "text": _MARKER.sub("", line, count=1)})
        else:
            turns[-1]["text"] += "\n" + blank + line
    for turn in turns:  # a marker may stand on a line of its own
        turn["text"] = turn["text"].lstrip("\n")
    return turns


def _parser(model: RoleModel) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [_turns(text, model) for text in batch["text"]]
            chat = ["".join(TURN.format(role=turn["role"], text=escaped(turn["text"])) for turn in found) for found in turns]
            yield pd.DataFrame({"id": batch["id"], "turns": turns, "chat": chat})

    return parse


def parse_transcripts(
    transcripts: DataFrame, model: RoleModel, id_column: str = "conv_id", text_column: str = "text"
) -> DataFrame:
    """One row per transcript: id, ``turns`` (role and text) and ``chat``, the canonical rendering."""
    rows = transcripts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInPandas(_parser(model), f"id {kind}, turns array<struct<role:string,text:string>>, chat string")
    return out.withColumnRenamed("id", id_column)
