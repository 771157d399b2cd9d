"""Column-level table operators: map a function over columns, project by contract."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecleaner.functions.text import scrub_text


def map_columns(
    df: DataFrame, columns: Sequence[str], fn: Callable[[Column], Column] = scrub_text
) -> DataFrame:
    """Apply ``fn`` in place to each listed column; unknown names are ignored.

    One ``withColumns`` keeps all expressions in a single projection.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: fn(F.col(c)) for c in present})


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required names absent from ``df``, compared exactly (case matters)."""
    have = set(df.columns)
    return [c for c in required if c not in have]


def project_contract(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Keep the required columns in the required order.

    Spark resolves names case-insensitively by default, so the names are
    checked exactly first and a re-cased column counts as missing.
    """
    absent = missing_columns(df, required)
    if absent:
        raise ValueError(f"missing required columns: {absent}")
    return df.select(*[F.col(f"`{c}`") for c in required])
