"""Small formatting expressions shared by the catalog and the sync state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of a run time in the sync state: whole seconds, no zone.
RUN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def id_to_string(rank: Column | str, offset: int) -> Column:
    """Decimal text of ``offset + rank``: no sign, no padding."""
    r = F.col(rank) if isinstance(rank, str) else rank
    return (r.cast("long") + F.lit(offset)).cast("string")


def format_run_time(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, dropping the fraction.

    Casting to ``timestamp_ntz`` gives the wall clock of the session time
    zone; converting that wall clock to UTC makes the text independent of
    the session setting.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), t.cast("timestamp").cast("timestamp_ntz"))
    return F.date_format(wall, RUN_TIME_FORMAT)


def parse_run_time(text: Column | str) -> Column:
    """The instant a run time text in UTC names; null when it does not parse.

    The inverse of ``format_run_time``, independent of the session time zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    wall = F.try_to_timestamp(t, F.lit(RUN_TIME_FORMAT)).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")
