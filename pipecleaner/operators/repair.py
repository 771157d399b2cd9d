"""Read pipe-delimited export files whose records are broken by stray newlines.

An export file is pipe-separated, has a header row, ends every line with a
pipe and uses no quoting.  When a cell contains a typed newline the record
is split over several physical lines.  Repair follows one sequential rule:
starting from the line after the header, a record takes the next line and
keeps appending lines (with no separator) until it holds more than ``E``
pipes, or at least ``E`` pipes and ends in a pipe, or the file ends.  ``E``
is inferred per file from the header and the body lines that end in a pipe.

Files arrive as rows ``(batch_id, dataset, file_name, line_no, line)``: a
file is ``(batch_id, file_name)`` and its text is its distinct lines in
``line_no`` order joined by LF.  Nothing here collects a file into one task:
line positions come from a blocked prefix sum and the repair rule runs as a
parallel state-machine scan (:mod:`pipecleaner.operators.scan`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecleaner.functions.text import UNICODE_WHITE_SPACE_CHARS, scrub_where_needed
from pipecleaner.session import materialize
from pipecleaner.operators.scan import DEFAULT_BLOCK, DEFAULT_FANOUTS, LAST_ORDER, exclusive_prefix_sum, fsm_block_entries, in_blocks, join_spread

FILE_KEY = ("batch_id", "file_name")
MARKER_FILE = "Last_update.csv"

# Characters a line reader breaks on besides LF (CRLF counts as one break):
# CR, VT, FF, U+001C, U+001D, U+001E, U+0085, U+2028, U+2029.
LINE_BREAK_CLASS = "[\\r\\x0B\\f\\x1C\\x1D\\x1E\\x85\\u2028\\u2029]"
# Anything but the usual characters; a line without it has no break and need not be split.
UNUSUAL_CHARACTER = "[^ -~\\t\\xA0-\\u2027\\u202A-\\x{10FFFF}]"

# Whitespace removed when a line or record is right-trimmed: the Unicode
# whitespace set of Python's str.rstrip, which includes U+001C..U+001F.
TRAILING_WHITESPACE = UNICODE_WHITE_SPACE_CHARS + "\x1c\x1d\x1e\x1f"

DELIMITER = "|"


def scan_lines(export_lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Split every file into logical lines, numbered by ``pos`` from 0.

    A physical line is cut at every extra break character.  A CR at the end
    of a physical line joins the LF that follows it into one break, and a
    break at the very end of the file adds no empty line.
    """
    whole = ~F.col("line").rlike(UNUSUAL_CHARACTER)
    cut = F.split(F.col("line"), LINE_BREAK_CLASS, -1)
    pieces = F.when(whole, F.array("line")).otherwise(cut)
    count = F.when(whole, 1).otherwise(F.size(cut) - F.when(F.col("line").endswith("\r"), 1).otherwise(0))
    numbered = export_lines.select("batch_id", "dataset", "file_name", "line_no", "line", count.alias("_n"))
    # re-sent copies of a line count once
    place = [*FILE_KEY, "_blk", "line_no"]
    blocks = in_blocks(numbered, FILE_KEY, "line_no", block_size).dropDuplicates(place)
    numbers = in_blocks(numbered.select(*FILE_KEY, "line_no", "_n"), FILE_KEY, "line_no", block_size).dropDuplicates(place)
    p = exclusive_prefix_sum(blocks, numbers, FILE_KEY, "line_no", "_n", "_start", "_last").withColumn("_pieces", pieces)
    # no line follows the last one, so its own empty piece moves no other line
    at_end = (F.col("line_no") == F.col("_last")) & ~F.col("line").endswith("\r")
    empty = F.when(at_end & (F.element_at("_pieces", -1) == ""), 1).otherwise(0)
    out = p.select(
        "batch_id", "dataset", "file_name", "_start",
        F.posexplode(F.slice("_pieces", 1, F.col("_n") - empty)).alias("_k", "line"),
    )
    return out.select(
        "batch_id", "dataset", "file_name", (F.col("_start") + F.col("_k")).cast("int").alias("pos"), "line"
    )


def pipe_count(c: Column) -> Column:
    return (F.char_length(c) - F.char_length(F.replace(c, F.lit(DELIMITER), F.lit("")))).cast("int")


def ends_with_pipe(c: Column) -> Column:
    return c.endswith(DELIMITER) | F.rtrim(c, F.lit(TRAILING_WHITESPACE)).endswith(DELIMITER)


def line_shape(lines: DataFrame) -> DataFrame:
    """Add ``pipes`` and ``ends_with_pipe`` (after right-trimming whitespace)."""
    return lines.withColumn("pipes", pipe_count(F.col("line"))).withColumn(
        "ends_with_pipe", ends_with_pipe(F.col("line"))
    )


def infer_delimiter_count(shaped: DataFrame) -> DataFrame:
    """Per file: the header's pipes and the expected pipes of a complete record.

    Of the body lines that end in a pipe, only those with the header's count
    or one more are evidence; the largest such count wins, so one line with
    an extra pipe raises the expectation for the whole file.  The file's last
    position is added as ``LAST_ORDER``.
    """
    agg = shaped.groupBy(*FILE_KEY).agg(
        F.max(F.when(F.col("pos") == 0, F.col("pipes"))).alias("header_pipes"),
        F.collect_set(F.when((F.col("pos") > 0) & F.col("ends_with_pipe"), F.col("pipes"))).alias("_seen"),
        F.max("pos").alias(LAST_ORDER),
    )
    bump = F.when(F.array_contains("_seen", F.col("header_pipes") + 1), 1).otherwise(0)
    return agg.select(*FILE_KEY, "header_pipes", (F.col("header_pipes") + bump).cast("int").alias("expected"), LAST_ORDER)


def _repair_step(state: Column, it: Column) -> tuple[Column, Column]:
    """One line of the repair rule as a state machine.

    State 0 means no record is open; state ``c + 1`` means an open record
    holding ``c`` pipes (``c <= E``).  A line adds its pipes; the record
    closes when it holds more than ``E`` pipes, or at least ``E`` and the
    line ends in a pipe.  A line entering state 0 starts a record (event 1).
    """
    held = F.when(state == 0, F.lit(0)).otherwise(state - 1) + it["k"]
    closes = (held > it["e"]) | ((held >= it["e"]) & it["f"])
    nxt = F.when(closes, F.lit(0)).otherwise(held + 1).cast("int")
    starts = F.when(state == 0, F.lit(1)).otherwise(F.lit(0))
    return nxt, starts


def _last_order(per_file: DataFrame) -> list[str]:
    return [c for c in per_file.columns if c == LAST_ORDER]


def record_fragments(shaped: DataFrame, expected: DataFrame, fanouts: Sequence[int] = DEFAULT_FANOUTS) -> DataFrame:
    """The records behind the header, cut where the scan's blocks end."""
    per_file = expected.select(*FILE_KEY, "expected", *_last_order(expected))
    body = join_spread(shaped.where(F.col("pos") > 0), per_file, FILE_KEY, "pos").select(
        "batch_id", "dataset", "file_name",
        (F.col("pos") - 1).alias("_i"),
        (F.col("expected") + 2).alias("_m"),
        F.col("pipes").alias("k"), F.col("ends_with_pipe").alias("f"), F.col("expected").alias("e"),
        "pos", "line",
        # such a line closes the record it belongs to, however many pipes that held before
        ((F.col("pipes") > F.col("expected")) | ((F.col("pipes") >= F.col("expected")) & F.col("ends_with_pipe"))).alias("z"),
    )
    keys = ["batch_id", "dataset", "file_name"]
    blocks = fsm_block_entries(body, keys, "_i", "_m", ["k", "f", "e", "pos", "line", "z"], _repair_step, fanouts=fanouts, resets="z")
    fragments = _fragments(F.col("items"), F.col("entry_state"), F.col("events_before"))
    return blocks.select(*keys, F.explode(fragments).alias("_g")).select(*keys, "_g.*")


def reassemble_records(
    lines: DataFrame, expected: DataFrame | None = None, fanouts: Sequence[int] | None = None
) -> DataFrame:
    """Rejoin broken records; one row per record, record 0 being the header.

    ``lines`` are logical lines (``scan_lines``).  ``expected`` optionally
    overrides the inferred pipe count per file (columns ``batch_id,
    file_name, expected``).  Returns ``batch_id, dataset, file_name,
    record_no, first_pos, last_pos, text``; headers also have ``LAST_ORDER``,
    if ``expected`` has it.  ``fanouts`` sets the scan's block sizes.
    """
    fanouts = fanouts or DEFAULT_FANOUTS
    shaped = line_shape(lines)
    if expected is None:
        expected = infer_delimiter_count(shaped)
    known = expected.select(*FILE_KEY, *_last_order(expected))
    header = lines.where(F.col("pos") == 0).join(known, list(FILE_KEY)).select(
        "batch_id", "dataset", "file_name", F.lit(0).alias("record_no"),
        F.col("pos").alias("first_pos"), F.col("pos").alias("last_pos"), F.col("line").alias("text"),
        *_last_order(known),
    )
    keys = ["batch_id", "dataset", "file_name"]
    # written once, as whole and cut records are taken from it apart
    frags = materialize(record_fragments(shaped, expected, fanouts))
    # A fragment that starts its record and ends where the record closes is
    # a whole record; only fragments cut by a block edge are shuffled.
    whole = F.col("opens") & F.col("closes")
    complete = frags.where(whole).select(*keys, "record_no", "first_pos", "last_pos", "text")
    pieces = frags.where(~whole).groupBy(*keys, "record_no").agg(
        F.min("first_pos").alias("first_pos"),
        F.max("last_pos").alias("last_pos"),
        F.array_sort(F.collect_list(F.struct("first_pos", "text"))).alias("_parts"),
    )
    merged = pieces.select(
        *keys, "record_no", "first_pos", "last_pos",
        F.array_join(F.transform("_parts", lambda x: x["text"]), "").alias("text"),
    )
    return header.unionByName(complete.unionByName(merged), allowMissingColumns=True)


_FRAGMENT = "struct<record_no:int,first_pos:int,last_pos:int,text:string,opens:boolean,closes:boolean>"


def _fragments(lines: Column, state: Column, records: Column) -> Column:
    """Cut a block's lines into per-record fragments, in one pass from the block's entry state.

    ``records`` is the number of records that start before the block.
    Consecutive lines of the same record form one fragment; ``opens`` says
    the fragment holds its record's first line and ``closes`` that its last
    line closes the record.
    """
    def finished(acc: Column) -> Column:
        cur = acc["cur"]
        whole = F.struct(*[cur[name].alias(name) for name in ("record_no", "first_pos", "last_pos", "text", "opens")],
                         (acc["st"] == 0).alias("closes"))
        return F.concat(acc["out"], F.array(whole))

    def advance(acc: Column, it: Column) -> Column:
        st, cur = acc["st"], acc["cur"]
        opens = st == 0
        fresh = opens | cur.isNull()
        begun = F.struct(
            (acc["n"] + F.when(opens, 1).otherwise(0)).cast("int").alias("record_no"), it["pos"].alias("first_pos"),
            it["pos"].alias("last_pos"), it["line"].alias("text"), opens.alias("opens"),
        )
        grown = F.struct(
            cur["record_no"].alias("record_no"), cur["first_pos"].alias("first_pos"),
            it["pos"].alias("last_pos"), F.concat(cur["text"], it["line"]).alias("text"), cur["opens"].alias("opens"),
        )
        return F.struct(
            F.when(it["z"], F.lit(0)).otherwise(_repair_step(st, it)[0]).alias("st"),
            F.when(opens, acc["n"] + 1).otherwise(acc["n"]).alias("n"),
            F.when(fresh, begun).otherwise(grown).alias("cur"),
            F.when(fresh & cur.isNotNull(), finished(acc)).otherwise(acc["out"]).alias("out"),
        )

    init = F.struct(
        state.alias("st"), records.alias("n"),
        F.lit(None).cast("struct<record_no:int,first_pos:int,last_pos:int,text:string,opens:boolean>").alias("cur"),
        F.array().cast(f"array<{_FRAGMENT}>").alias("out"),
    )
    return F.aggregate(lines, init, advance, finished)


def strip_terminator_text(c: Column) -> Column:
    """Right-trim whitespace, then remove exactly one trailing pipe."""
    t = F.rtrim(c, F.lit(TRAILING_WHITESPACE))
    shorter = lambda text: text.substr(F.lit(1), F.char_length(text) - 1)
    return F.when(c.endswith(DELIMITER), shorter(c)).when(t.endswith(DELIMITER), shorter(t)).otherwise(t)


def strip_terminator(records: DataFrame) -> DataFrame:
    """Records with their trailing whitespace and one terminating pipe removed."""
    return records.withColumn("text", strip_terminator_text(F.col("text")))


def header_fields(stripped: DataFrame) -> DataFrame:
    """Per file: the header's field names (record 0 split on the delimiter)."""
    return stripped.where(F.col("record_no") == 0).select(
        *FILE_KEY, F.split(F.col("text"), "\\|", -1).alias("header"), *_last_order(stripped)
    )


def data_records(stripped: DataFrame) -> DataFrame:
    """The records that hold data: all but the header and empty ones."""
    return stripped.where((F.col("record_no") > 0) & (F.col("text") != ""))


def parse_delimited(stripped: DataFrame) -> DataFrame:
    """Split every non-empty data record into as many cells as the header has.

    Surplus fields are dropped, missing fields are null and empty fields are
    null.  Quotes are ordinary characters and nothing is trimmed.
    """
    headers = header_fields(stripped).withColumn("_nh", F.size("header"))
    body = join_spread(data_records(stripped), headers, FILE_KEY, "record_no")
    padded = F.concat(F.split(F.col("text"), "\\|", -1), F.array_repeat(F.lit(""), F.col("_nh")))
    cells = F.transform(F.slice(padded, F.lit(1), F.col("_nh")), lambda cell: F.nullif(cell, F.lit("")))
    return body.select("batch_id", "dataset", "file_name", "record_no", cells.alias("cells"))


def truncated_records(stripped: DataFrame) -> DataFrame:
    """Data records with more fields than their header, and the dropped surplus."""
    headers = stripped.where(F.col("record_no") == 0).select(
        *FILE_KEY, (pipe_count(F.col("text")) + 1).alias("header_fields"), *_last_order(stripped)
    )
    body = join_spread(data_records(stripped), headers, FILE_KEY, "record_no").withColumn("fields", pipe_count(F.col("text")) + 1)
    over = body.where(F.col("fields") > F.col("header_fields"))
    surplus = F.slice(
        F.split(F.col("text"), "\\|", -1), F.col("header_fields") + 1, F.col("fields") - F.col("header_fields")
    )
    return over.select(
        *FILE_KEY, "record_no", F.col("fields").cast("int").alias("fields"),
        F.col("header_fields").cast("int").alias("header_fields"), F.array_join(surplus, DELIMITER).alias("dropped"),
    )


def clean_cells(parsed: DataFrame) -> DataFrame:
    """Scrub every cell once (null becomes '')."""
    return parsed.withColumn("cells", F.transform("cells", scrub_where_needed))


def read_export(export_lines: DataFrame, fanouts: Sequence[int] | None = None) -> DataFrame:
    """Repaired, parsed and scrubbed data records of every export file.

    The version marker file is not a table and is skipped.  Returns
    ``batch_id, dataset, file_name, record_no, cells``.
    """
    tables = export_lines.where(F.col("file_name") != MARKER_FILE)
    lines = materialize(scan_lines(tables))
    stripped = materialize(strip_terminator(reassemble_records(lines, fanouts=fanouts)))
    return clean_cells(parse_delimited(stripped))
