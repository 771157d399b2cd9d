"""Column expressions that scrub HTML and typographic noise out of text.

The ten steps below run in a fixed order, and the order is observable: for
example entities are decoded before tags are stripped, so ``&lt;b&gt;`` stays
encoded while ``&amp;nbsp;`` turns into a space.  Every step is a plain
``Column -> Column`` function built from Spark's own string functions, so a
scrub of many columns stays inside whole-stage code generation.

The regular expressions are written for Java's backtracking engine.  The
naive patterns (``<[^>]+>`` and ``[ \\t]+\\n``) are quadratic on long runs of
``<`` or blanks; the forms used here match the same text in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, written as a Java regex character class body.
# U+001C..U+001F are deliberately absent: they are not White_Space.
UNICODE_WHITE_SPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
)

# The same White_Space set as literal characters, for trim functions.
UNICODE_WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters removed from both ends by the final scrub step.  After the
# non-ASCII step only these ASCII White_Space characters can remain.
ASCII_EDGE_WHITESPACE = " \t\n\x0b\x0c\r"

# HTML entities decoded by the scrub, in the order they are applied.
ENTITY_REPLACEMENTS = (
    ("&amp;", "&"),
    ("&nbsp;", " "),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&#39;", "'"),
)

# Typographic characters and the ASCII text that replaces each of them.
PUNCTUATION_REPLACEMENTS = (
    ("\u2018", "'"),
    ("\u2019", "'"),
    ("\u201a", "'"),
    ("\u201b", "'"),
    ("\u201c", '"'),
    ("\u201d", '"'),
    ("\u201e", '"'),
    ("\u201f", '"'),
    ("\u2013", "-"),
    ("\u2014", "-"),
    ("\u2212", "-"),
    ("\u00a0", " "),
    ("\u2026", "..."),
    ("\u2022", "*"),
    ("\u00b7", "-"),
    ("\u00d7", "x"),
    ("\u00f7", "/"),
)

# <br>, <br/>, <br /> in any letter case, with any White_Space before the slash.
BR_TAG_PATTERN = "<[bB][rR][" + UNICODE_WHITE_SPACE_CLASS + "]*/?>"

# A tag is '<', one or more non-'>' characters, then '>'.  The second branch
# swallows an unclosed '<' and the rest of the text (and puts it back through
# $1), so the engine never rescans a long run of '<' that has no '>' after it.
TAG_PATTERN = "<[^>]++>|(<[^>]*+\\z)"

# A run of spaces and tabs right before LF.  The look-behind starts the match
# only at the first blank of a run and the possessive run never backtracks.
BLANKS_BEFORE_NEWLINE_PATTERN = "(?<![ \\t])[ \\t]++\\n"
BLANKS_AFTER_NEWLINE_PATTERN = "\\n[ \\t]++"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_blank(c: Column | str) -> Column:
    """Missing text becomes the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def decode_entities(c: Column | str) -> Column:
    """Decode the five supported entities, one full pass each, in order."""
    out = _col(c)
    for entity, text in ENTITY_REPLACEMENTS:
        out = F.replace(out, F.lit(entity), F.lit(text))
    return out


def br_to_newline(c: Column | str) -> Column:
    """Turn attribute-free ``<br>`` tags into LF."""
    return F.regexp_replace(_col(c), BR_TAG_PATTERN, "\n")


def strip_tags(c: Column | str) -> Column:
    """Delete everything shaped like a tag; the text between tags stays."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "$1")


def normalize_punctuation(c: Column | str) -> Column:
    """Map the seventeen typographic characters to ASCII look-alikes."""
    single = [(src, dst) for src, dst in PUNCTUATION_REPLACEMENTS if len(dst) == 1]
    multi = [(src, dst) for src, dst in PUNCTUATION_REPLACEMENTS if len(dst) != 1]
    out = _col(c)
    for src, dst in multi:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.translate(out, "".join(s for s, _ in single), "".join(d for _, d in single))


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every character above U+007F (accents vanish, not folded)."""
    return F.regexp_replace(_col(c), "[^\\x00-\\x7F]+", "")


def normalize_newlines(c: Column | str) -> Column:
    """CRLF and lone CR become LF."""
    return F.regexp_replace(_col(c), "\\r\\n?", "\n")


def trim_line_edges(c: Column | str) -> Column:
    """Remove spaces and tabs before, then after, every LF."""
    out = F.regexp_replace(_col(c), BLANKS_BEFORE_NEWLINE_PATTERN, "\n")
    return F.regexp_replace(out, BLANKS_AFTER_NEWLINE_PATTERN, "\n")


def collapse_blank_lines(c: Column | str) -> Column:
    """Three or more LF in a row become exactly two."""
    return F.regexp_replace(_col(c), "\\n{3,}", "\n\n")


def trim_edges(c: Column | str) -> Column:
    """Trim Unicode White_Space from both ends of a text."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE_CHARS))


# The scrub steps in the order the scrub applies them.
SCRUB_STEPS = (
    fill_blank,
    decode_entities,
    br_to_newline,
    strip_tags,
    normalize_punctuation,
    strip_non_ascii,
    normalize_newlines,
    trim_line_edges,
    collapse_blank_lines,
    trim_edges,
)


def scrub_text(c: Column | str) -> Column:
    """All ten scrub steps in order; the result is ASCII and never null.

    The final trim only has ASCII left to look at, so it uses the ASCII
    members of White_Space, which keeps the step a simple ``btrim``.
    """
    out = _col(c)
    for step in SCRUB_STEPS[:-1]:
        out = step(out)
    return F.btrim(out, F.lit(ASCII_EDGE_WHITESPACE))


# Text without markup or anything but printable ASCII: the scrub changes at most its edges.
PLAIN_PATTERN = "\\A[ -%'-;=-~]*+\\z"
ASCII_PATTERN = "\\A[\\x00-\\x7F]*+\\z"
# What a text must hold for a step to change it.
STEP_MARKS = {
    decode_entities: ("&",),
    br_to_newline: ("<",),
    strip_tags: ("<",),
    normalize_newlines: ("\r",),
    trim_line_edges: (" \n", "\t\n", "\n ", "\n\t"),
    collapse_blank_lines: ("\n\n\n",),
}


def _where_marked(c: Column, step: Callable[[Column], Column]) -> Column:
    """``step`` of the texts that hold one of its marks; ``c`` is computed once."""
    marked = lambda text: reduce(or_, [text.contains(mark) for mark in STEP_MARKS[step]])
    return F.transform(F.array(c), lambda text: F.when(marked(text), step(text)).otherwise(text))[0]


def scrub_where_needed(c: Column | str) -> Column:
    """The same result as ``scrub_text``, without the steps that a text gives nothing to do.

    Missing and plain texts are only looked at, ASCII texts skip the steps for other characters, and the other
    steps are left out where what they look for is not in the text.
    """
    text = _col(c)
    ascii_only = scrubbed = text
    for step in SCRUB_STEPS[1:-1]:
        if step in STEP_MARKS:
            ascii_only, scrubbed = _where_marked(ascii_only, step), _where_marked(scrubbed, step)
        else:
            scrubbed = step(scrubbed)
    return (
        F.when(text.isNull(), F.lit(""))
        .when(text.rlike(PLAIN_PATTERN), F.trim(text))
        .when(text.rlike(ASCII_PATTERN), F.btrim(ascii_only, F.lit(ASCII_EDGE_WHITESPACE)))
        .otherwise(F.btrim(scrubbed, F.lit(ASCII_EDGE_WHITESPACE)))
    )
