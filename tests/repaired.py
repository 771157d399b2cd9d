"""Repaired records of export lines, checked against the properties that define them."""

import collections
from pipecleaner.operators import repair


def complete(text, expected):
    """Whether a record with this text takes no further line."""
    pipes = text.count("|")
    return pipes > expected or (pipes == expected and text.rstrip().endswith("|"))


def check_records(lines, records, expected):
    """Fail unless ``records`` (first line, last line, text) are the repair of a file's ``lines``."""
    assert [i for first, last, _ in records for i in range(first, last + 1)] == list(range(len(lines)))
    assert all(text == "".join(lines[first : last + 1]) for first, last, text in records)
    assert records[0][:2] == (0, 0)
    for first, last, text in records[1:]:
        assert last == len(lines) - 1 or complete(text, expected)
        assert not any(complete("".join(lines[first:stop]), expected) for stop in range(first + 1, last + 1))


def expected_count(lines):
    """Pipes of the header, or one more if some later line has that many and a closing pipe."""
    more = lines[0].count("|") + 1
    return more - (not any(line.count("|") == more and line.rstrip().endswith("|") for line in lines[1:]))
