"""Words of whole texts as 64-bit hashes, for Arrow batches.

A word is a run of bytes other than space, tab, LF, VT, FF and CR.  Hashes
depend on the word alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``count`` numbers each, in one array."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def slices(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of bounded text size; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text)
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1].astype(np.int64)
        start = 0
        while start < len(column):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(texts: pa.StringArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and offsets: text i has ``hashes[offsets[i]:offsets[i + 1]]``.

    A null text has no words.  ``lower`` folds A-Z only.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    if ends[-1] == ends[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    starts = np.flatnonzero(first)
    letters = (_LOWER[data] if lower else data)[inside].astype(np.uint64) + np.uint64(1)
    at = np.flatnonzero(first[inside])
    lengths = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # multilinear hashing: each place in a word has its own random odd factor
    factor = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    sums = np.add.reduceat(letters * factor[place], at)
    return mix(sums + lengths.astype(np.uint64)), np.searchsorted(starts, ends)


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of ``width`` words from every position of ``words``."""
    base, n = np.uint64(0x9E3779B97F4A7C15), len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, width):
        total *= base
        total += words[i : i + n]
    return mix(total)


def shingles(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` consecutive words per text, and each hash's text.

    A text with fewer words has one shingle, its whole sequence.
    """
    n = np.diff(offsets)
    text = np.repeat(np.arange(len(n)), np.maximum(n - width + 1, 0))
    at = runs(offsets[:-1], np.maximum(n - width + 1, 0))
    found = rolling(words, width)[at] if len(at) else np.zeros(0, np.uint64)
    for short in range(1, width):
        of = np.flatnonzero(n == short)
        if len(of):
            found = np.append(found, rolling(words, short)[offsets[of]] + np.uint64(short))
            text = np.append(text, of)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], text[new]
