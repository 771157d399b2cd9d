"""URL rules held in a Bloom filter cascade.

A rule names a host and a path start; it fits the host, its subdomains and
every path that starts so.  Each URL is cut to the forms that the rules have
(labels of the host, characters of the path), which gives all keys that
could name a rule.  The longest listed key decides; without one the URL is
allowed.

Membership is exact without a join.  The first filter of a cascade holds the
listed keys, the second those keys of the pages that pass it by mistake, the
third the listed keys that pass the second, and so on until nothing passes
by mistake.  As the cascade is built over every key of the pages, the first
filter that rejects a key tells whether it is listed.  One cascade holds all
rules and one the blocking ones.

Rules are taken in blocks of ``RULES_PER_CASCADE``, so each broadcast is
bounded whatever the length of the list.  A null URL or one without ``://``
has an empty host and path.  Of rules with the same key, blocking wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecleaner.llm.words import mix
from pipecleaner.session import materialize

RULES_PER_CASCADE = 2_000_000
MISTAKES = 0.5  # share of other keys that pass a filter after the first


class BloomFilter:
    """A set of 128-bit keys, given as two arrays of 64-bit hashes."""

    def __init__(self, keys: np.ndarray, mistakes: float, level: int):
        size = len(keys)
        self.hashes = max(1, round(-np.log2(mistakes)))
        self.bits = np.uint64(max(64, int(size * self.hashes / np.log(2)) + 1))
        self.level = np.uint64(level)
        self.held = np.zeros(int(self.bits), bool)
        for places in self._places(keys):
            self.held[places] = True
        self.held = np.packbits(self.held)

    def _places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(self.hashes):
            salt = mix(np.array([self.level * np.uint64(64) + np.uint64(i + 1)], np.uint64))
            yield (mix(keys[0] ^ salt) + mix(keys[1] + salt)) % self.bits

    def contains(self, keys: np.ndarray) -> np.ndarray:
        passed = np.ones(keys.shape[1], bool)
        for places in self._places(keys):
            passed &= (self.held[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8)) & 1 == 1
        return passed


class FilterCascade:
    """Exact membership for listed keys and the other keys it was built with."""

    def __init__(self, first: BloomFilter, listed: np.ndarray, mistaken: np.ndarray):
        """``mistaken`` are the keys that pass ``first`` but are not listed."""
        self.levels = [first]
        inside, outside = mistaken, listed
        while inside.shape[1]:
            level = BloomFilter(inside, MISTAKES, len(self.levels))
            self.levels.append(level)
            inside, outside = outside[:, level.contains(outside)], inside

    def contains(self, keys: np.ndarray) -> np.ndarray:
        listed = np.zeros(keys.shape[1], bool)
        left = np.arange(keys.shape[1])
        for depth, level in enumerate(self.levels):
            passed = level.contains(keys[:, left])
            listed[left[~passed]] = depth % 2 == 1
            left = left[passed]
        listed[left] = len(self.levels) % 2 == 1
        return listed


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, upper, upper.lower()), path


def _hashes(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("one"), F.xxhash64(F.lit(1), key).alias("two"))


def _keys(host: Column, path: Column, forms: list[tuple[int, int]]) -> Column:
    """The keys of a URL that could name a rule, longest first."""
    labels = F.size(F.split(host, "[.]"))
    cut = [
        F.when(
            (labels >= n) & (F.length(path) >= length),
            F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length)),
        )
        for n, length in forms
    ]
    keys = F.array_distinct(F.filter(F.array(*cut), lambda key: key.isNotNull()))
    ordered = F.sort_array(F.transform(keys, lambda key: F.struct(F.length(key).alias("length"), key.alias("key"))), False)
    return F.transform(ordered, lambda x: x["key"])


def _array(rows: list) -> np.ndarray:
    return np.array([[r.one, r.two] for r in rows], np.int64).reshape(-1, 2).T.view(np.uint64)


def _cascade(listed: DataFrame, keys: DataFrame) -> FilterCascade:
    """A cascade for ``listed`` that is exact for all ``keys``."""
    held = _array(listed.collect())
    others = max(1, keys.agg(F.approx_count_distinct("one")).first()[0])
    mistakes = min(0.5, max(held.shape[1], 1) / others)
    first = BloomFilter(held, mistakes, 0)
    sent = keys.sparkSession.sparkContext.broadcast(first)

    def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.stack([batch.column(name).to_numpy().view(np.uint64) for name in ("one", "two")])
            yield batch.filter(pa.array(sent.value.contains(found)))

    passed = keys.mapInArrow(passing, "one long, two long").distinct()
    return FilterCascade(first, held, _array(passed.join(listed, ["one", "two"], "left_anti").collect()))


def _decided(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """``rows`` with the longest rule of one block of rules, where it is longer than ``rule``."""
    shape = rules.select(F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("length"))
    forms = [(r.labels, r.length) for r in shape.distinct().collect()]
    rows = rows.withColumn("keys", _keys(F.col("host"), F.col("path"), forms))
    rows = materialize(rows.withColumn("hashes", F.transform("keys", _hashes)))
    keys = rows.select(F.inline("hashes"))
    named = rules.select(_hashes(F.concat("host", "path")).alias("key"), (F.col("verdict") == "block").alias("blocks"))
    listed = _cascade(named.select("key.*").distinct(), keys)
    blocking = _cascade(named.where("blocks").select("key.*").distinct(), keys)
    sent = rows.sparkSession.sparkContext.broadcast((listed, blocking))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, blocks = sent.value
        for batch in batches:
            hashes = batch.column("hashes")
            row = pa.compute.list_parent_indices(hashes).to_numpy()
            found = np.stack([hashes.flatten().field(name).to_numpy().view(np.uint64) for name in ("one", "two")])
            hits = np.flatnonzero(every.contains(found))
            of, first = np.unique(row[hits], return_index=True)
            at = hits[first]
            rule, blocked = np.full(batch.num_rows, -1), np.zeros(batch.num_rows, bool)
            rule[of] = at - np.searchsorted(row, of)
            blocked[of] = blocks.contains(found[:, at])
            kept = [batch.column(name) for name in ("id", "host", "path", "rule", "verdict", "keys")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(rule.astype(np.int32)), pa.array(blocked)],
                ["id", "host", "path", "rule", "verdict", "keys", "at", "blocked"],
            )

    kinds = f"id {rows.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    looked = rows.mapInArrow(look_up, kinds + ", keys array<string>, at int, blocked boolean")
    new = F.get("keys", "at")
    longer = new.isNotNull() & (F.length(new) > F.coalesce(F.length("rule"), F.lit(-1)))
    return looked.select(
        "id",
        "host",
        "path",
        F.when(longer, new).otherwise(F.col("rule")).alias("rule"),
        F.when(longer, F.when(F.col("blocked"), "block").otherwise("allow")).otherwise(F.col("verdict")).alias("verdict"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, the deciding ``rule`` or null, and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  Other columns of ``pages`` are ignored.
    """
    host, path = split_url(F.col(url_column))
    none = F.lit(None).cast("string")
    rows = pages.select(
        F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), none.alias("rule"), F.lit("allow").alias("verdict")
    )
    blocks = -(-rules.count() // RULES_PER_CASCADE)
    for block in range(blocks):
        part = F.pmod(F.xxhash64(F.concat("host", "path")), F.lit(blocks)) == block
        rows = _decided(rows, rules.where(part))
    return rows.withColumnRenamed("id", id_column)
