"""Where texts name entries of their dataset.

A name stands in a text where its characters do, in any case, with no letter or digit directly before or after.  Texts
are read from the start: the longest name at the first place where one stands is taken, and reading goes on behind it.

Names are found by joins, so neither the names of a dataset nor its texts have to fit into one task: each place where a
name can start is joined with the lengths of the names that begin with the same word, and what is cut out there with
the names themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecleaner.operators.documents import LoadedTables
from pipecleaner.session import materialize, measured

#: The word or single other character that a name, or the text at a place where one can start, begins with.
FIRST_WORD = "[a-z0-9]+|[^a-z0-9]"
_PLACES = re.compile(f"(?<![a-z0-9])(?:{FIRST_WORD})")


def named_entries(tables: LoadedTables) -> DataFrame:
    """``dataset, batch_id, name, table_name, id``: who bears each lower-case name, from all tables with ids and names."""
    files = {file: columns for file, columns in tables.spec.files.items() if {"id", "name"} <= set(columns)}
    return _cells(tables, files, "name", "id").withColumn("name", F.lower("name")).where("name != ''").distinct()


def described_texts(tables: LoadedTables) -> DataFrame:
    """``dataset, batch_id, text``: the distinct descriptions of all tables that have them."""
    files = {file: columns for file, columns in tables.spec.files.items() if "description" in columns}
    return _cells(tables, files, "description").select("dataset", "batch_id", F.col("description").alias("text")).where("text != ''").distinct()


def _cells(tables: LoadedTables, files: dict[str, tuple[str, ...]], *names: str) -> DataFrame:
    """The named columns of some files."""
    place = lambda name: F.create_map(*[F.lit(x) for file, columns in files.items() for x in (file, list(columns).index(name))])
    cell = lambda name: F.col("cells")[place(name)[F.col("file_name")]].alias(name)
    return tables.rows.where(F.col("file_name").isin(*files)).select("dataset", "batch_id", "table_name", *[cell(name) for name in names])


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each place where a name can start, with its first word and as much text as the longest name and one more character."""
    names = ["dataset", "text_no", "start", "word", "rest"]
    for batch in batches:
        for dataset, number, text, longest in zip(*(column.to_pylist() for column in batch.columns)):
            found = [(m.start(), m.group(), text[m.start() : m.start() + longest + 1]) for m in _PLACES.finditer(text)]
            starts, words, rests = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([dataset] * len(found)), pa.array([number] * len(found)), pa.array(starts, pa.int32()), pa.array(words), pa.array(rests)], names
            )


def _taken(found):
    """The links that are left when a text is read from its start; ``found`` has (start, -length, name) in order."""
    taken, free = [], 0
    for start, _, name in found:
        if start >= free:
            taken.append((start, name))
            free = start + len(name)
    return taken


def link_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``links``, an array of (start, name), to the ``dataset, text`` rows that name one of ``dataset, name``.

    Names are lower-case.  Texts and names are ASCII, as scrubbed cells are.
    """
    names = measured(names.select("dataset", "name").distinct())
    word = F.regexp_extract("name", f"^(?:{FIRST_WORD})", 0)
    lengths = measured(names.groupBy("dataset", word.alias("word")).agg(F.collect_set(F.length("name")).alias("lengths")))
    longest = measured(names.groupBy("dataset").agg(F.max(F.length("name")).alias("longest")))
    texts = materialize(texts.withColumn("text_no", F.monotonically_increasing_id()))
    places = texts.join(longest, "dataset").select("dataset", "text_no", F.lower("text").alias("text"), "longest")
    taken = F.udf(_taken, "array<struct<start:int,name:string>>", useArrow=True)
    cut = F.substr("rest", F.lit(1), F.col("length"))
    links = (
        places.mapInArrow(_places, "dataset string, text_no long, start int, word string, rest string")
        .join(lengths, ["dataset", "word"])
        .select("dataset", "text_no", "start", "rest", F.explode("lengths").alias("length"))
        .where("length(rest) >= length AND NOT substr(rest, length + 1, 1) RLIKE '[a-z0-9]'")
        .select("dataset", "text_no", "start", "length", cut.alias("name"))
        .join(names, ["dataset", "name"], "left_semi")
        .groupBy("text_no")
        .agg(F.array_sort(F.collect_list(F.struct("start", (-F.col("length")).alias("order"), "name"))).alias("found"))
        .select("text_no", taken("found").alias("links"))
    )
    return texts.join(links, "text_no").drop("text_no")
