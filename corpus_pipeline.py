"""From raw documents to training tokens, one stage after another.

Each stage reads what the one before has kept, as a written table.  Spark may
read the files of a table in any order, so the tokens come with the position
that their document has in the training order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecleaner.llm.byte_bpe import encode_texts
from pipecleaner.llm.exact_dedup import drop_copies
from pipecleaner.llm.near_duplicates import drop_near_duplicates
from pipecleaner.llm.quality_rules import measure_quality
from pipecleaner.llm.source_mixing import training_order
from pipecleaner.session import checkpoint_dir
from pipecleaner.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return measure_quality(docs).where("quality.kept").drop("quality")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out to meet the sources' weights."""
    return training_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each use of a document, and its ``position``: sorted by it, rows are in training order.

    ``docs`` is a table that Spark has written in order.  A position has 21 bits for the number of the task
    that wrote the row, 10 for the number of that task's file and 32 for the row in the file.
    """
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("long")
    file = F.shiftleft(number(r"^part-(\d+)"), 10) + number(r"-c(\d+)\.")
    position = (F.shiftleft(file, 32) + F.col("_metadata.row_index")).alias("position")
    placed = docs.select(F.struct("doc_id", position).alias("use"), "text")
    return encode_texts(placed, id_column="use").select("use.*", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_one_copy),
    ("near-duplicate join", keep_one_of_near_copies),
    ("source mixing", mix),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; tables go to the session's checkpoint folder."""
    folder = f"{checkpoint_dir(spark, fallback_prefix='corpus-')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
