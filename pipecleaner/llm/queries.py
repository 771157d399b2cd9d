"""Ready-made jobs over the tables of one folder: ``documents`` and ``pages``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecleaner.llm.byte_bpe import encode_texts
from pipecleaner.llm.exact_dedup import label_copies
from pipecleaner.llm.line_dedup import LineIndex
from pipecleaner.llm.near_duplicates import near_duplicate_groups
from pipecleaner.llm.passage_dedup import remove_repeated_passages
from pipecleaner.llm.quality_rules import measure_quality
from pipecleaner.llm.sharding import assign_shards
from pipecleaner.llm.source_mixing import mix_sources
from pipecleaner.llm.url_filter import judge_urls
from pipecleaner.llm.warc_bundles import read_archive, write_archive
from pipecleaner.llm.whitening import fit_whitening, whiten
from pipecleaner.session import checkpoint_dir
from pipecleaner.sources.tables import read_table

#: host, path start and verdict
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SHARDS = 24


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which URL rule decides on each page, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes, and when."""
    return mix_sources(read_table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return encode_texts(read_table(spark, folder, "documents"), digests=True)


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that five or more of them share."""
    docs = read_table(spark, folder, "documents")
    cleaned = LineIndex.of(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def labelled_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text stays."""
    return label_copies(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), width=4, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return measure_quality(read_table(spark, folder, "documents")).select("doc_id", "quality.*")


def passage_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without 20-word passages that occur earlier in the corpus."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document; shard sizes differ by one document at most."""
    placed = assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to a WARC archive and read back: what each record holds or refers to."""
    archive = f"{checkpoint_dir(spark, fallback_prefix='archive-')}/archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, folder, "pages"), archive)
    page = lambda record: F.nullif(F.substring_index(record, ":", -1), F.lit("")).cast("long")
    held = F.col("record_type") == "response"
    return read_archive(spark, archive).select(
        page("record_id").alias("page_id"),
        F.when(held, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(held, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of each embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return whiten(vectors, fit_whitening(vectors))
