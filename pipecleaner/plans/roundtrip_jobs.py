"""Read a rendered export file back through the record repair.

Used to prove the reader on real text: a table is rendered as a pipe
export (its text fields keep their newlines, so records break over several
physical lines), written in pieces by many tasks and read in several splits, and every record must
come back whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecleaner.operators.repair import read_export
from pipecleaner.sources.export_files import read_export_files


def read_rendered_documents(spark: SparkSession, path: str, split_bytes: int = 64 * 1024) -> DataFrame:
    """``doc_id, text`` of every record of the rendered documents export, whose pieces lie in ``path``.

    ``split_bytes`` caps the size of a read split so that even a small file
    is read by several tasks and records cross split edges.
    """
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        lines = read_export_files(spark, path, batch_id=0, dataset="documents", pieces=True).persist()
        lines.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    records = read_export(lines)
    return records.select(F.col("cells")[0].cast("long").alias("doc_id"), F.col("cells")[3].alias("text"))
