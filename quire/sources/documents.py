"""Manuscripts stored as plain text files, one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, content): every file under ``path`` (a folder or glob) read whole.

    ``doc_id`` is the file's path. Files are read whole, not split into lines,
    so operators see each document exactly as stored.
    """
    return spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("doc_id"), F.col("value").alias("content"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write ``content`` as text, one part file per partition (names are Spark's)."""
    docs.select("content").write.mode("errorifexists").text(path)
