"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import new_output_path

#: Texts sent to a Python worker at once, in bytes. Rows of very long texts make
#: short batches, so a worker's memory does not depend on how long texts are.
BATCH_BYTES = 16 * 1024 * 1024
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, compact: bool = False) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts lineage: later jobs read finished files, so a lost executor costs
    the tasks it ran and not the steps before, and row numbers given before the
    write never change.

    ``compact`` saves disk where texts are shuffled more than once: the table is compressed more, and the shuffle
    files behind it are deleted as soon as it is written, not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, str(compact or before == "true").lower())
    try:
        df.write.option("compression", "zstd" if compact else "snappy").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by size; Spark's own limit counts rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``key`` as text leaves ``fold`` when divided by ``folds``; a null key is in none."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null becomes empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def blocks(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs ``(start, end)`` of at most ``limit`` units, or one row where a row alone has more."""
    start, total, end = 0, 0, 0
    for end, size in enumerate(sizes):
        if total + size > limit and end > start:
            yield start, end
            start, total = end, 0
        total += size
    if sizes:
        yield start, end + 1
