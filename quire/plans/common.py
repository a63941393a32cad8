"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.session import new_output_path, pin_utc
from quire.sources.tables import read_table


class Tables:
    """Lazy access to the service tables of one data folder.

    Months and days in every job are UTC calendar periods, so opening the
    tables pins the session time zone to UTC.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        pin_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return it read back.

    Reading back cuts the lineage, so later steps start from stored files, and
    a failed write fails the job instead of being ignored.
    """
    path = new_output_path(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
