"""Distributed global ranking.

A window with no partition key moves every row into one task. ``global_rank``
instead range-partitions and sorts the rows, fixes that layout with a reliable
checkpoint, counts rows per partition, and adds each partition's offset to the
row's position inside its partition. Only one row per partition is aggregated
centrally, so it scales with the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = laid_out.select("*", F.spark_partition_id().alias("_part"),
                             F.monotonically_increasing_id().alias("_row_id"))
    offsets = (tagged.groupBy("_part").count()
               .select("_part", F.coalesce(F.sum("count").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")))
    position = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + position + 1)
            .drop("_part", "_row_id", "_offset"))
