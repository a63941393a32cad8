"""Streaming usage: monthly export quotas and daily action counts, late rows included.

Repeated usage ids are dropped with streaming de-duplication, whose state
(one entry per id) lives in the checkpointed state store; no watermark is
used, because a late row must still count in its own month or day however
late it arrives. Counts are kept per (user, month) or (day, action, user) by
a streaming aggregation in update mode; each batch writes the keys it changed,
and readers take each key's newest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions.tiers import EXPORT_CAPS, cap_for, reached
from quire.streaming.store import read_batches, write_batch


def _run(counts: DataFrame, store: str, checkpoint: str, available_now: bool,
         shape=None) -> StreamingQuery:
    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(shape(batch) if shape is not None else batch, store, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _newest(spark: SparkSession, store: str, schema: str, keys: list[str]) -> DataFrame | None:
    updates = read_batches(spark, store, schema)
    if updates is None:
        return None
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("batch_id").desc()))
    return updates.withColumn("_k", newest).where(F.col("_k") == 1).drop("_k", "batch_id")


_QUOTA = "user_id string, month date, tier string, build_count int, max_builds int, at_limit boolean"


def quota_rows(counts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly quota rows for (user_id, month, n) counts of users that have an account."""
    n = F.col("n").cast("int")
    return (counts.join(accounts.select("user_id", "tier"), "user_id")
            .select("user_id", "month", "tier", n.alias("build_count"),
                    cap_for(F.col("tier"), EXPORT_CAPS, 3).alias("max_builds"),
                    reached(F.col("tier"), n, EXPORT_CAPS).alias("at_limit")))


def monthly_exports_stream(usage: DataFrame, accounts: DataFrame, store: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream keeping the per-month export quota table in ``store``.

    Each batch writes the quota rows of the (user, month) keys whose counts it
    changed; ``accounts`` is the static account snapshot giving the tier.
    """
    counts = (usage.where(F.col("created_at").isNotNull())
              .dropDuplicates(["id"])
              .groupBy("user_id", F.trunc("created_at", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n")))
    return _run(counts, store, checkpoint, available_now, shape=lambda batch: quota_rows(batch, accounts))


def monthly_exports(spark: SparkSession, store: str) -> DataFrame:
    """The per-month export quota table: each (account, month)'s newest row."""
    rows = _newest(spark, store, _QUOTA, ["user_id", "month"])
    return rows if rows is not None else spark.createDataFrame([], _QUOTA)


def daily_usage_stream(usage: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream counting distinct usage ids per (UTC day, action, user)."""
    counts = (usage.where(F.col("created_at").isNotNull())
              .dropDuplicates(["id"])
              .groupBy(F.to_date("created_at").alias("day"), "action", "user_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return _run(counts, store, checkpoint, available_now)


def daily_usage(spark: SparkSession, store: str) -> DataFrame:
    """Per (day, action): distinct usage ids and distinct users counted so far."""
    counts = _newest(spark, store, "day date, action string, user_id string, n bigint", ["day", "action", "user_id"])
    if counts is None:
        counts = spark.createDataFrame([], "day date, action string, user_id string, n bigint")
    return counts.groupBy("day", "action").agg(F.sum("n").cast("long").alias("actions"),
                                               F.count(F.lit(1)).alias("users"))
