"""Usage log ingest into a month-partitioned table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.joins import null_apart
from quire.functions.tiers import EXPORT_CAPS
from quire.sources.tables import DEFAULTS, read_if_stored

STORED_USAGE_DDL = "id string, user_id string, action string, created_at timestamp, month date"


def clean_usage(rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Usage rows ready to store: defaults filled, repeated ids removed, month added.

    A null or empty action becomes the default action and a null time becomes
    ``as_of``. Rows without a user are not stored.
    """
    action = F.coalesce(F.nullif(F.col("action"), F.lit("")), F.lit(DEFAULTS["usage_logs"]["action"]))
    created = F.coalesce(F.col("created_at"), F.lit(as_of))
    return (rows.where(F.col("user_id").isNotNull())
            .select("id", "user_id", action.alias("action"), created.alias("created_at"))
            .dropDuplicates(["id"])
            .withColumn("month", F.trunc("created_at", "month")))


def read_stored_usage(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored month-partitioned usage table at ``path``, or None if none exists yet."""
    return read_if_stored(spark, path, STORED_USAGE_DDL)


def append_usage(rows: DataFrame, path: str, as_of: dt.datetime) -> DataFrame:
    """Append new usage rows to the month-partitioned table at ``path``; return the stored table.

    Ids already stored are skipped, so appending the same input again changes
    nothing. A repeated id is a copy of the same action, so it falls in the
    same month; the check joins on (month, id), letting Spark prune the stored
    table to the months being appended. Rows without a time get ``as_of``, whose month
    changes between runs, so they are compared on the id alone.
    """
    spark = rows.sparkSession
    new = clean_usage(rows, as_of)
    stored = read_stored_usage(spark, path)
    if stored is not None:
        timed = new.join(stored.select("month", "id"), ["month", "id"], "left_anti")
        undated = rows.where(F.col("created_at").isNull()).select("id").distinct()
        again = undated.join(stored.select("id"), "id", "left_semi")
        new = timed.join(again, "id", "left_anti")
    # Rows of a month go to few files: Spark merges small months and splits large ones.
    new = new.select("id", "user_id", "action", "created_at", "month").hint("rebalance", F.col("month"))
    new.write.mode("append").partitionBy("month").parquet(path)
    return read_stored_usage(spark, path)


def over_cap_actions(usage: DataFrame, accounts: DataFrame, periods: DataFrame, holders: DataFrame) -> DataFrame:
    """Actions beyond the monthly cap of the tier their user had at that moment: (usage_id, user_id, created_at, tier, place).

    ``place`` is the rank of the action in its user's UTC month. ``periods`` and ``holders`` are those of
    ``billing.tier_periods``; outside of them the account's stored tier counts. Only actions beyond the lowest cap are joined.
    """
    caps = {tier: cap for tier, cap in EXPORT_CAPS.items() if cap >= 0}
    logged = (usage.where("created_at IS NOT NULL").select(F.col("id").alias("usage_id"), "user_id", "created_at", F.trunc("created_at", "month").alias("month"))
              .repartition("user_id", "month").dropDuplicates(["user_id", "month", "usage_id"])
              .withColumn("place", F.expr("row_number() OVER (PARTITION BY user_id, month ORDER BY created_at, usage_id)"))
              .where(F.col("place") > min(caps.values())))
    owners = accounts.select("user_id", F.col("tier").alias("stored_tier")).join(holders, "user_id", "left")
    owned = logged.join(owners, "user_id")
    during = periods.select(F.col("holder").alias("_holder"), "since", "until", "tier")
    found = owned.join(during, (null_apart(owned["holder"], owned["usage_id"]) == during["_holder"]) & (owned["created_at"] >= during["since"])
                       & (during["until"].isNull() | (owned["created_at"] < during["until"])), "left")
    tier = F.when(F.col("_holder").isNotNull(), F.col("tier")).otherwise(F.col("stored_tier"))
    cap = F.lit(None)
    for name, most in caps.items():
        cap = F.when(F.col("tier") == name, most).otherwise(cap)
    return found.select("usage_id", "user_id", "created_at", tier.alias("tier"), "place").where(F.col("place") > cap)
