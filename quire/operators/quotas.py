"""Usage quotas: counts per account against the caps of its stored tier.

Every quota aggregates the fact table first (a partial aggregate runs before
the shuffle, so a user with a huge share of rows costs one row per task) and
only then left-joins the much smaller per-user counts to the accounts, so
accounts with no activity keep a zero row. Quotas use the stored tier, not
the inherited one, and ignore billing status and expiry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.tiers import (EXPORT_CAPS, MONTHLY_BUILD_CAPS, SAVED_BUILD_CAPS, TEMPLATE_CAPS,
                                   cap_for, reached)


def month_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Start of the UTC calendar month holding ``as_of`` and of the next month."""
    start = as_of.astimezone(dt.timezone.utc).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    nxt = (start + dt.timedelta(days=32)).replace(day=1)
    return start, nxt


def in_month(ts: Column, as_of: dt.datetime) -> Column:
    """Half-open range test on the calendar month of ``as_of``; pushes down to Parquet."""
    start, nxt = month_bounds(as_of)
    return (ts >= F.lit(start)) & (ts < F.lit(nxt))


def monthly_action_counts(usage: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(user_id, n): distinct usage ids per user in the month of ``as_of``."""
    return (usage.where(in_month(F.col("created_at"), as_of))
            .groupBy("user_id").agg(F.count_distinct("id").alias("n")))


def _quota(accounts: DataFrame, counts: DataFrame, caps: dict[str, int], fallback: int,
           count_name: str, cap_name: str) -> DataFrame:
    n = F.coalesce(F.col("n"), F.lit(0)).cast("int")
    return (accounts.select("user_id", "tier")
            .join(counts, "user_id", "left")
            .select("user_id", "tier", n.alias(count_name),
                    cap_for(F.col("tier"), caps, fallback).alias(cap_name),
                    reached(F.col("tier"), n, caps).alias("at_limit")))


def quota_monthly_exports(accounts: DataFrame, usage: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Actions logged this calendar month against the export cap of each account.

    Every action counts; repeated usage ids count once; a null time never counts.
    """
    return _quota(accounts, monthly_action_counts(usage, as_of), EXPORT_CAPS, 3, "build_count", "max_builds")


def quota_monthly_builds(accounts: DataFrame, builds: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Builds created since the start of the month (no upper bound) against the monthly caps."""
    start, _ = month_bounds(as_of)
    counts = (builds.where(F.col("created_at") >= F.lit(start))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    return _quota(accounts, counts, MONTHLY_BUILD_CAPS, 3, "build_count", "max_builds")


def quota_saved_builds(accounts: DataFrame, builds: DataFrame) -> DataFrame:
    """All saved builds of each account against the saved-build caps."""
    counts = builds.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return _quota(accounts, counts, SAVED_BUILD_CAPS, 3, "build_count", "max_builds")


def quota_templates(accounts: DataFrame, templates: DataFrame) -> DataFrame:
    """Owned templates of each account against the template caps; presets have no owner."""
    counts = (templates.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    return _quota(accounts, counts, TEMPLATE_CAPS, 2, "template_count", "max_templates")


#: Seats per team; a team with this many member rows is full.
SEAT_CAP = 3


def team_seats(teams: DataFrame, members: DataFrame, cap: int = SEAT_CAP) -> DataFrame:
    """Seats used per team (pending invitees count; the owner takes none) and fullness."""
    counts = members.groupBy("team_id").agg(F.count(F.lit(1)).alias("n"))
    used = F.coalesce(F.col("n"), F.lit(0)).cast("int")
    return (teams.select(F.col("id").alias("team_id"), "owner_id")
            .join(counts, "team_id", "left")
            .select("team_id", "owner_id", used.alias("seats_used"), (used >= cap).alias("is_full")))
