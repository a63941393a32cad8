"""Quota jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import quotas as ops
from quire.plans.common import Tables
from quire.session import as_of


def quota_monthly_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accounts have used up this month's exports."""
    t = Tables(spark, data_dir)
    return ops.quota_monthly_exports(t.accounts, t.usage_logs, as_of(spark))


def quota_monthly_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds created since the start of the month (no upper bound) against the monthly caps."""
    t = Tables(spark, data_dir)
    return ops.quota_monthly_builds(t.accounts, t.builds, as_of(spark))


def quota_saved_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All saved builds of each account against the saved-build caps."""
    t = Tables(spark, data_dir)
    return ops.quota_saved_builds(t.accounts, t.builds)


def quota_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owned templates of each account against the template caps; presets have no owner."""
    t = Tables(spark, data_dir)
    return ops.quota_templates(t.accounts, t.templates)


def team_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats used per team (pending invitees count; the owner takes none) and fullness."""
    t = Tables(spark, data_dir)
    return ops.team_seats(t.teams, t.team_members)


_EXPORT_CAP_SQL = ("CASE a.tier WHEN 'free' THEN 3 WHEN 'starter' THEN 25 WHEN 'author' THEN -1 "
                   "WHEN 'publisher' THEN -1 ELSE 3 END")

MONTHLY_EXPORT_QUOTA_SQL = f"""
WITH c AS (
  SELECT user_id, COUNT(DISTINCT id) AS n FROM usage_logs
  WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  GROUP BY user_id)
SELECT a.user_id, a.tier, CAST(COALESCE(c.n, 0) AS INTEGER) AS build_count,
       CAST({_EXPORT_CAP_SQL} AS INTEGER) AS max_builds,
       COALESCE((a.tier = 'free' AND COALESCE(c.n, 0) >= 3) OR (a.tier = 'starter' AND COALESCE(c.n, 0) >= 25), false)
         AS at_limit
FROM accounts a LEFT JOIN c ON a.user_id = c.user_id
"""

MONTHLY_BUILD_QUOTA_SQL = """
WITH c AS (
  SELECT user_id, COUNT(*) AS n FROM builds
  WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' GROUP BY user_id),
q AS (
  SELECT a.user_id, a.tier, CAST(COALESCE(c.n, 0) AS INTEGER) AS build_count,
         CAST(CASE a.tier WHEN 'free' THEN 3 WHEN 'starter' THEN 3 WHEN 'author' THEN 20
              WHEN 'publisher' THEN 50 ELSE 3 END AS INTEGER) AS max_builds
  FROM accounts a LEFT JOIN c ON a.user_id = c.user_id)
SELECT user_id, tier, build_count, max_builds,
       COALESCE(tier IN ('free', 'starter', 'author', 'publisher') AND build_count >= max_builds, false) AS at_limit
FROM q
"""

SAVED_BUILD_QUOTA_SQL = f"""
WITH c AS (SELECT user_id, COUNT(*) AS n FROM builds GROUP BY user_id)
SELECT a.user_id, a.tier, CAST(COALESCE(c.n, 0) AS INTEGER) AS build_count,
       CAST({_EXPORT_CAP_SQL} AS INTEGER) AS max_builds,
       COALESCE((a.tier = 'free' AND COALESCE(c.n, 0) >= 3) OR (a.tier = 'starter' AND COALESCE(c.n, 0) >= 25), false)
         AS at_limit
FROM accounts a LEFT JOIN c ON a.user_id = c.user_id
"""

TEMPLATE_QUOTA_SQL = """
WITH c AS (SELECT user_id, COUNT(*) AS n FROM templates WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT a.user_id, a.tier, CAST(COALESCE(c.n, 0) AS INTEGER) AS template_count,
       CAST(CASE a.tier WHEN 'free' THEN 2 WHEN 'starter' THEN 10 WHEN 'author' THEN -1
            WHEN 'publisher' THEN -1 ELSE 2 END AS INTEGER) AS max_templates,
       COALESCE((a.tier = 'free' AND COALESCE(c.n, 0) >= 2) OR (a.tier = 'starter' AND COALESCE(c.n, 0) >= 10), false)
         AS at_limit
FROM accounts a LEFT JOIN c ON a.user_id = c.user_id
"""

TEAM_SEATS_SQL = """
WITH c AS (SELECT team_id, COUNT(*) AS n FROM team_members GROUP BY team_id)
SELECT t.id AS team_id, t.owner_id, CAST(COALESCE(c.n, 0) AS INTEGER) AS seats_used, COALESCE(c.n, 0) >= 3 AS is_full
FROM teams t LEFT JOIN c ON t.id = c.team_id
"""
