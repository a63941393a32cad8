"""Access jobs: policy reach and write authorization over the service tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import access as acc
from quire.plans.common import Tables


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows admins and regular account holders reach in each table."""
    t = Tables(spark, data_dir)
    return acc.access_audit(t.accounts, t.builds, t.templates, t.teams, t.team_members, t.usage_logs)


def authorize_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the write policies allow each request of ``write_requests``."""
    t = Tables(spark, data_dir)
    return acc.authorize_writes(t.write_requests, t.accounts, t.builds, t.templates, t.teams, t.team_members)


def visible_counts(spark: SparkSession, data_dir: str, table: str, principals: DataFrame) -> DataFrame:
    """Rows of ``table`` each principal may read."""
    t = Tables(spark, data_dir)
    if table == "accounts":
        return acc.visible_accounts(t.accounts, principals)
    if table == "builds":
        return acc.visible_builds(t.builds, t.accounts, principals)
    if table == "templates":
        return acc.visible_templates(t.templates, t.accounts, principals)
    if table == "teams":
        return acc.visible_teams(t.teams, principals)
    if table == "team_members":
        return acc.visible_members(t.team_members, t.teams, principals)
    if table == "usage_logs":
        return acc.visible_usage(t.usage_logs, principals)
    raise ValueError(f"unknown table {table!r}")


ACCESS_AUDIT_SQL = """
WITH p AS (SELECT user_id AS uid, email, COALESCE(is_admin = true, false) AS is_admin FROM accounts),
n AS (SELECT COUNT(*) AS acc_total FROM accounts),
reach AS (
  SELECT 'accounts' AS table_name, p.is_admin,
         CASE WHEN p.is_admin THEN (SELECT COUNT(*) FROM accounts)
              ELSE (SELECT COUNT(*) FROM accounts a WHERE a.user_id = p.uid) END AS v FROM p
  UNION ALL
  SELECT 'builds', p.is_admin,
         CASE WHEN p.is_admin THEN (SELECT COUNT(*) FROM builds)
              ELSE (SELECT COUNT(*) FROM builds b WHERE b.user_id = p.uid) END FROM p
  UNION ALL
  SELECT 'templates', p.is_admin,
         CASE WHEN p.is_admin THEN (SELECT COUNT(*) FROM templates)
              ELSE (SELECT COUNT(*) FROM templates t WHERE t.user_id = p.uid OR t.is_system = true
                    OR t.is_public = true) END FROM p
  UNION ALL
  SELECT 'teams', p.is_admin, (SELECT COUNT(*) FROM teams) FROM p
  UNION ALL
  SELECT 'team_members', p.is_admin,
         (SELECT COUNT(*) FROM team_members m WHERE m.user_id = p.uid OR m.email = p.email
            OR EXISTS (SELECT 1 FROM teams t WHERE t.id = m.team_id AND t.owner_id = p.uid)) FROM p
  UNION ALL
  SELECT 'usage_logs', p.is_admin, (SELECT COUNT(*) FROM usage_logs u WHERE u.user_id = p.uid) FROM p)
SELECT table_name, is_admin, COUNT(*) AS principals, SUM(v) AS total_visible, MAX(v) AS max_visible
FROM reach GROUP BY 1, 2
"""
