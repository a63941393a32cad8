"""Entitlement and reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import entitlements as ent
from quire.operators import reports as rep
from quire.plans.common import Tables
from quire.session import as_of


def effective_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identity: direct tier (null without account) and effective tier."""
    t = Tables(spark, data_dir)
    return ent.effective_tier(t.auth_users, t.accounts, t.teams, t.team_members)


def tier_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account with the nine plan features of its tier (nulls for unknown tiers)."""
    return ent.tier_capabilities(Tables(spark, data_dir).accounts)


def gate_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for builds that use more than their owner's plan allows."""
    t = Tables(spark, data_dir)
    return ent.gate_builds(t.builds, t.accounts)


def newest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked newest first (unknown creation times first); the top ``k`` when given."""
    return rep.newest_accounts(Tables(spark, data_dir).accounts)


def recent_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ``k`` most recently updated builds (ties by build id)."""
    return rep.recent_builds(Tables(spark, data_dir).builds)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled counts of builds, templates and system templates."""
    t = Tables(spark, data_dir)
    return rep.table_counts(t.builds, t.templates)


def top_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` users with the most distinct usage ids in the month (ties by user id)."""
    return rep.top_exporters(Tables(spark, data_dir).usage_logs, as_of(spark))


def monthly_limit_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and stored tier: active accounts, accounts at their cap, and actions."""
    t = Tables(spark, data_dir)
    return rep.monthly_limit_hits(t.accounts, t.usage_logs)


def approx_monthly_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per month and action (HyperLogLog++ sketches)."""
    return rep.approx_monthly_exporters(Tables(spark, data_dir).usage_logs)


def expired_paid_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid accounts still active or trialing after their billing period ended."""
    return rep.expired_paid_accounts(Tables(spark, data_dir).accounts, as_of(spark))


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new accounts that still log actions in each later month."""
    t = Tables(spark, data_dir)
    return rep.signup_retention(t.accounts, t.usage_logs)


def shared_email_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses held by several accounts, with the case/space-folded count."""
    return rep.shared_email_accounts(Tables(spark, data_dir).accounts)


def entitlement_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: direct and effective tier, this month's exports and the export quota."""
    t = Tables(spark, data_dir)
    return rep.entitlement_overview(t.accounts, t.teams, t.team_members, t.usage_logs, as_of(spark))


def team_inheritance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: owner tier, seats used, linked members and members inheriting publisher."""
    t = Tables(spark, data_dir)
    return rep.team_inheritance_report(t.teams, t.team_members, t.accounts)


def approx_manuscript_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner tier: build count and approximate quartiles of manuscript length."""
    t = Tables(spark, data_dir)
    return rep.approx_manuscript_length_quantiles(t.builds, t.accounts)


_INHERITORS_SQL = """
  SELECT DISTINCT m.user_id FROM team_members m
  JOIN teams t ON t.id = m.team_id
  JOIN accounts o ON o.user_id = t.owner_id AND o.tier = 'publisher'
  WHERE m.user_id IS NOT NULL"""

EFFECTIVE_TIER_SQL = f"""
WITH inh AS ({_INHERITORS_SQL})
SELECT u.id AS user_id, a.tier AS direct_tier,
       CASE WHEN a.tier = 'publisher' OR inh.user_id IS NOT NULL THEN 'publisher' ELSE COALESCE(a.tier, 'free') END
         AS effective_tier
FROM auth_users u LEFT JOIN accounts a ON a.user_id = u.id LEFT JOIN inh ON inh.user_id = u.id
"""

TIER_CAPABILITIES_SQL = """
WITH f(tier, max_pages, watermark, fonts, covers, toc, custom_colours, max_builds, max_templates, trial_days) AS (
  VALUES ('free', 20, true, 3, false, false, false, 3, 2, 0),
         ('starter', 100, false, 11, true, false, false, 25, 10, 0),
         ('author', -1, false, 11, true, true, true, -1, -1, 7),
         ('publisher', -1, false, 11, true, true, true, -1, -1, 0))
SELECT a.user_id, a.tier, f.max_pages, f.watermark, f.fonts, f.covers, f.toc, f.custom_colours,
       f.max_builds, f.max_templates, f.trial_days
FROM accounts a LEFT JOIN f ON f.tier = a.tier
"""

NEWEST_ACCOUNTS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, user_id ASC) AS rank, user_id, created_at
FROM accounts
"""

RECENT_BUILDS_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, build_id, title, updated_at FROM (
  SELECT user_id, id AS build_id, title, updated_at,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, id ASC) AS rank
  FROM builds) WHERE rank <= 5
"""

TABLE_COUNTS_SQL = """
SELECT 'builds' AS label, COUNT(*) AS n FROM builds
UNION ALL SELECT 'templates', COUNT(*) FROM templates
UNION ALL SELECT 'system_templates', COUNT(*) FROM templates WHERE is_system
"""

TOP_EXPORTERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY actions DESC, user_id) AS INTEGER) AS rank, user_id, actions FROM (
  SELECT user_id, COUNT(DISTINCT id) AS actions FROM usage_logs
  WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  GROUP BY user_id ORDER BY actions DESC, user_id LIMIT 100)
"""

MONTHLY_LIMIT_HITS_SQL = """
WITH m AS (
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(DISTINCT id) AS n
  FROM usage_logs WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT m.month, a.tier, COUNT(*) AS active_accounts,
       COUNT(*) FILTER (WHERE (a.tier = 'free' AND n >= 3) OR (a.tier = 'starter' AND n >= 25)) AS accounts_at_limit,
       SUM(n) AS actions
FROM m JOIN accounts a ON a.user_id = m.user_id GROUP BY 1, 2
"""

EXPIRED_PAID_ACCOUNTS_SQL = """
SELECT user_id, tier, subscription_status, current_period_end,
       CAST(floor(epoch(TIMESTAMPTZ '2024-06-15 00:00:00+00' - current_period_end) / 86400) AS INTEGER) AS days_overdue
FROM accounts
WHERE tier IN ('starter', 'author', 'publisher') AND subscription_status IN ('active', 'trialing')
  AND current_period_end < TIMESTAMPTZ '2024-06-15 00:00:00+00'
"""

SHARED_EMAIL_ACCOUNTS_SQL = """
WITH s AS (SELECT email, COUNT(*) AS accounts, list_sort(list(user_id)) AS user_ids
           FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) >= 2),
f AS (SELECT lower(trim(email, ' \t')) AS fold, COUNT(*) AS folded FROM accounts WHERE email IS NOT NULL GROUP BY 1)
SELECT s.email, s.accounts, s.user_ids, COALESCE(f.folded, 0) AS folded
FROM s LEFT JOIN f ON f.fold = lower(trim(s.email, ' \t'))
"""

ENTITLEMENT_OVERVIEW_SQL = f"""
WITH inh AS ({_INHERITORS_SQL}),
c AS (SELECT user_id, COUNT(DISTINCT id) AS n FROM usage_logs
      WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
      GROUP BY user_id),
e AS (
  SELECT a.user_id, a.tier,
         CASE WHEN a.tier = 'publisher' OR inh.user_id IS NOT NULL THEN 'publisher' ELSE a.tier END AS effective_tier,
         CAST(COALESCE(c.n, 0) AS INTEGER) AS exports
  FROM accounts a LEFT JOIN inh ON inh.user_id = a.user_id LEFT JOIN c ON c.user_id = a.user_id)
SELECT user_id, tier, effective_tier, exports,
       CAST(CASE tier WHEN 'free' THEN 3 WHEN 'starter' THEN 25 WHEN 'author' THEN -1 WHEN 'publisher' THEN -1
            ELSE 3 END AS INTEGER) AS max_builds,
       COALESCE((tier = 'free' AND exports >= 3) OR (tier = 'starter' AND exports >= 25), false) AS at_limit,
       effective_tier IS DISTINCT FROM tier AS inherits
FROM e
"""

TEAM_INHERITANCE_REPORT_SQL = """
WITH m AS (SELECT team_id, COUNT(*) AS seats, COUNT(user_id) AS linked, COUNT(DISTINCT user_id) AS dl
           FROM team_members GROUP BY team_id)
SELECT t.id AS team_id, t.owner_id, o.tier AS owner_tier, CAST(COALESCE(m.seats, 0) AS INTEGER) AS seats_used,
       CAST(COALESCE(m.linked, 0) AS INTEGER) AS linked_members,
       CAST(CASE WHEN o.tier = 'publisher' THEN COALESCE(m.dl, 0) ELSE 0 END AS INTEGER) AS inheriting,
       COALESCE(m.seats, 0) >= 3 AS is_full
FROM teams t LEFT JOIN accounts o ON o.user_id = t.owner_id LEFT JOIN m ON m.team_id = t.id
"""


def dormant_paid_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid accounts without usage in the 30 days before the reporting instant."""
    t = Tables(spark, data_dir)
    return rep.dormant_paid_accounts(t.accounts, t.usage_logs, as_of(spark))


def usage_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly action mix per stored tier."""
    t = Tables(spark, data_dir)
    return rep.usage_action_mix(t.accounts, t.usage_logs)


DORMANT_PAID_ACCOUNTS_SQL = """
WITH last AS (SELECT user_id, MAX(created_at) AS last_action_at FROM usage_logs
              WHERE created_at < TIMESTAMPTZ '2024-06-15 00:00:00+00' GROUP BY user_id)
SELECT a.user_id, a.tier, a.subscription_status, l.last_action_at
FROM accounts a LEFT JOIN last l ON l.user_id = a.user_id
WHERE a.tier IN ('starter', 'author', 'publisher')
  AND (l.last_action_at IS NULL OR l.last_action_at < TIMESTAMPTZ '2024-05-16 00:00:00+00')
"""

USAGE_ACTION_MIX_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS month, a.tier, u.action, COUNT(DISTINCT u.id) AS actions
  FROM usage_logs u LEFT JOIN accounts a ON a.user_id = u.user_id
  WHERE u.created_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT month, tier, action, actions, actions / SUM(actions) OVER (PARTITION BY month, tier) AS share FROM c
"""

SIGNUP_RETENTION_SQL = """
WITH joined AS (SELECT user_id, date_trunc('month', created_at)::DATE AS signup_month FROM accounts WHERE created_at IS NOT NULL),
cohorts AS (SELECT signup_month, COUNT(*) AS accounts FROM joined GROUP BY 1),
logged AS (SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS month FROM usage_logs WHERE created_at IS NOT NULL),
grid AS (SELECT signup_month, accounts, UNNEST(generate_series(signup_month::TIMESTAMP, (SELECT MAX(month)::TIMESTAMP FROM logged), INTERVAL 1 MONTH))::DATE AS month FROM cohorts)
SELECT signup_month, CAST(date_diff('month', signup_month, month) AS INTEGER) AS months_since, accounts, n AS active, n / accounts AS share
FROM (SELECT g.*, (SELECT COUNT(*) FROM logged l JOIN joined j USING (user_id) WHERE j.signup_month = g.signup_month AND l.month = g.month) AS n FROM grid g)
"""
