"""Team and checkout-request jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import checkout as co
from quire.operators import teams as ops
from quire.plans.common import Tables, write_table
from quire.session import as_of


def team_of_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invite request: the caller's team when exactly one team has that owner."""
    t = Tables(spark, data_dir)
    return ops.team_of_caller(t.invite_requests, t.teams)


def admit_invites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invitation outcomes in seq order; accepted invitations are appended to the member table."""
    t = Tables(spark, data_dir)
    outcomes = write_table(ops.admit_invites(t.invite_requests, t.teams, t.team_members), "invite_outcomes")
    added = ops.accepted_members(outcomes, t.invite_requests, t.auth_users, as_of(spark))
    write_table(t.team_members.unionByName(added), "team_members")
    return outcomes


def invite_outcomes_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and outcome: number of requests that reached a team."""
    t = Tables(spark, data_dir)
    return ops.invite_outcomes_by_team(ops.admit_invites(t.invite_requests, t.teams, t.team_members))


def link_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the user id of memberships whose e-mail names exactly one identity; writes the member table and returns the links."""
    t = Tables(spark, data_dir)
    links = write_table(ops.links_for_members(t.team_members, t.auth_users, t.teams, t.accounts), "member_links")
    write_table(ops.with_links(t.team_members, links), "team_members")
    return links


def plan_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checkout session each request would open, or its rejection code."""
    t = Tables(spark, data_dir)
    return co.plan_checkouts(t.checkout_requests, t.prices)


TEAM_OF_CALLER_SQL = """
WITH c AS (SELECT owner_id, COUNT(*) AS n, MIN(id) AS team FROM teams GROUP BY owner_id)
SELECT r.seq, r.caller_id, CASE WHEN c.n = 1 THEN c.team END AS team_id, CAST(COALESCE(c.n, 0) AS INTEGER) AS matches
FROM invite_requests r LEFT JOIN c ON c.owner_id = r.caller_id
"""

PLAN_CHECKOUTS_SQL = """
WITH s AS (
  SELECT r.*, CASE WHEN r.user_id IS NULL THEN 401 WHEN r.price_id IS NULL OR r.price_id = '' THEN 400 ELSE 200 END
           AS status,
         EXISTS (SELECT 1 FROM prices p WHERE p.price_id = r.price_id AND p.tier = 'author') AS is_author
  FROM checkout_requests r)
SELECT seq, CAST(status AS INTEGER) AS status, price_id,
       CAST(CASE WHEN status = 200 THEN 1 END AS INTEGER) AS quantity,
       CAST(CASE WHEN status = 200 THEN CASE WHEN is_author THEN 7 ELSE 0 END END AS INTEGER) AS trial_days,
       CASE WHEN status = 200 THEN success_url || '?checkout=success' END AS success_url,
       CASE WHEN status = 200 THEN cancel_url || '?checkout=canceled' END AS cancel_url
FROM s
"""

LINK_MEMBERS_SQL = """
WITH known AS (SELECT email, MIN(id) AS user_id FROM auth_users WHERE email <> '' GROUP BY email HAVING COUNT(*) = 1),
found AS (SELECT m.id AS member_id, m.team_id, k.user_id FROM team_members m JOIN known k USING (email) WHERE m.user_id IS NULL),
paid AS (SELECT t.id FROM teams t JOIN accounts a ON a.user_id = t.owner_id WHERE a.tier = 'publisher'),
before AS (SELECT user_id FROM accounts WHERE tier = 'publisher'
           UNION SELECT user_id FROM team_members WHERE user_id IS NOT NULL AND team_id IN (SELECT id FROM paid))
SELECT *, user_id NOT IN (SELECT user_id FROM before) AND user_id IN (SELECT user_id FROM found WHERE team_id IN (SELECT id FROM paid)) AS gains_publisher
FROM found
"""
