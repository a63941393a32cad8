"""Table maintenance and integrity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import integrity as integ
from quire.operators import maintenance as mt
from quire.operators import personal_data as personal
from quire.plans.common import Tables, write_table
from quire.session import as_of
from quire.sources.tables import load_accounts as scan_accounts
from quire.sources.tables import table_path

SERVICE_TABLES = ("auth_users", "accounts", "builds", "templates", "teams", "team_members", "usage_logs")


def service_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven service tables of ``data_dir`` by name."""
    t = Tables(spark, data_dir)
    return {name: getattr(t, name) for name in SERVICE_TABLES}


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of the account table with defaults for absent columns."""
    return scan_accounts(spark, table_path(data_dir, "accounts"))


def seed_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make each system preset exist exactly once, by name; other templates pass through."""
    return mt.seed_templates(Tables(spark, data_dir).templates).select("id", "user_id", "name", "is_system")


def provision_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every identity without an account a free one; writes the new account table."""
    t = Tables(spark, data_dir)
    written = write_table(mt.provision_accounts(t.accounts, t.auth_users, as_of(spark)), "accounts")
    return written.select("user_id", "email", "tier", "is_admin", "created_at")


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (table, row, column, rule) violation: 'not_null' or 'tier_domain'."""
    return integ.check_rows(service_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row, with the number of rows holding them."""
    return integ.check_unique(service_tables(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null foreign key values without a parent row, with the number of child rows."""
    return integ.check_references(service_tables(spark, data_dir))


def integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly audit: writes the detailed findings table and returns counts per table and rule."""
    tables = service_tables(spark, data_dir)
    findings = write_table(integ.integrity_findings(tables), "integrity_findings")
    return integ.integrity_summary(tables, findings.where(F.col("rule") == "duplicate_key"))


def install_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the built-in style presets that the template table lacks; writes the table and returns what was added."""
    templates = Tables(spark, data_dir).templates
    added = write_table(mt.missing_presets(templates), "added_presets")
    write_table(templates.unionByName(mt.preset_templates(added, as_of(spark))), "templates")
    return added


def personal_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row about each user: writes the rows, grouped by user, and returns their (user_id, table_name, row_key)."""
    t = Tables(spark, data_dir)
    rows = personal.rows_about_users({name: getattr(t, name) for name in personal.TABLES})
    return write_table(rows, "personal_data").select("user_id", "table_name", "row_key")


LOAD_ACCOUNTS_SQL = """
SELECT user_id, email, COALESCE(tier, 'free') AS tier, stripe_customer_id, stripe_subscription_id,
       subscription_status, current_period_end, is_admin, created_at, updated_at, first_name, last_name, phone
FROM accounts
"""

SEED_TEMPLATES_SQL = """
WITH sys AS (SELECT * FROM templates WHERE is_system = true AND user_id IS NULL),
keep AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY name ORDER BY created_at ASC NULLS LAST, id) AS k
                        FROM sys) WHERE k = 1)
SELECT id, user_id, name, is_system FROM templates WHERE NOT (COALESCE(is_system = true, false) AND user_id IS NULL)
UNION ALL SELECT id, user_id, name, is_system FROM keep
"""

PROVISION_ACCOUNTS_SQL = """
SELECT user_id, email, tier, is_admin, created_at FROM accounts
UNION ALL
SELECT u.id, u.email, 'free', false, COALESCE(u.created_at, TIMESTAMPTZ '2024-06-15 00:00:00+00')
FROM auth_users u WHERE u.id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
"""

_NOT_NULL = {"accounts": ("user_id", "tier"), "builds": ("id", "user_id", "title"), "templates": ("id", "name"),
             "teams": ("id", "owner_id"), "team_members": ("id", "team_id", "email"),
             "usage_logs": ("id", "user_id", "action")}
_FIRST = {"accounts": "user_id", "builds": "id", "templates": "id", "teams": "id", "team_members": "id",
          "usage_logs": "id"}

CHECK_ROWS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, CAST({_FIRST[t]} AS VARCHAR) AS row_key, '{c}' AS column_name, "
     f"'not_null' AS rule FROM {t} WHERE {c} IS NULL" for t, cols in _NOT_NULL.items() for c in cols]
    + ["SELECT 'accounts', CAST(user_id AS VARCHAR), 'tier', 'tier_domain' FROM accounts "
       "WHERE tier NOT IN ('free', 'starter', 'author', 'publisher')"]) + ")"

_UNIQUE = [("accounts", "user_id"), ("builds", "id"), ("templates", "id"), ("teams", "id"), ("teams", "owner_id"),
           ("team_members", "id"), ("usage_logs", "id")]
CHECK_UNIQUE_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS key_name, CAST({c} AS VARCHAR) AS key_value, COUNT(*) AS occurrences "
     f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1" for t, c in _UNIQUE]
    + ["SELECT 'team_members', 'team_id|email', team_id || '|' || email, COUNT(*) FROM team_members "
       "WHERE team_id IS NOT NULL AND email IS NOT NULL GROUP BY team_id, email HAVING COUNT(*) > 1"])

_REFS = [("accounts", "user_id", "auth_users", "id"), ("builds", "user_id", "auth_users", "id"),
         ("templates", "user_id", "auth_users", "id"), ("teams", "owner_id", "auth_users", "id"),
         ("team_members", "user_id", "auth_users", "id"), ("usage_logs", "user_id", "auth_users", "id"),
         ("team_members", "team_id", "teams", "id")]
CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, {col} AS value, COUNT(*) AS orphan_rows FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pc in _REFS)

_DUPLICATE_KEYS = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, {c} AS k FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
     for t, c in _UNIQUE]
    + ["SELECT 'team_members', team_id || '|' || email FROM team_members WHERE team_id IS NOT NULL "
       "AND email IS NOT NULL GROUP BY team_id, email HAVING COUNT(*) > 1"])

INTEGRITY_SUMMARY_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'not_null' AS rule, COUNT(*) AS findings FROM {t} WHERE "
     + " OR ".join(f"{c} IS NULL" for c in cols) for t, cols in _NOT_NULL.items()]
    + ["SELECT 'accounts', 'tier_domain', COUNT(*) FROM accounts "
       "WHERE tier NOT IN ('free', 'starter', 'author', 'publisher')",
       f"SELECT table_name, 'duplicate_key', COUNT(*) FROM ({_DUPLICATE_KEYS}) GROUP BY table_name"]
    + [f"SELECT '{t}', 'dangling_reference', COUNT(*) FROM {t} WHERE {c} IS NOT NULL "
       f"AND {c} NOT IN (SELECT id FROM auth_users WHERE id IS NOT NULL)"
       for t, c in (("accounts", "user_id"), ("builds", "user_id"), ("templates", "user_id"), ("teams", "owner_id"),
                    ("usage_logs", "user_id"))]
    + ["SELECT 'team_members', 'dangling_reference', COUNT(*) FROM team_members WHERE "
       "(user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM auth_users WHERE id IS NOT NULL)) OR "
       "(team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams WHERE id IS NOT NULL))"]) + ") WHERE findings > 0"

INSTALL_PRESETS_SQL = f"""
SELECT * FROM (VALUES {", ".join(str(preset) for preset in mt.PRESETS)}) AS p (name, category, page_size, body_font, body_size, line_height)
WHERE name NOT IN (SELECT name FROM templates WHERE is_system)
"""

_BY_ID = [("auth_users", "id", "id"), ("accounts", "user_id", "user_id"), ("builds", "id", "user_id"), ("templates", "id", "user_id"),
          ("teams", "id", "owner_id"), ("usage_logs", "id", "user_id"), ("checkout_requests", "seq", "user_id"),
          ("invite_requests", "seq", "caller_id"), ("write_requests", "seq", "caller_id")]
PERSONAL_DATA_EXPORT_SQL = """
WITH holders AS (SELECT user_id, stripe_customer_id AS customer FROM accounts
                 WHERE stripe_customer_id <> '' AND user_id IN (SELECT id FROM auth_users)),
bodies AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS body FROM billing_events),
named AS (SELECT seq, UNNEST([body ->> '$.data.object.customer', body ->> '$.data.object.id']) AS customer FROM bodies)
""" + " UNION ".join(
    [f"SELECT u.id AS user_id, '{table}' AS table_name, CAST(t.{key} AS VARCHAR) AS row_key FROM {table} t JOIN auth_users u ON t.{owner} = u.id" for table, key, owner in _BY_ID]
    + [f"SELECT u.id, '{table}', CAST(t.{key} AS VARCHAR) FROM {table} t JOIN auth_users u ON t.email = u.email AND u.email <> ''"
       for table, key in (("team_members", "id"), ("invite_requests", "seq"))]
    + ["SELECT h.user_id, 'subscriptions', s.id FROM subscriptions s JOIN holders h USING (customer)",
       "SELECT h.user_id, 'billing_events', CAST(n.seq AS VARCHAR) FROM named n JOIN holders h USING (customer)"])
