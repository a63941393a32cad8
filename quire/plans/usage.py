"""Usage log jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from quire.operators import billing as bill
from quire.operators import usage as ops
from quire.plans.billing import signing_secret
from quire.plans.common import Tables, write_table
from quire.session import as_of, shared_dir


def usage_table_path(spark: SparkSession, data_dir: str) -> str:
    """Stable location of the month-partitioned usage table fed from ``data_dir``."""
    digest = hashlib.sha256(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/tables/usage_by_month/{digest}"


def append_usage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw usage log into the month-partitioned usage table; returns the stored table."""
    return ops.append_usage(Tables(spark, data_dir).usage_logs, usage_table_path(spark, data_dir), as_of(spark))


def over_cap_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged action beyond the monthly cap of the plan its user had at that moment; writes and returns them."""
    t = Tables(spark, data_dir)
    events = write_table(bill.accepted_events(t.billing_events, signing_secret(spark)), "billing_accepted_events")
    periods, holders = bill.tier_periods(t.accounts, events, t.subscriptions, t.prices)
    return write_table(ops.over_cap_actions(t.usage_logs, t.accounts, write_table(periods, "tier_periods"), holders), "over_cap_actions")


APPEND_USAGE_LOGS_SQL = """
SELECT DISTINCT ON (id) id, user_id, COALESCE(NULLIF(action, ''), 'export_pdf') AS action,
       COALESCE(created_at, TIMESTAMPTZ '2024-06-15 00:00:00+00') AS created_at,
       CAST(date_trunc('month', COALESCE(created_at, TIMESTAMPTZ '2024-06-15 00:00:00+00')) AS DATE) AS month
FROM usage_logs WHERE user_id IS NOT NULL
"""
