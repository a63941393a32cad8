"""Physical plans keep filters and columns at the scan; edge cases of the service's rules."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest

from quire.operators import entitlements as ent
from quire.operators import quotas as q
from quire.plans import quotas as quota_plans
from quire.plans.common import write_table
from quire.sources.tables import load_table

AS_OF = dt.datetime(2024, 6, 15, tzinfo=dt.timezone.utc)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_pushes_month_range_and_prunes_columns(spark, sf001):
    plan = _plan(quota_plans.quota_monthly_exports(spark, sf001))
    assert "GreaterThanOrEqual(created_at,2024-06-01" in plan and "LessThan(created_at,2024-07-01" in plan
    assert "ReadSchema: struct<id:string,user_id:string,created_at:timestamp>" in plan


@pytest.mark.parametrize("job", [quota_plans.quota_saved_builds, quota_plans.quota_monthly_builds])
def test_build_quotas_never_read_content(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "content" not in plan and "cover_front" not in plan


def test_quota_uses_direct_tier_not_inherited(spark):
    accounts = spark.createDataFrame([("owner", "publisher"), ("member", "free")], "user_id string, tier string")
    teams = spark.createDataFrame([("t", "owner")], "id string, owner_id string")
    members = spark.createDataFrame([("m", "t", "member", "m@example.com")],
                                    "id string, team_id string, user_id string, email string")
    users = spark.createDataFrame([("owner",), ("member",), ("nobody",)], "id string")
    tiers = {r.user_id: r.effective_tier for r in ent.effective_tier(users, accounts, teams, members).collect()}
    assert tiers == {"owner": "publisher", "member": "publisher", "nobody": "free"}
    usage = spark.createDataFrame([], "id string, user_id string, created_at timestamp")
    quota = {r.user_id: r.max_builds for r in q.quota_monthly_exports(accounts, usage, AS_OF).collect()}
    assert quota["member"] == 3


def test_failed_table_write_fails_the_job(spark):
    df = spark.createDataFrame([(1,)], "x int")
    path = os.path.join(tempfile.mkdtemp(prefix="quire-fail-"), "blocked")
    with open(path, "w") as fh:
        fh.write("a file where a table folder should go")
    with pytest.raises(Exception):
        df.write.mode("errorifexists").parquet(path)
    with pytest.raises(Exception):
        write_table(df.selectExpr("x / 0 AS y"), "impossible")


def test_load_table_defaults_absent_columns(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="quire-old-"), "templates")
    spark.createDataFrame([("t1", "Plain", None)], "id string, name string, is_public boolean").write.parquet(path)
    row = load_table(spark, path, "templates").first()
    assert (row.category, row.is_system, row.is_public, row.use_count, row.page_settings) == \
        ("custom", False, None, 0, "{}")


def test_jobs_use_utc_months_whatever_the_session_zone(spark, sf001):
    from quire.plans import reports

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        months = {r.month.day for r in reports.monthly_limit_hits(spark, sf001).collect()}
        assert months == {1}
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_newest_accounts_top_k_agrees_with_full_ranking(spark, sf001):
    from quire.operators import reports as rep
    from quire.plans.common import Tables

    accounts = Tables(spark, sf001).accounts
    full = [tuple(r) for r in rep.newest_accounts(accounts).orderBy("rank").limit(25).collect()]
    top = [tuple(r) for r in rep.newest_accounts(accounts, k=25).orderBy("rank").collect()]
    assert full == top
