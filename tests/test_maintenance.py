"""Maintenance and integrity jobs against their reference SQL, and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from quire.operators import integrity as integ
from quire.operators import maintenance as mt
from quire.plans import maintenance as plans
from tests.oracle import assert_same, duck_rows

AS_OF = dt.datetime(2024, 6, 15, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job, sql", [
    (plans.load_accounts, plans.LOAD_ACCOUNTS_SQL),
    (plans.seed_templates, plans.SEED_TEMPLATES_SQL),
    (plans.provision_accounts, plans.PROVISION_ACCOUNTS_SQL),
    (plans.check_rows, plans.CHECK_ROWS_SQL),
    (plans.check_unique, plans.CHECK_UNIQUE_SQL),
    (plans.check_references, plans.CHECK_REFERENCES_SQL),
    (plans.integrity_summary, plans.INTEGRITY_SUMMARY_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_integrity_summary_agrees_with_detail(spark, sf001):
    summary = {(r.table_name, r.rule): r.findings for r in plans.integrity_summary(spark, sf001).collect()}
    dup = {}
    for r in plans.check_unique(spark, sf001).collect():
        dup[r.table_name] = dup.get(r.table_name, 0) + 1
    for table, n in dup.items():
        assert summary[(table, "duplicate_key")] == n
    not_null = duck_rows(sf001, "SELECT COUNT(*) FROM team_members WHERE id IS NULL OR team_id IS NULL OR email IS NULL")
    assert summary.get(("team_members", "not_null"), 0) == not_null[0][0]
    dangling = duck_rows(sf001, "SELECT COUNT(*) FROM team_members m WHERE (m.user_id IS NOT NULL AND m.user_id NOT IN "
                                "(SELECT id FROM auth_users)) OR m.team_id NOT IN (SELECT id FROM teams)")
    assert summary.get(("team_members", "dangling_reference"), 0) == dangling[0][0]


def test_seed_is_idempotent(spark, sf001):
    once = plans.seed_templates(spark, sf001)
    from quire.plans.common import Tables
    seeded = mt.seed_templates(Tables(spark, sf001).templates)
    again = mt.seed_templates(seeded).select("id", "user_id", "name", "is_system")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_override_changes_only_given_fields(spark):
    accounts = spark.createDataFrame(
        [("u1", "a@example.com", "free", "active", False, None), ("u2", "a@example.com", "author", None, None, None),
         ("u3", None, "free", None, True, None)],
        "user_id string, email string, tier string, subscription_status string, is_admin boolean, updated_at timestamp")
    overrides = spark.createDataFrame([("a@example.com", "publisher", None, None), (None, "author", None, None)],
                                      "email string, tier string, subscription_status string, is_admin boolean")
    out = {r.user_id: r for r in mt.override_tiers(accounts, overrides, AS_OF).collect()}
    assert (out["u1"].tier, out["u1"].subscription_status, out["u1"].is_admin) == ("publisher", "active", False)
    assert out["u2"].tier == "publisher" and out["u2"].is_admin is None
    assert out["u3"].tier == "free" and out["u3"].updated_at is None


def test_deleting_owner_removes_team_members_but_not_their_accounts(spark):
    tables = {
        "accounts": spark.createDataFrame([("o",), ("m",)], "user_id string"),
        "builds": spark.createDataFrame([("b", "o")], "id string, user_id string"),
        "templates": spark.createDataFrame([("t", None), ("t2", "o")], "id string, user_id string"),
        "teams": spark.createDataFrame([("team", "o")], "id string, owner_id string"),
        "team_members": spark.createDataFrame([("x", "team", "m"), ("y", "team", None)],
                                              "id string, team_id string, user_id string"),
        "usage_logs": spark.createDataFrame([("1", "o"), ("2", "m")], "id string, user_id string"),
    }
    gone = spark.createDataFrame([("o",)], "id string")
    after = mt.cascade_delete(tables, gone)
    assert after["team_members"].count() == 0
    assert [r.user_id for r in after["accounts"].collect()] == ["m"]
    assert [r.id for r in after["templates"].collect()] == ["t"]
    assert integ.check_references({**after, "auth_users": spark.createDataFrame([("m",)], "id string")}).count() == 0
