"""Quota jobs against their reference SQL, and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from quire.operators import quotas as q
from quire.plans import quotas as plans
from tests.oracle import assert_same

AS_OF = dt.datetime(2024, 6, 15, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job, sql", [
    (plans.quota_monthly_exports, plans.MONTHLY_EXPORT_QUOTA_SQL),
    (plans.quota_monthly_builds, plans.MONTHLY_BUILD_QUOTA_SQL),
    (plans.quota_saved_builds, plans.SAVED_BUILD_QUOTA_SQL),
    (plans.quota_templates, plans.TEMPLATE_QUOTA_SQL),
    (plans.team_seats, plans.TEAM_SEATS_SQL),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _ts(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def test_monthly_exports_edge_cases(spark):
    accounts = spark.createDataFrame(
        [("a0", "free"), ("a2", "free"), ("a3", "free"), ("g", "gold"), ("s", "starter")], "user_id string, tier string")
    rows = [("u1", "a2", "export_pdf", _ts(2024, 6, 2)), ("u2", "a2", "print_proof", _ts(2024, 6, 3)),
            ("u3", "a3", "export_pdf", _ts(2024, 6, 1)), ("u4", "a3", "export_pdf", _ts(2024, 6, 30, 23, 59)),
            ("u4", "a3", "export_pdf", _ts(2024, 6, 30, 23, 59)),  # repeated id counts once
            ("u5", "a3", "export_pdf", _ts(2024, 6, 10)), ("u6", "a3", "export_pdf", _ts(2024, 7, 1)),
            ("u7", "a3", "export_pdf", None)]
    rows += [(f"g{i}", "g", "export_pdf", _ts(2024, 6, 5)) for i in range(9)]
    usage = spark.createDataFrame(rows, "id string, user_id string, action string, created_at timestamp")
    out = {r.user_id: r for r in q.quota_monthly_exports(accounts, usage, AS_OF).collect()}
    assert (out["a0"].build_count, out["a0"].at_limit) == (0, False)
    assert (out["a2"].build_count, out["a2"].at_limit) == (2, False)
    assert (out["a3"].build_count, out["a3"].at_limit) == (3, True)
    assert (out["g"].build_count, out["g"].max_builds, out["g"].at_limit) == (9, 3, False)
    assert (out["s"].max_builds, out["s"].at_limit) == (25, False)


def test_monthly_builds_has_no_upper_bound(spark):
    accounts = spark.createDataFrame([("s", "starter")], "user_id string, tier string")
    builds = spark.createDataFrame(
        [("b1", "s", _ts(2024, 6, 1)), ("b2", "s", _ts(2024, 6, 20)), ("b3", "s", _ts(2024, 8, 1)),
         ("b4", "s", _ts(2024, 5, 31, 23)), ("b5", "s", None)],
        "id string, user_id string, created_at timestamp")
    row = q.quota_monthly_builds(accounts, builds, AS_OF).first()
    assert (row.build_count, row.max_builds, row.at_limit) == (3, 3, True)
