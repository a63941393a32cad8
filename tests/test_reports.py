"""Entitlement and report jobs against their reference SQL, plus checks of the approximate ones."""

from __future__ import annotations

import pytest

from quire.plans import reports as plans
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("job, sql", [
    (plans.effective_tier, plans.EFFECTIVE_TIER_SQL),
    (plans.tier_capabilities, plans.TIER_CAPABILITIES_SQL),
    (plans.newest_accounts, plans.NEWEST_ACCOUNTS_SQL),
    (plans.recent_builds, plans.RECENT_BUILDS_SQL),
    (plans.table_counts, plans.TABLE_COUNTS_SQL),
    (plans.top_exporters, plans.TOP_EXPORTERS_SQL),
    (plans.monthly_limit_hits, plans.MONTHLY_LIMIT_HITS_SQL),
    (plans.expired_paid_accounts, plans.EXPIRED_PAID_ACCOUNTS_SQL),
    (plans.shared_email_accounts, plans.SHARED_EMAIL_ACCOUNTS_SQL),
    (plans.entitlement_overview, plans.ENTITLEMENT_OVERVIEW_SQL),
    (plans.team_inheritance_report, plans.TEAM_INHERITANCE_REPORT_SQL),
    (plans.dormant_paid_accounts, plans.DORMANT_PAID_ACCOUNTS_SQL),
    (plans.usage_action_mix, plans.USAGE_ACTION_MIX_SQL),
    (plans.signup_retention, plans.SIGNUP_RETENTION_SQL),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_approx_exporters_within_five_percent(spark, sf001):
    got = {(r.month, r.action): r.users for r in plans.approx_monthly_exporters(spark, sf001).collect()}
    exact = duck_rows(sf001, "SELECT CAST(date_trunc('month', created_at) AS DATE), action, COUNT(DISTINCT user_id) "
                             "FROM usage_logs WHERE created_at IS NOT NULL GROUP BY 1, 2")
    assert len(got) == len(exact)
    for month, action, n in exact:
        assert abs(got[(month, action)] - n) <= 0.05 * n


def test_length_quartiles_rank_error(spark, sf001):
    got = {r.tier: r for r in plans.approx_manuscript_length_quantiles(spark, sf001).collect()}
    rows = duck_rows(sf001, "SELECT a.tier, length(b.content) FROM builds b LEFT JOIN accounts a "
                            "ON a.user_id = b.user_id WHERE b.content IS NOT NULL")
    by_tier: dict = {}
    for tier, n in rows:
        by_tier.setdefault(tier, []).append(n)
    assert set(got) == set(by_tier)
    for tier, lengths in by_tier.items():
        lengths.sort()
        total = len(lengths)
        assert got[tier].builds == total
        for p, value in ((0.25, got[tier].p25), (0.5, got[tier].p50), (0.75, got[tier].p75)):
            below = sum(1 for x in lengths if x < value)
            at_most = sum(1 for x in lengths if x <= value)
            target = p * total
            assert below - 0.01 * total - 1 <= target <= at_most + 0.01 * total + 1
