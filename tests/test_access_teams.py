"""Access reach, invitations and checkout requests."""

from __future__ import annotations

import os

import pytest

from quire.operators import access as acc
from quire.plans import access as access_plans
from quire.plans import teams as plans
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (access_plans.access_audit, access_plans.ACCESS_AUDIT_SQL),
    (plans.team_of_caller, plans.TEAM_OF_CALLER_SQL),
    (plans.plan_checkouts, plans.PLAN_CHECKOUTS_SQL),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _sequential_invites(requests, teams, members, cap=3):
    """One request at a time, exactly as the invitation handler runs."""
    owned: dict = {}
    for team_id, owner in teams:
        owned.setdefault(owner, []).append(team_id)
    seats: dict = {}
    pairs = set()
    for team_id, email in members:
        seats[team_id] = seats.get(team_id, 0) + 1
        pairs.add((team_id, email))
    out = {}
    for seq, caller, email in sorted(requests):
        if caller is None:
            out[seq] = (None, "unauthorized")
        elif email is None or email == "":
            out[seq] = (None, "email_required")
        elif len(owned.get(caller, [])) != 1:
            out[seq] = (None, "no_team")
        else:
            team = owned[caller][0]
            if seats.get(team, 0) >= cap:
                out[seq] = (team, "seat_limit")
            elif (team, email) in pairs:
                out[seq] = (team, "duplicate")
            else:
                out[seq] = (team, "accepted")
                seats[team] = seats.get(team, 0) + 1
                pairs.add((team, email))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_admit_invites_matches_sequential_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    want = _sequential_invites(con.execute("SELECT seq, caller_id, email FROM invite_requests").fetchall(),
                               con.execute("SELECT id, owner_id FROM teams").fetchall(),
                               con.execute("SELECT team_id, email FROM team_members").fetchall())
    con.close()
    got = {r.seq: (r.team_id, r.outcome) for r in plans.admit_invites(spark, data_dir).collect()}
    assert got == want


def test_admin_sees_all_accounts_but_only_own_usage(spark):
    accounts = spark.createDataFrame([("adm", "a@example.com", True), ("u", "u@example.com", None)],
                                     "user_id string, email string, is_admin boolean")
    usage = spark.createDataFrame([("1", "adm"), ("2", "u"), ("2", "u")], "id string, user_id string")
    principals = spark.createDataFrame([("adm", "a@example.com", "authenticated"), ("u", "u@example.com", "authenticated"),
                                        (None, None, "anon"), (None, None, "service_role")],
                                       "uid string, email string, role string")
    seen = {r.principal: r.visible_rows for r in acc.visible_accounts(accounts, principals).collect()}
    assert seen == {"adm": 2, "u": 1, "anon": 0, "service": 2}
    used = {r.principal: r.visible_rows for r in acc.visible_usage(usage, principals).collect()}
    assert used == {"adm": 1, "u": 2, "anon": 0, "service": 3}


def test_free_only_account_inserts(spark):
    accounts = spark.createDataFrame([("x", None, False)], "user_id string, email string, is_admin boolean")
    rows = spark.createDataFrame([], "id string, user_id string, owner_id string, team_id string, is_system boolean")
    req = spark.createDataFrame(
        [(1, "u", "authenticated", "accounts", "insert", None, "u", None, None, "publisher")],
        "seq bigint, caller_id string, role string, table_name string, op string, row_id string, new_owner_id string, "
        "new_team_id string, new_is_system boolean, new_tier string")
    tables = (accounts, rows, rows, rows.drop("team_id"), rows.drop("owner_id"))
    assert acc.authorize_writes(req, *tables).first().allowed is True
    assert acc.authorize_writes(req, *tables, free_only=True).first().allowed is False


def test_return_urls_keep_their_query(spark):
    from quire.operators import checkout as co

    # URLs are made up for the test.
    requests = spark.createDataFrame(
        [(1, "u", "price_a", "https://shop.example/done?a=1", None), (2, None, "price_a", "x", "y"),
         (3, "u", "", "x", "y")],
        "seq long, user_id string, price_id string, success_url string, cancel_url string")
    prices = spark.createDataFrame([("price_a", "author", "month", 7)],
                                   "price_id string, tier string, billing_period string, trial_days int")
    out = {r.seq: r for r in co.plan_checkouts(requests, prices).collect()}
    assert out[1].success_url == "https://shop.example/done?a=1?checkout=success"
    assert out[1].cancel_url is None and out[1].trial_days == 7 and out[1].quantity == 1
    assert (out[2].status, out[3].status) == (401, 400) and out[2].success_url is None
