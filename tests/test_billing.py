"""Billing: signature checks and the replay against a sequential model, plus edge cases."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import os

import pytest
from pyspark.sql import functions as F

from quire.operators import billing as bill
from quire.plans import billing as plans
from quire.sources.tables import ACCOUNT_COLUMNS, SCHEMAS, schema_of
from tests import billing_model as model
from tests.oracle import duck, normalize

SECRET = plans.PLACEHOLDER_SECRET


def _rows(data_dir, sql):
    con = duck(data_dir)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]
    finally:
        con.close()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_verify_matches_hmac_model(spark, data_dir):
    raw = _rows(data_dir, "SELECT * FROM billing_events")
    want = {r["seq"]: model.outcome(r, SECRET) for r in raw}
    got = {r.seq: r.outcome for r in plans.verify_deliveries(spark, data_dir).collect()}
    assert got == want


def test_replay_matches_sequential_model(spark, data_dir):
    accounts = _rows(data_dir, "SELECT * FROM accounts")
    for a in accounts:
        for k in ("current_period_end", "updated_at", "created_at"):
            a[k] = model._utc(a[k])
    raw = _rows(data_dir, "SELECT * FROM billing_events")
    subs = {r["id"]: r for r in _rows(data_dir, "SELECT * FROM subscriptions")}
    prices = {r["price_id"]: r["tier"] for r in _rows(data_dir, "SELECT * FROM prices")}
    want = model.replay(accounts, raw, subs, prices, SECRET)
    got = plans.sync_accounts_from_billing(spark, data_dir).select(*ACCOUNT_COLUMNS).collect()
    assert len(got) == len(want)
    expected = normalize(tuple(a[c] for c in ACCOUNT_COLUMNS) for a in want.values())
    assert normalize(tuple(r) for r in got) == expected


# Deliveries below are made up for the test; the secret is a placeholder key.
def _delivery(seq, kind, obj, method="POST", when=None):
    when = when or dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=seq)
    body = json.dumps({"id": f"evt_{seq}", "type": kind, "created": int(when.timestamp()),
                       "data": {"object": obj}})
    t = int(when.timestamp())
    sig = f"t={t},v1=" + hmac.new(SECRET.encode(), f"{t}.{body}".encode(), hashlib.sha256).hexdigest()
    return (seq, f"evt_{seq}", when, method, sig, body)


def _accounts(spark, rows):
    base = {c: None for c in ACCOUNT_COLUMNS}
    data = [tuple({**base, **r}[c] for c in ACCOUNT_COLUMNS) for r in rows]
    from quire.sources.tables import SCHEMAS
    return spark.createDataFrame(data, SCHEMAS["accounts"])


def _replay(spark, accounts, deliveries, subs=(), prices=()):
    from quire.sources.tables import SCHEMAS
    raw = spark.createDataFrame(deliveries, SCHEMAS["billing_events"])
    events = bill.accepted_events(raw, SECRET)
    s = spark.createDataFrame(list(subs), SCHEMAS["subscriptions"])
    p = spark.createDataFrame(list(prices), SCHEMAS["prices"])
    return {r.user_id: r for r in bill.replay_accounts(accounts, events, s, p).collect()}


def test_redelivered_failure_wins(spark):
    acc = _accounts(spark, [{"user_id": "u", "tier": "author", "stripe_customer_id": "c"}])
    out = _replay(spark, acc, [_delivery(1, "invoice.payment_failed", {"customer": "c"}),
                               _delivery(2, "invoice.payment_succeeded", {"customer": "c"}),
                               _delivery(3, "invoice.payment_failed", {"customer": "c"})])
    assert (out["u"].subscription_status, out["u"].tier) == ("past_due", "author")


def test_payment_after_cancellation(spark):
    acc = _accounts(spark, [{"user_id": "u", "tier": "free", "stripe_customer_id": "c"}])
    subs = [("sub_1", "c", "price_a", "active", 1_800_000_000)]
    prices = [("price_a", "author", "month", 7)]
    out = _replay(spark, acc, [
        _delivery(1, "checkout.session.completed", {"customer": "c", "subscription": "sub_1"}),
        _delivery(2, "customer.subscription.deleted", {"customer": "c", "id": "sub_old"}),
        _delivery(3, "invoice.payment_succeeded", {"customer": "c"})], subs, prices)
    r = out["u"]
    assert (r.tier, r.subscription_status, r.stripe_subscription_id, r.current_period_end) == \
        ("free", "active", None, None)


def test_update_before_link_is_lost_and_shared_email_links_both(spark):
    acc = _accounts(spark, [{"user_id": "a", "tier": "free", "email": "x@example.com"},
                            {"user_id": "b", "tier": "free", "email": "x@example.com"},
                            {"user_id": "c", "tier": "free", "email": "X@example.com"}])
    out = _replay(spark, acc, [
        _delivery(1, "invoice.payment_succeeded", {"customer": "cus_1"}),
        _delivery(2, "customer.created", {"id": "cus_1", "email": "x@example.com"})])
    assert out["a"].stripe_customer_id == out["b"].stripe_customer_id == "cus_1"
    assert out["a"].subscription_status is None
    assert out["c"].stripe_customer_id is None


def test_unknown_price(spark):
    acc = _accounts(spark, [{"user_id": "u", "tier": "free", "stripe_customer_id": "c"},
                            {"user_id": "v", "tier": "author", "stripe_customer_id": "d"}])
    subs = [("sub_1", "c", "price_gone", "active", 1_800_000_000)]
    out = _replay(spark, acc, [
        _delivery(1, "checkout.session.completed", {"customer": "c", "subscription": "sub_1",
                                                    "custom_fields": [{"key": "first_name", "text": {"value": ""}}]}),
        _delivery(2, "customer.subscription.updated",
                  {"customer": "d", "id": "sub_9", "status": "active", "items": {"data": [{"price": {"id": "p?"}}]}})],
        subs)
    assert out["u"].tier == "starter" and out["u"].first_name is None
    assert out["v"].tier == "free"


def test_relinked_customer_moves_matching(spark):
    acc = _accounts(spark, [{"user_id": "u", "tier": "free", "email": "e@example.com", "stripe_customer_id": "old"}])
    out = _replay(spark, acc, [
        _delivery(1, "invoice.payment_failed", {"customer": "old"}),
        _delivery(2, "customer.created", {"id": "new", "email": "e@example.com"}),
        _delivery(3, "invoice.payment_succeeded", {"customer": "old"})])
    assert (out["u"].stripe_customer_id, out["u"].subscription_status) == ("new", "past_due")


def _history_model(accounts, raw, subs, prices):
    """State after each touching delivery, from the sequential model applied one delivery at a time."""
    states = {a["user_id"]: dict(a) for a in accounts}
    out = []
    for row in model.distinct_deliveries(raw):
        before = {k: dict(v) for k, v in states.items()}
        after = model.replay(list(before.values()), [row], subs, prices, SECRET)
        for uid, state in after.items():
            if state != before[uid]:
                out.append((uid, row["seq"], before[uid]["tier"], state))
            elif state["updated_at"] != before[uid]["updated_at"]:
                out.append((uid, row["seq"], before[uid]["tier"], state))
        states = after
    return out


def test_history_matches_sequential_model(spark, data_dir):
    accounts = _rows(data_dir, "SELECT * FROM accounts")
    for a in accounts:
        for k in ("current_period_end", "updated_at", "created_at"):
            a[k] = model._utc(a[k])
    raw = _rows(data_dir, "SELECT * FROM billing_events")
    subs = {r["id"]: r for r in _rows(data_dir, "SELECT * FROM subscriptions")}
    prices = {r["price_id"]: r["tier"] for r in _rows(data_dir, "SELECT * FROM prices")}
    cols = ["stripe_customer_id", "tier", "stripe_subscription_id", "subscription_status", "current_period_end",
            "first_name", "last_name", "phone", "updated_at"]
    want = [(uid, seq, old, *[s[c] for c in cols]) for uid, seq, old, s in _history_model(accounts, raw, subs, prices)]
    got = plans.account_state_history(spark, data_dir).select("user_id", "seq", "old_tier", *cols)
    assert normalize(tuple(r) for r in got.collect()) == normalize(want)


def test_tier_changes_agree_with_history(spark, data_dir):
    t_events = bill.accepted_events(spark.read.parquet(f"{data_dir}/billing_events.parquet"), SECRET)
    from quire.plans.common import Tables
    t = Tables(spark, data_dir)
    touched = bill.matched_patches(t.accounts, t_events, t.subscriptions, t.prices)
    fast = bill.tier_changes_matched(t.accounts, touched)
    slow = bill.tier_changes(bill.account_history(t.accounts, t_events, t.subscriptions, t.prices))
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))


def test_tier_transitions_match_sequential_model(spark, data_dir):
    accounts = _rows(data_dir, "SELECT * FROM accounts")
    for a in accounts:
        for k in ("current_period_end", "updated_at", "created_at"):
            a[k] = model._utc(a[k])
    raw = _rows(data_dir, "SELECT * FROM billing_events")
    subs = {r["id"]: r for r in _rows(data_dir, "SELECT * FROM subscriptions")}
    prices = {r["price_id"]: r["tier"] for r in _rows(data_dir, "SELECT * FROM prices")}
    received = {r["seq"]: model._utc(r["received_at"]) for r in raw}
    groups: dict = {}
    for uid, seq, old, state in _history_model(accounts, raw, subs, prices):
        if old != state["tier"]:
            month = received[seq].date().replace(day=1)
            users, n = groups.get((month, old, state["tier"]), (set(), 0))
            groups[(month, old, state["tier"])] = (users | {uid}, n + 1)
    want = [(m, o, n, len(u), c) for (m, o, n), (u, c) in groups.items()]
    got = plans.tier_transitions_by_month(spark, data_dir)
    assert normalize(tuple(r) for r in got.collect()) == normalize(want)


def test_upgrades_agree_with_history(spark, data_dir):
    from quire.plans.common import Tables
    t = Tables(spark, data_dir)
    events = bill.accepted_events(t.billing_events, SECRET)
    changes = bill.tier_changes(bill.account_history(t.accounts, events, t.subscriptions, t.prices)).collect()
    want = {c.user_id for c in changes if c.new_tier == "publisher"}
    got = bill.replay_with_upgrades(t.accounts, events, t.subscriptions, t.prices).where("became_publisher").collect()
    assert {r.user_id for r in got} == want and want


def _joined_rows(node) -> list[int]:
    """Rows that each join of an executed plan has made."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _joined_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return _joined_rows(node.plan())
    own = [node.metrics().apply("numOutputRows").value()] if "Join" in name else []
    children = node.children()
    return own + [n for i in range(children.size()) for n in _joined_rows(children.apply(i))]


def test_shared_address_does_not_multiply_events(spark):
    # Made-up accounts that share one address and its customer id, and many events of that customer.
    accounts = spark.range(300).selectExpr("concat('u', id) user_id", "'all@example.com' email", "'free' tier", "'c0' stripe_customer_id")
    for column in ACCOUNT_COLUMNS:
        if column not in accounts.columns:
            accounts = accounts.withColumn(column, F.lit(None).cast(schema_of("accounts")[column].dataType))
    empty = {f: "CAST(null AS string)" for f in ("price_id", "first_name", "last_name", "phone", "status")}
    events = spark.range(1, 401).selectExpr(
        "id seq", "timestamp_seconds(id) received_at", "CASE WHEN id = 200 THEN 'customer.created' ELSE 'customer.subscription.updated' END event_type",
        "CASE WHEN id = 200 THEN 'c1' ELSE 's1' END object_id", "'all@example.com' email", "CASE WHEN id < 200 THEN 'c0' ELSE 'c1' END customer",
        "'s1' subscription", "CAST(null AS timestamp) current_period_end", *(f"{e} {f}" for f, e in empty.items() if f != "price_id"),
        "CASE WHEN id = 300 THEN 'p' END price_id")
    prices = spark.createDataFrame([("p", "publisher", "month", 0)], SCHEMAS["prices"])
    found = bill.replay_with_upgrades(accounts, events, spark.createDataFrame([], SCHEMAS["subscriptions"]), prices)
    assert found.where("became_publisher AND tier = 'free' AND stripe_customer_id = 'c1'").count() == 300
    found.collect()
    rows = _joined_rows(found._jdf.queryExecution().executedPlan())
    assert rows and max(rows) <= 400


@pytest.mark.parametrize("job", [bill.replay_with_upgrades, bill.first_upgrades, bill.account_history])
def test_replays_send_no_growing_table_through_the_driver(spark, tmp_path, job):
    tables = {}
    for name in ("accounts", "billing_events", "subscriptions", "prices"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}")
        tables[name] = spark.read.parquet(f"{tmp_path}/{name}")
    found = job(tables["accounts"], bill.decode_events(tables["billing_events"]), tables["subscriptions"], tables["prices"])
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("SortMergeJoin" in line for line in plan)
    assert [line for line in plan if "BroadcastHashJoin" in line and "_price" not in line] == []
