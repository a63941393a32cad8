"""Per-event billing queries against the sequential model of the webhook handler."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quire.plans import billing as plans
from tests import billing_model as model
from tests.oracle import duck, normalize

SECRET = plans.PLACEHOLDER_SECRET
DECODED = ["seq", "received_at", "event_type", "event_created", "object_id", "email", "customer", "subscription",
           "status", "current_period_end", "price_id", "first_name", "last_name", "phone"]


def _rows(data_dir, sql):
    con = duck(data_dir)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]
    finally:
        con.close()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    raw = model.distinct_deliveries(_rows(data_dir, "SELECT * FROM billing_events"))
    events = [e for e in (model.decoded(r) for r in raw) if e is not None]
    accounts = _rows(data_dir, "SELECT * FROM accounts")
    for a in accounts:
        for k in ("current_period_end", "updated_at", "created_at"):
            a[k] = model._utc(a[k])
    subs = {r["id"]: r for r in _rows(data_dir, "SELECT * FROM subscriptions")}
    prices = {r["price_id"]: r["tier"] for r in _rows(data_dir, "SELECT * FROM prices")}
    return data_dir, raw, events, accounts, subs, prices


def _same(df, expected):
    assert normalize(tuple(r) for r in df.collect()) == normalize(expected)


def test_decode_events(spark, log):
    data_dir, _, events, *_ = log
    _same(plans.decode_events(spark, data_dir), [tuple(e[c] for c in DECODED) for e in events])


def _route(e):
    t = e["event_type"]
    if t == "customer.created" and not e["email"]:
        return "skipped"
    if t == "checkout.session.completed" and not (e["customer"] and e["subscription"]):
        return "skipped"
    if t in ("customer.created", "checkout.session.completed", "customer.subscription.updated",
             "customer.subscription.deleted", "invoice.payment_failed", "invoice.payment_succeeded"):
        return "update"
    return "notice" if t == "customer.subscription.trial_will_end" else "unhandled"


def test_route_events(spark, log):
    data_dir, _, events, *_ = log
    _same(plans.route_events(spark, data_dir), [(e["seq"], e["event_type"], _route(e)) for e in events])


def test_price_to_tier(spark, log):
    data_dir, _, events, _, subs, prices = log
    want = []
    for e in events:
        if e["event_type"] == "checkout.session.completed":
            sub = subs.get(e["subscription"]) if e["subscription"] else None
            price = sub["price_id"] if sub else None
            want.append((e["seq"], e["event_type"], price, prices.get(price, "starter") if sub else None))
        elif e["event_type"] == "customer.subscription.updated":
            want.append((e["seq"], e["event_type"], e["price_id"], prices.get(e["price_id"], "free")))
    _same(plans.price_to_tier(spark, data_dir), want)


def test_trial_notices(spark, log):
    data_dir, _, events, *_ = log
    want = [(e["seq"], e["received_at"], e["customer"], e["object_id"]) for e in events
            if e["event_type"] == "customer.subscription.trial_will_end"]
    _same(plans.trial_notices(spark, data_dir), want)


def test_link_customers(spark, log):
    data_dir, _, events, accounts, *_ = log
    links = [e for e in events if e["event_type"] == "customer.created" and e["email"]]
    want = []
    for a in accounts:
        hits = [e for e in links if a["email"] is not None and e["email"] == a["email"]]
        last = max(hits, key=lambda e: e["seq"]) if hits else None
        want.append((a["user_id"], last["object_id"] if last else a["stripe_customer_id"], last["seq"] if last else None))
    _same(plans.link_customers(spark, data_dir), want)


def _apply_single(accounts, events, kind, patch_of):
    out = []
    for a in accounts:
        hits = [e for e in events if e["event_type"] == kind and a["stripe_customer_id"] is not None
                and e["customer"] == a["stripe_customer_id"] and patch_of(e) is not None]
        state = dict(a)
        for e in sorted(hits, key=lambda e: e["seq"]):
            state.update(patch_of(e))
            state["updated_at"] = e["received_at"]
        out.append(state)
    return out


@pytest.mark.parametrize("kind, job, columns", [
    ("customer.subscription.deleted", plans.apply_cancellations,
     ["user_id", "tier", "stripe_customer_id", "stripe_subscription_id", "subscription_status",
      "current_period_end", "updated_at"]),
    ("invoice.payment_failed", plans.apply_payment_failures, ["user_id", "tier", "subscription_status", "updated_at"]),
    ("invoice.payment_succeeded", plans.apply_payment_successes,
     ["user_id", "tier", "subscription_status", "updated_at"]),
])
def test_status_events(spark, log, kind, job, columns):
    data_dir, _, events, accounts, *_ = log
    patches = {"customer.subscription.deleted": {"tier": "free", "subscription_status": "canceled",
                                                 "stripe_subscription_id": None, "current_period_end": None},
               "invoice.payment_failed": {"subscription_status": "past_due"},
               "invoice.payment_succeeded": {"subscription_status": "active"}}
    want = _apply_single(accounts, events, kind, lambda e: patches[kind])
    _same(job(spark, data_dir), [tuple(s[c] for c in columns) for s in want])


def test_plan_changes(spark, log):
    data_dir, _, events, accounts, _, prices = log
    want = _apply_single(accounts, events, "customer.subscription.updated", lambda e: {
        "tier": prices.get(e["price_id"], "free"), "stripe_subscription_id": e["object_id"],
        "subscription_status": e["status"], "current_period_end": e["current_period_end"]})
    cols = ["user_id", "tier", "stripe_subscription_id", "subscription_status", "current_period_end", "updated_at"]
    _same(plans.apply_plan_changes(spark, data_dir), [tuple(s[c] for c in cols) for s in want])


def test_checkouts(spark, log):
    data_dir, _, events, accounts, subs, prices = log

    def patch(e):
        sub = subs.get(e["subscription"]) if e["subscription"] else None
        if not e["customer"] or sub is None:
            return None
        p = {"tier": prices.get(sub["price_id"], "starter"), "stripe_subscription_id": e["subscription"],
             "subscription_status": sub["status"], "current_period_end": model._ts(sub["current_period_end"])}
        for f in ("first_name", "last_name", "phone"):
            if e[f]:
                p[f] = e[f]
        return p

    want = _apply_single(accounts, events, "checkout.session.completed", patch)
    cols = ["user_id", "tier", "stripe_subscription_id", "subscription_status", "current_period_end",
            "first_name", "last_name", "phone", "updated_at"]
    _same(plans.apply_checkouts(spark, data_dir), [tuple(s[c] for c in cols) for s in want])


def _reasons(raw):
    out, seen = {}, set()
    for r in raw:
        verdict = model.outcome(r, SECRET)
        if verdict != "accepted":
            out[r["seq"]] = verdict
        elif model.parse(r["body"]) is None:
            out[r["seq"]] = "bad_body"
        elif r["event_id"] in seen:
            out[r["seq"]] = "retry"
        else:
            seen.add(r["event_id"])
    return out


def test_quarantine_report(spark, log):
    data_dir, raw, *_ = log
    reasons = _reasons(raw)
    groups: dict = {}
    for r in raw:
        if r["seq"] in reasons:
            key = (model._utc(r["received_at"]).date(), reasons[r["seq"]])
            n, first = groups.get(key, (0, r["seq"]))
            groups[key] = (n + 1, min(first, r["seq"]))
    _same(plans.billing_quarantine_report(spark, data_dir), [(d, k, n, f) for (d, k), (n, f) in groups.items()])


def test_event_volume(spark, log):
    data_dir, raw, *_ = log
    per_event: dict = {}
    for r in raw:
        doc = model.parse(r["body"])
        if model.outcome(r, SECRET) != "accepted" or doc is None:
            continue
        first, n = per_event.get(r["event_id"], ((r["seq"], r["received_at"], doc["type"]), 0))
        if r["seq"] < first[0]:
            first = (r["seq"], r["received_at"], doc["type"])
        per_event[r["event_id"]] = (first, n + 1)
    groups: dict = {}
    for (seq, received, kind), n in per_event.values():
        month = dt.date(model._utc(received).year, model._utc(received).month, 1)
        events, deliveries = groups.get((month, kind), (0, 0))
        groups[(month, kind)] = (events + 1, deliveries + n)
    _same(plans.billing_event_volume(spark, data_dir), [(m, k, e, d) for (m, k), (e, d) in groups.items()])


def test_subscription_reconciliation(spark, log):
    from tests.oracle import assert_same

    data_dir = log[0]
    assert_same(plans.subscription_reconciliation(spark, data_dir), data_dir, plans.SUBSCRIPTION_RECONCILIATION_SQL)
