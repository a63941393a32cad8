"""Property tests: random event logs and invitation streams against sequential models."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quire.operators import billing as bill
from quire.sources.tables import ACCOUNT_COLUMNS, SCHEMAS
from tests import billing_model as model
from tests.oracle import normalize

SECRET = "whsec_test_placeholder"  # made up for the test
EMAILS = ["a@example.com", "b@example.com", "c@example.com"]
CUSTOMERS = ["cus_1", "cus_2", "cus_3", ""]
TYPES = ["customer.created", "checkout.session.completed", "customer.subscription.updated",
         "customer.subscription.deleted", "invoice.payment_failed", "invoice.payment_succeeded",
         "customer.subscription.trial_will_end", "charge.refunded"]
BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

event = st.tuples(st.sampled_from(TYPES), st.sampled_from(CUSTOMERS), st.sampled_from(EMAILS + [""]),
                  st.sampled_from(["sub_1", "sub_2", "sub_9", ""]), st.sampled_from(["p_a", "p_s", "p_x", None]),
                  st.sampled_from(["", "Ann"]), st.booleans())


def _delivery(seq, kind, customer, email, sub, price, name, retry_of=None):
    when = BASE + dt.timedelta(minutes=seq)
    obj = {"id": customer if kind == "customer.created" else sub, "customer": customer, "email": email,
           "subscription": sub, "status": "active", "current_period_end": 1_800_000_000 + seq,
           "items": {"data": [{"price": {"id": price}}] if price else []},
           "custom_fields": [{"key": "first_name", "text": {"value": name}}]}
    body = json.dumps({"id": f"evt_{retry_of or seq}", "type": kind, "created": int(when.timestamp()),
                       "data": {"object": obj}})
    t = int(when.timestamp())
    sig = f"t={t},v1=" + hmac.new(SECRET.encode(), f"{t}.{body}".encode(), hashlib.sha256).hexdigest()
    return (seq, f"evt_{retry_of or seq}", when, "POST", sig, body)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=14))
def test_replay_matches_model(spark, log):
    accounts = [
        {**{c: None for c in ACCOUNT_COLUMNS}, "user_id": f"u{i}", "email": email, "tier": "free",
         "stripe_customer_id": cus}
        for i, (email, cus) in enumerate([("a@example.com", "cus_1"), ("a@example.com", None),
                                          ("b@example.com", "cus_2"), (None, "cus_3")])]
    deliveries = []
    for i, (kind, customer, email, sub, price, name, retry) in enumerate(log):
        seq = (i + 1) * 10
        deliveries.append(_delivery(seq, kind, customer, email, sub, price, name))
        if retry:
            deliveries.append(_delivery(seq + 5, kind, customer, email, sub, price, name, retry_of=seq))
    subs = [("sub_1", "cus_1", "p_a", "trialing", 1_900_000_000), ("sub_2", "cus_2", None, "active", 1_900_000_100)]
    prices = [("p_a", "author", "month", 7), ("p_s", "starter", "month", 0)]
    raw = spark.createDataFrame(deliveries, SCHEMAS["billing_events"])
    acc = spark.createDataFrame([tuple(a[c] for c in ACCOUNT_COLUMNS) for a in accounts], SCHEMAS["accounts"])
    got = bill.replay_accounts(acc, bill.accepted_events(raw, SECRET),
                               spark.createDataFrame(subs, SCHEMAS["subscriptions"]),
                               spark.createDataFrame(prices, SCHEMAS["prices"])).collect()
    cols = ["seq", "event_id", "received_at", "method", "signature", "body"]
    want = model.replay(accounts, [dict(zip(cols, d)) for d in deliveries],
                        {s[0]: dict(zip(["id", "customer", "price_id", "status", "current_period_end"], s)) for s in subs},
                        {p[0]: p[1] for p in prices}, SECRET)
    assert normalize(tuple(r) for r in got) == normalize(tuple(a[c] for c in ACCOUNT_COLUMNS) for a in want.values())


request = st.tuples(st.sampled_from(["o1", "o2", "o3", None]), st.sampled_from(["x", "y", "z", "w", "", None, "X"]))
