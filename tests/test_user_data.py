"""Jobs over all data of users: exports, repairs, presets, covers, caps and payments, against SQL and plain models."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import re
from collections import defaultdict

import pytest

from quire.operators import billing as bill
from quire.operators import covers, personal_data
from quire.plans import billing, manuscripts, usage
from quire.plans import maintenance as maintenance_plans
from quire.plans import teams as team_plans
from quire.plans.common import Tables
from quire.sources.tables import SCHEMAS
from tests import billing_model as model
from tests.oracle import assert_same, normalize, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("job, sql", [
    (maintenance_plans.personal_data_export, maintenance_plans.PERSONAL_DATA_EXPORT_SQL),
    (maintenance_plans.install_presets, maintenance_plans.INSTALL_PRESETS_SQL),
    (team_plans.link_members, team_plans.LINK_MEMBERS_SQL),
])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def _accepted(deliveries):
    """Valid deliveries in order of seq, with their bodies parsed."""
    for row in model.distinct_deliveries(deliveries):
        body = model.parse(row["body"])
        if body is not None and model.outcome(row, billing.PLACEHOLDER_SECRET) == "accepted":
            yield row, body["type"], ((body.get("data") or {}).get("object")) or {}


def test_payment_recovery(spark, data_dir):
    seen, open_failures, want = set(), defaultdict(list), {}
    for row, kind, obj in _accepted(_dicts(Tables(spark, data_dir).billing_events)):
        customer = obj.get("customer")
        if row["event_id"] in seen or not customer:
            seen.add(row["event_id"])
            continue
        seen.add(row["event_id"])
        if kind == "invoice.payment_failed":
            want[row["event_id"]] = [row["event_id"], customer, row["received_at"], "open", None]
            open_failures[customer].append(row["event_id"])
        elif kind in bill.PAYMENT_ENDINGS:
            for failure in open_failures.pop(customer, []):
                want[failure][3:] = [bill.PAYMENT_ENDINGS[kind], row["received_at"]]
    got = spark_rows(billing.payment_recovery(spark, data_dir))
    assert got == normalize(want.values()) and {r[3] for r in got} == {"open", "recovered", "canceled"}


def test_payment_recovery_of_one_busy_customer(spark):
    """A made-up customer whose failures share an ending that lies many chunks of the log later."""
    at = dt.datetime(2024, 1, 1)
    kinds = {1: "invoice.payment_failed", 2: "invoice.payment_failed", 500_000: "invoice.payment_succeeded", 500_001: "invoice.payment_failed",
             900_000: "customer.subscription.deleted", 900_001: "invoice.payment_failed"}
    rows = [(seq, f"e{seq}", at + dt.timedelta(seconds=seq), kind, "c") for seq, kind in kinds.items()]
    rows.append((950_000, "e500000", at, "invoice.payment_succeeded", "c"))  # a retry ends nothing
    events = spark.createDataFrame(rows, "seq bigint, event_id string, received_at timestamp, event_type string, customer string")
    got = {r.event_id: r.outcome for r in bill.payment_recovery(events).collect()}
    assert got == {"e1": "recovered", "e2": "recovered", "e500001": "canceled", "e900001": "open"}


def test_over_cap_actions(spark, data_dir):
    t = Tables(spark, data_dir)
    tiers: list = []
    accounts = _dicts(t.accounts)
    stored = {a["user_id"]: a["tier"] for a in accounts}
    model.replay(accounts, _dicts(t.billing_events), {s["id"]: s for s in _dicts(t.subscriptions)},
                 {p["price_id"]: p["tier"] for p in _dicts(t.prices)}, billing.PLACEHOLDER_SECRET, tiers=tiers)
    given = defaultdict(list)
    for user, seq, received, tier in tiers:
        given[user].append((seq, received, tier))
    months = defaultdict(set)
    for u in _dicts(t.usage_logs):
        if u["created_at"] is not None and u["user_id"] in stored:
            months[u["user_id"], u["created_at"].strftime("%Y-%m")].add((u["created_at"], u["id"]))
    want = []
    for (user, _), actions in months.items():
        for place, (at, usage_id) in enumerate(sorted(actions), 1):
            tier = max(((seq, tier) for seq, received, tier in given[user] if received <= at), default=(0, stored[user]))[1]
            if place > {"free": 3, "starter": 25}.get(tier, place):
                want.append((usage_id, user, at, tier, place))
    got = spark_rows(usage.over_cap_actions(spark, data_dir))
    assert got == normalize(want) and any(r[3] != stored[r[1]] for r in got)


def _image(cover):
    found = re.fullmatch(r"data:(.*);base64,([A-Za-z0-9+/]+)=*", cover, re.DOTALL)
    if not found or len(found[2]) % 4 == 1:
        return None, None
    return found[1], base64.b64decode(found[2] + "=" * (-len(found[2]) % 4))


def test_offload_covers(spark, data_dir):
    want = []
    for build in _dicts(Tables(spark, data_dir).builds):
        for side in covers.SIDES:
            if build[f"cover_{side}"]:
                kind, image = _image(build[f"cover_{side}"])
                want.append((build["id"], side, kind, None if image is None else len(image), None if image is None else hashlib.sha256(image).hexdigest()))
    assert spark_rows(manuscripts.offload_covers(spark, data_dir)) == normalize(want)


def test_odd_covers(spark):
    texts = ["data:image/png;base64,QUJD", "data:image/jpeg;base64,QUI=", "data:;base64,QUJ", "data:a;base64,b;base64,QQ", "data:x;base64,QUJDR", "data:x;base64,",
             "data:x;base64,QU JD", "data:x;base64,QUJD\n", "QUJD", "DATA:x;base64,QUJD", "data:x;base64,====", ""]
    builds = spark.createDataFrame([(str(i), text, None) for i, text in enumerate(texts)], "id string, cover_front string, cover_back string")
    got = {int(r.build_id): (r.media_type, None if r.image is None else bytes(r.image)) for r in covers.covers_of(builds).collect()}
    assert got == {i: _image(text) for i, text in enumerate(texts) if text}
    kept = {int(r.id): r.cover_front for r in covers.with_cover_hashes(builds).collect()}
    assert all(kept[i] == (text if _image(text)[1] is None else hashlib.sha256(_image(text)[1]).hexdigest()) for i, text in enumerate(texts))


def test_exported_records_hold_whole_rows_next_to_each_other(spark):
    """Made-up users who share an e-mail and a payment customer."""
    rows = {"auth_users": [("u1", "a@example.org", None), ("u2", "a@example.org", None), ("u3", "", None)],
            "invite_requests": [(1, "u1", "a@example.org", None), (1, "u1", "a@example.org", None), (2, None, "", None)],
            "billing_events": [(7, "e", None, "GET", None, '{"data":{"object":{"id":"c","customer":"c"}}}'), (8, "e", None, "GET", None, '{"data":{"object":{"id":"c"}}} {')]}
    tables = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in personal_data.TABLES}
    tables["accounts"] = spark.createDataFrame([("u1", "c"), ("u2", "c"), ("u9", "c")], "user_id string, stripe_customer_id string")
    got = personal_data.rows_about_users(tables).collect()
    assert [(r.user_id, r.table_name, r.row_key) for r in got] == [
        ("u1", "accounts", "u1"), ("u1", "auth_users", "u1"), ("u1", "billing_events", "7"), ("u1", "invite_requests", "1"),
        ("u2", "accounts", "u2"), ("u2", "auth_users", "u2"), ("u2", "billing_events", "7"), ("u2", "invite_requests", "1"), ("u3", "auth_users", "u3")]
    assert got[3].record == '{"seq":1,"caller_id":"u1","email":"a@example.org","requested_at":null}'
