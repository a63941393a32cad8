"""Write requests, checkout conversion and the style report against plain-Python readings of their rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from quire.operators.billing import accepted_events
from quire.operators.checkout import checkout_conversion
from quire.plans import access, billing, manuscripts
from quire.plans.common import Tables


def _write_allowed(r, admins, rows, team_owner):
    if r.role == "service_role":
        return True
    if r.role != "authenticated" or not r.caller_id:
        return False
    if r.table_name in ("accounts", "usage_logs"):
        return r.op == "insert" and r.new_owner_id == r.caller_id

    def passes(owner, is_system):
        own = owner is not None and owner == r.caller_id
        if r.table_name == "templates":
            own = own and is_system is False
        return own or r.table_name in ("builds", "templates") and r.caller_id in admins

    new_owner = team_owner.get(r.new_team_id) if r.table_name == "team_members" else r.new_owner_id
    checks = []
    if r.op in ("update", "delete"):
        row = rows[r.table_name].get(r.row_id)
        checks.append(row is not None and passes(*row))
    if r.op in ("insert", "update"):
        checks.append(passes(new_owner, r.new_is_system))
    return all(checks)


def test_write_requests_follow_the_policies(spark, sf001):
    t = Tables(spark, sf001)
    admins = {r.user_id for r in t.accounts.where("is_admin = true").collect()}
    team_owner = {r.id: r.owner_id for r in t.teams.collect()}
    rows = {"builds": {r.id: (r.user_id, None) for r in t.builds.select("id", "user_id").collect()},
            "templates": {r.id: (r.user_id, r.is_system) for r in t.templates.collect()},
            "teams": {team: (owner, None) for team, owner in team_owner.items()},
            "team_members": {r.id: (team_owner[r.team_id], None) for r in t.team_members.collect() if r.team_id in team_owner}}
    want = {r.seq: _write_allowed(r, admins, rows, team_owner) for r in t.write_requests.collect()}
    got = access.authorize_writes(spark, sf001).collect()
    assert len(got) == len(want) and {r.seq: r.allowed for r in got} == want
    assert 0 < sum(want.values()) < len(want)


def test_each_checkout_is_credited_to_one_request(spark):
    day = lambda n: dt.datetime(2024, 3, n, tzinfo=dt.timezone.utc)
    # Made-up requests and purchases: u and v share the customer c.
    requests = spark.createDataFrame(
        [(1, "u", "p", day(1)), (2, "u", "p", day(2)), (3, "v", "p", day(3)), (4, "u", "q", day(3)), (5, "u", "p", day(9)),
         (6, None, "p", day(3)), (7, "w", "p", day(3)), (8, "u", None, day(3))],
        "seq bigint, user_id string, price_id string, requested_at timestamp")
    accounts = spark.createDataFrame([("u", "c"), ("v", "c"), ("w", None)], "user_id string, stripe_customer_id string")
    done = "checkout.session.completed"
    events = spark.createDataFrame(
        [(done, "c", "s1", day(4)), (done, "c", "s1", day(10)), (done, "c", "missing", day(4)), (done, None, "s1", day(4)),
         (done, "c", "s2", day(4)), ("invoice.payment_failed", "c", "s3", day(4))],
        "event_type string, customer string, subscription string, received_at timestamp")
    subscriptions = spark.createDataFrame([("s1", "p"), ("s2", None), ("s3", "q")], "id string, price_id string")
    got = {r.price_id: (r.requests, r.converted) for r in checkout_conversion(requests, accounts, events, subscriptions).collect()}
    assert got == {"p": (5, 1), "q": (1, 0), None: (1, 0)}


def test_conversion_matches_a_plain_reading(spark, sf001):
    t = Tables(spark, sf001)
    customer = {r.user_id: r.stripe_customer_id for r in t.accounts.collect()}
    price = {r.id: r.price_id for r in t.subscriptions.collect()}
    bought = {}
    for r in accepted_events(t.billing_events, billing.signing_secret(spark)).where("event_type = 'checkout.session.completed'").collect():
        key = (r.customer, r.subscription)
        bought[key] = min(r.received_at, bought.get(key, r.received_at))
    requests = [r for r in t.checkout_requests.collect() if r.user_id is not None]
    asked = defaultdict(list)
    for r in requests:
        if customer.get(r.user_id) is not None and r.price_id is not None:
            asked[customer[r.user_id], r.price_id].append((r.requested_at, r.seq))
    credited = set()
    for (buyer, subscription), time in bought.items():
        earlier = [a for a in asked.get((buyer, price.get(subscription)), []) if a[0] <= time]
        if earlier:
            credited.add(max(earlier)[1])
    month = lambda r: (r.requested_at.date().replace(day=1), r.price_id)
    total, converted = Counter(map(month, requests)), Counter(month(r) for r in requests if r.seq in credited)
    got = {(r.month, r.price_id): (r.requests, r.converted) for r in billing.checkout_conversion(spark, sf001).collect()}
    assert got == {key: (n, converted[key]) for key, n in total.items()} and credited


def test_style_report_counts_flagged_builds(spark, sf001):
    t = Tables(spark, sf001)
    tier = {r.user_id: r.tier for r in t.accounts.collect()}
    owner = {r.id: tier.get(r.user_id) for r in t.builds.select("id", "user_id").collect()}
    flagged = [{r.build_id for r in manuscripts.lint_structure(spark, sf001).collect()},
               {r.build_id for r in manuscripts.lint_emphasis(spark, sf001).where("flagged").collect()},
               {r.build_id for r in manuscripts.lint_typography(spark, sf001).collect()}]
    counts = [Counter(owner.values())] + [Counter(owner[b] for b in found) for found in flagged]
    got = {r.tier: (r.builds, r.structure_flagged, r.emphasis_flagged, r.typography_flagged)
           for r in manuscripts.style_report_by_tier(spark, sf001).collect()}
    assert got == {name: tuple(c[name] for c in counts) for name in counts[0]}
