"""A plain sequential model of the webhook handler, used to check the Spark replay.

It walks the delivery log one delivery at a time in seq order, exactly as the
service handles requests, and updates account dictionaries in place.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import re

TOLERANCE = 300


def _utc(v):
    if v is None:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def outcome(row, secret: str) -> str:
    if row["method"] != "POST":
        return "method_not_allowed"
    sig = row["signature"]
    if not sig:
        return "bad_signature"
    pairs = [e.split("=", 1) for e in sig.split(",") if "=" in e]
    ts = [v for k, v in pairs if k == "t"]
    v1 = [v for k, v in pairs if k == "v1"]
    if not ts or not re.fullmatch(r"-?[0-9]{1,18}", ts[0]) or not v1:
        return "bad_signature"
    expected = hmac.new(secret.encode(), f"{ts[0]}.{row['body']}".encode(), hashlib.sha256).hexdigest()
    if expected not in v1:
        return "bad_signature"
    received = int(_utc(row["received_at"]).replace(tzinfo=dt.timezone.utc).timestamp() // 1)
    if abs(received - int(ts[0])) > TOLERANCE:
        return "bad_signature"
    return "accepted"


def parse(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("type"), str):
        return None
    return doc


def _ts(seconds):
    return None if seconds is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def replay(accounts: list[dict], deliveries: list[dict], subscriptions: dict, prices: dict, secret: str, upgrades: dict | None = None, tiers: list | None = None) -> dict:
    """Accounts after all deliveries; ``upgrades`` gets the delivery that first made each a publisher, ``tiers`` each tier given."""
    state = {a["user_id"]: dict(a) for a in accounts}
    seen = set()
    for row in sorted(deliveries, key=lambda r: r["seq"]):
        if row["seq"] in seen:
            continue
        seen.add(row["seq"])
        if outcome(row, secret) != "accepted":
            continue
        doc = parse(row["body"])
        if doc is None:
            continue
        obj = ((doc.get("data") or {}).get("object")) or {}
        kind = doc["type"]
        when = _utc(row["received_at"])
        if kind == "customer.created":
            if obj.get("email"):
                for a in state.values():
                    if a["email"] is not None and a["email"] == obj["email"]:
                        a["stripe_customer_id"] = obj.get("id")
                        a["updated_at"] = when
            continue
        customer = obj.get("customer")
        patch = None
        if kind == "checkout.session.completed":
            sub = obj.get("subscription")
            if not customer or not sub or sub not in subscriptions:
                continue
            srow = subscriptions[sub]
            patch = {"tier": prices.get(srow["price_id"], "starter"), "stripe_subscription_id": sub,
                     "subscription_status": srow["status"], "current_period_end": _ts(srow["current_period_end"])}
            for field in ("first_name", "last_name"):
                hits = [f for f in (obj.get("custom_fields") or []) if f.get("key") == field]
                value = ((hits[0].get("text") or {}).get("value")) if hits else None
                if value:
                    patch[field] = value
            phone = (obj.get("customer_details") or {}).get("phone")
            if phone:
                patch["phone"] = phone
        elif kind == "customer.subscription.updated":
            items = ((obj.get("items") or {}).get("data")) or []
            price = ((items[0].get("price") or {}).get("id")) if items else None
            patch = {"tier": prices.get(price, "free"), "stripe_subscription_id": obj.get("id"),
                     "subscription_status": obj.get("status"), "current_period_end": _ts(obj.get("current_period_end"))}
        elif kind == "customer.subscription.deleted":
            patch = {"tier": "free", "subscription_status": "canceled", "stripe_subscription_id": None,
                     "current_period_end": None}
        elif kind == "invoice.payment_failed":
            patch = {"subscription_status": "past_due"}
        elif kind == "invoice.payment_succeeded":
            patch = {"subscription_status": "active"}
        if patch is None or customer is None:
            continue
        for a in state.values():
            if a["stripe_customer_id"] is not None and a["stripe_customer_id"] == customer:
                if upgrades is not None and patch.get("tier") == "publisher" != a["tier"]:
                    upgrades.setdefault(a["user_id"], (row["seq"], when))
                if tiers is not None and "tier" in patch:
                    tiers.append((a["user_id"], row["seq"], when, patch["tier"]))
                a.update(patch)
                a["updated_at"] = when
    return state


def decoded(row):
    """The flattened fields of one delivery, or None when the body is not an event."""
    doc = parse(row["body"])
    if doc is None:
        return None
    obj = ((doc.get("data") or {}).get("object")) or {}
    items = ((obj.get("items") or {}).get("data")) or []
    fields = obj.get("custom_fields") or []

    def custom(key):
        hits = [f for f in fields if f.get("key") == key]
        return ((hits[0].get("text") or {}).get("value")) if hits else None

    created = doc.get("created")
    return {
        "seq": row["seq"], "received_at": _utc(row["received_at"]), "event_type": doc["type"],
        "event_created": _ts(created) if isinstance(created, int) else None,
        "object_id": obj.get("id"), "email": obj.get("email"), "customer": obj.get("customer"),
        "subscription": obj.get("subscription"), "status": obj.get("status"),
        "current_period_end": _ts(obj.get("current_period_end")),
        "price_id": ((items[0].get("price") or {}).get("id")) if items else None,
        "first_name": custom("first_name"), "last_name": custom("last_name"),
        "phone": (obj.get("customer_details") or {}).get("phone"),
    }


def distinct_deliveries(deliveries):
    seen, out = set(), []
    for row in sorted(deliveries, key=lambda r: r["seq"]):
        if row["seq"] not in seen:
            seen.add(row["seq"])
            out.append(row)
    return out
