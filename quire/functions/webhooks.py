"""Webhook signature checks and event body decoding, as column expressions.

Signatures follow the common provider scheme: a header of comma-separated
``key=value`` pairs holding a timestamp ``t`` and one or more ``v1`` entries,
each a lower-case hex HMAC-SHA256 (RFC 2104) of ``"<t>.<body>"``. The HMAC is
built from Spark's ``sha2`` over the padded key, so no Python runs per row.
The padded key appears as a literal in query plans and event logs: restrict
plan logging in production and use placeholder keys in tests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.json_text import whole_json

#: Largest accepted gap between the signed timestamp and the receipt time.
TOLERANCE_SECONDS = 300

#: Event types that change account state.
UPDATE_TYPES = (
    "customer.created",
    "checkout.session.completed",
    "customer.subscription.updated",
    "customer.subscription.deleted",
    "invoice.payment_failed",
    "invoice.payment_succeeded",
)
#: Event types that are only reported.
NOTICE_TYPES = ("customer.subscription.trial_will_end",)

#: Parsed body: the type is kept as a variant so a non-string type can be rejected.
EVENT_BODY_DDL = (
    "id string, type variant, created bigint, data struct<object: struct<"
    "id: string, email: string, customer: string, subscription: string, status: string, "
    "current_period_end: bigint, items: struct<data: array<struct<price: struct<id: string>>>>, "
    "custom_fields: array<struct<key: string, text: struct<value: string>>>, "
    "customer_details: struct<phone: string>>>"
)

_BLOCK = 64


def hmac_sha256_hex(secret: str, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 ``message`` keyed with ``secret``."""
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    inner_pad = bytearray(b ^ 0x36 for b in key)
    outer_pad = bytearray(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)


def _key(entry: Column) -> Column:
    return F.substring_index(entry, "=", 1)


def _value(entry: Column) -> Column:
    return F.substr(entry, F.instr(entry, "=") + 1)


def verify_outcome(method: Column, signature: Column, body: Column, received_at: Column,
                   secret: str, tolerance: int = TOLERANCE_SECONDS) -> Column:
    """'method_not_allowed', 'bad_signature' or 'accepted' for one delivery.

    The method must be exactly POST (checked first). The signature needs an
    integer ``t`` (the first ``t`` entry counts), a ``v1`` entry equal to the
    expected HMAC over ``"<t>.<body>"`` with the body exactly as stored, and a
    ``t`` within ``tolerance`` seconds of the receipt time in whole epoch seconds.
    """
    keyed = F.filter(F.split(signature, ",", -1), lambda e: F.instr(e, "=") > 0)
    t_text = F.get(F.transform(F.filter(keyed, lambda e: _key(e) == "t"), _value), 0)
    v1_values = F.transform(F.filter(keyed, lambda e: _key(e) == "v1"), _value)
    t_num = F.when(t_text.rlike(r"^-?[0-9]{1,18}$"), t_text.cast("long"))
    expected = hmac_sha256_hex(secret, F.concat(t_text, F.lit("."), body))
    signed = F.exists(v1_values, lambda v: v == expected)
    fresh = F.abs(F.unix_seconds(received_at) - t_num) <= F.lit(tolerance)
    return (F.when(~F.coalesce(method == F.lit("POST"), F.lit(False)), F.lit("method_not_allowed"))
            .when(signature.isNull() | (signature == "") | t_num.isNull() | (F.size(v1_values) == 0),
                  F.lit("bad_signature"))
            .when(~F.coalesce(signed, F.lit(False)), F.lit("bad_signature"))
            .when(~F.coalesce(fresh, F.lit(False)), F.lit("bad_signature"))
            .otherwise(F.lit("accepted")))


def parse_body(body: Column) -> Column:
    """The body parsed into ``EVENT_BODY_DDL`` (partial results on bad fields); see ``body_is_event``."""
    return F.from_json(body, f"struct<{EVENT_BODY_DDL}>")


def body_is_event(body: Column, parsed: Column) -> Column:
    """True when the body is a JSON object, with nothing after it, whose ``type`` is a JSON string."""
    text_type = F.schema_of_variant(parsed["type"]) == F.lit("STRING")
    return F.coalesce(text_type & whole_json(body).isNotNull(), F.lit(False))


def event_type(parsed: Column) -> Column:
    """The ``type`` string of a parsed body."""
    return F.variant_get(parsed["type"], "$", "string")


def nonempty(c: Column) -> Column:
    """True when ``c`` is neither null nor the empty string."""
    return F.coalesce(c != F.lit(""), F.lit(False))


def decoded_columns(parsed: Column) -> list[Column]:
    """Every field the account updates read, flattened and typed."""
    obj = parsed["data"]["object"]
    fields = obj["custom_fields"]
    return [
        event_type(parsed).alias("event_type"),
        F.timestamp_seconds(parsed["created"]).alias("event_created"),
        obj["id"].alias("object_id"),
        obj["email"].alias("email"),
        obj["customer"].alias("customer"),
        obj["subscription"].alias("subscription"),
        obj["status"].alias("status"),
        F.timestamp_seconds(obj["current_period_end"]).alias("current_period_end"),
        F.get(obj["items"]["data"], 0)["price"]["id"].alias("price_id"),
        F.get(F.filter(fields, lambda f: f["key"] == "first_name"), 0)["text"]["value"].alias("first_name"),
        F.get(F.filter(fields, lambda f: f["key"] == "last_name"), 0)["text"]["value"].alias("last_name"),
        obj["customer_details"]["phone"].alias("phone"),
    ]
