"""Billing: webhook deliveries to account state.

The payment provider posts webhook deliveries that are logged with an arrival
``seq``. This module verifies and decodes them, maps prices to tiers, turns
each handled event into a *patch* (the account columns it writes), and folds
patches into account state:

* ``apply_*`` apply one event type to the stored accounts, matching the
  stored customer id.
* ``replay_accounts`` applies a whole mixed log in ``seq`` order. A
  ``customer.created`` event links a customer id to every account with its
  e-mail, which changes what later events match; the replay therefore turns
  links into validity intervals of a customer id per e-mail (an account keeps
  its stored id until its e-mail's first link) and joins the other events on
  (customer id, seq inside the interval). No patch reads earlier state, so
  each column's final value is the one written by the last event that writes
  it; a struct around the value tells "set to null" apart from "leave alone".

Everything is aggregated per key before joining back to the accounts, so a
customer or account with a huge share of events costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import webhooks as wh
from quire.functions.joins import bounded_broadcast, by_shuffle, null_apart
from quire.functions.scan import carry_forward, next_in_key
from quire.sources.tables import ACCOUNT_COLUMNS

#: Events that can change an account's tier, with the links that decide which accounts they reach.
TIER_EVENTS = ("customer.created", "checkout.session.completed", "customer.subscription.updated",
               "customer.subscription.deleted")
#: Account columns written by billing events, besides the customer id and updated_at.
PATCH_COLUMNS = ("tier", "stripe_subscription_id", "subscription_status", "current_period_end",
                 "first_name", "last_name", "phone")


def deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery: rows logged twice share a seq and are copies.

    Check and decode first, so that bodies stay out of the exchange.
    """
    return raw.dropDuplicates(["seq"])


def verify_deliveries(raw: DataFrame, secret: str) -> DataFrame:
    """(seq, event_id, outcome): accepted, method_not_allowed or bad_signature."""
    outcome = wh.verify_outcome(F.col("method"), F.col("signature"), F.col("body"), F.col("received_at"), secret)
    return deliveries(raw.select("seq", "event_id", outcome.alias("outcome")))


def decode_events(raw: DataFrame) -> DataFrame:
    """One typed row per delivery whose body is a JSON object with a string type."""
    parsed = raw.select("seq", "received_at", "body", wh.parse_body(F.col("body")).alias("_p"))
    return deliveries(parsed.where(wh.body_is_event(F.col("body"), F.col("_p")))
                      .select("seq", "received_at", *wh.decoded_columns(F.col("_p"))))


def route_of(event_type: Column, email: Column, customer: Column, subscription: Column) -> Column:
    """'update', 'notice', 'skipped' (a required key is missing) or 'unhandled'."""
    return (F.when((event_type == "customer.created") & ~wh.nonempty(email), F.lit("skipped"))
            .when((event_type == "checkout.session.completed")
                  & ~(wh.nonempty(customer) & wh.nonempty(subscription)), F.lit("skipped"))
            .when(event_type.isin(*wh.UPDATE_TYPES), F.lit("update"))
            .when(event_type.isin(*wh.NOTICE_TYPES), F.lit("notice"))
            .otherwise(F.lit("unhandled")))


def route_events(events: DataFrame) -> DataFrame:
    """(seq, event_type, route) for decoded events."""
    route = route_of(F.col("event_type"), F.col("email"), F.col("customer"), F.col("subscription"))
    return events.select("seq", "event_type", route.alias("route"))


def _price_tiers(prices: DataFrame) -> DataFrame:
    return bounded_broadcast(prices.select(F.col("price_id").alias("_price"), F.col("tier").alias("_price_tier")))


def _with_subscription(events: DataFrame, subscriptions: DataFrame, price_tiers: DataFrame) -> DataFrame:
    """Events with their subscription snapshot row and the tier its price grants."""
    subs = subscriptions.select(F.col("id").alias("_sub_id"), F.col("price_id").alias("_sub_price"),
                                F.col("status").alias("_sub_status"),
                                F.timestamp_seconds("current_period_end").alias("_sub_cpe"))
    return (events.join(subs, null_apart(events["subscription"], events["seq"]) == subs["_sub_id"], "left")
            .join(price_tiers, F.col("_sub_price") == F.col("_price"), "left"))


def price_to_tier(events: DataFrame, subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """The price and tier granted by each checkout and plan-change event.

    A checkout takes its subscription's price (tier 'starter' for an unknown
    price; null when the subscription is missing); a plan change takes its
    first item's price (tier 'free' when unknown).
    """
    tiers = _price_tiers(prices)
    checkouts = _with_subscription(events.where(F.col("event_type") == "checkout.session.completed"),
                                   subscriptions, tiers)
    found = wh.nonempty(F.col("subscription")) & F.col("_sub_id").isNotNull()
    c = checkouts.select("seq", "event_type", F.when(found, F.col("_sub_price")).alias("price_id"),
                         F.when(found, F.coalesce("_price_tier", F.lit("starter"))).alias("tier"))
    changes = (events.where(F.col("event_type") == "customer.subscription.updated")
               .join(tiers, F.col("price_id") == F.col("_price"), "left")
               .select("seq", "event_type", "price_id", F.coalesce("_price_tier", F.lit("free")).alias("tier")))
    return c.unionByName(changes)


def _set(value: Column) -> Column:
    """A written value; the struct keeps a written null apart from no write."""
    return F.struct(value.alias("v"))


def patches(events: DataFrame, subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Account patches of all customer-matched events (everything but links).

    Columns: customer, seq, received_at, event_type and one ``w_<column>``
    struct per account column the event writes (null when it leaves it alone).
    """
    t = F.col("event_type")
    tiers = _price_tiers(prices)
    enriched = _with_subscription(
        events.where(t.isin("checkout.session.completed", "customer.subscription.updated",
                            "customer.subscription.deleted", "invoice.payment_failed",
                            "invoice.payment_succeeded")),
        subscriptions, tiers)
    checkout = (t == "checkout.session.completed")
    updated = (t == "customer.subscription.updated")
    deleted = (t == "customer.subscription.deleted")
    applies = ~checkout | (wh.nonempty(F.col("customer")) & wh.nonempty(F.col("subscription"))
                           & F.col("_sub_id").isNotNull())
    change_tiers = tiers.select(F.col("_price").alias("_chg_price"), F.col("_price_tier").alias("_chg_tier"))
    enriched = enriched.join(change_tiers, updated & (F.col("price_id") == F.col("_chg_price")), "left")

    def written(cases: list[tuple[Column, Column]]) -> Column:
        expr = None
        for cond, value in cases:
            expr = F.when(cond, _set(value)) if expr is None else expr.when(cond, _set(value))
        return expr

    def named(field: str) -> Column:
        return F.when(checkout & wh.nonempty(F.col(field)), _set(F.col(field)))

    null_ts = F.lit(None).cast("timestamp")
    null_str = F.lit(None).cast("string")
    return enriched.where(applies).select(
        "customer", "seq", "received_at", "event_type",
        written([(checkout, F.coalesce("_price_tier", F.lit("starter"))),
                 (updated, F.coalesce("_chg_tier", F.lit("free"))),
                 (deleted, F.lit("free"))]).alias("w_tier"),
        written([(checkout, F.col("subscription")), (updated, F.col("object_id")),
                 (deleted, null_str)]).alias("w_stripe_subscription_id"),
        written([(checkout, F.col("_sub_status")), (updated, F.col("status")), (deleted, F.lit("canceled")),
                 (t == "invoice.payment_failed", F.lit("past_due")),
                 (t == "invoice.payment_succeeded", F.lit("active"))]).alias("w_subscription_status"),
        written([(checkout, F.col("_sub_cpe")), (updated, F.col("current_period_end")),
                 (deleted, null_ts)]).alias("w_current_period_end"),
        named("first_name").alias("w_first_name"),
        named("last_name").alias("w_last_name"),
        named("phone").alias("w_phone"),
    )


def links(events: DataFrame) -> DataFrame:
    """customer.created events with an e-mail: (email, seq, received_at, customer_id)."""
    return (events.where((F.col("event_type") == "customer.created") & wh.nonempty(F.col("email")))
            .select("email", "seq", "received_at", F.col("object_id").alias("customer_id")))


def _last_writes(df: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Per ``key``: the last write of each patch column, the last seq and its receipt time."""
    aggs = [F.max_by(F.col(f"w_{c}"), F.when(F.col(f"w_{c}").isNotNull(), F.col("seq"))).alias(f"w_{c}")
            for c in columns]
    return df.groupBy(key).agg(*aggs, F.max("seq").alias("last_seq"),
                               F.max_by("received_at", "seq").alias("last_received"))


def _patched(accounts: DataFrame, writes: DataFrame, key_left: str, key_right: str,
             columns: tuple[str, ...]) -> DataFrame:
    joined = accounts.join(writes, null_apart(accounts[key_left], accounts["user_id"]) == writes[key_right], "left")
    out = []
    for c in accounts.columns:
        if c in columns:
            out.append(F.when(F.col(f"w_{c}").isNotNull(), F.col(f"w_{c}")["v"]).otherwise(accounts[c]).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("last_received"), accounts[c]).alias(c))
        else:
            out.append(accounts[c])
    return joined.select(*out)


def apply_by_customer(accounts: DataFrame, patch: DataFrame, columns: tuple[str, ...] = PATCH_COLUMNS) -> DataFrame:
    """Apply patches to accounts whose stored customer id equals the event's customer.

    Patches are first reduced to one row per customer (partial aggregation
    runs before the shuffle), then joined to the accounts.
    """
    writes = _last_writes(patch, "customer", columns)
    return _patched(accounts, writes, "stripe_customer_id", "customer", columns)


def _of_type(events: DataFrame, subscriptions: DataFrame, prices: DataFrame, event_type: str) -> DataFrame:
    return patches(events.where(F.col("event_type") == event_type), subscriptions, prices)


def link_customers(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Store the customer id of the latest customer.created event on accounts with its e-mail."""
    last = (links(events).groupBy("email")
            .agg(F.max("seq").alias("last_link_seq"), F.max_by("customer_id", "seq").alias("linked")))
    joined = accounts.join(last, "email", "left")
    return joined.select("user_id",
                         F.when(F.col("last_link_seq").isNotNull(), F.col("linked"))
                         .otherwise(F.col("stripe_customer_id")).alias("stripe_customer_id"),
                         "last_link_seq")


def apply_checkouts(accounts: DataFrame, events: DataFrame, subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Completed checkouts: tier, subscription, status, period end and non-empty profile fields."""
    p = _of_type(events, subscriptions, prices, "checkout.session.completed")
    return apply_by_customer(accounts, p).select(
        "user_id", "tier", "stripe_subscription_id", "subscription_status", "current_period_end",
        "first_name", "last_name", "phone", "updated_at")


def apply_plan_changes(accounts: DataFrame, events: DataFrame, prices: DataFrame) -> DataFrame:
    """Subscription updates: tier of the first item's price (else free), subscription, status, period end."""
    p = _of_type(events, _no_subscriptions(events), prices, "customer.subscription.updated")
    return apply_by_customer(accounts, p).select(
        "user_id", "tier", "stripe_subscription_id", "subscription_status", "current_period_end", "updated_at")


def _no_subscriptions(events: DataFrame) -> DataFrame:
    return events.sparkSession.createDataFrame(
        [], "id string, customer string, price_id string, status string, current_period_end bigint")


def _no_prices(events: DataFrame) -> DataFrame:
    return events.sparkSession.createDataFrame([], "price_id string, tier string, billing_period string, trial_days int")


def apply_cancellations(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Deleted subscriptions: free, canceled, no subscription or period end; customer id kept."""
    p = _of_type(events, _no_subscriptions(events), _no_prices(events), "customer.subscription.deleted")
    return apply_by_customer(accounts, p).select(
        "user_id", "tier", "stripe_customer_id", "stripe_subscription_id", "subscription_status",
        "current_period_end", "updated_at")


def apply_payment_failures(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Failed payments: past_due; the tier stays."""
    p = _of_type(events, _no_subscriptions(events), _no_prices(events), "invoice.payment_failed")
    return apply_by_customer(accounts, p).select("user_id", "tier", "subscription_status", "updated_at")


def apply_payment_successes(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Successful payments: active whatever the previous status; the tier stays."""
    p = _of_type(events, _no_subscriptions(events), _no_prices(events), "invoice.payment_succeeded")
    return apply_by_customer(accounts, p).select("user_id", "tier", "subscription_status", "updated_at")


def trial_notices(events: DataFrame) -> DataFrame:
    """Customers whose trial is about to end; one row per delivery, no state change."""
    return (events.where(F.col("event_type") == "customer.subscription.trial_will_end")
            .select("seq", "received_at", "customer", F.col("object_id").alias("subscription_id")))


_MIN_SEQ = -(2 ** 63)
_MAX_SEQ = 2 ** 63 - 1


def _customer_intervals(accounts: DataFrame, link_rows: DataFrame) -> DataFrame:
    """(user_id, customer, lo, hi): which customer id an account holds for seq in (lo, hi).

    The stored id holds until the account's first link; each link's id holds
    from its seq until the next link for that e-mail.
    """
    per_email = next_in_key(link_rows, "email", "seq", name="next_link").withColumn(
        "hi", F.coalesce(F.col("next_link"), F.lit(_MAX_SEQ)))
    first = link_rows.groupBy("email").agg(F.min("seq").alias("first_link"))
    holders = accounts.select("user_id", "email", "stripe_customer_id")
    initial = (holders.join(by_shuffle(first), "email", "left")
               .where(F.col("stripe_customer_id").isNotNull())
               .select("user_id", F.col("stripe_customer_id").alias("customer"), F.lit(_MIN_SEQ).alias("lo"),
                       F.coalesce(F.col("first_link"), F.lit(_MAX_SEQ)).alias("hi")))
    linked = (holders.where(F.col("email").isNotNull()).join(by_shuffle(per_email), "email")
              .where(F.col("customer_id").isNotNull())
              .select("user_id", F.col("customer_id").alias("customer"), F.col("seq").alias("lo"), "hi"))
    return initial.unionByName(linked)


def matched_patches(accounts: DataFrame, events: DataFrame, subscriptions: DataFrame,
                    prices: DataFrame) -> DataFrame:
    """Every (account, event) pair an event applies to during a replay, as patches keyed by user_id.

    Link events carry ``w_stripe_customer_id``; other events carry their patch.
    """
    link_rows = links(events)
    intervals = by_shuffle(_customer_intervals(accounts, link_rows))
    p = patches(events, by_shuffle(subscriptions), prices)
    on = ((p["customer"] == intervals["customer"]) & (p["seq"] > intervals["lo"]) & (p["seq"] < intervals["hi"]))
    matched = p.join(intervals, on).select(
        intervals["user_id"], p["seq"], p["received_at"], p["event_type"],
        F.lit(None).cast("struct<v:string>").alias("w_stripe_customer_id"),
        *[p[f"w_{c}"] for c in PATCH_COLUMNS])
    linked = (accounts.where(F.col("email").isNotNull()).select("user_id", "email")
              .join(by_shuffle(link_rows), "email")
              .select("user_id", "seq", "received_at", F.lit("customer.created").alias("event_type"),
                      _set(F.col("customer_id")).alias("w_stripe_customer_id"),
                      *[F.lit(None).alias(f"w_{c}") for c in PATCH_COLUMNS]))
    return _align_union(matched, linked)


def _align_union(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b.select(*[b[c].cast(a.schema[c].dataType).alias(c) for c in a.columns]))


def _last_write_structs(df: DataFrame, keys: list[str], columns: tuple[str, ...]) -> DataFrame:
    """Per key: for each column the last write as struct(s = seq, w = value), the last event and the seqs of tier moves."""
    aggs = [F.max(F.when(F.col(f"w_{c}").isNotNull(), F.struct(F.col("seq").alias("s"), F.col(f"w_{c}").alias("w"))))
            .alias(f"l_{c}") for c in columns]
    return df.groupBy(*keys).agg(*aggs, F.max(F.struct(F.col("seq").alias("s"), F.col("received_at").alias("r")))
                                 .alias("l_event"), *_tier_seqs())


def _tier_seqs() -> list[Column]:
    """First and last event that sets the tier to publisher, and the first that sets another one."""
    publisher = F.col("w_tier")["v"].eqNullSafe(F.lit("publisher"))
    to_publisher = F.when(F.col("w_tier").isNotNull() & publisher, F.col("seq"))
    to_other = F.when(F.col("w_tier").isNotNull() & ~publisher, F.col("seq"))
    return [F.max(to_publisher).alias("last_publisher"), F.min(to_other).alias("first_other")]


def replay_accounts(accounts: DataFrame, events: DataFrame, subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Account state after applying a mixed event log in seq order.

    ``events`` are decoded deliveries already accepted for application. Every
    account is returned with all its columns; updated_at is the receipt time of
    the last event that touched it.
    """
    return replay_with_upgrades(accounts, events, subscriptions, prices).select(*ACCOUNT_COLUMNS)


def replay_with_upgrades(accounts: DataFrame, events: DataFrame, subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """``replay_accounts`` plus ``became_publisher``: whether some event raised the account to publisher from another tier.

    Events matched through a stored customer id are reduced per customer id and the
    span of the log in which it holds. Events matched through a customer id that a link
    gave to an e-mail are reduced per e-mail. Both reach the accounts afterwards, so neither
    a widely shared address nor its customer id multiplies events by accounts.
    """
    link_rows = links(events)
    p = patches(events, by_shuffle(subscriptions), prices)
    per_email_links = link_rows.groupBy("email").agg(
        F.min("seq").alias("first_link"),
        F.max(F.struct(F.col("seq").alias("s"), F.col("customer_id").alias("c"),
                       F.col("received_at").alias("r"))).alias("last_link"))
    holders = (accounts.select(*ACCOUNT_COLUMNS, null_apart(F.col("email"), F.col("user_id")).alias("_email"))
               .join(by_shuffle(per_email_links).withColumnRenamed("email", "_l_email"), F.col("_email") == F.col("_l_email"), "left")
               .withColumn("_hi", F.coalesce(F.col("first_link"), F.lit(_MAX_SEQ))))
    held = (holders.where(F.col("stripe_customer_id").isNotNull())
            .select(F.col("stripe_customer_id").alias("_customer"), F.col("_hi").alias("_until")).distinct())
    writes = ["seq", "received_at"] + [f"w_{c}" for c in PATCH_COLUMNS]
    own = (p.join(by_shuffle(held), (F.col("customer") == F.col("_customer")) & (F.col("seq") < F.col("_until")))
           .select("_customer", "_until", *writes))
    email_intervals = (next_in_key(link_rows, "email", "seq", name="next_link")
                       .where(F.col("customer_id").isNotNull())
                       .select(F.col("email").alias("_e_email"), F.col("customer_id").alias("_e_customer"),
                               F.col("seq").alias("_e_lo"), F.coalesce(F.col("next_link"), F.lit(_MAX_SEQ)).alias("_e_hi")))
    shared = (p.join(by_shuffle(email_intervals), (F.col("customer") == F.col("_e_customer"))
                     & (F.col("seq") > F.col("_e_lo")) & (F.col("seq") < F.col("_e_hi")))
              .select("_e_email", *writes))
    results = [*[f"l_{c}" for c in PATCH_COLUMNS], "l_event", "last_publisher", "first_other"]
    by_customer = _last_write_structs(own, ["_customer", "_until"], PATCH_COLUMNS)
    by_email = _last_write_structs(shared, ["_e_email"], PATCH_COLUMNS).select("_e_email", *[F.col(c).alias(f"e_{c}") for c in results])
    joined = (holders
              .join(by_shuffle(by_customer), (null_apart(F.col("stripe_customer_id"), F.col("user_id")) == F.col("_customer"))
                    & (F.col("_hi") == F.col("_until")), "left")
              .join(by_shuffle(by_email), F.col("_email") == F.col("_e_email"), "left"))
    link_event = F.when(F.col("last_link").isNotNull(),
                        F.struct(F.col("last_link")["s"].alias("s"), F.col("last_link")["r"].alias("r")))
    last_event = F.greatest(F.col("l_event"), F.col("e_l_event"), link_event)
    out = []
    for c in ACCOUNT_COLUMNS:
        if c in PATCH_COLUMNS:
            last = F.greatest(F.col(f"l_{c}"), F.col(f"e_l_{c}"))
            out.append(F.when(last.isNotNull(), last["w"]["v"]).otherwise(F.col(c)).alias(c))
        elif c == "stripe_customer_id":
            out.append(F.when(F.col("last_link").isNotNull(), F.col("last_link")["c"]).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(last_event["r"], F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    last_publisher = F.greatest("last_publisher", "e_last_publisher")
    # From another stored tier any such event is an upgrade; from publisher only one after a move away.
    upgraded = last_publisher.isNotNull() & (~F.col("tier").eqNullSafe(F.lit("publisher"))
                                             | F.coalesce(last_publisher > F.least("first_other", "e_first_other"), F.lit(False)))
    return joined.select(*out, upgraded.alias("became_publisher"))


def account_history(accounts: DataFrame, events: DataFrame, subscriptions: DataFrame,
                    prices: DataFrame) -> DataFrame:
    """Account state after each event that touched it, with the tier before the event.

    Each column's last write is carried forward per account with a chunked
    scan, so an account with a huge share of events does not land in one task.
    """
    touched = matched_patches(accounts, events, subscriptions, prices)
    columns = ("stripe_customer_id",) + PATCH_COLUMNS
    carried = carry_forward(touched, "user_id", "seq", [f"w_{c}" for c in columns], suffix="_now",
                            before=("w_tier",))
    stored = by_shuffle(accounts).select(F.col("user_id").alias("_uid"), *[F.col(c).alias(f"s_{c}") for c in columns])
    state = carried.join(stored, carried["user_id"] == stored["_uid"])

    def value(written: str, c: str) -> Column:
        return F.coalesce(F.col(written), F.struct(F.col(f"s_{c}").alias("v")))["v"]

    return state.select("user_id", "seq", "event_type", value("w_tier_before", "tier").alias("old_tier"),
                        *[value(f"w_{c}_now", c).alias(c) for c in columns],
                        F.col("received_at").alias("updated_at"))


def tier_changes(history: DataFrame) -> DataFrame:
    """(user_id, seq, old_tier, new_tier) where an event changed the tier value."""
    return (history.where(~F.col("old_tier").eqNullSafe(F.col("tier")))
            .select("user_id", "seq", "old_tier", F.col("tier").alias("new_tier")))


def tier_changes_matched(accounts: DataFrame, touched: DataFrame) -> DataFrame:
    """(user_id, seq, old_tier, new_tier) for tier writes that change the tier.

    Only events that write the tier are scanned: the old tier is the previous
    tier write of the account, or its stored tier.
    """
    writes = touched.where(F.col("w_tier").isNotNull()).select("user_id", "seq", "w_tier")
    carried = carry_forward(writes, "user_id", "seq", ["w_tier"], suffix="_now", before=("w_tier",))
    stored = by_shuffle(accounts).select(F.col("user_id").alias("_uid"), F.col("tier").alias("_stored_tier"))
    old = F.coalesce(F.col("w_tier_before")["v"], F.col("_stored_tier"))
    return (carried.join(stored, carried["user_id"] == stored["_uid"])
            .select("user_id", "seq", old.alias("old_tier"), F.col("w_tier")["v"].alias("new_tier"))
            .where(~F.col("old_tier").eqNullSafe(F.col("new_tier"))))


def classify_deliveries(raw: DataFrame, secret: str) -> DataFrame:
    """Every delivery once, checked and decoded in one pass.

    Columns: seq, event_id, problem (method_not_allowed, bad_signature or
    bad_body; null when the delivery is applied) and the decoded fields.
    """
    outcome = wh.verify_outcome(F.col("method"), F.col("signature"), F.col("body"), F.col("received_at"), secret)
    checked = raw.select("seq", "event_id", "received_at", "body", outcome.alias("outcome"), wh.parse_body(F.col("body")).alias("_p"))
    problem = (F.when(F.col("outcome") != "accepted", F.col("outcome"))
               .when(~wh.body_is_event(F.col("body"), F.col("_p")), F.lit("bad_body")))
    return deliveries(checked.select("seq", "event_id", "received_at", problem.alias("problem"), *wh.decoded_columns(F.col("_p"))))


def quarantine_reasons(raw: DataFrame, secret: str, classified: DataFrame | None = None) -> DataFrame:
    """(seq, event_id, received_at, reason) for every delivery, reason null when it is applied once.

    Reasons, first that applies: method_not_allowed, bad_signature, bad_body
    and retry (an event already delivered at a lower seq without a reason).
    """
    checked = classified if classified is not None else classify_deliveries(raw, secret)
    firsts = checked.where(F.col("problem").isNull()).groupBy("event_id").agg(F.min("seq").alias("first_seq"))
    return (checked.select("seq", "event_id", "received_at", "problem").join(firsts, "event_id", "left")
            .select("seq", "event_id", "received_at",
                    F.coalesce(F.col("problem"),
                               F.when(F.col("seq") > F.col("first_seq"), F.lit("retry"))).alias("reason")))


def accepted_events(raw: DataFrame, secret: str, classified: DataFrame | None = None) -> DataFrame:
    """Decoded deliveries that pass method and signature checks (retries included)."""
    checked = classified if classified is not None else classify_deliveries(raw, secret)
    return checked.where(F.col("problem").isNull()).drop("problem")


def billing_quarantine_report(raw: DataFrame, secret: str) -> DataFrame:
    """Rejected, undecodable and retried deliveries per UTC day and reason."""
    return (quarantine_reasons(raw, secret).where(F.col("reason").isNotNull())
            .groupBy(F.to_date("received_at").alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("seq").alias("first_seq")))


def billing_event_volume(raw: DataFrame, secret: str) -> DataFrame:
    """Verified events per month and type, each event once, with its accepted deliveries."""
    per_event = (accepted_events(raw, secret).groupBy("event_id")
                 .agg(F.min_by(F.struct("received_at", "event_type"), F.col("seq")).alias("first"),
                      F.count(F.lit(1)).alias("n")))
    return (per_event.groupBy(F.trunc(F.col("first")["received_at"], "month").alias("month"),
                              F.col("first")["event_type"].alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("n").cast("long").alias("deliveries")))


def subscription_reconciliation(accounts: DataFrame, subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Accounts whose stored subscription disagrees with the provider snapshot."""
    subs = subscriptions.select(F.col("id").alias("_sid"), F.col("customer").alias("_cus"),
                                F.col("status").alias("_status"), F.col("price_id").alias("_pid"))
    joined = (accounts.where(wh.nonempty(F.col("stripe_subscription_id")))
              .join(subs, F.col("stripe_subscription_id") == F.col("_sid"), "left")
              .join(_price_tiers(prices), F.col("_pid") == F.col("_price"), "left"))
    missing = F.col("_sid").isNull()
    issues = F.when(missing, F.array(F.lit("missing"))).otherwise(F.array_compact(F.array(
        F.when(~F.col("_cus").eqNullSafe(F.col("stripe_customer_id")), F.lit("customer")),
        F.when(~F.col("_status").eqNullSafe(F.col("subscription_status")), F.lit("status")),
        F.when(~F.col("_price_tier").eqNullSafe(F.col("tier")), F.lit("tier")))))
    return (joined.select("user_id", "stripe_subscription_id", issues.alias("issues"))
            .where(F.size("issues") > 0))


def alike_accounts(accounts: DataFrame) -> DataFrame:
    """One account of each set with the same e-mail, customer id and tier, with the number of ``holders``.

    Billing events move all accounts of a set alike, so tier changes need only one of them.
    """
    return (accounts.groupBy("email", "stripe_customer_id", "tier")
            .agg(F.min("user_id").alias("user_id"), F.count_distinct("user_id").alias("holders")))


def tier_transitions_by_month(accounts: DataFrame, events: DataFrame, subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Plan movements per UTC month of receipt: (month, old_tier, new_tier, accounts, changes)."""
    alike = alike_accounts(accounts)
    touched = matched_patches(alike, events.where(F.col("event_type").isin(*TIER_EVENTS)), subscriptions, prices)
    changes = tier_changes_matched(alike, touched).join(events.select("seq", "received_at"), "seq")
    per_set = (changes.groupBy(F.trunc("received_at", "month").alias("month"), "old_tier", "new_tier", "user_id")
               .agg(F.count(F.lit(1)).alias("n")).join(alike.select("user_id", "holders"), "user_id"))
    return (per_set.groupBy("month", "old_tier", "new_tier")
            .agg(F.sum("holders").alias("accounts"), F.sum(F.col("holders") * F.col("n")).alias("changes")))


def first_upgrades(accounts: DataFrame, events: DataFrame, subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """The event that first raised each account to publisher from another tier: (user_id, publisher_seq, publisher_at)."""
    alike = alike_accounts(accounts)
    touched = matched_patches(alike, events.where(F.col("event_type").isin(*TIER_EVENTS)), subscriptions, prices)
    first = (tier_changes_matched(alike, touched).where(F.col("new_tier") == "publisher")
             .groupBy("user_id").agg(F.min("seq").alias("seq")).join(by_shuffle(events).select("seq", "received_at"), "seq"))
    sets = alike.join(by_shuffle(first), "user_id").select("seq", "received_at", *[F.col(c).alias(f"_{c}") for c in ("email", "stripe_customer_id", "tier")])
    same = [accounts[c].eqNullSafe(sets[f"_{c}"]) for c in ("email", "stripe_customer_id", "tier")]
    return accounts.join(by_shuffle(sets), same).select("user_id", F.col("seq").alias("publisher_seq"), F.col("received_at").alias("publisher_at"))


#: Events that end a failed payment, and what became of it.
PAYMENT_ENDINGS = {"invoice.payment_succeeded": "recovered", "customer.subscription.deleted": "canceled"}


def payment_recovery(events: DataFrame) -> DataFrame:
    """How each failed payment ended: (event_id, customer, failed_at, outcome, resolved_at).

    It ends with the customer's next successful payment ('recovered') or cancellation ('canceled') and is 'open'
    until then. Each event counts at its first delivery. Events are searched backwards in chunks of the log, so a
    customer with very many of them is split among tasks.
    """
    once = events.groupBy("event_id").agg(F.min_by(F.struct("seq", "received_at", "event_type", "customer"), "seq").alias("e")).select("event_id", "e.*")
    failed = F.col("event_type") == "invoice.payment_failed"
    outcome = F.lit(None)
    for kind, name in PAYMENT_ENDINGS.items():
        outcome = F.when(F.col("event_type") == kind, name).otherwise(outcome)
    story = (once.where(wh.nonempty(F.col("customer")) & F.col("event_type").isin("invoice.payment_failed", *PAYMENT_ENDINGS))
             .withColumn("ending", F.when(~failed, F.struct(outcome.alias("outcome"), F.col("received_at").alias("at"))))
             .withColumn("back", -F.col("seq")))
    return (carry_forward(story, "customer", "back", ["ending"], suffix="_next").where(failed)
            .select("event_id", "customer", F.col("received_at").alias("failed_at"),
                    F.coalesce("ending_next.outcome", F.lit("open")).alias("outcome"), F.col("ending_next.at").alias("resolved_at")))


def tier_periods(accounts: DataFrame, events: DataFrame, subscriptions: DataFrame, prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """When billing events gave accounts which tier, by the time the events were received.

    At any time the received event with the highest seq counts, so a late delivery of an old event changes nothing. Accounts
    with the same e-mail, customer id and tier share their periods. Returns ``(holder, since, until, tier)``,
    ``until`` being null for the last period, and ``(user_id, holder)`` for the accounts with periods.
    """
    alike = alike_accounts(accounts)
    touched = matched_patches(alike, events.where(F.col("event_type").isin(*TIER_EVENTS)), subscriptions, prices).where("w_tier IS NOT NULL")
    at_once = touched.groupBy(F.col("user_id").alias("holder"), F.col("received_at").alias("since")).agg(
        F.max(F.struct("seq", F.col("w_tier.v").alias("tier"))).alias("last"))
    periods = at_once.select("holder", "since", F.expr("lead(since) OVER (PARTITION BY holder ORDER BY since)").alias("until"),
                             F.expr("max(last) OVER (PARTITION BY holder ORDER BY since)")["tier"].alias("tier"))
    sets = alike.join(periods.select(F.col("holder").alias("user_id")).distinct(), "user_id", "left_semi")
    sets = sets.select(F.col("user_id").alias("holder"), *[F.col(c).alias(f"_{c}") for c in ("email", "stripe_customer_id", "tier")])
    reachable = accounts.where("email IS NOT NULL OR stripe_customer_id IS NOT NULL")
    same = [reachable[c].eqNullSafe(sets[f"_{c}"]) for c in ("email", "stripe_customer_id", "tier")]
    return periods, reachable.join(sets, same).select("user_id", "holder")
