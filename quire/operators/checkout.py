"""Checkout requests: sessions to open, customer ids, profile updates and conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.joins import bounded_broadcast
from quire.functions.scan import next_in_key
from quire.functions.webhooks import nonempty

#: A week in half microseconds, the unit in which conversion orders its steps.
WEEK = 2 * 7 * 86_400 * 1_000_000


def plan_checkouts(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """The checkout session each request would open, or its rejection code.

    401 without a user, 400 without a price, else 200 with quantity 1, a
    7-day trial for author prices and both return URLs with the checkout
    result appended (even to a URL that already has a query).
    """
    authors = bounded_broadcast(prices.where(F.col("tier") == "author").select(F.col("price_id").alias("_author")))
    status = (F.when(F.col("user_id").isNull(), F.lit(401))
              .when(~nonempty(F.col("price_id")), F.lit(400))
              .otherwise(F.lit(200)))
    ok = status == 200
    joined = requests.join(authors, F.col("price_id") == F.col("_author"), "left")
    return joined.select(
        "seq", status.alias("status"), "price_id",
        F.when(ok, F.lit(1)).alias("quantity"),
        F.when(ok, F.when(F.col("_author").isNotNull(), F.lit(7)).otherwise(F.lit(0))).alias("trial_days"),
        F.when(ok, F.concat("success_url", F.lit("?checkout=success"))).alias("success_url"),
        F.when(ok, F.concat("cancel_url", F.lit("?checkout=canceled"))).alias("cancel_url"))


def resolve_customers(requests: DataFrame, accounts: DataFrame, issued: DataFrame) -> DataFrame:
    """The payment customer id each checkout request uses.

    ``issued(seq, customer_id)`` holds the id the provider would issue for a
    request. A stored, non-empty id is reused. Otherwise an account's first
    such request gets its issued id (``is_new``), which is then stored, so its
    later requests reuse it. A user without an account row gets a new id on
    every request, since there is nowhere to store it.
    """
    req = requests.where(F.col("user_id").isNotNull() & nonempty(F.col("price_id"))).select("seq", "user_id")
    acc = accounts.select("user_id", F.col("stripe_customer_id").alias("_stored"), F.lit(True).alias("_has_account"))
    firsts = req.groupBy("user_id").agg(F.min("seq").alias("_first"))
    first_ids = issued.select(F.col("seq").alias("_first"), F.col("customer_id").alias("_first_id"))
    own_ids = issued.select(F.col("seq"), F.col("customer_id").alias("_own_id"))
    j = (req.join(acc, "user_id", "left").join(firsts, "user_id").join(first_ids, "_first", "left")
         .join(own_ids, "seq", "left"))
    stored = nonempty(F.col("_stored"))
    has_account = F.col("_has_account").isNotNull()
    customer = (F.when(stored, F.col("_stored"))
                .when(has_account, F.col("_first_id"))
                .otherwise(F.col("_own_id")))
    is_new = (F.when(stored, F.lit(False))
              .when(has_account, F.col("seq") == F.col("_first"))
              .otherwise(F.lit(True)))
    return j.select("seq", "user_id", customer.alias("customer_id"), is_new.alias("is_new"))


def store_customer_ids(accounts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Accounts with newly issued customer ids stored."""
    new_ids = (resolved.where("is_new").groupBy("user_id")
               .agg(F.min_by("customer_id", "seq").alias("_new_id")))
    return (accounts.join(new_ids, "user_id", "left")
            .withColumn("stripe_customer_id", F.coalesce(F.col("_new_id"), F.col("stripe_customer_id")))
            .drop("_new_id").select(*accounts.columns))


def checkout_conversion(requests: DataFrame, accounts: DataFrame, events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Share of signed-in checkout requests per month and price that led to a completed checkout.

    A completed checkout belongs to the customer it names and the price of its
    subscription. It is credited to one request: the latest one before it for that price, by
    an account with that customer id. A checkout whose subscription or price is not known
    is credited to none.
    """
    asked = requests.where(F.col("user_id").isNotNull()).withColumn("month", F.trunc("requested_at", "month"))
    customers = accounts.select("user_id", F.col("stripe_customer_id").alias("customer")).where("customer is not null")
    # A delivery may be repeated; a subscription is bought once.
    bought = (events.where(F.col("event_type") == "checkout.session.completed").groupBy("customer", "subscription")
              .agg(F.min("received_at").alias("time"))
              .join(subscriptions.select(F.col("id").alias("subscription"), "price_id"), "subscription"))

    def steps(df: DataFrame, month: Column, time: str, bit: int) -> DataFrame:
        # Even numbers are requests and odd ones completions, both in order of time.
        return df.where("customer is not null and price_id is not null").select(
            F.struct("customer", "price_id").alias("buyer"), month.alias("month"), (F.unix_micros(time) * 2 + bit).alias("at"))

    log = steps(asked.join(customers, "user_id"), F.col("month"), "requested_at", 0).union(
        steps(bought, F.lit(None).cast("date"), "time", 1))
    credited = (next_in_key(log, "buyer", "at", span=WEEK).where("month is not null and next_at % 2 = 1")
                .groupBy("month", "buyer.price_id").agg(F.count("*").alias("converted")))
    return (asked.groupBy("month", "price_id").agg(F.count("*").alias("requests"))
            .join(credited, ["month", "price_id"], "left")
            .select("month", "price_id", "requests", F.coalesce("converted", F.lit(0)).alias("converted"))
            .withColumn("conversion", F.col("converted") / F.col("requests")))
