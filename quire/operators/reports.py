"""Read-side reports over accounts, builds, templates and usage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.ranking import global_rank
from quire.functions.tiers import EXPORT_CAPS, PAID_TIERS, cap_for, reached
from quire.operators.entitlements import publisher_inheritors
from quire.operators.quotas import monthly_action_counts


def newest_accounts(accounts: DataFrame, k: int | None = None) -> DataFrame:
    """Accounts ranked newest first (unknown creation times first); the top ``k`` when given."""
    order = [F.col("created_at").desc_nulls_first(), F.col("user_id").asc_nulls_first()]
    if k is not None:
        top = accounts.select("user_id", "created_at").orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                          "user_id", "created_at")
    ranked = global_rank(accounts.select("user_id", "created_at"), order)
    return ranked.select("rank", "user_id", "created_at")


def recent_builds(builds: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` most recently updated builds (ties by build id).

    The rank filter lets Spark keep only the top ``k`` per user inside each
    task before the shuffle, so a user with millions of builds stays cheap.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("updated_at").desc_nulls_last(), F.col("id").asc())
    return (builds.select("user_id", "id", "title", "updated_at")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("user_id", "rank", F.col("id").alias("build_id"), "title", "updated_at"))


def table_counts(builds: DataFrame, templates: DataFrame) -> DataFrame:
    """Labelled counts of builds, templates and system templates."""
    b = builds.agg(F.count(F.lit(1)).alias("n")).select(F.lit("builds").alias("label"), "n")
    t = templates.agg(F.count(F.lit(1)).alias("t"), F.count_if(F.coalesce(F.col("is_system"), F.lit(False))).alias("s"))
    return b.unionByName(t.select(F.inline(F.array(
        F.struct(F.lit("templates").alias("label"), F.col("t").alias("n")),
        F.struct(F.lit("system_templates").alias("label"), F.col("s").alias("n"))))))


def top_exporters(usage: DataFrame, as_of: dt.datetime, k: int = 100) -> DataFrame:
    """The ``k`` users with the most distinct usage ids in the month (ties by user id)."""
    counts = monthly_action_counts(usage, as_of).select("user_id", F.col("n").cast("long").alias("actions"))
    top = counts.orderBy(F.col("actions").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("actions").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "actions")


def monthly_limit_hits(accounts: DataFrame, usage: DataFrame) -> DataFrame:
    """Per month and stored tier: active accounts, accounts at their cap, and actions."""
    per_month = (usage.where(F.col("created_at").isNotNull())
                 .select("id", "user_id", F.trunc("created_at", "month").alias("month"))
                 .groupBy("user_id", "month").agg(F.count_distinct("id").alias("n")))
    joined = per_month.join(accounts.select("user_id", "tier"), "user_id")
    return (joined.groupBy("month", "tier")
            .agg(F.count(F.lit(1)).alias("active_accounts"),
                 F.count_if(reached(F.col("tier"), F.col("n"), EXPORT_CAPS)).alias("accounts_at_limit"),
                 F.sum("n").cast("long").alias("actions")))


def approx_monthly_exporters(usage: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct users per month and action (HyperLogLog++ sketches)."""
    return (usage.where(F.col("created_at").isNotNull())
            .groupBy(F.trunc("created_at", "month").alias("month"), "action")
            .agg(F.approx_count_distinct("user_id", rsd=relative_sd).cast("double").alias("users")))


def expired_paid_accounts(accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Paid accounts still active or trialing after their billing period ended."""
    overdue = F.floor((F.unix_micros(F.lit(as_of)) - F.unix_micros("current_period_end")) / F.lit(86_400_000_000))
    return (accounts.where(F.col("tier").isin(*PAID_TIERS)
                           & F.col("subscription_status").isin("active", "trialing")
                           & (F.col("current_period_end") < F.lit(as_of)))
            .select("user_id", "tier", "subscription_status", "current_period_end",
                    overdue.cast("int").alias("days_overdue")))


def shared_email_accounts(accounts: DataFrame) -> DataFrame:
    """E-mail addresses held by several accounts, with the case/space-folded count."""
    folded_key = F.lower(F.btrim(F.col("email"), F.lit(" \t")))
    with_email = accounts.where(F.col("email").isNotNull()).select("user_id", "email")
    shared = (with_email.groupBy("email")
              .agg(F.count(F.lit(1)).alias("accounts"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
              .where(F.col("accounts") >= 2))
    folded = with_email.groupBy(folded_key.alias("fold")).agg(F.count(F.lit(1)).alias("folded"))
    return (shared.join(folded, folded_key == F.col("fold"), "left")
            .select("email", "accounts", "user_ids", F.coalesce("folded", F.lit(0)).alias("folded")))


def entitlement_overview(accounts: DataFrame, teams: DataFrame, members: DataFrame, usage: DataFrame,
                         as_of: dt.datetime) -> DataFrame:
    """Per account: direct and effective tier, this month's exports and the export quota."""
    inherit = publisher_inheritors(accounts, teams, members).withColumn("member_of_publisher", F.lit(True))
    counts = monthly_action_counts(usage, as_of)
    exports = F.coalesce(F.col("n"), F.lit(0)).cast("int")
    effective = (F.when((F.col("tier") == "publisher") | F.col("member_of_publisher").isNotNull(), F.lit("publisher"))
                 .otherwise(F.col("tier")))
    return (accounts.select("user_id", "tier")
            .join(inherit, "user_id", "left")
            .join(counts, "user_id", "left")
            .select("user_id", "tier", effective.alias("effective_tier"), exports.alias("exports"),
                    cap_for(F.col("tier"), EXPORT_CAPS, 3).alias("max_builds"),
                    reached(F.col("tier"), exports, EXPORT_CAPS).alias("at_limit"),
                    (~effective.eqNullSafe(F.col("tier"))).alias("inherits")))


def team_inheritance_report(teams: DataFrame, members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per team: owner tier, seats used, linked members and members inheriting publisher."""
    per_team = (members.groupBy("team_id")
                .agg(F.count(F.lit(1)).alias("seats"), F.count("user_id").alias("linked"),
                     F.count_distinct("user_id").alias("distinct_linked")))
    owners = accounts.select(F.col("user_id").alias("owner_id"), F.col("tier").alias("owner_tier"))
    seats = F.coalesce(F.col("seats"), F.lit(0)).cast("int")
    return (teams.select(F.col("id").alias("team_id"), "owner_id")
            .join(owners, "owner_id", "left")
            .join(per_team, "team_id", "left")
            .select("team_id", "owner_id", "owner_tier", seats.alias("seats_used"),
                    F.coalesce(F.col("linked"), F.lit(0)).cast("int").alias("linked_members"),
                    F.when(F.col("owner_tier") == "publisher", F.coalesce(F.col("distinct_linked"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("int").alias("inheriting"),
                    (seats >= 3).alias("is_full")))


def owner_tiers(builds: DataFrame, accounts: DataFrame) -> DataFrame:
    """Builds with their owner's stored tier (null when the owner has no account)."""
    return builds.join(accounts.select("user_id", "tier"), "user_id", "left")


def approx_manuscript_length_quantiles(builds: DataFrame, accounts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per owner tier: build count and approximate quartiles of manuscript length.

    ``percentile_approx`` keeps a bounded sketch per group, with rank error
    about 1/``accuracy`` of the group size.
    """
    lengths = builds.where(F.col("content").isNotNull()).select("user_id", F.length("content").alias("chars"))
    with_tier = owner_tiers(lengths, accounts)
    q = F.percentile_approx("chars", [0.25, 0.5, 0.75], accuracy)
    return (with_tier.groupBy("tier").agg(F.count(F.lit(1)).alias("builds"), q.alias("q"))
            .select("tier", "builds", F.col("q")[0].cast("long").alias("p25"),
                    F.col("q")[1].cast("long").alias("p50"), F.col("q")[2].cast("long").alias("p75")))


def dormant_paid_accounts(accounts: DataFrame, usage: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Paid accounts with no usage in the ``days`` before ``as_of``: churn risk for plan owners.

    Usage is reduced to each user's latest action before ``as_of`` (partial
    aggregation first), then compared with the paid accounts.
    """
    since = as_of - dt.timedelta(days=days)
    last = (usage.where(F.col("created_at") < F.lit(as_of))
            .groupBy("user_id").agg(F.max("created_at").alias("last_action_at")))
    paid = accounts.where(F.col("tier").isin(*PAID_TIERS)).select("user_id", "tier", "subscription_status")
    return (paid.join(last, "user_id", "left")
            .where(F.col("last_action_at").isNull() | (F.col("last_action_at") < F.lit(since)))
            .select("user_id", "tier", "subscription_status", "last_action_at"))


def usage_action_mix(accounts: DataFrame, usage: DataFrame) -> DataFrame:
    """Per UTC month, stored tier and action: distinct usage ids and their share of the tier's month."""
    rows = (usage.where(F.col("created_at").isNotNull())
            .select("id", "user_id", "action", F.trunc("created_at", "month").alias("month"))
            .join(accounts.select("user_id", "tier"), "user_id", "left"))
    counts = rows.groupBy("month", "tier", "action").agg(F.count_distinct("id").alias("actions"))
    total = F.sum("actions").over(Window.partitionBy("month", "tier"))
    return counts.select("month", "tier", "action", "actions", (F.col("actions") / total).alias("share"))


def signup_retention(accounts: DataFrame, usage: DataFrame) -> DataFrame:
    """Share of each month's new accounts that are active in each month from then on, up to the last month with usage.

    Returns (signup_month, months_since, accounts, active, share), months without activity included.
    """
    logged = usage.where(F.col("created_at").isNotNull()).select("user_id", F.trunc("created_at", "month").alias("month")).distinct()
    joined = accounts.where(F.col("created_at").isNotNull()).select("user_id", F.trunc("created_at", "month").alias("signup_month"))
    active = logged.join(joined, "user_id").where("month >= signup_month").groupBy("signup_month", "month").agg(F.count("*").alias("active"))
    months = F.when(F.col("signup_month") <= F.col("latest"), F.expr("sequence(signup_month, latest, interval 1 month)"))
    grid = (joined.groupBy("signup_month").agg(F.count("*").alias("accounts"))
            .crossJoin(logged.agg(F.max("month").alias("latest"))).select("signup_month", "accounts", F.explode(months).alias("month")))
    return (grid.join(active, ["signup_month", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
            .select("signup_month", F.months_between("month", "signup_month").cast("int").alias("months_since"), "accounts", "active",
                    (F.col("active") / F.col("accounts")).alias("share")))
