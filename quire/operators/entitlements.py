"""Effective tiers, plan features and feature gating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import settings_json as sj
from quire.functions.tiers import DEFAULT_COLOUR, FREE_FONTS, KNOWN_TIERS, plan_features


def publisher_inheritors(accounts: DataFrame, teams: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct user ids that belong (by user id) to a team owned by a publisher.

    Publishers are filtered first, so the joins carry only their teams. A
    member row with a null user id (an invite by e-mail) grants nothing.
    """
    publishers = accounts.where(F.col("tier") == "publisher").select(F.col("user_id").alias("owner_id"))
    publisher_teams = teams.join(publishers, "owner_id", "left_semi").select(F.col("id").alias("team_id"))
    return (members.where(F.col("user_id").isNotNull())
            .join(publisher_teams, "team_id", "left_semi")
            .select("user_id").distinct())


def effective_tier(users: DataFrame, accounts: DataFrame, teams: DataFrame, members: DataFrame) -> DataFrame:
    """Per identity: direct tier (null without account) and effective tier.

    Effective tier is 'publisher' for publishers and for members of a team
    owned by a publisher, else the direct tier, else 'free'.
    """
    inherit = publisher_inheritors(accounts, teams, members).withColumn("inherits", F.lit(True))
    direct = accounts.select("user_id", F.col("tier").alias("direct_tier"))
    return (users.select(F.col("id").alias("user_id"))
            .join(direct, "user_id", "left")
            .join(inherit, "user_id", "left")
            .select("user_id", "direct_tier",
                    F.when((F.col("direct_tier") == "publisher") | F.col("inherits").isNotNull(), F.lit("publisher"))
                    .otherwise(F.coalesce(F.col("direct_tier"), F.lit("free"))).alias("effective_tier")))


def tier_capabilities(accounts: DataFrame) -> DataFrame:
    """Each account with the nine plan features of its tier (nulls for unknown tiers)."""
    features = F.broadcast(plan_features(accounts.sparkSession))
    return accounts.select("user_id", "tier").join(features, "tier", "left").select(
        "user_id", "tier", "max_pages", "watermark", "fonts", "covers", "toc", "custom_colours",
        "max_builds", "max_templates", "trial_days")


def gate_builds(builds: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flags for builds that use more than their owner's plan allows.

    Only owners on one of the four plans are gated; author and publisher
    builds are never flagged. Settings follow the documented defaults.
    """
    typo = sj.parse(F.col("typography"))
    layout = sj.parse(F.col("layout"))
    body_font = sj.typed(typo, "body.font", "times")
    fonts = [body_font] + [sj.resolve_font(sj.typed(typo, f"{h}.font", "same"), body_font)
                           for h in ("chapter", "h2", "h3")]
    colours = [sj.typed(typo, f"{h}.color", DEFAULT_COLOUR) for h in ("body", "chapter", "h2", "h3")]
    show_toc = sj.typed(layout, "showToc", True)
    tier = F.col("tier")
    free = tier == "free"
    low = tier.isin("free", "starter")
    font_out = F.lit(False)
    for font in fonts:
        font_out = font_out | ~font.isin(*FREE_FONTS)
    colour_out = F.lit(False)
    for colour in colours:
        colour_out = colour_out | (colour != DEFAULT_COLOUR)
    page_cap = F.when(free, 20).when(tier == "starter", 100)
    owners = accounts.where(F.col("tier").isin(*KNOWN_TIERS)).select("user_id", "tier")
    # Flags are taken before the join, so covers and settings stay out of its exchange.
    flags = builds.select(F.col("id").alias("build_id"), "user_id", "page_count", font_out.alias("font_out"),
                          colour_out.alias("colour_out"), show_toc.alias("show_toc"),
                          (F.col("cover_front").isNotNull() | F.col("cover_back").isNotNull()).alias("has_cover"))
    return (flags.join(owners, "user_id")
            .select("build_id", "tier",
                    F.coalesce(F.col("page_count") > page_cap, F.lit(False)).alias("over_pages"),
                    free.alias("watermark"),
                    (free & F.col("font_out")).alias("font_blocked"),
                    (free & F.col("has_cover")).alias("cover_blocked"),
                    (low & F.col("show_toc")).alias("toc_blocked"),
                    (low & F.col("colour_out")).alias("colour_blocked")))
