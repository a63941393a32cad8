"""Table maintenance: schema evolution, seeding, provisioning, keyed updates, deletes.

Parquet tables are not updated in place: every operator returns the next
version of a table, which a job writes to a new location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.joins import bounded_broadcast
from quire.sources.tables import ACCOUNT_COLUMNS, conform


def evolve_accounts(*snapshots: DataFrame) -> DataFrame:
    """Account snapshots of any schema version, aligned to the current 13 columns.

    Columns a snapshot lacks take their defaults (tier 'free', is_admin false,
    others null); values present are kept as they are.
    """
    aligned = [conform(s, "accounts") for s in snapshots]
    out = aligned[0]
    for s in aligned[1:]:
        out = out.unionByName(s)
    return out


def seed_templates(templates: DataFrame, presets: DataFrame | None = None) -> DataFrame:
    """Make each system preset exist exactly once, by name; other templates pass through.

    System presets are rows with ``is_system`` true and no owner. Per preset
    name the earliest-created row (ties by smallest id) is kept; ``presets``
    adds presets to ensure. Running it on its own output changes nothing.
    """
    is_preset = F.coalesce(F.col("is_system") == F.lit(True), F.lit(False)) & F.col("user_id").isNull()
    candidates = templates.where(is_preset)
    if presets is not None:
        candidates = candidates.unionByName(presets.select(*templates.columns))
    order = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("id"))
    keep = (candidates.groupBy("name")
            .agg(F.min_by(F.struct(*[F.col(c) for c in templates.columns]), order).alias("t"))
            .select("t.*"))
    return templates.where(~is_preset).unionByName(keep)


def provision_accounts(accounts: DataFrame, users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All accounts, plus a free account for every identity that has none."""
    missing = users.join(accounts.select(F.col("user_id").alias("id")), "id", "left_anti")
    created = F.coalesce(F.col("created_at"), F.lit(as_of))
    new = missing.select(F.col("id").alias("user_id"), "email", F.lit("free").alias("tier"),
                         F.lit(False).alias("is_admin"), created.alias("created_at"), created.alias("updated_at"))
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(conform(new, "accounts"))


def apply_updates(table: DataFrame, changes: DataFrame, key: str, order: str, as_of: dt.datetime,
                  columns: list[str]) -> DataFrame:
    """Keyed update: the highest-``order`` change per key wins; matched rows get ``updated_at = as_of``.

    Every matched row is stamped, changed or not. Changes for keys the table
    lacks insert nothing. Columns of ``columns`` that ``table`` lacks are added
    (null on unmatched rows).
    """
    latest = changes.groupBy(key).agg(
        *[F.max_by(F.struct(F.col(c).alias("v")), F.col(order)).alias(f"_w_{c}") for c in columns])
    joined = table.join(latest.withColumn("_matched", F.lit(True)), key, "left")
    matched = F.col("_matched").isNotNull()
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(matched, F.col(f"_w_{c}")["v"]).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(matched, F.lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out += [F.when(matched, F.col(f"_w_{c}")["v"]).alias(c) for c in columns if c not in table.columns]
    return joined.select(*out)


OVERRIDE_FIELDS = ("tier", "subscription_status", "is_admin")


def override_tiers(accounts: DataFrame, overrides: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Set tier, status or admin flag on every account with an override's e-mail.

    ``overrides(email, tier, subscription_status, is_admin)``: a null field is
    not given and leaves the account's value alone. E-mails match exactly;
    matched accounts get ``updated_at = as_of``.
    """
    given = bounded_broadcast(
        overrides.where(F.col("email").isNotNull()).groupBy("email")
        .agg(*[F.max(F.col(c)).alias(f"_o_{c}") for c in OVERRIDE_FIELDS], F.lit(True).alias("_hit")))
    joined = accounts.join(given, "email", "left")
    out = []
    for c in accounts.columns:
        if c in OVERRIDE_FIELDS:
            out.append(F.coalesce(F.col(f"_o_{c}"), F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(F.col("_hit").isNotNull(), F.lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


#: Columns holding a user id, per table, for deletes.
USER_KEYS = {"accounts": "user_id", "builds": "user_id", "templates": "user_id", "teams": "owner_id",
             "usage_logs": "user_id"}


def cascade_delete(tables: Mapping[str, DataFrame], user_ids: DataFrame) -> dict[str, DataFrame]:
    """Tables without the rows of deleted users, and without members of teams they owned.

    ``user_ids(id)`` lists deleted users. Null owners (system presets) and
    null member user ids never match. A deletion list of checked, bounded size
    is broadcast, so the large tables are filtered in place without a shuffle.
    """
    gone = bounded_broadcast(user_ids.select(F.col("id").alias("_gone")).distinct())
    out: dict[str, DataFrame] = {}
    for name, column in USER_KEYS.items():
        out[name] = tables[name].join(gone, F.col(column) == F.col("_gone"), "left_anti")
    removed_teams = (tables["teams"].join(gone, F.col("owner_id") == F.col("_gone"), "left_semi")
                     .select(F.col("id").alias("_team")))
    out["team_members"] = (tables["team_members"]
                           .join(gone, F.col("user_id") == F.col("_gone"), "left_anti")
                           .join(removed_teams, F.col("team_id") == F.col("_team"), "left_anti"))
    return out


def row_counts(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows_before, rows_after) for each table in ``after``."""
    parts = []
    for name in after:
        for side, df in (("before", before[name]), ("after", after[name])):
            parts.append(df.agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(name).alias("table_name"), F.lit(side).alias("side"), "n"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "before", F.col("n"))).cast("long").alias("rows_before"),
        F.sum(F.when(F.col("side") == "after", F.col("n"))).cast("long").alias("rows_after"))


#: Built-in style presets: name, category, page size, body font, body size, line height.
PRESETS = [
    ("Classic Novel", "fiction", "sixbynine", "garamond", 11.0, 1.6),
    ("Modern Textbook", "textbook", "a4", "inter", 10.5, 1.55),
    ("Business Report", "report", "letter", "sourcesans", 11.0, 1.5),
    ("Poetry Collection", "fiction", "a5", "playfair", 11.0, 1.8),
    ("Technical Manual", "nonfiction", "a4", "baskerville", 10.0, 1.45),
]
_PRESET = "name string, category string, page_size string, body_font string, body_size double, line_height double"


def missing_presets(templates: DataFrame) -> DataFrame:
    """The built-in presets whose exact name no system template has."""
    names = templates.where("is_system").select("name")
    return templates.sparkSession.createDataFrame(PRESETS, _PRESET).join(names, "name", "left_anti")


def preset_templates(presets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Template rows without owner for presets, with their settings documents. Ids follow from names, so reruns agree."""
    body = F.struct(F.col("body_font").alias("font"), F.col("body_size").alias("size"), F.col("line_height").alias("lineHeight"))
    rows = presets.select(F.sha2(F.concat(F.lit("preset:"), "name"), 256).substr(1, 32).alias("id"), "name", "category", F.lit(True).alias("is_system"),
                          F.to_json(F.struct(F.col("page_size").alias("pageSize"))).alias("page_settings"),
                          F.to_json(F.struct(body.alias("body"))).alias("typography"), F.lit(as_of).alias("created_at"), F.lit(as_of).alias("updated_at"))
    return conform(rows, "templates")
