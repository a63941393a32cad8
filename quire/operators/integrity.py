"""Integrity checks: required fields, tier domain, duplicate keys, dangling references.

The tables have no constraints, so these checks find what a database would
have rejected. Each check aggregates per key value; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.tiers import KNOWN_TIERS

#: Required (NOT NULL) columns per table.
REQUIRED = {
    "accounts": ("user_id", "tier"),
    "builds": ("id", "user_id", "title"),
    "templates": ("id", "name"),
    "teams": ("id", "owner_id"),
    "team_members": ("id", "team_id", "email"),
    "usage_logs": ("id", "user_id", "action"),
}
#: Unique keys per table; a tuple of several columns is one composite key.
UNIQUE = {
    "accounts": [("user_id",)],
    "builds": [("id",)],
    "templates": [("id",)],
    "teams": [("id",), ("owner_id",)],
    "team_members": [("id",), ("team_id", "email")],
    "usage_logs": [("id",)],
}
#: Foreign keys: (child table, column, parent table, parent column).
REFERENCES = [
    ("accounts", "user_id", "auth_users", "id"),
    ("builds", "user_id", "auth_users", "id"),
    ("templates", "user_id", "auth_users", "id"),
    ("teams", "owner_id", "auth_users", "id"),
    ("team_members", "user_id", "auth_users", "id"),
    ("usage_logs", "user_id", "auth_users", "id"),
    ("team_members", "team_id", "teams", "id"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _tier_off_domain() -> Column:
    return F.coalesce(~F.col("tier").isin(*KNOWN_TIERS), F.lit(False))


def check_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, row, column, rule) violation: 'not_null' or 'tier_domain'.

    ``row_key`` is the row's first column; identical repeated rows give one row.
    """
    parts = []
    for name, columns in REQUIRED.items():
        df = tables[name]
        rules = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule")))
                 for c in columns]
        if name == "accounts":
            rules.append(F.when(_tier_off_domain(),
                                F.struct(F.lit("tier").alias("column_name"), F.lit("tier_domain").alias("rule"))))
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"),
                               F.explode(F.array_compact(F.array(*rules))).alias("v"))
                     .select("table_name", "row_key", "v.column_name", "v.rule"))
    return _union(parts).distinct()


def _key_value(columns: tuple[str, ...]) -> Column:
    if len(columns) == 1:
        return F.col(columns[0]).cast("string")
    return F.concat_ws("|", *[F.col(c) for c in columns])


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, with the number of rows holding them.

    Composite keys are shown as their values joined by '|' (key_name likewise);
    null key values are ignored.
    """
    parts = []
    for name, keys in UNIQUE.items():
        for columns in keys:
            present = F.lit(True)
            for c in columns:
                present = present & F.col(c).isNotNull()
            df = tables[name].where(present)
            parts.append(df.groupBy(_key_value(columns).alias("key_value"))
                         .agg(F.count(F.lit(1)).alias("occurrences"))
                         .where(F.col("occurrences") > 1)
                         .select(F.lit(name).alias("table_name"), F.lit("|".join(columns)).alias("key_name"),
                                 "key_value", "occurrences"))
    return _union(parts)


def check_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null foreign key values without a parent row, with the number of child rows."""
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        values = (tables[child].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("orphan_rows")))
        parents = tables[parent].select(F.col(parent_column).alias("value"))
        parts.append(values.join(parents, "value", "left_anti")
                     .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                             "value", "orphan_rows"))
    return _union(parts)


def _dangling_rows(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """One row (findings) with the number of rows of ``name`` holding a dangling reference.

    Rows are first counted per combination of their reference values, so a
    value held by a huge share of rows reaches the parent join as one row.
    """
    refs = [(column, parent, parent_column) for child, column, parent, parent_column in REFERENCES
            if child == name]
    if not refs:
        return tables[name].agg(F.lit(0).cast("long").alias("findings"))
    df = tables[name].groupBy(*[c for c, _, _ in refs]).agg(F.count(F.lit(1)).alias("_rows"))
    dangling = F.lit(False)
    for column, parent, parent_column in refs:
        parents = tables[parent].select(F.col(parent_column).alias(f"_p_{column}")).distinct()
        df = df.join(parents, F.col(column) == F.col(f"_p_{column}"), "left")
        dangling = dangling | (F.col(column).isNotNull() & F.col(f"_p_{column}").isNull())
    return df.agg(F.coalesce(F.sum(F.when(dangling, F.col("_rows"))), F.lit(0)).cast("long").alias("findings"))


def integrity_summary(tables: Mapping[str, DataFrame], duplicates: DataFrame | None = None) -> DataFrame:
    """Findings per (table, rule): offending rows for not_null, tier_domain and
    dangling_reference; distinct duplicated key values for duplicate_key.

    ``duplicates`` has a row with the ``table_name`` of each duplicated key, where a job has found them already.
    """
    parts = []
    for name, columns in REQUIRED.items():
        df = tables[name]
        any_null = F.lit(False)
        for c in columns:
            any_null = any_null | F.col(c).isNull()
        parts.append(df.agg(F.count_if(any_null).alias("findings"))
                     .select(F.lit(name).alias("table_name"), F.lit("not_null").alias("rule"), "findings"))
        parts.append(_dangling_rows(tables, name)
                     .select(F.lit(name).alias("table_name"), F.lit("dangling_reference").alias("rule"), "findings"))
    parts.append(tables["accounts"].agg(F.count_if(_tier_off_domain()).alias("findings"))
                 .select(F.lit("accounts").alias("table_name"), F.lit("tier_domain").alias("rule"), "findings"))
    dup = ((check_unique(tables) if duplicates is None else duplicates).groupBy("table_name").agg(F.count(F.lit(1)).alias("findings"))
           .select("table_name", F.lit("duplicate_key").alias("rule"), "findings"))
    parts.append(dup)
    return _union(parts).where(F.col("findings") > 0).select("table_name", "rule", F.col("findings").cast("long"))


def integrity_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All detailed findings in one table: (table_name, rule, column_name, key_value, rows)."""
    rows = check_rows(tables).select("table_name", "rule", "column_name", F.col("row_key").alias("key_value"),
                                     F.lit(1).cast("long").alias("rows"))
    dups = check_unique(tables).select("table_name", F.lit("duplicate_key").alias("rule"),
                                       F.col("key_name").alias("column_name"), "key_value",
                                       F.col("occurrences").alias("rows"))
    refs = check_references(tables).select("table_name", F.lit("dangling_reference").alias("rule"), "column_name",
                                           F.col("value").alias("key_value"), F.col("orphan_rows").alias("rows"))
    return rows.unionByName(dups).unionByName(refs)
