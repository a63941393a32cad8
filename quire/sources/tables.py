"""Declared schemas and typed scans of the service tables.

Every table is read with the schema declared here, never an inferred one, so a
file written with a drifting type fails loudly instead of changing results.
Tables are Parquet folders or files named ``<table>.parquet`` under a data folder.
"""

from __future__ import annotations

import functools

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_DDL = {
    "auth_users": "id string, email string, created_at timestamp",
    "accounts": (
        "user_id string, email string, tier string, stripe_customer_id string, "
        "stripe_subscription_id string, subscription_status string, current_period_end timestamp, "
        "is_admin boolean, created_at timestamp, updated_at timestamp, first_name string, "
        "last_name string, phone string"
    ),
    "builds": (
        "id string, user_id string, title string, description string, book_title string, "
        "book_author string, book_subject string, book_publisher string, content string, "
        "page_settings string, typography string, layout string, cover_front string, "
        "cover_back string, saved_with_tier string, page_count int, word_count int, "
        "created_at timestamp, updated_at timestamp, last_exported timestamp"
    ),
    "templates": (
        "id string, user_id string, name string, description string, category string, "
        "is_system boolean, is_public boolean, page_settings string, typography string, "
        "layout string, preview_text string, use_count int, created_at timestamp, updated_at timestamp"
    ),
    "teams": "id string, owner_id string, created_at timestamp, updated_at timestamp",
    "team_members": "id string, team_id string, user_id string, email string, role string, created_at timestamp",
    "usage_logs": "id string, user_id string, action string, created_at timestamp",
    "billing_events": (
        "seq bigint, event_id string, received_at timestamp, method string, signature string, body string"
    ),
    "subscriptions": "id string, customer string, price_id string, status string, current_period_end bigint",
    "prices": "price_id string, tier string, billing_period string, trial_days int",
    "checkout_requests": (
        "seq bigint, user_id string, price_id string, success_url string, cancel_url string, "
        "requested_at timestamp"
    ),
    "invite_requests": "seq bigint, caller_id string, email string, requested_at timestamp",
    "write_requests": (
        "seq bigint, caller_id string, role string, table_name string, op string, row_id string, "
        "new_owner_id string, new_team_id string, new_is_system boolean, requested_at timestamp"
    ),
}

#: Declared schema of every table as Spark DDL, by table name.
SCHEMAS: dict[str, str] = dict(_DDL)


@functools.lru_cache(maxsize=None)
def schema_of(name: str) -> StructType:
    """Declared schema of table ``name`` (needs an active Spark session)."""
    return StructType.fromDDL(SCHEMAS[name])


#: Column defaults from the table definitions; columns not listed default to null.
DEFAULTS: dict[str, dict[str, object]] = {
    "accounts": {"tier": "free", "is_admin": False},
    "builds": {"title": "Untitled Build", "page_settings": "{}", "typography": "{}", "layout": "{}",
               "saved_with_tier": "free"},
    "templates": {"category": "custom", "is_system": False, "is_public": False, "page_settings": "{}",
                  "typography": "{}", "layout": "{}", "use_count": 0},
    "team_members": {"role": "member"},
    "usage_logs": {"action": "export_pdf"},
}

ACCOUNT_COLUMNS = [part.split()[0] for part in _DDL["accounts"].split(", ")]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was stored there yet. Any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def conform(df: DataFrame, table: str, fill_nulls: tuple[str, ...] = ()) -> DataFrame:
    """Give ``df`` exactly the declared columns of ``table``, in order and typed.

    Columns ``df`` lacks take their default (or null). Explicit nulls stay null,
    except in the columns named by ``fill_nulls``, which also get their default.
    """
    schema = schema_of(table)
    defaults = DEFAULTS.get(table, {})
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        default = F.lit(defaults.get(field.name)).cast(field.dataType)
        if field.name in present:
            col = F.col(field.name).cast(field.dataType)
            if field.name in fill_nulls:
                col = F.coalesce(col, default)
        else:
            col = default
        cols.append(col.alias(field.name))
    return df.select(*cols)


def _with_defaults(table: str) -> StructType:
    """Declared schema of ``table`` whose columns, where a file lacks them, are read as their default."""
    defaults = DEFAULTS.get(table, {})
    return StructType([
        StructField(f.name, f.dataType, f.nullable, dict.fromkeys(("CURRENT_DEFAULT", "EXISTS_DEFAULT"), _literal(defaults[f.name])))
        if f.name in defaults else f for f in schema_of(table).fields])


def _literal(value: object) -> str:
    return f"'{value}'" if isinstance(value, str) else str(value).lower()


def load_table(spark: SparkSession, path: str, table: str, fill_nulls: tuple[str, ...] = ()) -> DataFrame:
    """Typed scan of one table version, whichever schema versions wrote its files.

    Nothing is inferred: the declared schema is read from every file, and the scan gives
    the rows of a file that lacks a column that column's default. Explicit nulls stay
    null except in ``fill_nulls``.
    """
    return conform(spark.read.schema(_with_defaults(table)).parquet(path), table, fill_nulls=fill_nulls)


def load_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of an account snapshot, whichever schema version wrote it.

    Values are read with the declared types. Columns missing from the files
    (snapshots written before a migration) take their defaults: tier 'free',
    is_admin false, others null. Tier is never null in the result; other
    explicit nulls stay null. Nothing is trimmed, re-cased or validated.
    """
    return load_table(spark, path, "accounts", fill_nulls=("tier",))
