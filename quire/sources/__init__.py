"""Typed scans of the service tables."""

from quire.sources.tables import SCHEMAS, load_accounts, load_table, read_table, table_path

__all__ = ["SCHEMAS", "load_accounts", "load_table", "read_table", "table_path"]
