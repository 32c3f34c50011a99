"""Scans of the raw tables and the sink for stored tables."""

from bizlens.sources.store import TableStore, shared_dir
from bizlens.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "TableStore", "read_table", "shared_dir", "table_path"]
