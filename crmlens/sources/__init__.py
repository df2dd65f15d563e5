"""Readers and writers of the CRM tables (Parquet and headed CSV exports)."""

from crmlens.sources.tables import (
    RAW_SCHEMAS,
    REQUIRED_RAW_TABLES,
    OPTIONAL_RAW_TABLES,
    load_raw_tables,
    read_table,
    write_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "REQUIRED_RAW_TABLES",
    "OPTIONAL_RAW_TABLES",
    "load_raw_tables",
    "read_table",
    "write_table",
]
