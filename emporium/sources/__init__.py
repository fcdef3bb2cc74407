"""Reading the raw marketplace tables and writing report results."""

from emporium.sources.schemas import RAW_SCHEMAS, TABLE_NAMES
from emporium.sources.tables import (
    MissingColumnError,
    Tables,
    conform,
    load_tables,
    read_table,
    table_row_counts,
)
from emporium.sources.writer import read_report, shared_dir, write_report

__all__ = [
    "RAW_SCHEMAS",
    "TABLE_NAMES",
    "MissingColumnError",
    "Tables",
    "conform",
    "load_tables",
    "read_report",
    "read_table",
    "shared_dir",
    "table_row_counts",
    "write_report",
]
