"""Readers and writers: catalog or Parquet tables, record CSV files and Markdown reports."""

from chartline.sources.tables import read_table, scan_table, MissingColumnError, EmptyInputError

__all__ = [
    "read_table",
    "scan_table",
    "MissingColumnError",
    "EmptyInputError",
]
