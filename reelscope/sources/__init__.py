"""Sources: parquet tables, CSV files and CSV lines from the landing area."""

from reelscope.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
