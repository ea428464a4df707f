"""Reading raw inputs with declared schemas and writing result tables."""

from tabspark.sources.tables import read_csv, read_table, table_path, write_table

__all__ = ["read_csv", "read_table", "table_path", "write_table"]
