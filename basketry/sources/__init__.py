"""Declared schemas, readers and writers."""

from basketry.sources.schemas import TABLE_SCHEMAS
from basketry.sources.tables import (
    SchemaMismatch, check_schema, read_csv, read_parquet, read_table, table_path,
    write_report, write_table,
)

__all__ = [
    "TABLE_SCHEMAS", "SchemaMismatch", "check_schema", "read_csv", "read_parquet",
    "read_table", "table_path", "write_report", "write_table",
]
