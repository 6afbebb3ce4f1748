"""Sources and sinks: the Parquet tables, snapshots, workbooks, JSON responses and report files."""

from storeledger.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
