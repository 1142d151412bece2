"""Raw table schemas, readers and sinks."""

from stockcast.sources.tables import read_csv, read_raw, table_path, write_csv, write_parquet

__all__ = ["read_csv", "read_raw", "table_path", "write_csv", "write_parquet"]
