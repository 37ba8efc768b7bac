"""Table writers."""

from stationlake.sinks.parquet import WriteReport, append_table, publish, replace_table, table_folders, write_data

__all__ = ["WriteReport", "append_table", "publish", "replace_table", "table_folders", "write_data"]
