"""Readers for archives, text lines, JSON documents and stored tables."""

from stationlake.sources.json_records import json_array_elements, read_json_documents
from stationlake.sources.tables import (
    SchemaMismatch,
    check_schema,
    read_observations,
    read_stations,
    read_table,
    table_path,
)
from stationlake.sources.text_lines import decode_lines, read_numbered_lines, read_text_lines
from stationlake.sources.zip_members import (
    archive_problems,
    archive_status,
    member_lines,
    read_archive_files,
    zip_lines,
)

__all__ = [
    "SchemaMismatch", "archive_problems", "archive_status", "check_schema", "decode_lines",
    "json_array_elements", "member_lines", "read_archive_files", "read_json_documents",
    "read_numbered_lines", "read_observations", "read_stations", "read_table", "read_text_lines", "table_path",
    "zip_lines",
]
