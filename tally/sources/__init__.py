"""Batch and streaming readers for the job inputs."""

from tally.sources.files import scan_json_lines, scan_text, source_range, source_rows
from tally.sources.tables import read_table, spread, stream_table, table_path, table_schema

__all__ = [
    "read_table",
    "scan_json_lines",
    "scan_text",
    "source_range",
    "source_rows",
    "spread",
    "stream_table",
    "table_path",
    "table_schema",
]
