"""Readers for landed rows and the data dictionary, generated tables and sinks."""

from runway.sources.dictionary import normalise_lines, read_text_lines, require_lines, select_lines
from runway.sources.generated import generate_range, inline_table
from runway.sources.landed import (
    JOB_COLUMNS,
    bind_job_columns,
    read_airport_lookup,
    read_dictionary_lines,
    read_landed_csv,
    read_landed_rows,
    read_table,
    resolve_columns,
)
from runway.sources.sinks import shared_work_dir, sink_parquet

__all__ = [
    "JOB_COLUMNS", "bind_job_columns", "generate_range", "inline_table", "normalise_lines",
    "read_airport_lookup", "read_dictionary_lines", "read_landed_csv", "read_landed_rows",
    "read_table", "read_text_lines", "require_lines", "resolve_columns", "select_lines",
    "shared_work_dir", "sink_parquet",
]
