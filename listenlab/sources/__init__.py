"""Readers and writers: parquet tables, the staged episodes CSV, run-record JSON files (written
by the library or landed by a runner) and versioned tables that merge deliveries by key."""

from listenlab.sources.run_records import read_landed_files, stream_landed_files, write_run_records
from listenlab.sources.tables import SCHEMAS, read_table, stream_table
from listenlab.sources.versioned import merge_version, read_current, write_version

__all__ = [
    "SCHEMAS",
    "merge_version",
    "read_current",
    "read_landed_files",
    "read_table",
    "stream_landed_files",
    "stream_table",
    "write_run_records",
    "write_version",
]
