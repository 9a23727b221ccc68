"""Column expressions shared by the jobs. All are built from Spark SQL functions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from listenlab.functions.console import console_lines, job_result, last_line_matching, loaded_rows
from listenlab.functions.ctime import format_ctime, parse_ctime
from listenlab.functions.quantities import mib_text, to_mib
from listenlab.functions.records import RECORD_KEYS, parse_record, record_problem
from listenlab.functions.text import normalize_category, podcast_key, strip_ws

__all__ = [
    "RECORD_KEYS",
    "console_lines",
    "format_ctime",
    "job_result",
    "last_line_matching",
    "loaded_rows",
    "mib_text",
    "normalize_category",
    "parse_ctime",
    "parse_record",
    "podcast_key",
    "record_problem",
    "strip_ws",
    "to_mib",
]
