"""Parsing of a job's captured console: log lines, then the job's one-line JSON result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlab.functions.quantities import to_mib


def console_lines(console: Column) -> Column:
    """The console split into lines on newline, in order."""
    return F.split(console, "\n")


def last_line_matching(console: Column, predicate: Callable[[Column], Column]) -> Column:
    """The last console line for which `predicate` holds, NULL if none."""
    return F.try_element_at(F.filter(console_lines(console), predicate), F.lit(-1))


def json_object(text: Column) -> Column:
    """Variant of `text` when it is one JSON object (surrounding white space allowed), else NULL."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    # As the only element of an array, so that text after the object makes the whole invalid.
    listed = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]")))
    single = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(trimmed.startswith("{") & trimmed.endswith("}") & single, F.try_variant_get(listed, "$[0]", "variant"))


def has_key(variant: Column, key: str) -> Column:
    """Whether a parsed JSON object holds `key`, even with a JSON null value."""
    return F.try_variant_get(variant, f"$.{key}", "variant").isNotNull()


def _is_result_line(line: Column) -> Column:
    return has_key(json_object(line), "runtime_sec")


def job_result(console: Column) -> Column:
    """Struct of the job's printed result: the last line that is a JSON object with `runtime_sec`.

    Fields: has_result, job_runtime_sec, job_mem_used (text as printed), job_mem_mib, rmse,
    job_optimized. Fields are NULL without a result or when the key is absent.
    """
    line = last_line_matching(console, _is_result_line)
    v = json_object(line)
    mem = F.try_variant_get(v, "$.mem_used", "string")
    return F.struct(
        line.isNotNull().alias("has_result"),
        F.try_variant_get(v, "$.runtime_sec", "double").alias("job_runtime_sec"),
        mem.alias("job_mem_used"),
        to_mib(mem).alias("job_mem_mib"),
        F.try_variant_get(v, "$.rmse", "double").alias("rmse"),
        F.try_variant_get(v, "$.optimized", "boolean").alias("job_optimized"),
    )


_LOADED = r"Loaded ([0-9]+) rows"


def loaded_rows(console: Column) -> Column:
    """N from the last line containing `Loaded N rows`, NULL if none."""
    line = last_line_matching(console, lambda l: l.rlike(_LOADED))
    return F.regexp_extract(line, _LOADED, 1).try_cast("bigint")


def error_line(console: Column) -> Column:
    """The last line containing `Error` or `Exception` (case-sensitive), NULL if none."""
    return last_line_matching(console, lambda l: l.contains("Error") | l.contains("Exception"))
