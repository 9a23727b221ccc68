"""Run-record files: one indented JSON object per file, written by the benchmark runner."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlab.functions.console import has_key, json_object
from listenlab.functions.ctime import parse_ctime

# Keys every sound run record carries.
RECORD_KEYS = ["cluster", "optimized", "runtime_sec", "mem_used", "timestamp"]


def parse_record(body: Column) -> Column:
    """Typed fields of a record body, or NULL when the body is not one JSON object.

    Absent or null keys give NULL fields; other keys are ignored.
    """
    v = json_object(body)
    ts_text = F.try_variant_get(v, "$.timestamp", "string")
    return F.when(
        v.isNotNull(),
        F.struct(
            F.try_variant_get(v, "$.cluster", "string").alias("cluster"),
            F.try_variant_get(v, "$.optimized", "boolean").alias("optimized"),
            F.try_variant_get(v, "$.runtime_sec", "double").alias("runtime_sec"),
            F.try_variant_get(v, "$.mem_used", "string").alias("mem_used"),
            ts_text.alias("timestamp"),
            parse_ctime(ts_text).alias("record_ts"),
            F.try_variant_get(v, "$.rmse", "double").alias("rmse"),
        ),
    )


def record_problem(body: Column) -> Column:
    """Why a body is unusable: `empty`, `malformed`, `incomplete` (first that applies), else NULL."""
    v = json_object(body)
    missing = F.lit(False)
    for key in RECORD_KEYS:
        value = F.try_variant_get(v, f"$.{key}", "variant")
        missing = missing | ~has_key(v, key) | F.is_variant_null(value)
    return (
        F.when(F.regexp_replace(body, r"\s", "") == "", F.lit("empty"))
        .when(v.isNull(), F.lit("malformed"))
        .when(missing, F.lit("incomplete"))
    )
