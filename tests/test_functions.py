"""Column functions on small rows built here, odd ones included."""

import datetime
import hashlib

from pyspark.sql import functions as F

from listenlab.functions import format_ctime, normalize_category, parse_ctime, to_mib
from listenlab.functions.console import error_line, job_result, loaded_rows
from listenlab.functions.records import parse_record, record_problem
from listenlab.operators.containers import spark_memory


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_memory_units(spark):
    cases = {
        "30.24MiB": 30.24, "12.50 MiB": 12.5, "0MiB": 0.0, "1.5GiB": 1536.0, "512KiB": 0.5,
        "1048576B": 1.0, "1TiB": 1048576.0, " 41.7MiB ": 41.7, "n/a": None, "": None, None: None,
        "12mib": None, "MiB": None, "1.2.3MiB": None,
    }
    for text, want in cases.items():
        got = _one(spark, text, to_mib)
        assert (got is None and want is None) or abs(got - want) < 1e-12, (text, got)


def test_ctime_round_trip(spark):
    ts = datetime.datetime(2025, 4, 8, 23, 28, 23, 900000)
    text = _one(spark, ts, format_ctime, "v timestamp_ntz")
    assert text == "Tue Apr  8 23:28:23 2025"
    assert _one(spark, text, parse_ctime) == datetime.datetime(2025, 4, 8, 23, 28, 23)
    assert _one(spark, "Mon Jan 13 02:15:35 2025", parse_ctime) == datetime.datetime(2025, 1, 13, 2, 15, 35)
    for junk in ["", "Mon Foo  6 02:15:35 2025", "Tue Feb 30 01:02:03 2025", "2025-01-06", None]:
        assert _one(spark, junk, parse_ctime) is None, junk


def test_normalize_category(spark):
    for raw, want in {" comedy ": "Comedy", "COMEDY": "Comedy", "true crime": "True Crime", "Comedy  ": "Comedy"}.items():
        assert _one(spark, raw, normalize_category) == want
        assert _one(spark, want, normalize_category) == want


def test_spark_memory_line(spark):
    cases = {
        "namenode: 1MiB / 512MiB\nspark: 30.24MiB / 7.6GiB": "30.24MiB",
        "spark-worker-1: 5MiB / 1GiB\nspark: 9MiB / 1GiB": "5MiB",
        "namenode: 1MiB / 512MiB": "0MiB",
        "spark 12MiB": None,
        "spark: 0B": "0B",
    }
    for text, want in cases.items():
        assert _one(spark, text, spark_memory) == want, text


def test_job_result_from_console(spark):
    # Made-up console text for the test.
    console = "\n".join([
        "2025-01-06 06:38:50,041 [INFO] Loaded 250000 rows",
        '{"runtime_sec": 1.0, "mem_used": "1 MiB", "rmse": 2.0, "optimized": true}',
        "2025-01-06 06:38:50,041 [INFO] Loaded 12 rows",
        '{"runtime_sec": 27.27, "mem_used": "386.92 MiB", "rmse": 13.3, "optimized": false}',
        '{"other": 1}',
        '{"runtime_sec": 5, "mem_u',
    ])
    df = spark.createDataFrame([(console,)], "c string")
    r = df.select(job_result(F.col("c")).alias("r"), loaded_rows(F.col("c")).alias("n")).first()
    assert r["r"]["has_result"] and r["r"]["job_runtime_sec"] == 27.27
    assert r["r"]["job_mem_used"] == "386.92 MiB" and abs(r["r"]["job_mem_mib"] - 386.92) < 1e-9
    assert r["r"]["job_optimized"] is False and r["n"] == 12
    lost = spark.createDataFrame([("Traceback\njava.lang.OutOfMemoryError: Java heap space\nat x",)], "c string")
    r = lost.select(job_result(F.col("c")).alias("r"), error_line(F.col("c")).alias("e")).first()
    assert r["r"]["has_result"] is False and r["e"] == "java.lang.OutOfMemoryError: Java heap space"


def test_record_problems(spark):
    cases = {
        "": "empty",
        "  \n ": "empty",
        '{\n  "cluster": "1 Da': "malformed",
        "[1, 2]": "malformed",
        '{"cluster": "1 DataNode", "optimized": true, "runtime_sec": null, "mem_used": "1MiB", "timestamp": "x"}': "incomplete",
        '{"cluster": "1 DataNode", "optimized": true, "runtime_sec": 2.5, "timestamp": "x"}': "incomplete",
        '{"cluster": "1 DataNode", "optimized": true, "runtime_sec": 2.5, "mem_used": "1MiB", "timestamp": "x"}': None,
    }
    for body, want in cases.items():
        assert _one(spark, body, record_problem) == want, body
    rec = _one(spark, '{"cluster": "3 DataNodes", "optimized": false, "runtime_sec": 10.79, "mem_used": "5.855MiB", '
               '"timestamp": "Tue Apr  8 23:28:23 2025", "extra": 1}', parse_record)
    assert rec["cluster"] == "3 DataNodes" and rec["runtime_sec"] == 10.79
    assert rec["record_ts"] == datetime.datetime(2025, 4, 8, 23, 28, 23) and rec["rmse"] is None
