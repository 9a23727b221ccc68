"""Streaming jobs over the run-record landing listing: typed ingest, current files, speedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlab.operators import run_files
from listenlab.session import new_work_dir
from listenlab.sources.tables import stream_table
from listenlab.sources.versioned import read_current
from listenlab.streaming.sinks import latest_batch, launch, merging, read_batches, write_batch_once

SCAN_SCHEMA = (
    "path string, modified_at timestamp_ntz, host string, file_name string, cluster string, optimized boolean, "
    "runtime_sec double, mem_used string, record_ts timestamp_ntz, rmse double"
)
ERROR_SCHEMA = "path string, modified_at timestamp_ntz, reason string"
LATEST_SCHEMA = "path string, modified_at timestamp_ntz, body string"
SPEEDUP_SCHEMA = "nodes string, baseline_sec double, optimized_sec double, speedup double"


def ingest(
    spark: SparkSession,
    source: DataFrame,
    runs_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    wait: bool = True,
) -> list[StreamingQuery]:
    """Typed runs and quarantined problem versions, each merged into a table keyed by
    (path, modified_at), so a version listed again is stored once. Each output keeps its own checkpoint.
    """
    version = ["path", "modified_at"]
    runs_w = merging(run_files.parse_versions(source), runs_dir, version, f"{checkpoint_dir}/runs")
    bad_w = merging(run_files.problems(source), quarantine_dir, version, f"{checkpoint_dir}/quarantine")
    return launch([runs_w, bad_w], trigger, wait)


def _newest_per_path(source: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("modified_at", "body"), F.col("modified_at"))
    return source.groupBy("path").agg(newest.alias("v")).select("path", "v.modified_at", "v.body")


def maintain_latest(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    wait: bool = True,
) -> list[StreamingQuery]:
    """Upsert the newest version per path; an older late version never replaces a newer one,
    because the state keeps the maximum and only changed paths are emitted."""
    writer = (
        _newest_per_path(source)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: write_batch_once(df, table_dir, batch_id))
    )
    return launch([writer], trigger, wait)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    batches = read_batches(spark, table_dir, LATEST_SCHEMA)
    newest = F.max_by(F.struct("modified_at", "body"), F.col("modified_at"))
    return batches.groupBy("path").agg(newest.alias("v")).select("path", "v.modified_at", "v.body")


def maintain_speedup(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    wait: bool = True,
) -> list[StreamingQuery]:
    """After each batch, rewrite the speedup table from every version seen so far.

    The state holds one newest version per path (complete output), so each rewrite reads a
    table the size of the distinct paths, not of the history.
    """

    def rewrite(latest: DataFrame, batch_id: int) -> None:
        table = run_files.speedup(run_files.first_runtime(run_files.metrics(latest)))
        write_batch_once(table, table_dir, batch_id)

    writer = (
        _newest_per_path(source)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(rewrite)
    )
    return launch([writer], trigger, wait)


def stream_run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous typed ingest of run-record versions (the runs table)."""
    work = new_work_dir(spark, "run-ingest")
    ingest(spark, stream_table(spark, data_dir, "result_files"), f"{work}/runs", f"{work}/quarantine", f"{work}/checkpoint")
    return read_current(spark, f"{work}/runs", SCAN_SCHEMA)


def stream_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming upsert of the current version of every run-record path."""
    work = new_work_dir(spark, "latest-runs")
    maintain_latest(spark, stream_table(spark, data_dir, "result_files"), f"{work}/table", f"{work}/checkpoint")
    return read_latest(spark, f"{work}/table")


def stream_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speedup table kept current as run-record files land."""
    work = new_work_dir(spark, "speedup")
    maintain_speedup(spark, stream_table(spark, data_dir, "result_files"), f"{work}/table", f"{work}/checkpoint")
    return latest_batch(read_batches(spark, f"{work}/table", SPEEDUP_SCHEMA))
