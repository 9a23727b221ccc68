"""Hourly peak container memory, maintained from the statistics snapshot stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlab.operators.containers import explode_lines
from listenlab.session import new_work_dir
from listenlab.sources.tables import stream_table
from listenlab.streaming.sinks import latest_per_key, launch, read_batches, write_batch_once

KEYS = ["host", "container", "hour_start"]
# How far behind the newest snapshot seen an hour may still be updated.
WATERMARK = "2 hours"
SCHEMA = "host string, container string, hour_start timestamp_ntz, samples long, max_used_mib double"


def _epoch():
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def hourly_peaks(snapshots: DataFrame, watermark: str | None = None) -> DataFrame:
    """Samples and peak used MiB per (host, container, hour) over a snapshot stream.

    Without a watermark every late snapshot still updates its hour (state keeps every hour);
    with one, snapshots received later than that after they were taken are dropped however the
    stream is cut into batches, and so are those behind the watermark; finished hours leave state.
    """
    if watermark is not None:
        late = F.col("received_at") > F.col("taken_at") + F.expr(f"INTERVAL {watermark}")
        snapshots = snapshots.where(~F.coalesce(late, F.lit(False)))
    lines = explode_lines(snapshots)
    ok = lines.where(F.col("container").isNotNull() & F.col("used_mib").isNotNull())
    if watermark is None:
        hour = F.date_trunc("hour", F.col("taken_at")).alias("hour_start")
        grouped = ok.groupBy("host", "container", hour)
        return grouped.agg(F.count(F.lit(1)).alias("samples"), F.max("used_mib").alias("max_used_mib"))
    # Watermarks need an instant: read the zone-less wall clock as UTC, window on it, and turn
    # the window start back into a wall-clock hour.
    timed = ok.withColumn("_event", F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), F.col("taken_at"))))
    grouped = timed.withWatermark("_event", watermark).groupBy("host", "container", F.window("_event", "1 hour").alias("w"))
    out = grouped.agg(F.count(F.lit(1)).alias("samples"), F.max("used_mib").alias("max_used_mib"))
    hour_start = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("w.start")), _epoch())
    return out.select("host", "container", hour_start.alias("hour_start"), "samples", "max_used_mib")


def run(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    watermark: str | None = None,
    trigger: dict | None = None,
    wait: bool = True,
) -> list[StreamingQuery]:
    """Upsert changed hours into `table_dir` (by default everything landed so far, then stop)."""
    writer = (
        hourly_peaks(source, watermark)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: write_batch_once(df, table_dir, batch_id))
    )
    return launch([writer], trigger, wait)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, table_dir, SCHEMA), KEYS)


def _job(spark: SparkSession, data_dir: str, watermark: str | None) -> DataFrame:
    work = new_work_dir(spark, "memory-stream")
    source = stream_table(spark, data_dir, "container_stats")
    run(spark, source, f"{work}/table", f"{work}/checkpoint", watermark)
    return read_table(spark, f"{work}/table")


def stream_container_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly peak memory per host and container from the snapshot stream, late rows included."""
    return _job(spark, data_dir, None)


def stream_memory_windows_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly peak memory per host and container; snapshots that arrive more than two
    hours late are dropped."""
    return _job(spark, data_dir, WATERMARK)
