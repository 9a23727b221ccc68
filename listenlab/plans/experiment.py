"""The runner's experiment as one table: every finished run, timed and measured, per layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.functions.quantities import to_mib
from listenlab.operators.containers import run_records
from listenlab.operators.submissions import effective
from listenlab.sources.tables import read_table


def benchmark_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per storage layout (cluster label, data nodes, replication, block size) and variant:
    runs, successful runs, runs whose optimised path really ran, mean and median runtime as the
    runner records it, and mean and peak memory of the spark container after the run."""
    subs = read_table(spark, data_dir, "job_submissions")
    records = run_records(subs, read_table(spark, data_dir, "container_stats"), carry=["exit_code", "args"])
    runs = records.withColumn("effective", effective(F.col("args")))
    configs = read_table(spark, data_dir, "cluster_configs").select("cluster", "datanodes", "replication", "block_size")
    runs = runs.join(configs, "cluster", "left")
    mem = to_mib(F.col("mem_used"))
    return runs.groupBy("cluster", "datanodes", "replication", "block_size", "optimized").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("exit_code") == 0).alias("successful_runs"),
        F.count_if(F.col("effective")).alias("effective_runs"),
        F.avg("runtime_sec").alias("mean_runtime_sec"),
        F.percentile_approx("runtime_sec", 0.5, 10000).alias("median_runtime_sec"),
        F.avg(mem).alias("mean_memory_mib"),
        F.max(mem).alias("max_memory_mib"),
    )
