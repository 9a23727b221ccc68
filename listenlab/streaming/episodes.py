"""Continuous ingest of episode CSV drops into the curated table and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from listenlab.operators import episodes as ops
from listenlab.sources.tables import EPISODES
from listenlab.sources.versioned import read_current
from listenlab.streaming.sinks import launch, merging

QUARANTINE_SCHEMA = "id bigint, reasons array<string>"

# CSV options of staged drops: a header per file, doubled quotes, text kept as written.
_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def read_drops(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EPISODES).options(**_CSV)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing_dir)


def ingest(
    spark: SparkSession,
    landing_dir: str,
    curated_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    wait: bool = True,
) -> list[StreamingQuery]:
    """Validate every arriving row; failing rows go to quarantine with their reasons, passing
    rows are normalised and merged by id into the curated table."""
    drops = read_drops(spark, landing_dir, max_files_per_trigger)
    bad = (
        ops.quarantine(drops)
        .writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
    )
    good = merging(ops.normalize(ops.passing(drops)), curated_dir, ["id"], f"{checkpoint_dir}/curated")
    return launch([bad, good], trigger, wait)


def read_curated(spark: SparkSession, curated_dir: str) -> DataFrame:
    return read_current(spark, curated_dir, EPISODES)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_dir)
