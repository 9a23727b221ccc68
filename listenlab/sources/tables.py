"""The project's tables and their schemas.

Each table is one parquet dataset named `<name>.parquet` inside a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from listenlab.session import is_folder

EPISODES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("Podcast_Name", T.StringType()),
        T.StructField("Episode_Title", T.StringType()),
        T.StructField("Episode_Length", T.DoubleType()),
        T.StructField("Genre", T.StringType()),
        T.StructField("Host_Popularity", T.DoubleType()),
        T.StructField("Publication_Day", T.StringType()),
        T.StructField("Publication_Time", T.StringType()),
        T.StructField("Guest_Popularity", T.DoubleType()),
        T.StructField("Number_of_Ads", T.IntegerType()),
        T.StructField("Episode_Sentiment", T.StringType()),
        T.StructField("Listening_Time", T.DoubleType()),
    ]
)

JOB_SUBMISSIONS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("cluster", T.StringType()),
        T.StructField("optimized", T.BooleanType()),
        T.StructField("args", T.ArrayType(T.StringType())),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("exit_code", T.IntegerType()),
        T.StructField("console", T.StringType()),
    ]
)

CONTAINER_STATS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("taken_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("output", T.StringType()),
    ]
)

RESULT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

CLUSTER_CONFIGS = T.StructType(
    [
        T.StructField("cluster", T.StringType()),
        T.StructField("datanodes", T.IntegerType()),
        T.StructField("replication", T.IntegerType()),
        T.StructField("block_size", T.LongType()),
        T.StructField("node_mem_limit_mib", T.IntegerType()),
        T.StructField("compose_file", T.StringType()),
    ]
)

SCHEMAS = {
    "episodes": EPISODES,
    "job_submissions": JOB_SUBMISSIONS,
    "container_stats": CONTAINER_STATS,
    "result_files": RESULT_FILES,
    "cluster_configs": CLUSTER_CONFIGS,
}

# Numeric and categorical columns the regression job uses, in feature order.
NUMERIC_FEATURES = ["Host_Popularity", "Guest_Popularity", "Episode_Length", "Number_of_Ads"]
CATEGORICAL_FEATURES = ["Genre", "Publication_Day", "Publication_Time", "Episode_Sentiment"]
LABEL = "Listening_Time"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema (no inference pass)."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the parquet files of one table in `folder`.

    The table may be a single file or a folder of part files. `file_glob` selects the table's files inside a shared folder (default `<name>.parquet`);
    pass `"*.parquet"` for a landing folder that holds only this table's drops.
    """
    reader = spark.readStream.format("parquet").schema(SCHEMAS[name])
    if file_glob is None and is_folder(spark, table_path(folder, name)):
        folder = table_path(folder, name)
    else:
        reader = reader.option("pathGlobFilter", file_glob or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
