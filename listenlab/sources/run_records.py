"""Run records as JSON files: the runner's writer and the dashboard's reader.

The record of a run lands as `<dest>/<host>/results/<file_name>`, one JSON object with the keys
cluster, optimized, runtime_sec, mem_used and timestamp. A later run of the same host and file name
replaces that file and no other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from listenlab.functions.records import RECORD_KEYS
from listenlab.operators.run_files import record_body


def write_run_records(records: DataFrame, dest: str) -> None:
    """Write the newest record of every (host, file_name) to its own file below `dest`."""
    newest = records.groupBy("host", "file_name").agg(
        F.max_by(F.struct(*RECORD_KEYS), F.struct("ended_at", "run_id")).alias("r")
    )
    path = F.concat("host", F.lit("/results/"), "file_name").alias("path")
    write_files(record_body(newest.select(path, "r.*")), dest)


def write_files(files: DataFrame, dest: str) -> None:
    """Write each row of (path, body) as a file of that name below `dest`, from the tasks.

    `dest` is a path or URI that every executor can write to. A file appears whole: it is written
    beside its place and then moved there, so a repeated task does no harm.
    """
    uri = arrow_uri(dest)

    def write(rows: Iterator[Row]) -> None:
        target, root = fs.FileSystem.from_uri(uri)
        for row in rows:
            folder, name = f"{root.rstrip('/')}/{row.path}".rsplit("/", 1)
            target.create_dir(folder, recursive=True)
            with target.open_output_stream(f"{folder}/.{name}.new") as out:
                out.write(row.body.encode())
            target.move(f"{folder}/.{name}.new", f"{folder}/{name}")

    files.select("path", "body").foreachPartition(write)


def arrow_uri(path: str) -> str:
    """The same place as Arrow names it: Hadoop's schemes for S3 are all `s3` there."""
    return re.sub("^s3[an]://", "s3://", path)


# File names the runner gives its records: metrics_<cluster>.json and metrics_<cluster>_opt.json.
RECORD_FILE_GLOB = "metrics_*.json"


def _landed(reader_df: DataFrame, folder: str) -> DataFrame:
    """(path, modified_at, body) from whole-text rows; `path` is relative to `folder`.

    The file source reports percent-encoded URIs, so a name such as `metrics_1 DataNode.json`
    is decoded (a literal '+' is protected first, since decoding would turn it into a space).
    """
    uri = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    # Everything after the landing folder's last path component and the following slash.
    root_name = folder.rstrip("/").rsplit("/", 1)[-1]
    relative = F.regexp_extract(decoded, "/" + _regex_quote(root_name) + "/(.*)$", 1)
    return reader_df.select(
        relative.alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("body"),
    )


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "_-" else ch for ch in text)


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, body): every file HOST/results/metrics_*.json below `folder`, the empty ones included.

    Spark's DataFrame sources pass over files without bytes, so Hadoop's reader of whole files lists
    and reads the folder, many small files to a task. `path` is the place below `folder`, with its
    characters as they are. Other files are ignored. The name of `folder` must not hold a comma.
    """
    place = re.sub(r"([\\{}\[\]*?])", r"\\\1", folder.rstrip("/"))  # no pattern in the folder's own name
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{place}/*/results/{RECORD_FILE_GLOB}")
    schema = "path string, body string"
    if not files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(files):
        return spark.createDataFrame([], schema)
    landed = spark.createDataFrame(spark.sparkContext.wholeTextFiles(files.toString()), schema)
    return landed.select(F.substring_index("path", "/", -3).alias("path"), "body")


def stream_landed_files(
    spark: SparkSession, folder: str, file_glob: str = RECORD_FILE_GLOB, max_files_per_trigger: int | None = None
) -> DataFrame:
    """(path, modified_at, body) of newly landed files, the shape of the results listing.

    Each file is read whole. A file without bytes gives no row; one of white space does, and is later
    quarantined as empty.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _landed(reader.load(folder), folder)
