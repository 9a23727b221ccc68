"""The episodes CSV: staging it (the runner's copy step) and reading it back.

A staged folder is a versioned table (`listenlab.sources.versioned`): each staging writes a new
version folder, and readers take the newest. So a
restage replaces what readers see without deleting the earlier copy while someone may still be
reading it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlab.sources import versioned
from listenlab.sources.tables import EPISODES
from listenlab.sources.versioned import write_version

# Options that make text round-trip: quotes doubled, white space and empty strings kept.
_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Rows of a staged file at most. Its text may hold line breaks, so one task has to read it whole.
ROWS_PER_FILE = 250_000
_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}


def _norm(path: str) -> str:
    p = path.rstrip("/")
    return p[len("file:"):] if p.startswith("file:") else p


def check_destination(dest: str, source: str | None) -> None:
    """Refuse a destination that is the source or contains it."""
    if source is None:
        return
    d, s = _norm(dest), _norm(source)
    if d == s or s.startswith(d + "/"):
        raise ValueError(f"destination {dest!r} is or contains the source {source!r}")


def stage_csv(df: DataFrame, dest: str, source: str | None = None) -> str:
    """Write `df` as CSV with one header line per file into a new version of `dest`.

    Returns the version folder. Staging the same rows twice leaves the same rows visible.
    """
    check_destination(dest, source)
    spark = df.sparkSession
    # A multi-line CSV file is read by one task, so write at least one file per core.
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        df = df.repartition(parallelism)
    return write_version(df, dest, fmt="csv", options={**_WRITE_OPTIONS, "maxRecordsPerFile": ROWS_PER_FILE})


def current_version(spark: SparkSession, dest: str) -> str:
    """Folder of the newest staged version of `dest`."""
    folder = versioned.current_version(spark, dest)
    if folder is None:
        raise FileNotFoundError(f"nothing staged in {dest}")
    return folder


def read_csv(
    spark: SparkSession, folder: str, schema: T.StructType | None = EPISODES, multiline: bool = True
) -> DataFrame:
    """Read a CSV folder with a header: with an explicit schema, or inferring types from all rows.

    `multiline` lets quoted text hold line breaks, as staged folders may. Each file is then read
    by one task, which suits staged folders (files of at most ROWS_PER_FILE rows); pass
    False for a few very large files whose fields never break lines, so they split by block.
    """
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", "true" if multiline else "false")
    if schema is None:
        reader = reader.option("inferSchema", "true").option("samplingRatio", "1.0")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(folder)


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether quoted text goes on over a line break anywhere: then a line has an odd number of quotes.

    Such files must be read whole, each by one task. The lines themselves are read in parallel.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_by_name(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """Some columns of any CSV with a header, found by name, whatever their order and the others.

    Empty text, and numbers that do not parse or are not finite, read as NULL. Quoted text may hold
    line breaks; files without any are read in many tasks. Raises ValueError if a column is missing
    from the header.
    """
    options = {**_READ_OPTIONS, "mode": "PERMISSIVE", "multiLine": str(has_broken_lines(spark, path)).lower()}
    raw = spark.read.options(**options).csv(path)
    missing = [f.name for f in columns if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")

    def typed(f: T.StructField) -> Column:
        text = F.nullif(F.col(f.name), F.lit(""))
        if isinstance(f.dataType, T.StringType):
            return text.alias(f.name)
        number = text.try_cast("double")
        return F.when(F.abs(number) < float("inf"), number).alias(f.name)

    return raw.select(*[typed(f) for f in columns])


def read_staged(spark: SparkSession, dest: str, schema: T.StructType | None = EPISODES) -> DataFrame:
    return read_csv(spark, current_version(spark, dest), schema)


def type_name(dt: T.DataType) -> str:
    """SQL name of an inferred CSV column type: int, bigint, double or string."""
    if isinstance(dt, T.IntegerType):
        return "int"
    if isinstance(dt, T.LongType):
        return "bigint"
    if isinstance(dt, (T.DoubleType, T.DecimalType, T.FloatType)):
        return "double"
    return "string"


def inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """(position, column_name, inferred_type) of a CSV folder read with full type inference."""
    schema = read_csv(spark, folder, None).schema
    rows = [(i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")
