"""Versioned table folders: every write adds a complete new version, readers take the newest.

A version is written into a folder of its own and then renamed to the next version number. The
rename fails if another writer took that number first. So a reader never sees a half-written
version, a failed attempt leaves nothing visible, no version is lost to a concurrent one, and a
reader in the middle of a scan keeps the version it started with. Superseded versions stay until
an operator removes them. The table's file system must rename folders atomically, as HDFS does.

A table keyed by some columns is split into buckets by the hash of its key, and each bucket has
versions of its own. Merging a delivery reads and rewrites only the buckets that its keys fall
into: it adds the delivery to them and keeps one row per key. A rerun of the same delivery changes
no row, and rows arriving out of order are resolved by an ordering column rather than by arrival.
A bucket that loses the race for its number is merged again from its new version. A large delivery
becomes visible bucket by bucket; if its job dies in between, a rerun completes it.

A series of small deliveries, as a stream brings them, is not merged one by one, each at the price of
the whole table. They wait beside it until they are as large as the table and are then merged together,
so that all merges cost no more than a few times the rows delivered. Readers see waiting rows as if
they were merged. One writer at a time may add such deliveries to a table.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlab.session import path_exists

#: Buckets of a keyed table. More of them make small deliveries cheaper and the table's files smaller.
BUCKETS = 32


def _file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system of `path`, and the path as an object of it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _newest(spark: SparkSession, root: str) -> int:
    """Number of the newest version below `root`, 0 when there is none."""
    fs, path = _file_system(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n[2:]) for n in names if n.startswith("v-")), default=0)


def _folder(root: str, number: int) -> str:
    return f"{root}/v-{number:09d}"


def _write_attempt(df: DataFrame, root: str, fmt: str = "parquet", options: dict | None = None) -> str:
    attempt = f"{root}/_attempt-{uuid.uuid4().hex}"
    df.write.options(**(options or {})).format(fmt).save(attempt)
    return attempt


def _publish(spark: SparkSession, attempt: str, folder: str) -> bool:
    """Rename `attempt` to `folder`; False if that version exists already."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    source, target = (hadoop.Path(p).getFileSystem(conf).makeQualified(hadoop.Path(p)) for p in (attempt, folder))
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(source, target, no_options)
    except Py4JJavaError:
        if path_exists(spark, folder):
            return False
        raise
    return True


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Write `df` as a new version of `table_dir` and make it the current one; returns its folder."""
    spark, root = df.sparkSession, table_dir.rstrip("/")
    attempt = _write_attempt(df, root, fmt, options)
    while True:
        folder = _folder(root, _newest(spark, root) + 1)
        if _publish(spark, attempt, folder):
            return folder


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest version of `table_dir`, or None when nothing was written yet."""
    root = table_dir.rstrip("/")
    number = _newest(spark, root)
    return _folder(root, number) if number else None


def bucket_versions(spark: SparkSession, table_dir: str) -> dict[str, int]:
    """The newest version number of each bucket folder of a keyed table, by the folder's name."""
    fs, pattern = _file_system(spark, f"{table_dir.rstrip('/')}/bucket-*/v-*")
    newest: dict[str, int] = {}
    for status in fs.globStatus(pattern) or []:
        path = status.getPath()
        name = path.getParent().getName()
        newest[name] = max(newest.get(name, 0), int(path.getName()[2:]))
    return newest


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType | str) -> DataFrame:
    """The newest version of `table_dir`, of all its buckets if it is keyed (no rows when there is none yet)."""
    root = table_dir.rstrip("/")
    keys, waiting, _ = _waiting(spark, root)  # before the versions, or a merge in between would hide rows
    merged = _read_merged(spark, root, schema)
    if not waiting:
        return merged
    late = _read_waiting(spark, waiting, merged.schema)
    return _one_per_key(merged.withColumn("_from_delivery", F.lit(0)).unionByName(late), keys)


def _read_merged(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    folders = [_folder(f"{root}/{name}", number) for name, number in sorted(bucket_versions(spark, root).items())]
    if not folders and (whole := current_version(spark, root)):
        folders = [whole]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def _waiting(spark: SparkSession, root: str) -> tuple[list[str], dict[int, str], int]:
    """Deliveries that wait to be merged: the table's keys, their folders by number, and the last number given."""
    fs, pattern = _file_system(spark, f"{root}/waiting/*/*=*")
    keys, delivered, merged = [], {}, 0
    for status in fs.globStatus(pattern) or []:
        path = status.getPath()
        kind, number = path.getName().split("=")
        if kind == "merged":
            merged = max(merged, int(number))
        else:
            keys, delivered[int(number)] = path.getParent().getName().split(","), path.toString()
    return keys, {n: path for n, path in delivered.items() if n > merged}, max(delivered, default=merged)


def _read_waiting(spark: SparkSession, waiting: dict[int, str], schema: T.StructType) -> DataFrame:
    """Rows of waiting deliveries, with the delivery's number as `_from_delivery`."""
    base = next(iter(waiting.values())).rsplit("/", 1)[0]
    numbered = T.StructType([*schema.fields, T.StructField("delivery", T.IntegerType())])
    rows = spark.read.schema(numbered).option("basePath", base).parquet(*waiting.values())
    return rows.withColumnRenamed("delivery", "_from_delivery")


def _one_per_key(rows: DataFrame, keys: list[str], order: str | None = None) -> DataFrame:
    """The row of each key with the greatest `order`, then from the last delivery (`_from_delivery`).

    It is chosen by one partial and one final aggregation, so a key holding a third of all rows costs
    one row per map task.
    """
    columns = [c for c in rows.columns if c != "_from_delivery"]
    values = [c for c in columns if c not in keys]
    rank = F.struct(*([F.col(order)] if order else []), F.col("_from_delivery"))
    chosen = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("_row"))
    return chosen.select(*[F.col(c if c in keys else f"_row.{c}").alias(c) for c in columns])


def _bucket(keys: list[str], buckets: int) -> Column:
    """The number of the bucket that a row falls into."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def _write_buckets(rows: DataFrame, keys: list[str], order: str | None, buckets: int, folder: str) -> None:
    """Write one row per key of `rows` (with `_from_delivery`) into a folder for each bucket.

    Spark deals the rows by bucket, and splits large buckets.
    """
    chosen = _one_per_key(rows, keys, order).withColumn("merge_bucket", _bucket(keys, buckets))
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        chosen = chosen.hint("rebalance", F.col("merge_bucket"))
    else:  # in a stream's batches
        chosen = chosen.repartition("merge_bucket")
    chosen.write.partitionBy("merge_bucket").parquet(folder)


def merge_version(
    new: DataFrame, table_dir: str, keys: list[str], order: str | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """Merge `new` into the table keyed by `keys` and return the table as it is then.

    Per key the row with the greatest `order` wins, and a delivered row beats a stored one of
    equal order; with `order` None, the delivered row wins. Buckets without a delivered key are
    neither read nor written. A table keeps the number of `buckets` that it began with.
    """
    spark, root = new.sparkSession, table_dir.rstrip("/")
    _merge_waiting(spark, root, new.schema, buckets)
    _merge(new.withColumn("_from_delivery", F.lit(1)), root, keys, order, buckets)
    return read_current(spark, root, new.schema)


def add_delivery(new: DataFrame, table_dir: str, keys: list[str]) -> None:
    """Add one of a series of deliveries to the table keyed by `keys`; its rows replace those of the same key.

    It is merged once the deliveries that wait are as large as the table. A delivery that comes again
    changes nothing, as long as no other came in between.
    """
    spark, root = new.sparkSession, table_dir.rstrip("/")
    attempt, folder = _write_attempt(new, root), f"{root}/waiting/{','.join(keys)}"
    fs, path = _file_system(spark, folder)
    fs.mkdirs(path)
    number = _waiting(spark, root)[2] + 1
    while not _publish(spark, attempt, f"{folder}/delivery={number}"):
        number += 1
    size = lambda folders: sum(fs.getContentSummary(_file_system(spark, f)[1]).getLength() for f in folders)
    merged = [_folder(f"{root}/{name}", n) for name, n in bucket_versions(spark, root).items()]
    if size(_waiting(spark, root)[1].values()) >= size(merged):
        _merge_waiting(spark, root, new.schema)


def _merge_waiting(spark: SparkSession, root: str, schema: T.StructType, buckets: int = BUCKETS) -> None:
    keys, waiting, last = _waiting(spark, root)
    if waiting:
        _merge(_read_waiting(spark, waiting, schema), root, keys, None, buckets, in_files=True)
        fs, done = _file_system(spark, f"{root}/waiting/{','.join(keys)}/merged={last}")
        fs.mkdirs(done)


def _merge(
    new: DataFrame, root: str, keys: list[str], order: str | None, buckets: int, in_files: bool = False
) -> None:
    """Merge `new` (with `_from_delivery`) into the buckets that its keys fall into.

    Rows that are `in_files` already go straight into the next versions of stored buckets. Others are first
    written by bucket, so that they are computed once.
    """
    spark, schema = new.sparkSession, new.drop("_from_delivery").schema
    name = lambda k: f"bucket-{k}-of-{buckets}"
    stored_names = bucket_versions(spark, root)
    if any(not n.endswith(f"-of-{buckets}") for n in stored_names):
        raise ValueError(f"{root} has another number of buckets than {buckets}")

    attempt = f"{root}/_attempt-{uuid.uuid4().hex}"
    fs, attempt_path = _file_system(spark, attempt)
    read = lambda folders, delivered: (
        spark.read.schema(schema).parquet(*folders).withColumn("_from_delivery", F.lit(delivered))
    )
    if in_files and stored_names:
        waiting = [k for (k,) in new.select(_bucket(keys, buckets)).distinct().collect()]
        written, delivered = {}, lambda ks: new.where(_bucket(keys, buckets).isin(ks))
    else:
        _write_buckets(new, keys, order, buckets, f"{attempt}/0")
        folders = [s.getPath().getName() for s in fs.listStatus(_file_system(spark, f"{attempt}/0")[1])]
        waiting = [int(n.split("=")[1]) for n in folders if "=" in n]
        written = {k: f"{attempt}/0/merge_bucket={k}" for k in waiting}
        delivered = lambda ks: read([written[k] for k in ks], 1)

    def publish(k: int) -> bool:
        fs.mkdirs(_file_system(spark, f"{root}/{name(k)}")[1])
        return _publish(spark, merged[k], _folder(f"{root}/{name(k)}", newest.get(k, 0) + 1))

    tries = 0
    while waiting:
        versions = bucket_versions(spark, root)
        newest = {k: versions[name(k)] for k in waiting if name(k) in versions}
        merged, missing = dict(written), [k for k in waiting if k in newest or k not in written]
        if missing:
            tries += 1
            rows = delivered(missing)
            if newest:
                rows = rows.unionByName(read([_folder(f"{root}/{name(k)}", n) for k, n in newest.items()], 0))
            _write_buckets(rows, keys, order, buckets, f"{attempt}/{tries}")
            merged |= {k: f"{attempt}/{tries}/merge_bucket={k}" for k in missing}
        with ThreadPoolExecutor(16) as pool:  # renames take long on some stores
            waiting = [k for k, done in zip(waiting, list(pool.map(publish, waiting)), strict=True) if not done]
    fs.delete(attempt_path, True)  # what is left of this merge's own folder


def append_once(df: DataFrame, table_dir: str, delivery: str) -> None:
    """Write `df` as the rows of one named delivery (`<table_dir>/delivery=<name>`), unless that
    delivery is already committed there; a rerun therefore adds nothing.

    An attempt that died before the delivery was complete is replaced.
    """
    folder = f"{table_dir.rstrip('/')}/delivery={delivery}"
    if path_exists(df.sparkSession, f"{folder}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(folder)


def read_deliveries(spark: SparkSession, table_dir: str, schema: T.StructType | str) -> DataFrame:
    """All committed deliveries of a table written by `append_once`, without the delivery name."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, table_dir):
        return empty
    df = spark.read.schema(empty.schema).option("basePath", table_dir).parquet(f"{table_dir.rstrip('/')}/delivery=*")
    return df.select(*empty.columns)
