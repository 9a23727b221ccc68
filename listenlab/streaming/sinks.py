"""Idempotent per-batch output for `foreachBatch` and the readers of such tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from listenlab.session import path_exists
from listenlab.sources.versioned import add_delivery


def write_batch_once(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch to `<table_dir>/batch_id=<n>` unless that batch is already there.

    A replayed batch after a restart finds the committed folder and writes nothing; an attempt
    that died before it was complete is replaced.
    """
    folder = f"{table_dir.rstrip('/')}/batch_id={batch_id}"
    if path_exists(df.sparkSession, f"{folder}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(folder)


def merging(rows: DataFrame, table_dir: str, keys: list[str], checkpoint_dir: str) -> DataStreamWriter:
    """A writer that adds each micro-batch of `rows` to the keyed table in `table_dir`.

    A key that comes again, or a batch that is replayed, replaces its row, so the stream keeps no
    state however many keys it has seen.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_delivery(batch, table_dir, keys)

    return rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All committed batches of a table, with their `batch_id`; no rows when no batch has been
    written yet (a stream that has seen nothing)."""
    if schema and not path_exists(spark, table_dir):
        return spark.createDataFrame([], f"{schema}, batch_id long")
    reader = spark.read.option("basePath", table_dir)
    if schema:
        reader = reader.schema(f"{schema}, batch_id long")
    return reader.parquet(table_dir)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Row of the newest batch per key: the current value of an upserted aggregate."""
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id"))
    return batches.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_batch(batches: DataFrame) -> DataFrame:
    """Rows of the newest batch only: a table rewritten completely after each batch.

    The newest batch id is a scalar subquery (a partial + final max), which the scan can also
    use to prune the other batch folders; no single task ever sees the whole history.
    """
    newest = batches.agg(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == newest).drop("batch_id")


def launch(writers: list[DataStreamWriter], trigger: dict | None = None, wait: bool = True) -> list[StreamingQuery]:
    """Start every writer with `trigger` and return the running queries.

    The default trigger processes what has landed and then stops (`availableNow`), which suits
    scheduled runs and catching up. A long-running deployment passes e.g.
    `{"processingTime": "1 minute"}`. With `wait`, the call blocks until every query stops and
    raises if one failed.
    """
    queries = [w.trigger(**(trigger or {"availableNow": True})).start() for w in writers]
    if wait:
        for q in queries:
            q.awaitTermination()
    return queries
