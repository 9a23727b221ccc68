"""Train/test splits and the optional repartition-and-cache step of the regression job."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlab.functions.hashing import keyed_split_label

#: Training rows of a task at most. A fit holds several copies of them, each far larger than the stored row.
ROWS_PER_TASK = 100_000


def keyed_split(df: DataFrame, key: str = "id", seed: int = 123, test_share: float = 0.2) -> DataFrame:
    """Adds `split`: a pure function of the key, so copies share a side and layout never matters."""
    return df.withColumn("split", keyed_split_label(F.col(key), seed, test_share))


def random_split_labels(df: DataFrame, train_weight: float = 0.8, seed: int = 123) -> DataFrame:
    """Adds `split` from a seeded uniform draw per row, in one pass.

    Like `randomSplit`, the draw is seeded per partition, so the assignment repeats on the
    same input and partition layout.
    """
    return df.withColumn("split", F.when(F.rand(seed) < train_weight, F.lit("train")).otherwise(F.lit("test")))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 123) -> list[DataFrame]:
    """Spark's seeded `randomSplit`, as the regression job performs it."""
    return df.randomSplit(list(weights), seed)


def repartition_persist(df: DataFrame, partitions: int = 8, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Spread rows round-robin over `partitions`, cache them and fill the cache.

    The cache can always be rebuilt from lineage if an executor is lost. Callers unpersist.
    """
    spread = df.repartition(partitions).persist(level)
    spread.count()
    return spread


def spread(df: DataFrame, rows: int) -> DataFrame:
    """Round-robin `df`, of at most `rows` rows, over the session's `spark.sql.shuffle.partitions`, or over
    more if they would hold over ROWS_PER_TASK rows each.

    MLlib draws its subsamples by partition, so the count, not the cluster's cores, decides the
    model: the same setting and rows give the same layout anywhere.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, math.ceil(rows / ROWS_PER_TASK)))
