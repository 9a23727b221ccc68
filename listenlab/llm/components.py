"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlab.session import ensure_checkpoint_dir


def shuffled(table: DataFrame) -> DataFrame:
    """`table` for a join that shuffles both sides. It grows with the input, so even where Spark finds it
    small enough to broadcast, the driver would have to hold it whole, several of its kind at once."""
    return table.hint("merge")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a long, b long); connected nodes share their root.

    Each pass merges every node into the neighbour, or itself, whose hash is smallest, and goes
    on with the edges that are left between merged nodes. Hashes change from pass to pass, so the
    graph shrinks by a constant factor whatever its shape. Minima combine before their shuffle,
    so that a node with very many neighbours is no burden. Nulls and loops are left out; an empty
    table gives an empty table.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(merges)), c).alias("h"), F.col(c).alias("v"))
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.least(rank("a"), rank("b")).alias("to")),
            F.struct(F.col("b").alias("node"), F.least(rank("a"), rank("b")).alias("to")),
        )).alias("e")).select("e.*")
        merged = ends.groupBy("node").agg(F.min("to").alias("to")).select("node", F.col("to.v").alias("root"))
        merged = merged.checkpoint()
        merges.append(merged)
        edges = (
            edges.join(shuffled(merged.select(F.col("node").alias("a"), F.col("root").alias("to_a"))), "a")
            .join(shuffled(merged.select(F.col("node").alias("b"), F.col("root").alias("to_b"))), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def through(later: DataFrame, earlier: DataFrame) -> DataFrame:
        on = later.select(F.col("node").alias("root"), F.col("root").alias("last"))
        return earlier.join(shuffled(on), "root", "left").select("node", F.coalesce("last", "root").alias("root"))

    return reduce(through, reversed(merges))
