"""Approximate nearest neighbours by inner product, with a forest of hash prefixes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.sources.tables import read_table

TREES = 32
#: A search gathers at least this share of a block's rows, where a row counts once for each tree that
#: finds it. Vectors without much structure need many: at 64 independent dimensions, half as many rows
#: would miss up to a tenth of the nearest ones.
CANDIDATES = 1.5
ROWS_PER_BLOCK = 5_000
QUERIES_PER_BLOCK = 50_000
#: Queries whose inner products with a block's rows are in memory together.
QUERIES_AT_ONCE = 32
_BITS = 64


class PrefixForest:
    """Trees over the vectors' 64-bit hash strings, each a sorted array.

    A bit of a string says on which side of a random plane the vector lies, so close vectors tend
    to share a long prefix, and the rows under a tree's node are a range of its array.
    """

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 7) -> None:
        self.vectors = vectors
        self._planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], _BITS))
        codes = self._codes(vectors)
        self._order = [np.argsort(c, kind="stable") for c in codes]
        self._sorted = [c[o] for c, o in zip(codes, self._order, strict=True)]

    def _codes(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [np.packbits(vectors @ p > 0, axis=1).view(">u8").ravel().astype(np.uint64) for p in self._planes]

    def _ranges(self, codes: list[np.ndarray], depth: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Where in each tree the rows are that share their first `depth` bits with each query."""
        free = np.where(depth > 0, (np.uint64(1) << (_BITS - np.maximum(depth, 1)).astype(np.uint64)) - np.uint64(1), ~np.uint64(0))
        return [
            (np.searchsorted(s, c & ~free), np.searchsorted(s, c | free, side="right"))
            for s, c in zip(self._sorted, codes, strict=True)
        ]

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the rows under the deepest nodes, at one depth in all trees, that hold
        at least `wanted` rows counted by tree."""
        codes = self._codes(queries)
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), _BITS)
        while (low < high).any():
            middle = (low + high + 1) // 2
            enough = sum(b - a for a, b in self._ranges(codes, middle)) >= wanted
            low, high = np.where(enough, middle, low), np.where(enough, high, middle - 1)
        ranges = self._ranges(codes, low)
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            for order, (a, b) in zip(self._order, ranges, strict=True):
                found[order[a[q] : b[q]]] = True
            yield np.flatnonzero(found)


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector): the rows of (vec_id, embedding) that have a finite vector other than zero."""
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)
    )


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = TREES, candidates: float = CANDIDATES
) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` rows found with the largest inner product.

    Both tables have (vec_id, embedding). Rows are dealt into blocks of a bounded size, each with a
    forest of its own, and so are the queries; every block of queries searches every block of rows,
    and the best of all blocks remain. Candidates are compared by the inner product of the original
    vectors in double precision, ties go to the smaller vec_id, and a query does not find its own
    id. Rows with a vector that is null, zero, or holds a null or a number that is not finite take
    no part; vectors of another length than the query's are no candidates. Repeated rows of an id
    count once. Empty tables give an empty result. Vectors should have about equal lengths, as
    planes tell angles only.
    """
    rows, asked = (usable_vectors(t).dropDuplicates(["vec_id"]) for t in (vectors, queries))
    row_blocks = max(1, math.ceil(rows.count() / ROWS_PER_BLOCK))
    query_blocks = max(1, math.ceil(asked.count() / QUERIES_PER_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sized = F.size("vector").alias("size")
    left = asked.select("vec_id", "vector", sized, block(query_blocks).alias("q"), each(row_blocks).alias("r"))
    right = rows.select("vec_id", "vector", sized, block(row_blocks).alias("r"), each(query_blocks).alias("q"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, points = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())
        asked_ids, wanted = asked["vec_id"].to_numpy(), np.stack(asked["vector"].to_numpy())
        forest = PrefixForest(points, trees)
        # Small blocks need more than their share: all trees may find the same rows, the query's own too.
        found = forest.candidates(wanted, max(math.ceil(candidates * len(points)), trees * (k + 1)))
        best_ids, best_scores = [], []
        for i, near in enumerate(found):
            place = i % QUERIES_AT_ONCE
            if place == 0:
                # Most rows are candidates, so one product with the whole block costs less than copying each query's.
                products = wanted[i : i + QUERIES_AT_ONCE] @ points.T
            near = near[ids[near] != asked_ids[i]]
            if len(near) > k:
                rough = products[place, near]
                least = np.partition(rough, -k)[-k]
                near = near[rough >= least - 1e-9 * (1 + abs(least))]
            score = (points[near] * wanted[i]).sum(axis=1)  # equal vectors get equal sums
            best = np.lexsort((ids[near], -score))[:k]
            best_ids.append(ids[near][best])
            best_scores.append(score[best])
        return pd.DataFrame(
            {
                "query_id": np.repeat(asked_ids, [len(x) for x in best_ids]),
                "vec_id": np.concatenate(best_ids),
                "score": np.concatenate(best_scores),
            }
        )

    found = left.groupBy("q", "r", "size").cogroup(right.groupBy("q", "r", "size")).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k)
    # A query has at most k rows from each block.
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "x"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", (-F.col("x.less")).alias("score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of `embeddings` to every row whose vec_id is divisible by 20."""
    table = read_table(spark, sf_dir, "embeddings")
    return nearest(table, table.where("vec_id % 20 = 0"))
