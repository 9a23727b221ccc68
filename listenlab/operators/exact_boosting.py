"""Deterministic gradient boosting on a few coarse features, trained from exact histograms.

Every split tests one of the features, so all rows of one feature cell (one combination of
feature values) share a node in every tree and hence share the ensemble's prediction F. The
per-cell row count and label sum are therefore sufficient statistics for the whole ensemble:
the target sum of a cell under tree m is 2 (S - n F). One Spark aggregation (partial, then
final) computes them; the cell table is bounded by the product of the features' distinct
values, not by the rows. It goes to the driver, where the splits are chosen the way MLlib picks
splits from its bin statistics. So features must be coarse: bin or clamp fine ones first.

A fitted tree is a Column expression, so scoring is a projection inside the scan's
code-generated stage.

Rules: thresholds lie midway between adjacent distinct values of the node's rows, `<=` goes
left, a node splits on the candidate maximising SL^2/nL + SR^2/nR - S^2/n when that gain is
positive (ties to the lower feature, then the lower threshold), and leaves predict their mean
target. Tree 0 fits the label with weight 1; tree m fits 2(y - F) with weight `step`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float


Tree = dict  # heap-numbered node id -> Split or leaf value (float)

def tree_expr(tree: Tree, features: list[Column], node: int = 1) -> Column:
    """The tree's prediction as a nested CASE over the feature columns."""
    v = tree[node]
    if isinstance(v, Split):
        return F.when(
            features[v.feature] <= F.lit(v.threshold), tree_expr(tree, features, 2 * node)
        ).otherwise(tree_expr(tree, features, 2 * node + 1))
    return F.lit(float(v))


def ensemble_expr(trees: list[tuple[float, Tree]], features: list[Column], upto: int | None = None) -> Column:
    """Weighted sum of the first `upto` trees."""
    out = F.lit(0.0)
    for weight, tree in trees[: upto if upto is not None else len(trees)]:
        out = out + F.lit(weight) * tree_expr(tree, features)
    return out


def best_split(hist: dict[int, list[tuple[float, float, int]]], total_s: float, total_n: int):
    """Best (gain, feature, threshold, left_s, left_n) from per-feature sorted (value, sum, count)."""
    mean = total_s / total_n
    best = None
    for f in sorted(hist):
        values = hist[f]
        left_s, left_n = 0.0, 0
        for i in range(len(values) - 1):
            v, s, n = values[i]
            left_s += s
            left_n += n
            right_n = total_n - left_n
            # Gain computed on targets centred at the node mean (the gain is shift-invariant),
            # which keeps it free of cancellation when the mean dwarfs the spread.
            centred = left_s - mean * left_n
            gain = centred * centred * (1.0 / left_n + 1.0 / right_n)
            if best is None or gain > best[0]:
                best = (gain, f, (v + values[i + 1][0]) / 2.0, left_s, left_n)
    return best


def cell_statistics(rows: DataFrame, features: list[str], label: str, by: list[str] | None = None) -> pa.Table:
    """Per feature cell (and `by` group): rows `n`, label sum `s`, label mean and population
    variance."""
    y = F.col(label).cast("double")
    return rows.groupBy(*(by or []), *[F.col(f).cast("double").alias(f) for f in features]).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("s"),
        F.avg(y).alias("mean"),
        F.var_pop(y).alias("var"),
    ).toArrow()


def fit_cells(
    X: np.ndarray, n: np.ndarray, s: np.ndarray, n_trees: int = 5, max_depth: int = 3, step: float = 0.1
) -> list[tuple[float, Tree]]:
    """Fit the ensemble from cell statistics: feature values `X` (cells x features), row counts
    `n` and label sums `s` per cell."""
    if len(n) == 0 or n.sum() == 0:
        raise ValueError("boosting needs at least one training row")
    pred = np.zeros(len(n))
    trees: list[tuple[float, Tree]] = []
    for m in range(n_trees):
        weight = 1.0 if m == 0 else step
        t = s if m == 0 else 2.0 * (s - n * pred)
        tree: Tree = {}
        node_of = np.ones(len(n), dtype=np.int64)
        frontier = [1]
        for depth in range(max_depth + 1):
            next_frontier = []
            for node in frontier:
                idx = np.nonzero(node_of == node)[0]
                total_s = float(t[idx].sum())
                total_n = float(n[idx].sum())
                best = None
                if depth < max_depth:
                    hist = {}
                    for f in range(X.shape[1]):
                        values, inverse = np.unique(X[idx, f], return_inverse=True)
                        sums = np.bincount(inverse, weights=t[idx], minlength=len(values))
                        counts = np.bincount(inverse, weights=n[idx], minlength=len(values))
                        hist[f] = list(zip(values.tolist(), sums.tolist(), counts.tolist()))
                    best = best_split(hist, total_s, total_n)
                scale = total_s * total_s / total_n + 1.0
                if best is not None and best[0] > 1e-20 * scale:
                    _, f, thr, _, _ = best
                    tree[node] = Split(f, thr)
                    left = X[idx, f] <= thr
                    node_of[idx[left]] = 2 * node
                    node_of[idx[~left]] = 2 * node + 1
                    next_frontier += [2 * node, 2 * node + 1]
                else:
                    tree[node] = total_s / total_n
            frontier = next_frontier
        leaf = np.array([tree[k] for k in node_of.tolist()], dtype=np.float64)
        pred = pred + weight * leaf
        trees.append((weight, tree))
    return trees


def _arrays(table, features: list[str]):
    X = np.column_stack([table.column(f).to_numpy(zero_copy_only=False) for f in features]).astype(np.float64)
    n = table.column("n").to_numpy(zero_copy_only=False).astype(np.float64)
    s = table.column("s").to_numpy(zero_copy_only=False).astype(np.float64)
    return X, n, s


def fit(
    rows: DataFrame,
    features: list[str],
    label: str,
    n_trees: int = 5,
    max_depth: int = 3,
    step: float = 0.1,
) -> list[tuple[float, Tree]]:
    """Fit the ensemble from one aggregation to feature cells; returns [(weight, tree)]."""
    cells = _arrays(cell_statistics(rows, features, label), features)
    return fit_cells(*cells, n_trees=n_trees, max_depth=max_depth, step=step)


def staged_test_rmse(
    rows: DataFrame,
    features: list[str],
    label: str,
    is_test: str,
    n_trees: int = 5,
    max_depth: int = 3,
    step: float = 0.1,
) -> list[tuple[int, float | None]]:
    """Train on rows where `is_test` is false and return the test RMSE after each tree, from one
    aggregation by (`is_test`, cell).

    A test cell's squared error against a constant prediction F is n (var + (mean - F)^2), which
    stays exact without summing squares of large labels.
    """
    table = cell_statistics(rows, features, label, by=[is_test])
    test_mask = table.column(is_test).to_numpy(zero_copy_only=False).astype(bool)
    X, n, s = _arrays(table, features)
    mean = table.column("mean").to_numpy(zero_copy_only=False).astype(np.float64)
    var = table.column("var").to_numpy(zero_copy_only=False).astype(np.float64)
    trees = fit_cells(X[~test_mask], n[~test_mask], s[~test_mask], n_trees, max_depth, step)
    Xt, nt, mt, vt = X[test_mask], n[test_mask], mean[test_mask], var[test_mask]
    out = []
    pred = np.zeros(len(nt))
    for k, (weight, tree) in enumerate(trees, start=1):
        pred = pred + weight * np.array([predict_tree(tree, x) for x in Xt], dtype=np.float64)
        total = nt.sum()
        sse = float((nt * (vt + (mt - pred) ** 2)).sum())
        out.append((k, float(np.sqrt(sse / total)) if total > 0 else None))
    return out


def predict_tree(tree: Tree, x) -> float:
    node = 1
    while isinstance(tree[node], Split):
        sp = tree[node]
        node = 2 * node if x[sp.feature] <= sp.threshold else 2 * node + 1
    return float(tree[node])


def binned_rows(episodes: DataFrame) -> DataFrame:
    """The four coarse features and the label of rows that have them all.

    f0 = length in 10-minute steps capped at 11, f1 = host popularity in tens capped at 10,
    f2 = ads capped at 3, f3 = 1 for the genre 'Comedy' (exact spelling).
    """
    need = ["Episode_Length", "Host_Popularity", "Number_of_Ads", "Genre", "Listening_Time"]
    cond = F.lit(True)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return episodes.where(cond).select(
        "id",
        F.least(F.floor(F.col("Episode_Length") / 10), F.lit(11)).cast("double").alias("f0"),
        F.least(F.floor(F.col("Host_Popularity") / 10), F.lit(10)).cast("double").alias("f1"),
        F.least(F.col("Number_of_Ads"), F.lit(3)).cast("double").alias("f2"),
        F.when(F.col("Genre") == "Comedy", 1.0).otherwise(0.0).alias("f3"),
        F.col("Listening_Time").alias("y"),
    )


BINNED_FEATURES = ["f0", "f1", "f2", "f3"]
