"""Exact binned boosting against a brute-force version written with plain Python."""

import random

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from listenlab.operators import exact_boosting as exact
from listenlab.sources.tables import read_table


def brute_force(X, y, n_trees=5, depth=3, step=0.1):
    """Greedy level-wise boosting exactly as specified, over every candidate threshold."""
    n = len(y)
    F_ = np.zeros(n)
    for m in range(n_trees):
        t = y if m == 0 else 2 * (y - F_)
        w = 1.0 if m == 0 else step
        pred = np.zeros(n)
        nodes = [np.arange(n)]
        for level in range(depth + 1):
            nxt = []
            for idx in nodes:
                tt = t[idx]
                best = None
                if level < depth:
                    for f in range(X.shape[1]):
                        vals = np.unique(X[idx, f])
                        for a, b in zip(vals[:-1], vals[1:]):
                            thr = (a + b) / 2
                            left = X[idx, f] <= thr
                            c = tt[left].sum() - tt.mean() * left.sum()
                            gain = c * c * (1 / left.sum() + 1 / (~left).sum())
                            if best is None or gain > best[0]:
                                best = (gain, f, thr)
                scale = tt.sum() ** 2 / len(tt) + 1
                if best is not None and best[0] > 1e-20 * scale:
                    left = X[idx, best[1]] <= best[2]
                    nxt += [idx[left], idx[~left]]
                else:
                    pred[idx] = tt.mean()
            nodes = nxt
        F_ = F_ + w * pred
    return F_


def _predict(spark, rows, n_trees=5, depth=3):
    df = spark.createDataFrame(rows, "id long, f0 double, f1 double, y double")
    trees = exact.fit(df, ["f0", "f1"], "y", n_trees=n_trees, max_depth=depth)
    out = df.select("id", exact.ensemble_expr(trees, [F.col("f0"), F.col("f1")]).alias("p")).collect()
    return {r["id"]: r["p"] for r in out}


def test_published_small_case(spark):
    rows = [(i, float(x), 0.0, float(y)) for i, (x, y) in enumerate([(0, 0), (1, 2), (2, 10), (3, 20)])]
    got = _predict(spark, rows, n_trees=2, depth=1)
    for i, want in enumerate([2 / 3, 2 / 3, 44 / 3, 16.0]):
        assert abs(got[i] - want) < 1e-12


def test_matches_brute_force_with_odd_rows(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        f0 = float(rnd.randint(0, 6))
        f1 = float(rnd.choice([0, 0, 0, 1]))
        y = 5 * f0 + 20 * f1 + rnd.gauss(0, 3)
        rows.append((i, f0, f1, y))
    rows += [(1000, 0.0, 0.0, 0.0), (1001, 0.0, 0.0, 0.0), (1002, 6.0, 1.0, -0.0), (1003, 6.0, 1.0, 500.0)]
    got = _predict(spark, rows)
    X = np.array([[r[1], r[2]] for r in rows])
    y = np.array([r[3] for r in rows])
    want = brute_force(X, y)
    for r, w in zip(rows, want):
        assert abs(got[r[0]] - w) < 1e-9 * max(1, abs(w))


def test_constant_target_makes_single_leaf(spark):
    rows = [(i, float(i % 3), 0.0, 7.0) for i in range(20)]
    got = _predict(spark, rows)
    assert all(abs(v - 7.0) < 1e-12 for v in got.values())


def test_binned_rows_on_table_match_brute_force(spark):
    rows = exact.binned_rows(read_table(spark, data_dir("sf0.001"), "episodes"))
    trees = exact.fit(rows, exact.BINNED_FEATURES, "y")
    cols = [F.col(c) for c in exact.BINNED_FEATURES]
    got = rows.select("f0", "f1", "f2", "f3", "y", exact.ensemble_expr(trees, cols).alias("p")).collect()
    X = np.array([[r["f0"], r["f1"], r["f2"], r["f3"]] for r in got])
    y = np.array([r["y"] for r in got])
    want = brute_force(X, y)
    assert np.allclose([r["p"] for r in got], want, rtol=1e-9, atol=1e-9)


def test_staged_rmse_matches_row_by_row(spark):
    rnd = random.Random(5)
    rows = [(i, float(rnd.randint(0, 5)), float(rnd.randint(0, 1)), rnd.gauss(50, 15), i % 4 == 0) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, f0 double, f1 double, y double, is_test boolean")
    staged = exact.staged_test_rmse(df, ["f0", "f1"], "y", "is_test")
    trees = exact.fit(df.where(~F.col("is_test")), ["f0", "f1"], "y")
    test = [r for r in rows if r[4]]
    for k, got in staged:
        err = [
            (r[3] - sum(w * exact.predict_tree(t, (r[1], r[2])) for w, t in trees[:k])) ** 2 for r in test
        ]
        assert abs(got - (sum(err) / len(err)) ** 0.5) < 1e-9
