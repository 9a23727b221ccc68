"""Steady periods against a plain recursive search, and speedup intervals against redrawn samples."""

import datetime
import math
import random

from listenlab.operators.runtimes import speedup_interval, steady_periods

START = datetime.datetime(2025, 1, 1)


def _score(left, right):
    a, b = len(left), len(right)
    means = sum(left) / a, sum(right) / b
    squares = sum((x - m) ** 2 for side, m in zip((left, right), means, strict=True) for x in side)
    v = squares / (a + b - 2)
    if v < 1e-15:
        return math.inf if abs(means[0] - means[1]) > 1e-9 else 0
    return abs(means[0] - means[1]) / math.sqrt(v / a + v / b)


def _periods(values):
    cuts = range(10, len(values) - 9)
    best = max(cuts, key=lambda k: (_score(values[:k], values[k:]), -k), default=None)
    if best is None or _score(values[:best], values[best:]) < 5:
        return [values]
    return _periods(values[:best]) + _periods(values[best:])


def test_periods_match_a_plain_search(spark):
    chance = random.Random(2)
    noisy = lambda mean, n: [chance.gauss(mean, 2) for _ in range(n)]
    series = {
        ("a", True): noisy(20, 80) + noisy(30, 60) + noisy(20, 15) + noisy(22, 50),
        ("a", False): noisy(40, 90),
        ("", True): [5.1] * 30 + [7.3] * 30 + [5.1] * 12,
        ("b", True): [3.3] * 40,
        ("b", False): noisy(9, 12),
    }
    rows = []
    for (cluster, effective), values in series.items():
        for k, sec in enumerate(values):  # several runs start at the same time
            rows.append((cluster, effective, START + datetime.timedelta(minutes=25 * (k // 3)), k, sec))
    chance.shuffle(rows)
    runs = spark.createDataFrame(rows, "cluster string, effective boolean, started_at timestamp_ntz, run_id long, sec double")
    got = {}
    for r in steady_periods(runs).orderBy("period").collect():
        got.setdefault((r.cluster, r.effective), []).append((r.period, r.starts_at, r.runs, round(r.mean_sec, 9)))
    for key, values in series.items():
        want, at = [], 0
        for period, part in enumerate(_periods(values), 1):
            want.append((period, START + datetime.timedelta(minutes=25 * (at // 3)), len(part), round(sum(part) / len(part), 9)))
            at += len(part)
        assert got[key] == want
    assert [len(got[k]) for k in series] == [len(_periods(v)) for v in series.values()] and len(got["a", True]) >= 3
    assert steady_periods(runs.limit(0)).count() == 0


def test_intervals_cut_off_the_tails_of_redrawn_speedups(spark):
    chance = random.Random(8)
    groups = {("a", True): 15, ("a", False): 200, ("b", True): 3000, ("c", True): 1, ("z", True): 4}
    rows = [
        (k, *key, chance.lognormvariate(3, 0.4), 0.0 if key[0] == "z" else chance.lognormvariate(2, 0.5))
        for key, n in groups.items() for k in range(n)
    ]
    schema = "session_id long, cluster string, effective boolean, baseline_sec double, optimized_sec double"
    found = speedup_interval(spark.createDataFrame([*rows, (9, "a", True, None, 3.0)], schema)).collect()
    assert {(r.cluster, r.effective): r.sessions for r in found} == groups
    for r in found:
        own = [x[3:] for x in rows if x[1:3] == (r.cluster, r.effective)]
        if r.cluster == "z":
            assert (r.speedup, r.low, r.high) == (None, None, None)
            continue
        ratio = lambda drawn: sum(b for b, _ in drawn) / sum(o for _, o in drawn)
        assert math.isclose(r.speedup, ratio(own)) and r.low <= r.high
        if len(own) >= 15:
            redrawn = [ratio(chance.choices(own, k=len(own))) for _ in range(2000)]
            assert 0.005 <= sum(x <= r.low for x in redrawn) / 2000 <= 0.05
            assert 0.005 <= sum(x >= r.high for x in redrawn) / 2000 <= 0.05
