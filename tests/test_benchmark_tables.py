"""Tables about benchmark runs against values worked out in Python from the rows themselves."""

import re
from collections import defaultdict
from statistics import fmean

import pytest

from listenlab.operators import sampling
from listenlab.plans import modeling, runs
from listenlab.plans.experiment import benchmark_experiment
from listenlab.sources.tables import read_table

MIB = {"B": 2**-20, "KiB": 2**-10, "MiB": 1, "GiB": 2**10}


@pytest.fixture(scope="module")
def finished(spark, sf001):
    """(record, submission, memory in MiB) of every finished run."""
    submitted = {r.run_id: r for r in read_table(spark, sf001, "job_submissions").collect()}
    found = []
    for record in runs.run_records_build(spark, sf001).collect():
        number, unit = re.fullmatch(r"([\d.]+)\s*([A-Za-z]+)", record.mem_used).groups()
        found.append((record, submitted[record.run_id], float(number) * MIB[unit]))
    return found


def mean(values):
    return pytest.approx(fmean(values)) if values else None


def test_tradeoff_means_and_ratios(spark, sf001, finished):
    seconds, memory = defaultdict(list), defaultdict(list)
    for _, run, mib in finished:
        if run.exit_code == 0:
            key = run.cluster, "--optimized" in run.args
            seconds[key].append((run.ended_at - run.started_at).total_seconds())
            if mib:
                memory[key].append(mib)
    table = runs.optimization_tradeoff(spark, sf001).collect()
    assert {r.cluster for r in table} == {cluster for cluster, _ in seconds} and len(table) > 1
    for r in table:
        plain, fast = (r.cluster, False), (r.cluster, True)
        assert (r.baseline_runs, r.optimized_runs) == (len(seconds[plain]), len(seconds[fast]))
        assert (r.baseline_sec, r.optimized_sec) == (mean(seconds[plain]), mean(seconds[fast]))
        assert (r.baseline_mib, r.optimized_mib) == (mean(memory[plain]), mean(memory[fast]))
        if seconds[plain] and seconds[fast]:
            assert r.speedup == pytest.approx(fmean(seconds[plain]) / fmean(seconds[fast]))
        if memory[plain] and memory[fast]:
            assert r.memory_ratio == pytest.approx(fmean(memory[fast]) / fmean(memory[plain]))


def test_experiment_counts_and_measures_every_run(spark, sf001, finished):
    groups = defaultdict(list)
    for record, run, mib in finished:
        groups[run.cluster, run.optimized].append((record.runtime_sec, run, mib))
    table = benchmark_experiment(spark, sf001).collect()
    assert sorted((r.cluster, r.optimized) for r in table) == sorted(groups)
    for r in table:
        seconds, submitted, memory = zip(*groups[r.cluster, r.optimized], strict=True)
        assert r.runs == len(seconds)
        assert r.successful_runs == sum(s.exit_code == 0 for s in submitted)
        assert r.effective_runs == sum("--optimized" in s.args for s in submitted)
        assert r.mean_runtime_sec == mean(seconds) and r.median_runtime_sec in seconds
        assert (r.mean_memory_mib, r.max_memory_mib) == (mean(memory), pytest.approx(max(memory)))


def test_runtime_quantiles_are_values_near_their_rank(spark, sf001):
    groups = defaultdict(list)
    for r in runs.run_files_scan(spark, sf001).collect():
        if r.runtime_sec is not None and r.optimized is not None:
            groups[r.cluster, r.optimized].append(r.runtime_sec)
    table = runs.runtime_quantiles_approx(spark, sf001).collect()
    assert len(table) == 3 * len(groups)
    for r in table:
        values = groups[r.cluster, r.optimized]
        slack = 0.01 * len(values)
        assert r.value in values
        assert sum(v < r.value for v in values) <= r.q * len(values) + slack
        assert sum(v <= r.value for v in values) >= r.q * len(values) - slack


def test_split_depends_on_layout(spark, sf001):
    table = {r.layout: r for r in modeling.split_layout_effect(spark, sf001).collect()}
    episodes = read_table(spark, sf001, "episodes")
    total = episodes.count()
    _, test = sampling.random_split(episodes, (0.8, 0.2), 123)
    ids = {r.id for r in test.select("id").collect()}
    assert set(table) == {"as_read", "repartitioned"}
    assert table["as_read"].test_ids == len(ids)
    for r in table.values():
        assert r.test_rows == pytest.approx(0.2 * total, rel=0.1)
        assert r.test_rows >= r.test_ids
