"""Run-record jobs on small records built here."""

import datetime

from pyspark.sql import functions as F

from listenlab.operators import run_files
from listenlab.plans import runs

T = datetime.datetime


def _record(cluster, optimized, runtime, mem, stamp):
    return (
        '{\n  "cluster": "%s",\n  "optimized": %s,\n  "runtime_sec": %s,\n  "mem_used": "%s",\n  "timestamp": "%s"\n}'
        % (cluster, "true" if optimized else "false", runtime, mem, stamp)
    )


# The four published run records of the benchmark, as the runner wrote them.
GOLDEN = [
    ("h/results/metrics_1 DataNode.json", _record("1 DataNode", False, 24.11, "30.24MiB", "Tue Apr  8 23:28:23 2025")),
    ("h/results/metrics_1 DataNode_opt.json", _record("1 DataNode", True, 4.25, "63.11MiB", "Tue Apr  8 23:28:40 2025")),
    ("h/results/metrics_3 DataNodes.json", _record("3 DataNodes", False, 10.79, "5.855MiB", "Tue Apr  8 23:31:01 2025")),
    ("h/results/metrics_3 DataNodes_opt.json", _record("3 DataNodes", True, 7.01, "5.102MiB", "Tue Apr  8 23:31:15 2025")),
]


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, body string")


def test_golden_records_give_published_speedups(spark):
    files = _files(spark, [(p, T(2025, 4, 9), b) for p, b in GOLDEN])
    metrics = run_files.metrics(run_files.latest(files))
    conf = {r["path"]: (r["configuration"], r["memory_mib"]) for r in metrics.collect()}
    assert conf["h/results/metrics_1 DataNode.json"] == ("1 Node ", 30.24)
    assert conf["h/results/metrics_1 DataNode_opt.json"] == ("1 Node (Opt)", 63.11)
    assert conf["h/results/metrics_3 DataNodes.json"] == ("3 Nodes ", 5.855)
    assert conf["h/results/metrics_3 DataNodes_opt.json"] == ("3 Nodes (Opt)", 5.102)
    sp = {r["nodes"]: r["speedup"] for r in run_files.speedup(run_files.first_runtime(metrics)).collect()}
    assert round(sp["1 Node"], 6) == 5.672941 and round(sp["3 Nodes"], 6) == 1.539230


def test_latest_ignores_older_late_versions_and_copies(spark):
    # Made-up record versions for the test.
    p = "h/results/metrics_1 DataNode.json"
    rows = [
        (p, T(2025, 1, 2), _record("1 DataNode", False, 2.0, "1MiB", "Thu Jan  2 00:00:00 2025")),
        (p, T(2025, 1, 1), _record("1 DataNode", False, 1.0, "1MiB", "Wed Jan  1 00:00:00 2025")),
        (p, T(2025, 1, 2), _record("1 DataNode", False, 2.0, "1MiB", "Thu Jan  2 00:00:00 2025")),
        ("h/results/metrics_x.json", T(2025, 1, 3), ""),
    ]
    latest = {r["path"]: r for r in run_files.latest(_files(spark, rows)).collect()}
    assert latest[p]["modified_at"] == T(2025, 1, 2) and '"runtime_sec": 2.0' in latest[p]["body"]
    assert latest["h/results/metrics_x.json"]["body"] == ""
    assert run_files.scan(_files(spark, rows)).count() == 2


def test_missing_variant_and_zero_runtime_give_null_speedup(spark):
    # Made-up records for the test.
    rows = [
        ("a/results/metrics_5 DataNodes.json", T(2025, 1, 1), _record("5 DataNodes", False, 3.0, "1MiB", "Wed Jan  1 00:00:00 2025")),
        ("a/results/metrics_2 DataNodes.json", T(2025, 1, 1), _record("2 DataNodes", False, 3.0, "1MiB", "Wed Jan  1 00:00:00 2025")),
        ("a/results/metrics_2 DataNodes_opt.json", T(2025, 1, 1), _record("2 DataNodes", True, 0.0, "1MiB", "Wed Jan  1 00:01:00 2025")),
        ("a/results/metrics_11 DataNodes_opt.json", T(2025, 1, 1), _record("11 DataNodes", True, 2.0, "n/a", "bad stamp")),
    ]
    metrics = run_files.metrics(run_files.latest(_files(spark, rows)))
    sp = {r["nodes"]: r for r in run_files.speedup(run_files.first_runtime(metrics)).collect()}
    assert sp["5 Nodes"]["speedup"] is None and sp["2 Nodes"]["speedup"] is None
    assert sp["11 Nodes"]["optimized_sec"] == 2.0 and sp["11 Nodes"]["baseline_sec"] is None
    mem = {r["nodes"]: r["memory_mib"] for r in metrics.collect()}
    assert mem["11 Nodes"] is None


def _land_files(root, files):
    import os

    for rel, body in files:
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "w", encoding="utf-8") as fh:
            fh.write(body)


def test_landed_record_files_give_published_speedups(spark, tmp_path):
    from listenlab.sources.run_records import read_landed_files

    root = str(tmp_path / "landing")
    odd = {"g/results/metrics_a+b c.json": " \n", "g/results/metrics_%20.json": "", "g/results/metrics_x.json": "{"}
    ignored = [("h/results/notes.txt", "not a record"), ("metrics_y.json", "{}"), ("h/results/old/metrics_z.json", "{}")]
    _land_files(root, GOLDEN + list(odd.items()) + ignored)
    files = read_landed_files(spark, root)
    paths = sorted(r["path"] for r in files.collect())
    assert paths == sorted([p for p, _ in GOLDEN] + list(odd))
    quarantine = str(tmp_path / "quarantine")
    found = runs.landed_files_scan(spark, root, quarantine)
    assert sorted(r.path for r in found.collect()) == paths
    bad = {r.path: r.problem for r in spark.read.parquet(quarantine).collect()}
    assert bad == dict(zip(odd, ["empty", "empty", "malformed"], strict=True))
    metrics = run_files.metrics(files)
    sp = {r["nodes"]: r["speedup"] for r in run_files.speedup(run_files.first_runtime(metrics)).collect()}
    assert round(sp["1 Node"], 6) == 5.672941 and round(sp["3 Nodes"], 6) == 1.539230
    empty = str(tmp_path / "empty")
    _land_files(empty, [("h/results/readme.txt", "x")])
    assert read_landed_files(spark, empty).count() == 0


def test_landed_files_stream_picks_up_new_files_after_restart(spark, tmp_path):
    from listenlab.session import new_work_dir
    from listenlab.sources.run_records import stream_landed_files
    from listenlab.sources.versioned import read_current
    from listenlab.streaming import run_files as srf

    root = str(tmp_path / "landing")
    work = new_work_dir(spark, "test-landed-stream")
    _land_files(root, GOLDEN[:2])
    srf.ingest(spark, stream_landed_files(spark, root), f"{work}/runs", f"{work}/bad", f"{work}/ck")
    _land_files(root, GOLDEN[2:] + [("x/results/metrics_y.json", "{broken")])
    srf.ingest(spark, stream_landed_files(spark, root), f"{work}/runs", f"{work}/bad", f"{work}/ck")
    runs = read_current(spark, f"{work}/runs", srf.SCAN_SCHEMA)
    assert sorted(r["file_name"] for r in runs.collect()) == sorted(p.split("/")[-1] for p, _ in GOLDEN)
    bad = read_current(spark, f"{work}/bad", srf.ERROR_SCHEMA).collect()
    assert [(r["path"], r["reason"]) for r in bad] == [("x/results/metrics_y.json", "malformed")]


def test_dashboard_summary_of_golden_records(spark):
    files = _files(spark, [(p, T(2025, 4, 9), b) for p, b in GOLDEN])
    rows = {r["configuration"]: r for r in run_files.dashboard(run_files.metrics(run_files.latest(files))).collect()}
    assert set(rows) == {"1 Node ", "1 Node (Opt)", "3 Nodes ", "3 Nodes (Opt)"}
    assert (rows["1 Node "]["runtime_sec"], rows["1 Node "]["memory_mib"]) == (24.11, 30.24)
    assert (rows["3 Nodes (Opt)"]["runtime_sec"], rows["3 Nodes (Opt)"]["memory_mib"]) == (7.01, 5.102)
    assert round(rows["1 Node (Opt)"]["speedup"], 6) == 5.672941
    assert round(rows["3 Nodes "]["speedup"], 6) == 1.539230


def test_select_runs_and_record_body_round_trip(spark):
    from listenlab.functions.quantities import mib_text, to_mib

    files = _files(spark, [(p, T(2025, 4, 9), b) for p, b in GOLDEN])
    metrics = run_files.metrics(run_files.latest(files))
    picked = run_files.select_runs(metrics, "3 Nodes", True).collect()
    assert [(r["configuration"], r["runtime_sec"]) for r in picked] == [("3 Nodes (Opt)", 7.01)]
    assert run_files.select_runs(metrics, "2 Nodes", False).count() == 0
    # The first record is a published one; the second is made up, with missing fields.
    records = spark.createDataFrame(
        [("1 DataNode", False, 24.11, "30.24MiB", "Tue Apr  8 23:28:23 2025"), ("3 DataNodes", True, None, None, None)],
        "cluster string, optimized boolean, runtime_sec double, mem_used string, timestamp string",
    )
    bodies = run_files.record_body(records).select(
        F.concat(F.lit("h/results/metrics_"), "cluster", F.lit(".json")).alias("path"),
        F.lit(T(2025, 4, 9)).cast("timestamp_ntz").alias("modified_at"),
        "body",
    )
    scanned = {r["cluster"]: r for r in run_files.scan(bodies).collect()}
    assert scanned["1 DataNode"]["runtime_sec"] == 24.11 and scanned["1 DataNode"]["record_ts"] == T(2025, 4, 8, 23, 28, 23)
    assert [r["reason"] for r in run_files.errors(bodies).collect()] == ["incomplete"]
    text = spark.createDataFrame([(13107200,), (1,)], "b long").select(mib_text(F.col("b")).alias("t"))
    assert [r["t"] for r in text.collect()] == ["12.50 MiB", "0.00 MiB"]
    assert text.select(to_mib(F.col("t"))).first()[0] == 12.5


def test_batch_ingest_and_current_files_merge_deliveries(spark):
    from listenlab.session import new_work_dir

    # Made-up record versions for the test.
    p = "h/results/metrics_1 DataNode.json"
    newer = (p, T(2025, 1, 2), _record("1 DataNode", False, 2.0, "1MiB", "Thu Jan  2 00:00:00 2025"))
    older = (p, T(2025, 1, 1), _record("1 DataNode", False, 1.0, "1MiB", "Wed Jan  1 00:00:00 2025"))
    broken = ("h/results/metrics_x.json", T(2025, 1, 3), "{oops")
    work = new_work_dir(spark, "test-batch-ingest")
    # The newer version lands first; a later listing repeats it and adds the older one.
    run_files.ingest_listing(_files(spark, [newer, broken]), f"{work}/runs", f"{work}/bad")
    runs, bad = run_files.ingest_listing(_files(spark, [newer, older, broken, broken]), f"{work}/runs", f"{work}/bad")
    assert sorted(r["runtime_sec"] for r in runs.collect()) == [1.0, 2.0]
    assert [(r["path"], r["reason"]) for r in bad.collect()] == [("h/results/metrics_x.json", "malformed")]
    run_files.merge_current(_files(spark, [newer]), f"{work}/current")
    current = run_files.merge_current(_files(spark, [older, older]), f"{work}/current")
    assert [(r["path"], r["modified_at"]) for r in current.collect()] == [(p, T(2025, 1, 2))]
