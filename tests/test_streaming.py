"""Streaming jobs fed drop by drop, out of order, across a stop and a restart."""

import random

from conftest import data_dir, rows_of_spark
from listenlab.operators import containers, run_files
from listenlab.session import new_work_dir
from listenlab.sources.tables import read_table, stream_table
from listenlab.sources.versioned import read_current
from listenlab.streaming import episodes as episode_stream
from listenlab.streaming import memory
from listenlab.streaming import run_files as srf


def _land(df, landing, parts, seed, first=0):
    """Write `df` as `parts` parquet drops in shuffled order; returns the drop folders."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = (len(rows) + parts - 1) // parts
    folders = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        folder = f"{landing}/drop-{first + i:03d}"
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _stream(spark, landing, name):
    return stream_table(spark, f"{landing}/*", name, file_glob="*.parquet", max_files_per_trigger=1)


def test_run_ingest_latest_and_speedup_survive_restart(spark):
    files = read_table(spark, data_dir("odd"), "result_files")
    work = new_work_dir(spark, "test-run-stream")
    landing = f"{work}/landing"
    halves = [files.where("modified_at >= '2025-03-01'"), files.where("modified_at < '2025-03-01'")]
    # Newer versions land first, older ones later; the job stops after the first drops and
    # restarts from its checkpoints once the rest have landed.
    for step, half in enumerate(halves):
        _land(half, landing, 3, step, first=3 * step)
        srf.ingest(spark, _stream(spark, landing, "result_files"), f"{work}/runs",
                   f"{work}/quarantine", f"{work}/ck-ingest")
        srf.maintain_latest(spark, _stream(spark, landing, "result_files"), f"{work}/latest", f"{work}/ck-latest")
        srf.maintain_speedup(spark, _stream(spark, landing, "result_files"), f"{work}/speedup", f"{work}/ck-speedup")
    runs = read_current(spark, f"{work}/runs", srf.SCAN_SCHEMA)
    assert rows_of_spark(runs) == rows_of_spark(run_files.scan(files))
    bad = read_current(spark, f"{work}/quarantine", srf.ERROR_SCHEMA)
    assert rows_of_spark(bad) == rows_of_spark(run_files.errors(files))
    assert rows_of_spark(srf.read_latest(spark, f"{work}/latest")) == rows_of_spark(run_files.latest(files))
    from listenlab.streaming.sinks import latest_batch, read_batches

    speed = latest_batch(read_batches(spark, f"{work}/speedup", srf.SPEEDUP_SCHEMA))
    want = run_files.speedup(run_files.first_runtime(run_files.metrics(run_files.latest(files))))
    assert rows_of_spark(speed) == rows_of_spark(want.select(*speed.columns))


def test_memory_stream_counts_late_snapshots(spark):
    stats = read_table(spark, data_dir("odd"), "container_stats")
    work = new_work_dir(spark, "test-memory-stream")
    # Drops arrive in receive order, so late snapshots come after newer ones.
    ordered = stats.orderBy("received_at").collect()
    half = len(ordered) // 2
    for step, chunk in enumerate([ordered[:half], ordered[half:]]):
        _land(spark.createDataFrame(chunk, stats.schema), f"{work}/landing", 2, step, first=2 * step)
        memory.run(spark, _stream(spark, f"{work}/landing", "container_stats"), f"{work}/table", f"{work}/ck")
    got = memory.read_table(spark, f"{work}/table")
    from pyspark.sql import functions as F

    lines = containers.explode_lines(stats).where("container IS NOT NULL AND used_mib IS NOT NULL")
    want = lines.groupBy("host", "container", F.date_trunc("hour", "taken_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.max("used_mib").alias("max_used_mib")
    )
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_episode_ingest_equals_batch_curation(spark):
    from listenlab.operators import episodes as ops

    eps = read_table(spark, data_dir("odd"), "episodes")
    work = new_work_dir(spark, "test-episode-stream")
    landing = f"{work}/landing"
    eps.repartition(5).write.options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                                     ignoreTrailingWhiteSpace="false").csv(landing)
    episode_stream.ingest(spark, landing, f"{work}/cur", f"{work}/q", f"{work}/ck", max_files_per_trigger=2)
    episode_stream.ingest(spark, landing, f"{work}/cur", f"{work}/q", f"{work}/ck", max_files_per_trigger=2)
    assert rows_of_spark(episode_stream.read_curated(spark, f"{work}/cur")) == rows_of_spark(ops.clean(eps))
    assert rows_of_spark(episode_stream.read_quarantine(spark, f"{work}/q")) == rows_of_spark(ops.quarantine(eps))


def test_run_ingest_as_a_long_running_query(spark):
    files = read_table(spark, data_dir("odd"), "result_files")
    work = new_work_dir(spark, "test-run-stream-continuous")
    _land(files, f"{work}/landing", 2, seed=5)
    queries = srf.ingest(
        spark, _stream(spark, f"{work}/landing", "result_files"), f"{work}/runs", f"{work}/quarantine",
        f"{work}/ck", trigger={"processingTime": "1 second"}, wait=False,
    )
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    runs = read_current(spark, f"{work}/runs", srf.SCAN_SCHEMA)
    assert rows_of_spark(runs) == rows_of_spark(run_files.scan(files))


def test_watermark_drops_snapshots_behind_it(spark):
    import datetime

    from listenlab.sources.tables import CONTAINER_STATS

    T = datetime.datetime
    work = new_work_dir(spark, "test-memory-watermark")

    def snap(i, t):
        # Made-up snapshot of one host.
        return (i, "h", t, t, "spark: 10MiB / 100MiB")

    first = [snap(1, T(2025, 1, 6, 10, 0)), snap(2, T(2025, 1, 6, 14, 0))]
    # After the first batch the watermark stands at 12:00: 09:30 is behind it, 13:30 is not.
    late = [snap(3, T(2025, 1, 6, 9, 30)), snap(4, T(2025, 1, 6, 13, 30))]
    for step, rows in enumerate([first, late]):
        spark.createDataFrame(rows, CONTAINER_STATS).coalesce(1).write.parquet(f"{work}/landing/drop-{step:03d}")
        memory.run(spark, _stream(spark, f"{work}/landing", "container_stats"), f"{work}/table", f"{work}/ck",
                   watermark="2 hours")
    got = sorted((r["hour_start"].hour, r["samples"]) for r in memory.read_table(spark, f"{work}/table").collect())
    assert got == [(10, 1), (13, 1), (14, 1)]


def test_late_snapshots_are_dropped_in_one_batch(spark):
    from pyspark.sql import functions as F

    from conftest import data_dir
    from listenlab.sources.tables import read_table

    stats = read_table(spark, data_dir("sf0.01"), "container_stats")
    late = F.col("received_at") > F.col("taken_at") + F.expr("INTERVAL 2 hours")
    assert stats.where(late).count() > 0
    want = memory.hourly_peaks(stats.where(~late))
    got = memory.stream_memory_windows_watermarked(spark, data_dir("sf0.01"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_streams_over_empty_tables_give_empty_tables(spark):
    from listenlab.sources.tables import CONTAINER_STATS, RESULT_FILES

    work = new_work_dir(spark, "test-empty-streams")
    for name, schema in [("container_stats", CONTAINER_STATS), ("result_files", RESULT_FILES)]:
        spark.createDataFrame([], schema).write.parquet(f"{work}/{name}.parquet")
    assert memory.stream_container_memory(spark, work).count() == 0
    assert srf.stream_latest_runs(spark, work).count() == 0
    assert srf.stream_speedup(spark, work).count() == 0
