"""Record files, tables stored as folders, retried batches, and profiles of empty columns."""

import json
import os

from pyspark.sql import functions as F

from listenlab.functions.console import json_object
from listenlab.operators import profiling
from listenlab.plans import runs
from listenlab.sources.tables import EPISODES, read_table, stream_table
from listenlab.streaming.sinks import read_batches, write_batch_once

KEYS = ["cluster", "optimized", "runtime_sec", "mem_used", "timestamp"]


def test_each_run_record_has_its_own_file(spark, sf001, tmp_path):
    for _ in range(2):
        table = runs.runner_to_dashboard(spark, sf001, str(tmp_path)).collect()
    files = [os.path.join(d, f) for d, _, names in os.walk(tmp_path) for f in names if f.endswith(".json")]
    wanted = {(r.host, r.file_name) for r in runs.run_records_build(spark, sf001).collect()}
    assert {tuple(os.path.relpath(f, tmp_path).split("/results/")) for f in files} == wanted
    assert {(r.host, r.file_name) for r in table} == wanted and len(table) == len(files) == len(wanted)
    for path in files:
        with open(path, encoding="utf-8") as file:
            assert list(json.load(file)) == KEYS


def test_only_a_single_json_object_is_one(spark):
    texts = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1} oops }', "[1]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in rows.where(json_object(F.col("t")).isNotNull()).orderBy("i").collect()] == [0, 1]


def test_stream_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    table = read_table(spark, sf001, "container_stats")
    table.repartition(3).write.parquet(str(tmp_path / "container_stats.parquet"))
    stream = stream_table(spark, str(tmp_path), "container_stats")
    query = stream.writeStream.format("memory").queryName("landed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed").count() == table.count() > 0


def test_a_half_written_batch_is_replaced(spark, tmp_path):
    rows, folder = spark.range(10), str(tmp_path / "table")
    write_batch_once(rows, folder, 0)
    os.remove(f"{folder}/batch_id=0/_SUCCESS")
    write_batch_once(rows, folder, 0)
    assert read_batches(spark, folder, "id long").count() == 10


def test_profiles_keep_columns_without_values(spark):
    empty = spark.createDataFrame([], EPISODES)
    assert [r.n_values for r in profiling.numeric_profile(empty).collect()] == [0] * 5
    assert [(r.n_pairs, r.pearson) for r in profiling.feature_correlation(empty).collect()] == [(0, None)] * 4
