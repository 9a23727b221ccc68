"""CSV staging round trip and type inference, on rows built here."""

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from listenlab.session import new_work_dir
from listenlab.sources.csv_files import inferred_types, read_staged, stage_csv
from listenlab.sources.tables import EPISODES

# Made-up episode rows with hard text (spaces, quotes, commas, Cyrillic and CJK) and gaps.
ROWS = [
    (1, "  Leading and trailing  ", 'Say "hi", then, bye', 12.5, " comedy ", 1.0, "Monday", "Night", None, 2, "Positive", 0.1),
    (2, "Кофе и 咖啡 ", "Episode 2", -0.0, "News", 100.25, None, "Morning", 55.5, None, "neutral", 1e-7),
    (3, None, None, None, None, None, "Friday", None, 3.0, 103, None, None),
    (3, None, None, None, None, None, "Friday", None, 3.0, 103, None, None),
    (4, "a,b", "x\\y", 1.2345678901234567, "Arts", 0.0, "Sunday", "Evening", 0.0, 0, "Negative", 98.76543210987654),
]


def test_round_trip_keeps_values(spark):
    df = spark.createDataFrame(ROWS, EPISODES)
    dest = new_work_dir(spark, "test-stage")
    stage_csv(df, dest, source="/data/episodes.parquet")
    stage_csv(df, dest, source="/data/episodes.parquet")
    back = read_staged(spark, dest)
    assert rows_of_spark(back) == rows_of_spark(df)


def test_refuses_destination_that_holds_the_source(spark):
    df = spark.createDataFrame(ROWS, EPISODES)
    with pytest.raises(ValueError):
        stage_csv(df, "/data/in", source="/data/in")
    with pytest.raises(ValueError):
        stage_csv(df, "/data", source="/data/in/episodes.parquet")


def test_inferred_types(spark):
    df = spark.createDataFrame(ROWS, EPISODES)
    dest = new_work_dir(spark, "test-infer")
    folder = stage_csv(df, dest)
    types = {r["column_name"]: r["inferred_type"] for r in inferred_types(spark, folder).collect()}
    assert types["id"] == "int" and types["Number_of_Ads"] == "int"
    assert types["Episode_Length"] == "double" and types["Genre"] == "string"
    big = spark.createDataFrame([(r[0] + 2**40,) + r[1:] for r in ROWS], EPISODES)
    folder = stage_csv(big, new_work_dir(spark, "test-infer-big"))
    assert inferred_types(spark, folder).where("column_name = 'id'").first()["inferred_type"] == "bigint"


def test_curation_reruns_add_nothing(spark):
    from listenlab.operators import episodes as ops
    from listenlab.sources.versioned import read_deliveries

    df = spark.createDataFrame(ROWS, EPISODES)
    work = new_work_dir(spark, "test-curate")
    first = ops.curate(df, f"{work}/curated", f"{work}/quarantine", "d1")
    again = ops.curate(df, f"{work}/curated", f"{work}/quarantine", "d1")
    assert rows_of_spark(first) == rows_of_spark(again) == rows_of_spark(ops.clean(df))
    bad = read_deliveries(spark, f"{work}/quarantine", ops.QUARANTINE_SCHEMA)
    assert rows_of_spark(bad) == rows_of_spark(ops.quarantine(df))
    # A second delivery repeating an id merges into one row.
    ops.curate(df.where("id = 4"), f"{work}/curated", f"{work}/quarantine", "d2")
    from listenlab.sources.versioned import read_current

    curated = read_current(spark, f"{work}/curated", EPISODES)
    assert curated.where("id = 4").count() == 1


def test_submitted_job_prints_its_record(spark):
    import json

    from conftest import data_dir
    from listenlab.plans.staging import stage_episodes
    from listenlab.plans.submit import run

    folder = stage_episodes(spark, data_dir("sf0.001"), new_work_dir(spark, "test-submit"))
    lines = []
    record = run(spark, folder, optimized=True, emit=lines.append)
    printed = json.loads(lines[0])
    assert printed == record and set(printed) == {"runtime_sec", "mem_used", "rmse", "optimized"}
    assert printed["optimized"] is True and printed["mem_used"].endswith(" MiB") and printed["rmse"] > 0


def test_concurrent_merges_keep_every_delivery(spark):
    from concurrent.futures import ThreadPoolExecutor

    from listenlab.sources.versioned import merge_version, read_current

    table = new_work_dir(spark, "test-merges")
    deliveries = [spark.range(10 * i, 10 * i + 10).selectExpr("id", f"{i} AS part") for i in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda d: merge_version(d, table, ["id"]), deliveries))
    rows = read_current(spark, table, deliveries[0].schema).collect()
    assert sorted((r["id"], r["part"]) for r in rows) == [(i, i // 10) for i in range(40)]


def test_small_delivery_rewrites_its_bucket_only(spark):
    from listenlab.sources.versioned import bucket_versions, merge_version, read_current

    table = new_work_dir(spark, "test-buckets")
    first = spark.range(1000).selectExpr("id", "0 AS seen", "id % 7 AS part")
    merge_version(first, table, ["id"], order="seen", buckets=8)
    before = bucket_versions(spark, table)
    assert len(before) == 8 and set(before.values()) == {1}
    # A newer copy of a stored row (delivered twice), then an older one that arrives late.
    newer = spark.createDataFrame([(500, 5, 70), (500, 4, 60)], first.schema)
    merge_version(newer, table, ["id"], order="seen", buckets=8)
    merged = merge_version(spark.createDataFrame([(500, 2, 50)], first.schema), table, ["id"], order="seen", buckets=8)
    after = bucket_versions(spark, table)
    assert sorted(after[k] - before[k] for k in before) == [0] * 7 + [2]
    want = sorted((i, 5, 70) if i == 500 else (i, 0, i % 7) for i in range(1000))
    assert sorted(map(tuple, merged.collect())) == want
    assert sorted(map(tuple, merge_version(first.limit(0), table, ["id"], buckets=8).collect())) == want
    assert bucket_versions(spark, table) == after
    with pytest.raises(ValueError, match="buckets"):
        merge_version(first, table, ["id"], buckets=16)
    nothing = merge_version(first.limit(0), new_work_dir(spark, "test-buckets"), ["id"])
    assert nothing.count() == 0 and nothing.columns == first.columns


def test_series_of_deliveries_is_merged_a_few_times_only(spark):
    from listenlab.sources.versioned import add_delivery, bucket_versions, merge_version, read_current

    table, schema = new_work_dir(spark, "test-series"), "id long, part int"
    for part in range(12):  # each brings 90 new ids and 10 of the delivery before
        add_delivery(spark.range(90 * part, 90 * part + 100).selectExpr("id", f"{part} AS part"), table, ["id"])
        want = [(i, min(i // 90, part)) for i in range(90 * part + 100)]
        assert sorted(map(tuple, read_current(spark, table, schema).collect())) == want
    assert max(bucket_versions(spark, table).values()) <= 5
    # A merge of its own comes after all that waited.
    merge_version(spark.createDataFrame([(1000, -1)], schema), table, ["id"])
    want[1000] = (1000, -1)
    assert sorted(map(tuple, read_current(spark, table, schema).collect())) == want


def test_staged_files_are_small_enough_for_one_task(spark, monkeypatch):
    from listenlab.sources import csv_files

    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 100)
    dest = new_work_dir(spark, "test-stage-files")
    df = spark.createDataFrame(ROWS, EPISODES).crossJoin(spark.range(500).select()).coalesce(1)
    stage_csv(df.repartition(4), dest)
    back = read_staged(spark, dest)
    files = back.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == df.count() and max(r["count"] for r in files) <= 100


def test_waiting_deliveries_join_the_stored_rows_in_one_pass(spark, monkeypatch):
    from listenlab.sources import versioned

    table, written = new_work_dir(spark, "test-one-pass"), []
    write = versioned._write_buckets
    monkeypatch.setattr(versioned, "_write_buckets", lambda *args: (written.append(args[-1]), write(*args)))
    first = spark.createDataFrame([(k, 1) for k in range(200)] + [(None, 1)], "id long, part int")
    again = first.where("id >= 100 OR id IS NULL").selectExpr("id", "2 AS part")
    more = spark.range(200, 400).selectExpr("id", "2 AS part")
    versioned.add_delivery(first, table, ["id"])
    versioned.add_delivery(again.union(again).union(more), table, ["id"])
    merged = versioned.merge_version(first.limit(0), table, ["id"])  # the second delivery waited until now
    assert len(written) == 3  # once for each delivery, the empty one too
    rows = [tuple(r) for r in merged.collect()]
    assert len(rows) == 401 and dict(rows) == {None: 2} | {k: 1 if k < 100 else 2 for k in range(400)}


def test_quarantine_lists_reasons_of_failing_rows_only(spark):
    from listenlab.operators import episodes as ops

    sound = (5, None, None, 10.0, "News", 1.0, "Monday", "Night", 2.0, 0, "Neutral", 3.0)
    endless = (None, "a", "b", float("-inf"), "", 1.0, "Monday", "Night", float("nan"), 0, "Neutral", 3.0)
    bad = ops.quarantine(spark.createDataFrame([*ROWS, sound, endless, endless], EPISODES))
    found = [(r.id, r.reasons) for r in bad.collect()]
    third = ["Genre", "Publication_Time", "Episode_Sentiment", "Host_Popularity", "Episode_Length", "Listening_Time"]
    assert found[:4] == [(1, ["Guest_Popularity"]), (2, ["Publication_Day", "Number_of_Ads"]), (3, third), (3, third)]
    assert found[4:] == [(None, ["Guest_Popularity", "Episode_Length"])] * 2
    # The list is built once a row has failed, not to find out whether it does.
    plan = bad._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lambdafunction") == 1
