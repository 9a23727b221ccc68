"""Run-record files in the results landing area: versions, parsing, quarantine, dashboard tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlab.functions.quantities import to_mib
from listenlab.functions.records import RECORD_KEYS, parse_record, record_problem
from listenlab.functions.text import strip_ws

SCAN_COLUMNS = ["path", "modified_at", "host", "file_name", "cluster", "optimized", "runtime_sec", "mem_used", "record_ts", "rmse"]


def record_fields(files: DataFrame) -> DataFrame:
    """The table without `body`, with its file's host and name and the record's typed fields.

    A body that is no JSON object leaves the fields null.
    """
    others = [c for c in files.columns if c != "body"]
    return files.select(*others, parse_record(F.col("body")).alias("r")).select(
        *others,
        F.substring_index("path", "/", 1).alias("host"),
        F.substring_index("path", "/", -1).alias("file_name"),
        *[F.col(f"r.{c}").alias(c) for c in ("cluster", "optimized", "runtime_sec", "mem_used", "record_ts", "rmse")],
    )


def parse_versions(files: DataFrame) -> DataFrame:
    """Typed fields of each listed version whose body is one JSON object; others dropped."""
    return record_fields(files.where(parse_record(F.col("body")).isNotNull()))


def landed_runs(files: DataFrame) -> DataFrame:
    """Typed fields of every file of (path, body), with its `problem` if it is no sound record."""
    return record_fields(files.withColumn("problem", record_problem(F.col("body")))).select(
        *[c for c in SCAN_COLUMNS if c != "modified_at"], "problem"
    )


def scan(result_files: DataFrame) -> DataFrame:
    """Every distinct version that parses, as the dashboard's typed run table.

    A version listed twice has the same body, so repeats go after the parsing, when rows are narrow.
    """
    return parse_versions(result_files).dropDuplicates(["path", "modified_at"])


def problems(files: DataFrame) -> DataFrame:
    """Versions that are empty, malformed or incomplete, with the first reason that applies."""
    return files.select("path", "modified_at", record_problem(F.col("body")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def errors(result_files: DataFrame) -> DataFrame:
    """Distinct versions with a problem."""
    return problems(result_files).dropDuplicates(["path", "modified_at"])


def latest(result_files: DataFrame) -> DataFrame:
    """Newest version of every path (body unchanged). Partial aggregation keeps a path with
    many versions cheap: each map task ships one candidate per path."""
    newest = F.max_by(F.struct("modified_at", "body"), F.col("modified_at"))
    return result_files.groupBy("path").agg(newest.alias("v")).select("path", "v.modified_at", "v.body")


def nodes_label(cluster: Column) -> Column:
    """'1 Node' or 'N Nodes' from the leading integer of the trimmed cluster label."""
    n = F.regexp_extract(strip_ws(cluster), r"^([0-9]+)", 1)
    count = n.try_cast("decimal(38,0)")
    return F.when(n == "", F.lit(None)).when(count == 1, F.lit("1 Node")).otherwise(
        F.concat(count.cast("string"), F.lit(" Nodes"))
    )


def metrics(latest_files: DataFrame) -> DataFrame:
    """The dashboard's normalised table from current files with a runtime.

    Carries `record_ts` for ordering; callers project the published columns.
    """
    parsed = parse_versions(latest_files).where(F.col("runtime_sec").isNotNull())
    optimized = F.coalesce(F.col("optimized"), F.col("file_name").endswith("_opt.json"))
    nodes = nodes_label(F.col("cluster"))
    return parsed.select(
        "path",
        nodes.alias("nodes"),
        optimized.alias("optimized"),
        F.when(nodes.isNotNull(), F.concat(nodes, F.lit(" "), F.when(optimized, F.lit("(Opt)")).otherwise(F.lit(""))))
        .alias("configuration"),
        "runtime_sec",
        to_mib(F.col("mem_used")).alias("memory_mib"),
        "record_ts",
        "host",
        "file_name",
        "cluster",
    )


METRICS_COLUMNS = ["path", "nodes", "optimized", "configuration", "runtime_sec", "memory_mib"]


def first_runtime(metric_rows: DataFrame) -> DataFrame:
    """Runtime of the first row per (nodes, optimized): by record time (unparsed last), then path."""
    order = F.struct(F.col("record_ts").isNull(), F.col("record_ts"), F.col("path"))
    return (
        metric_rows.where(F.col("nodes").isNotNull())
        .groupBy("nodes", "optimized")
        .agg(F.min_by("runtime_sec", order).alias("runtime_sec"))
    )


def speedup(first: DataFrame) -> DataFrame:
    """Per node count: first baseline runtime / first optimised runtime (NULL if missing or 0)."""
    out = first.groupBy("nodes").agg(
        F.max(F.when(~F.col("optimized"), F.col("runtime_sec"))).alias("baseline_sec"),
        F.max(F.when(F.col("optimized"), F.col("runtime_sec"))).alias("optimized_sec"),
    )
    return out.withColumn(
        "speedup",
        F.when(F.col("optimized_sec") != 0, F.try_divide(F.col("baseline_sec"), F.col("optimized_sec"))),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, microseconds kept."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def late(scanned: DataFrame, threshold_sec: float = 3600.0) -> DataFrame:
    lag = seconds_between(F.col("record_ts"), F.col("modified_at"))
    return (
        scanned.where(F.col("record_ts").isNotNull())
        .select("path", "modified_at", "record_ts", lag.alias("lag_sec"))
        .where(F.col("lag_sec") > threshold_sec)
    )


def per_day(scanned: DataFrame) -> DataFrame:
    return (
        scanned.where(F.col("record_ts").isNotNull())
        .groupBy(F.to_date("record_ts").alias("day"), "cluster")
        .agg(F.count(F.lit(1)).alias("records"), F.avg("runtime_sec").alias("mean_runtime_sec"))
    )


def runtime_quantiles(scanned: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate runtime quantiles per (cluster, optimized), mergeable sketches, one pass."""
    qs = list(quantiles)
    sketch = (
        scanned.where(F.col("runtime_sec").isNotNull() & F.col("optimized").isNotNull())
        .groupBy("cluster", "optimized")
        .agg(F.percentile_approx("runtime_sec", qs, accuracy).alias("values"))
    )
    return sketch.select(
        "cluster",
        "optimized",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))),
    )


def dashboard(metric_rows: DataFrame) -> DataFrame:
    """The dashboard's charts as one table: per configuration, the runtime and memory of its
    first record (ordered as in `first_runtime`) and the speedup of its node count.

    One aggregation per (nodes, optimized) and one per node count; the two variants are then
    put back on separate rows, so no join is needed.
    """
    order = F.struct(F.col("record_ts").isNull(), F.col("record_ts"), F.col("path"))
    first = (
        metric_rows.where(F.col("nodes").isNotNull())
        .groupBy("nodes", "optimized")
        .agg(F.min_by(F.struct("configuration", "runtime_sec", "memory_mib"), order).alias("r"))
    )
    pair = first.groupBy("nodes").agg(
        F.max(F.when(~F.col("optimized"), F.col("r"))).alias("b"),
        F.max(F.when(F.col("optimized"), F.col("r"))).alias("o"),
    )
    speed = F.when(F.col("o.runtime_sec") != 0, F.try_divide(F.col("b.runtime_sec"), F.col("o.runtime_sec")))
    rows = F.array(
        F.struct(F.lit(False).alias("optimized"), F.col("b").alias("r")),
        F.struct(F.lit(True).alias("optimized"), F.col("o").alias("r")),
    )
    return (
        pair.select("nodes", speed.alias("speedup"), F.inline(rows))
        .where(F.col("r").isNotNull())
        .select(
            F.col("r.configuration").alias("configuration"),
            "nodes",
            "optimized",
            F.col("r.runtime_sec").alias("runtime_sec"),
            F.col("r.memory_mib").alias("memory_mib"),
            "speedup",
        )
    )


def select_runs(metric_rows: DataFrame, nodes: str, optimized: bool) -> DataFrame:
    """The dashboard's lookup: runs of one node count ('1 Node', '3 Nodes', ...) and variant.

    A plain filter, so it reaches the scan of whatever table holds the rows.
    """
    return metric_rows.where((F.col("nodes") == F.lit(nodes)) & (F.col("optimized") == F.lit(optimized)))


def host_dashboard(metric_rows: DataFrame) -> DataFrame:
    """Runtime and memory of every host's record files, with the speedup of each file pair.

    A pair is a host's baseline and optimised file of one cluster, so a group has two rows.
    """
    pair = Window.partitionBy("host", "cluster")
    runtime = lambda flag: F.max(F.when(F.col("optimized") == flag, F.col("runtime_sec"))).over(pair)
    speedup = F.when(runtime(True) != 0, F.try_divide(runtime(False), runtime(True)))
    return metric_rows.select(
        "host", "file_name", "nodes", "optimized", "configuration", "runtime_sec", "memory_mib", speedup.alias("speedup")
    )


def record_body(records: DataFrame) -> DataFrame:
    """Adds `body`, the record's JSON text with the keys the runner writes, in its order. Null fields
    are written as null, so a body always carries every key."""
    return records.withColumn("body", F.to_json(F.struct(*RECORD_KEYS), {"ignoreNullFields": "false"}))


def ingest_listing(files: DataFrame, runs_dir: str, quarantine_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse one listing of the landing area into the typed runs table and its quarantine.

    Both tables are keyed by version (path, modified_at) and merged, so a version listed twice,
    in one listing or in several, is stored once. Returns the new versions of both tables.
    """
    from listenlab.sources.versioned import merge_version

    runs = merge_version(parse_versions(files), runs_dir, ["path", "modified_at"])
    bad = merge_version(problems(files), quarantine_dir, ["path", "modified_at"])
    return runs, bad


def merge_current(files: DataFrame, current_dir: str) -> DataFrame:
    """Merge listed versions into the current-files table keyed by path: a newer modified_at
    replaces the stored file, an older one never does. Returns the new version of the table."""
    from listenlab.sources.versioned import merge_version

    return merge_version(latest(files), current_dir, ["path"], order="modified_at")
