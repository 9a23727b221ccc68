"""Benchmark-run jobs: run-record files, job submissions and container statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlab.operators import containers, run_files, runtimes, submissions
from listenlab.plans._sql import to_mib, trim_ws
from listenlab.session import new_work_dir
from listenlab.sources.run_records import read_landed_files, write_run_records
from listenlab.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- SQL fragments (DuckDB)

_BODY = trim_ws("body")
_OBJ = f"coalesce(json_type(CASE WHEN json_valid({_BODY}) THEN {_BODY} END) = 'OBJECT', false)"
_TS = "json_extract_string(jb, '$.timestamp')"
_RECORD_TS = f"try_strptime(regexp_replace({trim_ws(_TS)}, '\\s+', ' ', 'g'), '%a %b %d %H:%M:%S %Y')"
_SCAN = (
    "SELECT path, modified_at, split_part(path, '/', 1) AS host, "
    "regexp_extract(path, '[^/]*$') AS file_name, "
    "json_extract_string(jb, '$.cluster') AS cluster, "
    "TRY_CAST(json_extract(jb, '$.optimized') AS BOOLEAN) AS optimized, "
    "TRY_CAST(json_extract(jb, '$.runtime_sec') AS DOUBLE) AS runtime_sec, "
    "json_extract_string(jb, '$.mem_used') AS mem_used, "
    f"{_RECORD_TS} AS record_ts, "
    "TRY_CAST(json_extract(jb, '$.rmse') AS DOUBLE) AS rmse "
    f"FROM (SELECT path, modified_at, CASE WHEN {_OBJ} THEN body END AS jb "
    "FROM (SELECT DISTINCT path, modified_at, body FROM {src})) WHERE jb IS NOT NULL"
)


_JBODY = f"(CASE WHEN {_OBJ} THEN body END)"


def _missing(key: str) -> str:
    return f"(json_extract({_JBODY}, '$.{key}') IS NULL OR json_type(json_extract({_JBODY}, '$.{key}')) = 'NULL')"


_REASON = (
    f"CASE WHEN regexp_replace(body, '\\s', '', 'g') = '' THEN 'empty' WHEN NOT {_OBJ} THEN 'malformed' "
    f"WHEN {' OR '.join(_missing(k) for k in ['cluster', 'optimized', 'runtime_sec', 'mem_used', 'timestamp'])} "
    "THEN 'incomplete' END"
)
_LATEST = "SELECT path, arg_max(modified_at, modified_at) AS modified_at, arg_max(body, modified_at) AS body FROM result_files GROUP BY path"
_NODES_N = f"regexp_extract({trim_ws('cluster')}, '^([0-9]+)', 1)"
_METRICS = (
    "SELECT path, nodes, optimized, CASE WHEN nodes IS NOT NULL THEN nodes || ' ' || CASE WHEN optimized THEN '(Opt)' ELSE '' END END AS configuration, "
    f"runtime_sec, {to_mib('mem_used')} AS memory_mib, record_ts FROM (SELECT path, "
    f"CASE WHEN {_NODES_N} = '' THEN NULL WHEN CAST({_NODES_N} AS HUGEINT) = 1 THEN '1 Node' "
    f"ELSE CAST(CAST({_NODES_N} AS HUGEINT) AS VARCHAR) || ' Nodes' END AS nodes, "
    "coalesce(optimized, suffix(file_name, '_opt.json')) AS optimized, runtime_sec, mem_used, record_ts "
    f"FROM ({_SCAN.format(src='(' + _LATEST + ')')}) WHERE runtime_sec IS NOT NULL)"
)
_FIRST = (
    "SELECT nodes, optimized, arg_min(runtime_sec, (record_ts IS NULL, record_ts, path)) AS runtime_sec "
    f"FROM ({_METRICS}) WHERE nodes IS NOT NULL GROUP BY nodes, optimized"
)
# The memory text of a parsed job result, and the container name of a statistics line.
_RESULT_MEM = "json_extract_string(res, '$.mem_used')"
_CONTAINER_NAME = "split_part(line, ':', 1)"
_LINES = "string_split(console, chr(10))"
_RESULT_LINE = (
    f"list_filter({_LINES}, lambda l: coalesce(json_type(CASE WHEN json_valid(l) THEN l END) = 'OBJECT' "
    "AND json_extract(CASE WHEN json_valid(l) THEN l END, '$.runtime_sec') IS NOT NULL, false))[-1]"
)
_RESULT = (
    "SELECT *, res IS NOT NULL AS has_result, TRY_CAST(json_extract(res, '$.runtime_sec') AS DOUBLE) AS job_runtime_sec, "
    "json_extract_string(res, '$.mem_used') AS job_mem_used, "
    f"{to_mib(_RESULT_MEM)} AS job_mem_mib, "
    "TRY_CAST(json_extract(res, '$.rmse') AS DOUBLE) AS rmse, "
    "TRY_CAST(json_extract(res, '$.optimized') AS BOOLEAN) AS job_optimized, "
    "(epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS wall_sec, "
    "list_contains(args, '--optimized') AS effective "
    f"FROM (SELECT *, {_RESULT_LINE} AS res FROM job_submissions)"
)
_STAT_LINES = (
    "SELECT snapshot_id, line_no, host, taken_at, "
    f"CASE WHEN instr(line, ':') > 0 THEN {trim_ws(_CONTAINER_NAME)} END AS container, "
    f"{to_mib(trim_ws('split_part(rest, chr(47), 1)'))} AS used_mib, "
    f"CASE WHEN instr(rest, '/') > 0 THEN {to_mib(trim_ws('substr(rest, instr(rest, chr(47)) + 1)'))} END AS limit_mib "
    "FROM (SELECT *, CASE WHEN instr(line, ':') > 0 THEN substr(line, instr(line, ':') + 1) END AS rest FROM ("
    "SELECT snapshot_id, host, taken_at, unnest(range(1, len(string_split(output, chr(10))) + 1))::INTEGER AS line_no, "
    "unnest(string_split(output, chr(10))) AS line FROM container_stats) WHERE NOT regexp_matches(line, '^\\s*$'))"
)
_SPARK_LINE = "list_filter(string_split(output, chr(10)), lambda l: contains(l, 'spark'))[1]"
_SPARK_MEM = (
    f"CASE WHEN {_SPARK_LINE} IS NULL THEN '0MiB' WHEN instr({_SPARK_LINE}, ':') = 0 THEN NULL "
    f"ELSE {trim_ws('split_part(substr(' + _SPARK_LINE + ', instr(' + _SPARK_LINE + ', chr(58)) + 1), chr(47), 1)')} END"
)
_RUN_SNAP = (
    "WITH r AS (SELECT *, lead(started_at) OVER (PARTITION BY host ORDER BY started_at, run_id) AS next_started_at "
    "FROM job_submissions), "
    f"s AS (SELECT host, snapshot_id, taken_at, {_SPARK_MEM} AS mem_used FROM container_stats), "
    "m AS (SELECT r.run_id, arg_min(s.mem_used, (s.taken_at, s.snapshot_id)) AS snap_mem, "
    "min(s.taken_at) AS snap_taken_at FROM r JOIN s ON r.host = s.host AND s.taken_at >= r.ended_at GROUP BY r.run_id) "
    "SELECT r.*, m.snap_taken_at, m.snap_mem, (m.snap_taken_at IS NOT NULL AND (r.next_started_at IS NULL "
    "OR m.snap_taken_at < r.next_started_at)) AS has_snapshot FROM r LEFT JOIN m USING (run_id) WHERE r.ended_at IS NOT NULL"
)

# ---------------------------------------------------------------- run-record files


def _ingest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    work = new_work_dir(spark, "run-ingest")
    return run_files.ingest_listing(_t(spark, data_dir, "result_files"), f"{work}/runs", f"{work}/quarantine")


def run_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed run-record version that parses, typed, with host and file name, as the
    typed runs table the ingest job writes (problem versions go to its quarantine)."""
    runs, _ = _ingest(spark, data_dir)
    return runs


RUN_FILES_SCAN_SQL = _SCAN.format(src="result_files")


def run_file_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of empty, malformed or incomplete run-record versions, as the ingest job
    writes it."""
    _, bad = _ingest(spark, data_dir)
    return bad


RUN_FILE_ERRORS_SQL = f"SELECT path, modified_at, reason FROM (SELECT path, modified_at, {_REASON} AS reason FROM (SELECT DISTINCT * FROM result_files)) WHERE reason IS NOT NULL"


def run_files_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every run-record path: the current-files table after merging every
    listed version by path."""
    return run_files.merge_current(_t(spark, data_dir, "result_files"), new_work_dir(spark, "current-files"))


RUN_FILES_LATEST_SQL = _LATEST


def landed_files_scan(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """The typed run table of a results folder: one row per record file, sound or not.

    Files that are no sound record are also written with their problem to a quarantine table, in the
    shared area by default.
    """
    work = new_work_dir(spark, "landed-files")
    run_files.landed_runs(read_landed_files(spark, folder)).write.parquet(f"{work}/runs")
    files = spark.read.parquet(f"{work}/runs")
    files.where("problem IS NOT NULL").select("path", "problem").write.parquet(quarantine_dir or f"{work}/quarantine")
    return files


LANDED_FILES_SQL = (
    f"SELECT l.path, split_part(l.path, '/', 1) AS host, regexp_extract(l.path, '[^/]*$') AS file_name, s.cluster, s.optimized, "
    f"s.runtime_sec, s.mem_used, s.record_ts, s.rmse, {_REASON} AS problem "
    f"FROM ({_LATEST}) l LEFT JOIN ({_SCAN.format(src='(' + _LATEST + ')')}) s USING (path) "
    "WHERE regexp_full_match(l.path, '[^/]+/results/metrics_[^/]*[.]json')"
)


def run_metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's normalised run table over current records."""
    latest = run_files.latest(_t(spark, data_dir, "result_files"))
    return run_files.metrics(latest).select(*run_files.METRICS_COLUMNS)


RUN_METRICS_LOAD_SQL = f"SELECT path, nodes, optimized, configuration, runtime_sec, memory_mib FROM ({_METRICS})"


def first_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime of the first run of each node count and variant."""
    latest = run_files.latest(_t(spark, data_dir, "result_files"))
    return run_files.first_runtime(run_files.metrics(latest))


FIRST_RUNTIME_SQL = _FIRST


def run_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node count: first baseline runtime over first optimised runtime."""
    latest = run_files.latest(_t(spark, data_dir, "result_files"))
    return run_files.speedup(run_files.first_runtime(run_files.metrics(latest)))


RUN_SPEEDUP_SQL = (
    "SELECT nodes, max(runtime_sec) FILTER (WHERE NOT optimized) AS baseline_sec, "
    "max(runtime_sec) FILTER (WHERE optimized) AS optimized_sec, "
    "CASE WHEN max(runtime_sec) FILTER (WHERE optimized) <> 0 THEN "
    "max(runtime_sec) FILTER (WHERE NOT optimized) / max(runtime_sec) FILTER (WHERE optimized) END AS speedup "
    f"FROM ({_FIRST}) GROUP BY nodes"
)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configuration: runtime and memory of its first current record, and its node count's
    speedup; the dashboard's runtime, memory and speedup charts in one table."""
    latest = run_files.latest(_t(spark, data_dir, "result_files"))
    return run_files.dashboard(run_files.metrics(latest))


_FIRST_RECORD = (
    "SELECT nodes, optimized, r.c AS configuration, r.t AS runtime_sec, r.m AS memory_mib FROM ("
    "SELECT nodes, optimized, arg_min({'c': configuration, 't': runtime_sec, 'm': memory_mib}, "
    "(record_ts IS NULL, record_ts, path)) AS r "
    f"FROM ({_METRICS}) WHERE nodes IS NOT NULL GROUP BY nodes, optimized)"
)

DASHBOARD_SUMMARY_SQL = (
    "SELECT f.configuration, f.nodes, f.optimized, f.runtime_sec, f.memory_mib, s.speedup "
    f"FROM ({_FIRST_RECORD}) f JOIN ({RUN_SPEEDUP_SQL}) s ON f.nodes = s.nodes"
)


def late_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that landed more than an hour after their own time stamp."""
    return run_files.late(run_files.scan(_t(spark, data_dir, "result_files")))


LATE_RESULT_FILES_SQL = (
    "SELECT path, modified_at, record_ts, (epoch_us(modified_at) - epoch_us(record_ts)) / 1000000.0 AS lag_sec "
    f"FROM ({RUN_FILES_SCAN_SQL}) WHERE record_ts IS NOT NULL AND (epoch_us(modified_at) - epoch_us(record_ts)) / 1000000.0 > 3600"
)


def runs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run records and mean runtime per day and cluster label."""
    return run_files.per_day(run_files.scan(_t(spark, data_dir, "result_files")))


RUNS_PER_DAY_SQL = (
    "SELECT CAST(record_ts AS DATE) AS day, cluster, count(*) AS records, avg(runtime_sec) AS mean_runtime_sec "
    f"FROM ({RUN_FILES_SCAN_SQL}) WHERE record_ts IS NOT NULL GROUP BY ALL"
)


def runtime_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail runtimes per cluster label and variant."""
    return run_files.runtime_quantiles(run_files.scan(_t(spark, data_dir, "result_files")))


# ---------------------------------------------------------------- job submissions


def job_result_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's printed result and logged row count, from each submission's console."""
    return submissions.result_parse(_t(spark, data_dir, "job_submissions"))


JOB_RESULT_PARSE_SQL = (
    "SELECT run_id, has_result, job_runtime_sec, job_mem_used, job_mem_mib, rmse, job_optimized, "
    f"TRY_CAST(regexp_extract(list_filter({_LINES}, lambda l: regexp_matches(l, 'Loaded [0-9]+ rows'))[-1], "
    f"'Loaded ([0-9]+) rows', 1) AS BIGINT) AS loaded_rows FROM ({_RESULT})"
)


def run_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimised runs that never took the optimised path (flag the job ignores)."""
    return submissions.flag_audit(_t(spark, data_dir, "job_submissions"))


RUN_FLAG_AUDIT_SQL = (
    "SELECT run_id, cluster, optimized AS intended, effective, CASE WHEN has_result THEN job_optimized END AS reported, "
    f"optimized <> effective AS mismatch FROM ({_RESULT})"
)


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions that delivered no result, with the reason and the last error line."""
    return submissions.failed(_t(spark, data_dir, "job_submissions"))


FAILED_RUNS_SQL = (
    "SELECT run_id, host, cluster, optimized, exit_code, reason, "
    f"list_filter({_LINES}, lambda l: contains(l, 'Error') OR contains(l, 'Exception'))[-1] AS error_line "
    "FROM (SELECT *, CASE WHEN ended_at IS NULL THEN 'lost' WHEN exit_code <> 0 THEN 'failed' "
    f"WHEN NOT has_result THEN 'no_result' END AS reason FROM ({_RESULT})) WHERE reason IS NOT NULL"
)


def runner_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runner-measured time beyond the job's own runtime, per successful run."""
    return submissions.overhead(_t(spark, data_dir, "job_submissions"))


RUNNER_OVERHEAD_SQL = (
    "SELECT run_id, wall_sec, job_runtime_sec, wall_sec - job_runtime_sec AS overhead_sec "
    f"FROM ({_RESULT}) WHERE exit_code = 0 AND has_result"
)


def rmse_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the job-reported RMSE per cluster and reported variant."""
    return submissions.rmse_by_config(_t(spark, data_dir, "job_submissions"))


RMSE_BY_CONFIG_SQL = (
    "SELECT cluster, job_optimized, count(*) AS runs, avg(rmse) AS mean_rmse, min(rmse) AS min_rmse, max(rmse) AS max_rmse "
    f"FROM ({_RESULT}) WHERE has_result AND rmse IS NOT NULL GROUP BY ALL"
)


def runtime_stats_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-time statistics per cluster and whether the optimised path really ran."""
    return submissions.runtime_stats(_t(spark, data_dir, "job_submissions"))


RUNTIME_STATS_BY_CONFIG_SQL = (
    "SELECT cluster, effective, count(*) AS runs, avg(wall_sec) AS mean_wall_sec, stddev_samp(wall_sec) AS stddev_wall_sec, "
    f"min(wall_sec) AS min_wall_sec, max(wall_sec) AS max_wall_sec FROM ({_RESULT}) WHERE exit_code = 0 GROUP BY ALL"
)


def speedup_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline over optimised wall time within each runner session."""
    return submissions.speedup_per_session(_t(spark, data_dir, "job_submissions"))


SPEEDUP_PER_SESSION_SQL = (
    "SELECT session_id, b.host, b.cluster, b.wall_sec AS baseline_sec, o.wall_sec AS optimized_sec, "
    "CASE WHEN o.wall_sec <> 0 THEN b.wall_sec / o.wall_sec END AS speedup, o.effective FROM ("
    "SELECT session_id, arg_min({'host': host, 'cluster': cluster, 'wall_sec': wall_sec}, started_at) FILTER (WHERE NOT optimized) AS b, "
    "arg_min({'wall_sec': wall_sec, 'effective': effective}, started_at) FILTER (WHERE optimized) AS o "
    f"FROM ({_RESULT}) WHERE exit_code = 0 GROUP BY session_id) WHERE b IS NOT NULL AND o IS NOT NULL"
)


def speedup_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speedup per cluster with a 95 % interval, apart for sessions that ignored the optimising flag."""
    return runtimes.speedup_interval(speedup_per_session(spark, data_dir))


def runtime_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady runtime in the history of each cluster and variant."""
    return runtimes.steady_periods(runtimes.run_times(_t(spark, data_dir, "job_submissions")))


def order_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wall time by position within the session."""
    return submissions.order_effect(_t(spark, data_dir, "job_submissions"))


ORDER_EFFECT_SQL = (
    "SELECT cluster, position, effective, count(*) AS runs, avg(wall_sec) AS mean_wall_sec FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY session_id ORDER BY started_at, run_id) AS INTEGER) AS position "
    f"FROM ({_RESULT})) WHERE exit_code = 0 GROUP BY ALL"
)


def runtime_by_datanodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall time per storage layout and effective variant."""
    return submissions.runtime_by_datanodes(_t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "cluster_configs"))


RUNTIME_BY_DATANODES_SQL = (
    "SELECT c.datanodes, c.replication, c.block_size, r.effective, count(*) AS runs, avg(r.wall_sec) AS mean_wall_sec "
    f"FROM ({_RESULT}) r LEFT JOIN cluster_configs c ON r.cluster = c.cluster WHERE r.exit_code = 0 GROUP BY ALL"
)

# ---------------------------------------------------------------- container statistics


def container_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory of the spark container in each snapshot, as the runner extracts it."""
    return containers.container_memory(_t(spark, data_dir, "container_stats"))


CONTAINER_MEMORY_SQL = f"SELECT snapshot_id, {_SPARK_MEM} AS mem_used FROM container_stats"


def stats_lines_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One parsed row per container line of every snapshot."""
    return containers.explode_lines(_t(spark, data_dir, "container_stats"))


STATS_LINES_EXPLODE_SQL = _STAT_LINES


def container_memory_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container name: samples, peak and mean memory, closest approach to the limit."""
    return containers.memory_stats(containers.explode_lines(_t(spark, data_dir, "container_stats")))


CONTAINER_MEMORY_STATS_SQL = (
    "SELECT container, count(*) AS samples, max(used_mib) AS max_used_mib, avg(used_mib) AS mean_used_mib, "
    f"max(CASE WHEN limit_mib > 0 THEN used_mib / limit_mib END) AS peak_share FROM ({_STAT_LINES}) "
    "WHERE container IS NOT NULL AND used_mib IS NOT NULL GROUP BY container"
)


# Hourly peak memory per host and container over the whole table: what the snapshot stream
# converges to once every snapshot has arrived, late ones included.
HOURLY_CONTAINER_PEAKS_SQL = (
    "SELECT host, container, date_trunc('hour', taken_at) AS hour_start, count(*) AS samples, "
    f"max(used_mib) AS max_used_mib FROM ({_STAT_LINES}) "
    "WHERE container IS NOT NULL AND used_mib IS NOT NULL GROUP BY host, container, date_trunc('hour', taken_at)"
)


def memory_near_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container lines at or above 90 % of their memory limit."""
    return containers.near_limit(containers.explode_lines(_t(spark, data_dir, "container_stats")))


MEMORY_NEAR_LIMIT_SQL = (
    f"SELECT * FROM ({_STAT_LINES}) WHERE used_mib IS NOT NULL AND limit_mib > 0 AND used_mib >= 0.9 * limit_mib"
)


def runs_missing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs with no snapshot before the host's next run (memory reads 0MiB)."""
    return containers.missing_snapshot(_t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "container_stats"))


RUNS_MISSING_SNAPSHOT_SQL = f"SELECT run_id, host, ended_at FROM ({_RUN_SNAP}) WHERE NOT has_snapshot"


def run_records_build(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The runner's records for every finished submission, also written as JSON files per
    host and file name under `dest` (a fresh folder in the shared area by default)."""
    records = containers.run_records(_t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "container_stats"))
    # The as-of matching runs once: its result is saved in the shared folder, and both the
    # JSON files and the returned table read the saved copy.
    work = new_work_dir(spark, "run-records")
    records.write.parquet(f"{work}/records")
    saved = spark.read.schema(records.schema).parquet(f"{work}/records")
    write_run_records(saved, dest or f"{work}/files")
    return saved.drop("ended_at")


def runner_to_dashboard(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The benchmark end to end: write every finished run's record file, read the files back and
    return the dashboard's runtime, memory and speedup per file."""
    dest = dest or new_work_dir(spark, "results")
    run_records_build(spark, data_dir, dest)
    return run_files.host_dashboard(run_files.metrics(read_landed_files(spark, dest)))


def run_lookup(spark: SparkSession, data_dir: str, nodes: str = "1 Node", optimized: bool = False) -> DataFrame:
    """Current run records of one node count and variant."""
    found = run_files.select_runs(run_metrics_load(spark, data_dir), nodes, optimized)
    return found.select("path", "runtime_sec", "memory_mib")


RUN_LOOKUP_SQL = (
    f"SELECT path, runtime_sec, memory_mib FROM ({RUN_METRICS_LOAD_SQL}) WHERE nodes = '1 Node' AND NOT optimized"
)


def optimization_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster, mean runtime and memory of runs that took the optimised path and of the others."""
    runs = containers.run_records(
        _t(spark, data_dir, "job_submissions"), _t(spark, data_dir, "container_stats"), carry=["exit_code", "args", "started_at"]
    )
    return submissions.tradeoff(runs)


RUN_RECORDS_BUILD_SQL = (
    "SELECT run_id, host, 'metrics_' || cluster || CASE WHEN optimized THEN '_opt' ELSE '' END || '.json' AS file_name, "
    "cluster, optimized, ((epoch_us(ended_at) - epoch_us(started_at)) + 5000) // 10000 / 100.0 AS runtime_sec, "
    "CASE WHEN has_snapshot THEN snap_mem ELSE '0MiB' END AS mem_used, "
    "strftime(ended_at, '%a %b ') || lpad(CAST(day(ended_at) AS VARCHAR), 2, ' ') || strftime(ended_at, ' %H:%M:%S %Y') AS timestamp "
    f"FROM ({_RUN_SNAP})"
)
