"""Container statistics snapshots (`name: used / limit` per line) and their match to runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlab.functions.ctime import format_ctime
from listenlab.functions.quantities import to_mib
from listenlab.functions.text import strip_ws


def explode_lines(stats: DataFrame) -> DataFrame:
    """One parsed row per non-blank line: container, used and limit memory in MiB."""
    lines = stats.select(
        "snapshot_id", "host", "taken_at", F.posexplode(F.split(F.col("output"), "\n")).alias("pos", "line")
    ).where(~F.col("line").rlike(r"^\s*$"))
    colon = F.instr(F.col("line"), ":")
    rest = F.when(colon > 0, F.substring(F.col("line"), colon + 1, 1 << 30))
    slash = F.instr(rest, "/")
    used = strip_ws(F.substring_index(rest, "/", 1))
    limit = F.when(slash > 0, strip_ws(F.substring(rest, slash + 1, 1 << 30)))
    return lines.select(
        "snapshot_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "host",
        "taken_at",
        F.when(colon > 0, strip_ws(F.substring_index(F.col("line"), ":", 1))).alias("container"),
        to_mib(used).alias("used_mib"),
        to_mib(limit).alias("limit_mib"),
    )


def spark_memory(output: Column, name: str = "spark") -> Column:
    """Memory text of the first line containing `name` (`spark-worker-1` matches too): after the
    first ':' up to the next '/', trimmed; NULL for a line without ':'; '0MiB' if no line matches."""
    line = F.try_element_at(F.filter(F.split(output, "\n"), lambda l: l.contains(name)), F.lit(1))
    colon = F.instr(line, ":")
    after = F.substring(line, colon + 1, 1 << 30)
    return (
        F.when(line.isNull(), F.lit("0MiB"))
        .when(colon == 0, F.lit(None).cast("string"))
        .otherwise(strip_ws(F.substring_index(after, "/", 1)))
    )


def container_memory(stats: DataFrame) -> DataFrame:
    return stats.select("snapshot_id", spark_memory(F.col("output")).alias("mem_used"))


def memory_stats(lines: DataFrame) -> DataFrame:
    ok = lines.where(F.col("container").isNotNull() & F.col("used_mib").isNotNull())
    return ok.groupBy("container").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("used_mib").alias("max_used_mib"),
        F.avg("used_mib").alias("mean_used_mib"),
        F.max(F.when(F.col("limit_mib") > 0, F.col("used_mib") / F.col("limit_mib"))).alias("peak_share"),
    )


def near_limit(lines: DataFrame, share: float = 0.9) -> DataFrame:
    return lines.where(
        F.col("used_mib").isNotNull() & (F.col("limit_mib") > 0) & (F.col("used_mib") >= F.lit(share) * F.col("limit_mib"))
    )


# Event kinds of the run/snapshot stream, in the order they sort at equal times: a snapshot
# taken exactly at a run's end counts for it, a run started exactly at another run's start is
# not that run's next run.
_SNAPSHOT, _RUN_END, _RUN_START, _NEXT_START = 0, 1, 2, 3


def runs_with_snapshot(
    submissions: DataFrame, stats: DataFrame, bucket_unit: str = "day", carry: list[str] | None = None
) -> DataFrame:
    """Finished runs with the snapshot the runner would read after them.

    The snapshot is the host's first one at or after the run's end (the smallest snapshot id
    among equal times), and it counts only if it was taken before the host's next run started,
    the next run being the first one started strictly later. Adds next_started_at,
    snap_snapshot_id, snap_taken_at, snap_mem_used and has_snapshot.

    Both lookups run over one event stream per host: every run adds a start event that looks
    for the next start and an end event that looks for the next snapshot; run starts and
    snapshots are the candidates. The stream is windowed per (host, day), newest first, with a
    running last-non-null of each candidate kind, so a host holding a third of all rows is
    spread over its days and no host's runs are ever paired with all of its snapshots. Events
    left without a candidate in their own day take the first candidate of the nearest later
    day from a table with one row per (host, day). A last aggregation by run id joins each
    run's two answers.
    """
    snap_type = "struct<snapshot_id: bigint, taken_at: timestamp_ntz, mem_used: string>"
    run_fields = ["run_id", "host", "cluster", "optimized", "started_at", "ended_at", "exit_code"]
    run_fields += [c for c in (carry or []) if c not in run_fields]
    run_type = submissions.select(F.struct(*run_fields)).schema[0].dataType

    def event(kind: int, t: Column, run_id=None, run=None, start=None, snap=None, tie=None) -> Column:
        return F.struct(
            F.col("host").alias("host"),
            t.alias("_t"),
            F.lit(kind).alias("_kind"),
            (run_id if run_id is not None else F.lit(None)).cast("bigint").alias("_run_id"),
            (run if run is not None else F.lit(None)).cast(run_type).alias("_run"),
            (start if start is not None else F.lit(None)).cast("timestamp_ntz").alias("_start"),
            (snap if snap is not None else F.lit(None)).cast(snap_type).alias("_snap"),
            (tie if tie is not None else F.lit(None)).cast("bigint").alias("_tie"),
        )

    snap = F.struct(
        F.col("snapshot_id"), F.col("taken_at"), spark_memory(F.col("output")).alias("mem_used")
    )
    # One scan of the runs yields each run's three events; lost runs have no end event, and a
    # candidate without host or time can never be found.
    run_events = submissions.select(
        F.inline(
            F.array(
                event(_RUN_START, F.col("started_at"), run_id=F.col("run_id")),
                event(_RUN_END, F.col("ended_at"), run_id=F.col("run_id"), run=F.struct(*run_fields)),
                event(_NEXT_START, F.col("started_at"), start=F.col("started_at"), tie=F.col("run_id")),
            )
        )
    ).where(
        ~((F.col("_kind") == _RUN_END) & F.col("_t").isNull())
        & ~((F.col("_kind") == _NEXT_START) & (F.col("host").isNull() | F.col("_t").isNull()))
    )
    snap_events = stats.where(F.col("host").isNotNull() & F.col("taken_at").isNotNull()).select(
        F.inline(F.array(event(_SNAPSHOT, F.col("taken_at"), snap=snap, tie=F.col("snapshot_id"))))
    )
    stream = (
        run_events.unionByName(snap_events)
        .withColumn("_b", F.date_trunc(bucket_unit, F.col("_t")))
    )
    newest_first = (
        Window.partitionBy("host", "_b")
        .orderBy(F.col("_t").desc(), F.col("_kind").asc(), F.col("_tie").desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    asking = F.col("_kind").isin(_RUN_START, _RUN_END)
    answered = stream.select(
        "host", "_b", "_t", "_kind", "_run_id", "_run", "_start", "_snap",
        F.last("_start", ignorenulls=True).over(newest_first).alias("_next_start"),
        F.last("_snap", ignorenulls=True).over(newest_first).alias("_next_snap"),
    ).where(asking)
    open_start = (F.col("_kind") == _RUN_START) & F.col("_next_start").isNull()
    open_snap = (F.col("_kind") == _RUN_END) & F.col("_next_snap").isNull()

    # First candidate of each kind per (host, day), and for every day with an open question the
    # nearest later day's firsts.
    firsts = stream.where(~asking).groupBy("host", "_b").agg(
        F.min("_start").alias("_first_start"),
        F.min_by("_snap", F.when(F.col("_kind") == _SNAPSHOT, F.struct("_t", "_tie"))).alias("_first_snap"),
    )
    pending = answered.where((open_start | open_snap) & F.col("_t").isNotNull()).select("host", "_b").distinct()
    lookup = pending.select(
        "host", "_b", F.lit(None).cast("timestamp_ntz").alias("_first_start"),
        F.lit(None).cast(snap_type).alias("_first_snap"), F.lit(0).alias("_k"),
    ).unionByName(firsts.withColumn("_k", F.lit(1)))
    later_days = (
        Window.partitionBy("host")
        .orderBy(F.col("_b").desc(), F.col("_k").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    later = lookup.select(
        "host", "_b", "_k",
        F.last("_first_start", ignorenulls=True).over(later_days).alias("_later_start"),
        F.last("_first_snap", ignorenulls=True).over(later_days).alias("_later_snap"),
    ).where(F.col("_k") == 0).drop("_k")

    resolved = answered.join(later, ["host", "_b"], "left").select(
        "_run_id",
        "_run",
        F.when(F.col("_kind") == _RUN_START, F.coalesce("_next_start", "_later_start")).alias("_ns"),
        F.when(F.col("_kind") == _RUN_END, F.coalesce("_next_snap", "_later_snap")).alias("_sn"),
    )
    per_run = resolved.groupBy("_run_id").agg(
        F.max("_run").alias("_run"), F.max("_ns").alias("next_started_at"), F.max("_sn").alias("_snap")
    ).where(F.col("_run").isNotNull())
    ok = F.col("snap_taken_at").isNotNull() & (
        F.col("next_started_at").isNull() | (F.col("snap_taken_at") < F.col("next_started_at"))
    )
    return per_run.select(
        *[F.col(f"_run.{c}").alias(c) for c in run_fields],
        "next_started_at",
        F.col("_snap.snapshot_id").alias("snap_snapshot_id"),
        F.col("_snap.taken_at").alias("snap_taken_at"),
        F.col("_snap.mem_used").alias("snap_mem_used"),
    ).withColumn("has_snapshot", ok)


def missing_snapshot(submissions: DataFrame, stats: DataFrame) -> DataFrame:
    return runs_with_snapshot(submissions, stats).where(~F.col("has_snapshot")).select("run_id", "host", "ended_at")


_RECORD_COLUMNS = ["run_id", "host", "file_name", "cluster", "optimized", "runtime_sec", "mem_used", "timestamp", "ended_at"]


def run_records(submissions: DataFrame, stats: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The runner's record for every finished run (failed ones too), plus the `carry` columns."""
    runs = runs_with_snapshot(submissions, stats, carry=carry)
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")).cast("decimal(38,0)")
    runtime = F.round(micros / F.lit(1000000).cast("decimal(38,0)"), 2).cast("double")
    file_name = F.concat(
        F.lit("metrics_"), F.col("cluster"), F.when(F.col("optimized"), F.lit("_opt")).otherwise(F.lit("")), F.lit(".json")
    )
    mem = F.when(F.col("has_snapshot"), F.col("snap_mem_used")).otherwise(F.lit("0MiB"))
    return runs.select(
        "run_id",
        "host",
        file_name.alias("file_name"),
        "cluster",
        "optimized",
        runtime.alias("runtime_sec"),
        mem.alias("mem_used"),
        format_ctime(F.col("ended_at")).alias("timestamp"),
        "ended_at",
        *[c for c in (carry or []) if c not in _RECORD_COLUMNS],
    )
