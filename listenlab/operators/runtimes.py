"""How runtimes of benchmark runs change over time, and how certain a speedup is."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlab.operators.submissions import effective, succeeded, wall_sec
from listenlab.session import ensure_checkpoint_dir

SERIES = ["cluster", "effective"]
MIN_RUNS = 10
MIN_SCORE = 5.0
REDRAWS = 2000
#: Sessions of a group are redrawn in at most so many blocks, so the work does not grow with them.
BLOCKS = 1024


def run_times(submissions: DataFrame) -> DataFrame:
    """(cluster, effective, started_at, run_id, sec): the runtime of every successful run that ended."""
    ended = succeeded(submissions).where("ended_at IS NOT NULL")
    return ended.select("cluster", effective(F.col("args")).alias("effective"), "started_at", "run_id", wall_sec().alias("sec"))


def _running_sums(runs: DataFrame) -> DataFrame:
    """Adds to each run its place in its series (from 1), and the sum and the sum of squares of all
    runtimes up to it.

    Sums by hour are added up first, so that no task sorts a whole series. Runtimes count from the
    shortest one, `least`, which keeps the sums exact where runtimes are equal.
    """
    least = runs.groupBy(*SERIES).agg(F.min("sec").alias("least"))
    timed = runs.join(least, SERIES).withColumn("x", F.col("sec") - F.col("least"))
    timed = timed.withColumn("hour", F.date_trunc("hour", "started_at"))
    sums = [F.count("x").alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("q")]
    earlier = Window.partitionBy(*SERIES).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = timed.groupBy(*SERIES, "hour").agg(*sums).select(
        *SERIES, "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "nsq"]
    )
    so_far = Window.partitionBy(*SERIES, "hour").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    return timed.join(before, [*SERIES, "hour"]).select(
        *SERIES, "started_at", "least",
        (F.col("n_before") + F.count("x").over(so_far)).alias("n"),
        (F.col("s_before") + F.sum("x").over(so_far)).alias("s"),
        (F.col("q_before") + F.sum(F.col("x") * F.col("x")).over(so_far)).alias("q"),
    )


def _cut_score(min_runs: int) -> Column:
    """How clearly runtimes differ before and after a run, from the sums at it and at both ends of its
    part; null if either side has fewer than `min_runs`."""
    a, b = F.col("n") - F.col("first.n"), F.col("last.n") - F.col("n")
    left, right = F.col("s") - F.col("first.s"), F.col("last.s") - F.col("s")
    squares = F.col("last.q") - F.col("first.q")
    spread = squares - left * left / a - right * right / b
    noise = squares * 1e-12  # rounding leaves about so much of a spread of zero
    variance = F.when(spread > noise, spread).otherwise(0.0) / (a + b - 2)
    gap = F.abs(left / a - right / b)
    clear = F.when(gap * gap * (a + b) > noise, F.lit(math.inf)).otherwise(0.0)
    score = F.when(variance > 0, gap / F.sqrt(variance / a + variance / b)).otherwise(clear)
    return F.when((a >= min_runs) & (b >= min_runs), score)


def steady_periods(runs: DataFrame, min_runs: int = MIN_RUNS, min_score: float = MIN_SCORE) -> DataFrame:
    """(cluster, effective, period, starts_at, runs, mean_sec): each series of `run_times` in periods of
    steady runtime.

    A series is cut where the means of both sides differ most, measured by their standard error, if
    that is at least `min_score`; both parts are then cut likewise. All parts of all series are
    searched at once, and only those that were cut are searched again. A series without a cut is one
    period; an empty table has none.
    """
    ensure_checkpoint_dir(runs.sparkSession)
    sums = _running_sums(runs).checkpoint()
    sides = F.struct("n", "s", "q")
    ends = sums.groupBy(*SERIES).agg(F.max_by(sides, "n").alias("last"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("s"), F.lit(0.0).alias("q"))
    parts = sums.join(ends, SERIES).withColumn("first", start)
    cuts = [ends.select(*SERIES, F.col("last").alias("cut"))]  # a series ends with its last run
    while True:
        best = F.max(F.struct(_cut_score(min_runs).alias("score"), (-F.col("n")).alias("early"), sides.alias("cut")))
        found = parts.groupBy(*SERIES, "first.n").agg(best.alias("best")).where(F.col("best.score") >= min_score)
        found = found.select(*SERIES, F.col("n").alias("part"), "best.cut").checkpoint()
        if found.isEmpty():
            break
        cuts.append(found.select(*SERIES, "cut"))
        is_left = F.col("n") <= F.col("cut.n")
        parts = (
            parts.withColumn("part", F.col("first.n"))
            .join(found, [*SERIES, "part"])
            .withColumn("first", F.when(is_left, F.col("first")).otherwise(F.col("cut")))
            .withColumn("last", F.when(is_left, F.col("cut")).otherwise(F.col("last")))
            .drop("part", "cut")
            .checkpoint()
        )
    in_order = Window.partitionBy(*SERIES).orderBy("cut.n")
    previous = lambda field: F.coalesce(F.lag(f"cut.{field}").over(in_order), F.lit(0))
    periods = reduce(DataFrame.unionByName, cuts).select(
        *SERIES,
        F.row_number().over(in_order).alias("period"),
        (previous("n") + 1).alias("n"),
        (F.col("cut.n") - previous("n")).alias("runs"),
        (F.col("cut.s") - previous("s")).alias("total"),
    )
    return periods.join(sums.select(*SERIES, "n", "started_at", "least"), [*SERIES, "n"]).select(
        *SERIES, "period", F.col("started_at").alias("starts_at"), "runs", (F.col("total") / F.col("runs") + F.col("least")).alias("mean_sec")
    )


def _times_drawn(uniform: Column) -> Column:
    """How often a session is drawn: Poisson numbers of mean 1, by inversion."""
    chances = [math.exp(-1) / math.factorial(k) for k in range(12)]
    return reduce(Column.__add__, [(uniform >= sum(chances[: k + 1])).cast("int") for k in range(12)])


def speedup_interval(sessions: DataFrame, redraws: int = REDRAWS, level: float = 0.95) -> DataFrame:
    """(cluster, effective, sessions, speedup, low, high): mean baseline over mean optimised runtime of
    the sessions that have both, and the interval that holds the share `level` of redrawn speedups.

    Sessions are drawn with replacement, independently of each other: each comes as often as a hash
    says. They are redrawn in blocks, which in small groups hold one session each. Speedup and interval
    are null if the mean optimised runtime is 0.
    """
    both = sessions.where("baseline_sec IS NOT NULL AND optimized_sec IS NOT NULL")
    sums = [F.count("*").alias("n"), F.sum("baseline_sec").alias("b"), F.sum("optimized_sec").alias("o")]
    blocks = both.groupBy(*SERIES, F.pmod(F.xxhash64("session_id"), F.lit(BLOCKS)).alias("block")).agg(*sums)
    draws = blocks.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(redraws))))
    uniform = F.pmod(F.xxhash64(*SERIES, "block", "draw"), F.lit(1 << 32)) / float(1 << 32)
    # Draw 0 is the table as it is.
    drawn = draws.withColumn("times", F.when(F.col("draw") == 0, 1).otherwise(_times_drawn(uniform)))
    total = lambda c: F.sum(F.col(c) * F.col("times")).alias(c)
    speedups = drawn.groupBy(*SERIES, "draw").agg(total("n"), total("b"), total("o"))
    speedups = speedups.withColumn("speedup", F.when(F.col("o") != 0, F.try_divide("b", "o")))
    actual, redrawn = (F.when(F.col("draw") == 0, F.col("speedup")), F.when(F.col("draw") > 0, F.col("speedup")))
    tail = (1 - level) / 2
    found = speedups.groupBy(*SERIES).agg(
        F.max(F.when(F.col("draw") == 0, F.col("n"))).alias("sessions"),
        F.max(actual).alias("speedup"),
        F.percentile(redrawn, F.array(F.lit(tail), F.lit(1 - tail))).alias("ends"),
    )
    # A single session may never have been drawn.
    end = lambda k: F.when(F.col("speedup").isNotNull(), F.coalesce(F.col("ends")[k], F.col("speedup")))
    return found.select(*SERIES, "sessions", "speedup", end(0).alias("low"), end(1).alias("high"))
