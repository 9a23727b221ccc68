"""Runs and their next snapshot against a brute-force search, with a hot host spanning many days."""

import datetime
import random

from listenlab.operators.containers import runs_with_snapshot

T0 = datetime.datetime(2025, 1, 1)


def _brute_runs(runs, snaps):
    """Per finished run: (next start, matched snapshot id, has_snapshot), straight from the rule."""
    out = {}
    for rid, host, start, end in runs:
        if end is None:
            continue
        later = [s for r2, h2, s, _ in runs if h2 == host and host is not None and s > start]
        nxt = min(later) if later else None
        cands = sorted((t, sid) for sid, h2, t in snaps if h2 == host and host is not None and t >= end)
        snap = cands[0] if cands else None
        ok = snap is not None and (nxt is None or snap[0] < nxt)
        out[rid] = (nxt, snap[1] if snap else None, ok)
    return out


def test_run_snapshot_match_matches_brute_force(spark):
    rnd = random.Random(21)
    hosts = ["hot"] * 6 + ["b", "c"]
    runs, snaps = [], []
    for i in range(300):
        start = T0 + datetime.timedelta(minutes=rnd.randint(0, 60 * 24 * 15))
        # Made-up odd runs: some overlap the next one, some end before they start, some are lost.
        end = None if i % 41 == 0 else start + datetime.timedelta(minutes=rnd.randint(-5, 400))
        runs.append((i, rnd.choice(hosts), start, end))
    for j in range(250):
        snaps.append((j, rnd.choice(hosts), T0 + datetime.timedelta(minutes=rnd.randint(0, 60 * 24 * 18))))
    # Exact ties: a snapshot at a run's end, one at the next run's start, a run sharing a start.
    r = runs[7]
    snaps += [(900, r[1], r[3]), (901, r[1], r[3])]
    runs.append((500, r[1], r[2], r[2] + datetime.timedelta(minutes=1)))
    nxt = min(s for _, h, s, _ in runs if h == r[1] and s > r[2])
    snaps.append((902, r[1], nxt))
    # A run whose next snapshot is days later, past empty days.
    runs.append((501, "d", T0, T0 + datetime.timedelta(minutes=5)))
    snaps.append((903, "d", T0 + datetime.timedelta(days=9)))
    sub = spark.createDataFrame(
        [(rid, h, "1 DataNode", False, s, e, 0) for rid, h, s, e in runs],
        "run_id long, host string, cluster string, optimized boolean, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, exit_code int",
    )
    stats = spark.createDataFrame(
        [(sid, h, t, t, "spark: 1MiB / 2MiB") for sid, h, t in snaps],
        "snapshot_id long, host string, taken_at timestamp_ntz, received_at timestamp_ntz, output string",
    )
    got = {
        row["run_id"]: (row["next_started_at"], row["snap_snapshot_id"], row["has_snapshot"])
        for row in runs_with_snapshot(sub, stats).collect()
    }
    assert got == _brute_runs(runs, snaps)
