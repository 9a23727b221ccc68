"""The regression job as a `spark-submit` application.

    spark-submit --py-files listenlab.zip listenlab/plans/submit.py <episodes-csv> [--optimized]

It logs `Loaded N rows`, then prints the job's result as one JSON line with runtime_sec,
mem_used, rmse and optimized, the line a benchmark runner captures from the console. Only the
exact flag `--optimized` selects the optimised variant (spread over 8 partitions and cached
before the split).
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import SparkSession

from listenlab.operators import regression
from listenlab.sources.csv_files import read_by_name

log = logging.getLogger("listenlab.regression")


def run(spark: SparkSession, csv_path: str, optimized: bool, emit=print) -> dict:
    """Run the job on any CSV file or folder whose header names its nine columns, emit its JSON record and return it."""
    episodes = read_by_name(spark, csv_path, regression.USED_SCHEMA)
    outcome = regression.train_evaluate(spark, episodes, optimized=optimized)
    log.info("Loaded %d rows", outcome.result.first()["n_rows"])
    emit(outcome.record_json())
    return outcome.record


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    optimized = "--optimized" in args
    folders = [a for a in args if not a.startswith("--")]
    if len(folders) != 1:
        print("usage: submit.py <episodes-csv> [--optimized]", file=sys.stderr)
        return 2
    logging.basicConfig(level=logging.INFO, format="%(asctime)s [%(levelname)s] %(message)s")
    spark = SparkSession.builder.appName("PodcastListeningTime").getOrCreate()
    try:
        run(spark, folders[0], optimized)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
