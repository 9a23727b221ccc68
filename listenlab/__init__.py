"""listenlab: podcast listening-time regression and benchmark-run analytics on Spark.

The package is organised the way a Spark job is:

* ``sources``    readers and writers (parquet tables, staged CSV, run-record JSON);
* ``functions``  column expressions (unit parsing, ctime text, keyed hashing, console parsing);
* ``operators``  DataFrame -> DataFrame building blocks (validation, profiling, encoding,
                 boosting, run-record parsing, as-of matching of snapshots to runs);
* ``plans``      named jobs of ``(spark, data_dir) -> DataFrame`` over the tables;
* ``streaming``  Structured Streaming versions of the ingest and dashboard jobs.
"""

__version__ = "0.1.0"
