"""Named jobs over the project's tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Where SQL can state a job's result, the module keeps that statement beside the job as a
`*_SQL` constant (DuckDB dialect, tables as views under their own names); the tests run both
and compare.

`submit` runs the regression job as a `spark-submit` application that prints its JSON record.
"""
