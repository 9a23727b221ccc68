"""Staging the episodes data set as CSV, the regression job's input format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlab.session import new_work_dir
from listenlab.sources.csv_files import read_staged, stage_csv
from listenlab.sources.tables import read_table, table_path


def stage_episodes(spark: SparkSession, data_dir: str, dest: str) -> str:
    """Stage the episodes table as CSV with a header into `dest`; returns the version folder."""
    return stage_csv(read_table(spark, data_dir, "episodes"), dest, source=table_path(data_dir, "episodes"))


def dataset_stage(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Stage episodes as a CSV folder (replacing an earlier copy) and read it back with the schema."""
    dest = dest or new_work_dir(spark, "episodes-csv")
    stage_episodes(spark, data_dir, dest)
    return read_staged(spark, dest)


DATASET_STAGE_SQL = "SELECT * FROM episodes"
