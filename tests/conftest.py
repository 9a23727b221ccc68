import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["episodes", "job_submissions", "container_stats", "result_files", "cluster_configs"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("listenlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="listenlab-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck(directory: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


class Approx(float):
    """A float that compares equal to another within a relative 1e-9 (absolute 1e-9 near 0)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __ne__(self, other):
        return not self.__eq__(other)

    __hash__ = float.__hash__


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return Approx(v + 0.0)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    cols = rel.columns
    got = rel.fetchall()
    idx = [cols.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=_key)


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    left = rows_of_spark(spark_df.select(*columns))
    right = rows_of_duck(con, sql, columns)
    assert len(left) == len(right), (len(left), len(right))
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, diffs[:5]
