"""Every job whose result SQL can state is compared with that SQL statement run in DuckDB,
on the sf0.01 tables and on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from conftest import assert_same, data_dir, duck
from listenlab.plans import episodes, modeling, runs, staging
from listenlab.streaming import memory as memory_stream

CASES = [
    (episodes, "episode_count"),
    (episodes, "episode_duplicates"),
    (episodes, "column_null_counts"),
    (episodes, "episode_validate"),
    (episodes, "episode_clean"),
    (episodes, "category_variants"),
    (episodes, "numeric_profile"),
    (episodes, "feature_correlation"),
    (episodes, "label_histogram"),
    (episodes, "label_by_ads"),
    (episodes, "label_by_category"),
    (episodes, "listen_time_cube"),
    (episodes, "podcast_stats"),
    (episodes, "top_podcasts"),
    (episodes, "top_episodes_per_podcast"),
    (staging, "dataset_stage"),
    (modeling, "category_vocabulary"),
    (modeling, "one_hot_encode"),
    (modeling, "feature_vectors"),
    (modeling, "train_test_split"),
    (modeling, "baseline_rmse"),
    (runs, "run_files_scan"),
    (runs, "run_file_errors"),
    (runs, "run_files_latest"),
    (runs, "run_metrics_load"),
    (runs, "first_runtime"),
    (runs, "run_speedup"),
    (runs, "dashboard_summary"),
    (runs, "late_result_files"),
    (runs, "runs_per_day"),
    (runs, "job_result_parse"),
    (runs, "run_flag_audit"),
    (runs, "failed_runs"),
    (runs, "runner_overhead"),
    (runs, "rmse_by_config"),
    (runs, "runtime_stats_by_config"),
    (runs, "speedup_per_session"),
    (runs, "order_effect"),
    (runs, "runtime_by_datanodes"),
    (runs, "container_memory"),
    (runs, "stats_lines_explode"),
    (runs, "container_memory_stats"),
    (runs, "memory_near_limit"),
    (runs, "runs_missing_snapshot"),
    (runs, "run_records_build"),
]

# Streaming jobs whose final table a batch statement states.
STREAMS = [(memory_stream, "stream_container_memory", runs.HOURLY_CONTAINER_PEAKS_SQL)]

_cons = {}


def _con(sf):
    if sf not in _cons:
        _cons[sf] = duck(data_dir(sf))
    return _cons[sf]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql_statement(spark, sf, module, name):
    df = getattr(module, name)(spark, data_dir(sf))
    assert_same(df, _con(sf), getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", STREAMS, ids=[n for _, n, _ in STREAMS])
def test_stream_final_table_matches_sql_statement(spark, sf, module, name, sql):
    assert_same(getattr(module, name)(spark, data_dir(sf)), _con(sf), sql)
