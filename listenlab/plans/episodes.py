"""Episode quality and profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlab.operators import category_typos as typos
from listenlab.operators import episodes as ops
from listenlab.operators import profiling
from listenlab.plans._sql import normalized, trim_ws
from listenlab.session import new_work_dir
from listenlab.sources.versioned import read_deliveries
from listenlab.sources.tables import CATEGORICAL_FEATURES, EPISODES, read_table


def _episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "episodes")


def episode_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read (the count the regression job logs) and distinct ids."""
    return ops.counts(_episodes(spark, data_dir))


EPISODE_COUNT_SQL = "SELECT count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM episodes"


def episode_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once."""
    return ops.duplicates(_episodes(spark, data_dir))


EPISODE_DUPLICATES_SQL = "SELECT id, count(*) AS copies FROM episodes GROUP BY id HAVING count(*) > 1"


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every episodes column."""
    return ops.null_counts(_episodes(spark, data_dir))


COLUMN_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) / count(*) AS null_share FROM episodes"
    for f in EPISODES.fields
)


def _curate(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    work = new_work_dir(spark, "episode-curation")
    curated = ops.curate(_episodes(spark, data_dir), f"{work}/curated", f"{work}/quarantine", "episodes")
    return curated, f"{work}/quarantine"


def episode_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: rows the regression job cannot use, with the rules they break.

    Runs the curation job (quarantine written, passing rows merged into the curated table) and
    returns the quarantine table it wrote.
    """
    _, quarantine_dir = _curate(spark, data_dir)
    return read_deliveries(spark, quarantine_dir, ops.QUARANTINE_SCHEMA)


def _bad(c: str) -> str:
    if c == "Number_of_Ads" or c in CATEGORICAL_FEATURES:
        return f"{c} IS NULL"
    return f"({c} IS NULL OR isnan({c}) OR isinf({c}))"


_REASONS = "list_filter([" + ", ".join(
    f"CASE WHEN {_bad(c)} THEN '{c}' END" for c in ops.REQUIRED_COLUMNS
) + "], lambda x: x IS NOT NULL)"

EPISODE_VALIDATE_SQL = f"SELECT id, reasons FROM (SELECT id, {_REASONS} AS reasons FROM episodes) WHERE len(reasons) > 0"


def episode_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated episodes: valid rows, one per id, categories normalised.

    Runs the curation job and returns the curated table it wrote (`operators.episodes.clean`
    is the same result without writing).
    """
    curated, _ = _curate(spark, data_dir)
    return curated


_NORMALIZED_COLUMNS = ", ".join(
    f"{normalized(f.name)} AS {f.name}"
    if f.name in CATEGORICAL_FEATURES
    else (f"{trim_ws(f.name)} AS {f.name}" if f.name in ("Podcast_Name", "Episode_Title") else f.name)
    for f in EPISODES.fields
)

EPISODE_CLEAN_SQL = (
    f"SELECT {_NORMALIZED_COLUMNS} FROM (SELECT DISTINCT ON (id) * FROM episodes "
    f"WHERE len({_REASONS}) = 0)"
)


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw category spellings that differ from the canonical form."""
    return ops.category_variants(_episodes(spark, data_dir))


CATEGORY_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, {normalized(c)} AS canonical_value, count(*) AS rows "
    f"FROM episodes WHERE {c} IS NOT NULL AND {c} <> {normalized(c)} GROUP BY {c}"
    for c in CATEGORICAL_FEATURES
)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, range, mean and spread of each numeric column."""
    return profiling.numeric_profile(_episodes(spark, data_dir))


NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n_values, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, avg({c}) AS mean_value, "
    f"stddev_samp({c}) AS stddev_value FROM episodes"
    for c in profiling.PROFILED_COLUMNS
)


def numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each numeric column, one bounded-memory pass."""
    return profiling.numeric_quantiles(_episodes(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric feature with listening time."""
    return profiling.feature_correlation(_episodes(spark, data_dir))


FEATURE_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS n_pairs, "
    f"CASE WHEN count(*) >= 2 AND var_pop({c}) > 0 AND var_pop(Listening_Time) > 0 "
    f"THEN corr({c}, Listening_Time) END AS pearson "
    f"FROM episodes WHERE {c} IS NOT NULL AND Listening_Time IS NOT NULL"
    for c in profiling.CORRELATED_FEATURES
)


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening time in ten-minute buckets."""
    return profiling.label_histogram(_episodes(spark, data_dir))


LABEL_HISTOGRAM_SQL = (
    "SELECT 10 * floor(Listening_Time / 10) + 0.0 AS bucket_start, count(*) AS rows "
    "FROM episodes WHERE Listening_Time IS NOT NULL GROUP BY 1"
)


def label_by_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes, mean listening time and mean length per number of ads."""
    return profiling.label_by_ads(_episodes(spark, data_dir))


LABEL_BY_ADS_SQL = (
    "SELECT Number_of_Ads, count(*) AS episodes, avg(Listening_Time) AS mean_listening, "
    "avg(Episode_Length) AS mean_length FROM (SELECT DISTINCT ON (id) * FROM episodes) GROUP BY Number_of_Ads"
)


def label_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listening time and counts per normalised category value."""
    return profiling.label_by_category(_episodes(spark, data_dir))


LABEL_BY_CATEGORY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {normalized(c)} AS value, count(*) AS episodes, "
    f"count(Listening_Time) AS labelled, avg(Listening_Time) AS mean_listening "
    f"FROM (SELECT DISTINCT ON (id) * FROM episodes) GROUP BY 2"
    for c in CATEGORICAL_FEATURES
)


def listen_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listening time over all combinations of genre, day and time of day."""
    return profiling.listen_time_cube(_episodes(spark, data_dir))


LISTEN_TIME_CUBE_SQL = (
    "SELECT CAST(grouping(genre, day, time) AS INTEGER) AS grouping_level, genre, day, time, "
    "count(*) AS episodes, avg(Listening_Time) AS mean_listening FROM ("
    f"SELECT {normalized('Genre')} AS genre, {normalized('Publication_Day')} AS day, "
    f"{normalized('Publication_Time')} AS time, Listening_Time "
    "FROM (SELECT DISTINCT ON (id) * FROM episodes) WHERE Listening_Time IS NOT NULL) "
    "GROUP BY CUBE (genre, day, time)"
)


def podcast_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per podcast: episodes, share, mean listening time and mean length."""
    return profiling.podcast_stats(_episodes(spark, data_dir))


_GROUPS = (
    f"SELECT *, lower({trim_ws('Podcast_Name')}) AS pkey, {trim_ws('Podcast_Name')} AS spelling "
    "FROM (SELECT DISTINCT ON (id) * FROM episodes)"
)
_SPELLING = (
    "SELECT pkey, arg_min(spelling, (-n, spelling)) AS podcast FROM "
    f"(SELECT pkey, spelling, count(*) AS n FROM ({_GROUPS}) GROUP BY ALL) GROUP BY pkey"
)

PODCAST_STATS_SQL = (
    "SELECT s.podcast, g.episodes, g.episodes / sum(g.episodes) OVER () AS share, g.mean_listening, g.mean_length "
    f"FROM (SELECT pkey, count(*) AS episodes, avg(Listening_Time) AS mean_listening, avg(Episode_Length) AS mean_length "
    f"FROM ({_GROUPS}) GROUP BY pkey) g JOIN ({_SPELLING}) s ON g.pkey IS NOT DISTINCT FROM s.pkey"
)


def top_podcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten podcasts with the most episodes."""
    return profiling.top_podcasts(_episodes(spark, data_dir))


TOP_PODCASTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY episodes DESC, podcast ASC NULLS LAST) AS INTEGER) AS rank, podcast, episodes "
    f"FROM ({PODCAST_STATS_SQL}) QUALIFY rank <= 10"
)


def top_episodes_per_podcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most listened episodes of every podcast."""
    return profiling.top_episodes_per_podcast(_episodes(spark, data_dir))


TOP_EPISODES_PER_PODCAST_SQL = (
    "SELECT s.podcast, t.rank, t.id, t.Episode_Title, t.Listening_Time FROM ("
    "SELECT pkey, id, Episode_Title, Listening_Time, "
    "CAST(row_number() OVER (PARTITION BY pkey ORDER BY Listening_Time DESC, id) AS INTEGER) AS rank "
    f"FROM ({_GROUPS}) WHERE Listening_Time IS NOT NULL QUALIFY rank <= 3) t "
    f"JOIN ({_SPELLING}) s ON t.pkey IS NOT DISTINCT FROM s.pkey"
)


def podcast_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct podcasts and titles (HyperLogLog++, 0.5 % relative standard error)."""
    from pyspark.sql import functions as F

    from listenlab.functions.text import podcast_key

    return _episodes(spark, data_dir).agg(
        F.approx_count_distinct(podcast_key(F.col("Podcast_Name")), rsd=0.005).alias("distinct_podcasts"),
        F.approx_count_distinct("Episode_Title", rsd=0.005).alias("distinct_titles"),
    )


def repair_categories(episodes: DataFrame, repaired_dir: str) -> DataFrame:
    """Misspelt categories and podcast names with their corrections (column_name, value, correction, rows).

    The episodes are written to `repaired_dir` with their spelling in its usual form and every misspelt
    value replaced.
    """
    rows = typos.normalize_spelling(episodes)
    corrections = typos.misspelt_values(rows).checkpoint()
    typos.corrected(rows, corrections).select(*episodes.columns).write.parquet(repaired_dir)
    return corrections
