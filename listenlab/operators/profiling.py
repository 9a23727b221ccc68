"""Profiles of the episode table: numeric summaries, quantiles, correlations, label breakdowns.

Each profile is one scan; wide aggregates are computed side by side and unpivoted afterwards,
so the data is read once whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlab.functions.text import normalize_category, podcast_key, strip_ws
from listenlab.operators.episodes import distinct_ids, unpivot_categories
from listenlab.session import ensure_checkpoint_dir
from listenlab.sources.tables import CATEGORICAL_FEATURES, LABEL

PROFILED_COLUMNS = ["Episode_Length", "Host_Popularity", "Guest_Popularity", "Number_of_Ads", "Listening_Time"]
CORRELATED_FEATURES = ["Episode_Length", "Host_Popularity", "Guest_Popularity", "Number_of_Ads"]
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _unpivot(stats: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """One row per column from one wide row that has a struct for each."""
    fields = [f.name for f in stats.schema[columns[0]].dataType.fields]
    named = [F.struct(F.lit(c).alias(name), *[F.col(c)[f].alias(f) for f in fields]) for c in columns]
    return stats.select(F.inline(F.array(*named)))


def numeric_profile(episodes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, nulls, min, max, mean and sample standard deviation per numeric column.

    Every column has its row, also when it holds no value.
    """
    columns = columns or PROFILED_COLUMNS
    value = lambda c: F.col(c).cast("double")
    return _unpivot(
        episodes.agg(*[
            F.struct(
                F.count(c).alias("n_values"), F.count_if(F.col(c).isNull()).alias("nulls"),
                F.min(value(c)).alias("min_value"), F.max(value(c)).alias("max_value"),
                F.avg(value(c)).alias("mean_value"), F.stddev_samp(value(c)).alias("stddev_value"),
            ).alias(c)
            for c in columns
        ]),
        "column_name", columns,
    )


def numeric_quantiles(
    episodes: DataFrame, columns: list[str] | None = None, quantiles: list[float] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketches merged across partitions), one pass.

    The rank error is at most 1/accuracy of the column's count.
    """
    columns = columns or PROFILED_COLUMNS
    quantiles = quantiles or QUANTILES
    sketch = lambda c: F.percentile_approx(F.col(c).cast("double"), quantiles, accuracy)
    wide = episodes.agg(*[F.struct(sketch(c).alias("values")).alias(c) for c in columns])
    return _unpivot(wide, "column_name", columns).select(
        "column_name",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("values").alias("value"))),
    )


def feature_correlation(episodes: DataFrame, features: list[str] | None = None, label: str = LABEL) -> DataFrame:
    """Pearson correlation of each feature with the label over rows where both are present.

    Every feature has its row; without pairs that vary its correlation is NULL."""
    features = features or CORRELATED_FEATURES

    def stats(c: str) -> Column:
        both = F.col(c).isNotNull() & F.col(label).isNotNull()
        x, y = F.when(both, F.col(c).cast("double")), F.when(both, F.col(label))
        n, r = F.count(x), F.corr(x, y)
        varied = (n >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0) & ~F.isnan(r)
        return F.struct(n.alias("n_pairs"), F.when(varied, r).alias("pearson")).alias(c)

    return _unpivot(episodes.agg(*map(stats, features)), "feature", features)


def label_histogram(episodes: DataFrame, width: float = 10.0, label: str = LABEL) -> DataFrame:
    """Row counts of the label in buckets `[k*width, (k+1)*width)`; empty buckets absent."""
    bucket = F.floor(F.col(label) / width).cast("double") * F.lit(width) + F.lit(0.0)
    return (
        episodes.where(F.col(label).isNotNull())
        .groupBy(bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def label_by_ads(episodes: DataFrame) -> DataFrame:
    """Per number of ads (outliers and NULL kept): ids, mean label, mean length."""
    return (
        distinct_ids(episodes)
        .groupBy("Number_of_Ads")
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.avg(LABEL).alias("mean_listening"),
            F.avg("Episode_Length").alias("mean_length"),
        )
    )


def label_by_category(episodes: DataFrame) -> DataFrame:
    """Per normalised value of each categorical column: ids, labelled ids, mean label."""
    base = distinct_ids(episodes).select(
        LABEL, *[normalize_category(F.col(c)).alias(c) for c in CATEGORICAL_FEATURES]
    )
    long = unpivot_categories(base, extra=[LABEL])
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count(LABEL).alias("labelled"),
        F.avg(LABEL).alias("mean_listening"),
    )


def listen_time_cube(episodes: DataFrame) -> DataFrame:
    """Mean label over all eight grouping sets of normalised genre, day and time of day.

    Rows are summed by all three first, so only that small table is multiplied by the sets.
    """
    cells = (
        distinct_ids(episodes)
        .where(F.col(LABEL).isNotNull())
        .select(
            normalize_category(F.col("Genre")).alias("genre"),
            normalize_category(F.col("Publication_Day")).alias("day"),
            normalize_category(F.col("Publication_Time")).alias("time"),
            LABEL,
        )
        .groupBy("genre", "day", "time")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("total"))
    )
    return cells.cube("genre", "day", "time").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("n").alias("episodes"),
        (F.sum("total") / F.sum("n")).alias("mean_listening"),
    ).select("grouping_level", "genre", "day", "time", "episodes", "mean_listening")


def podcast_groups(episodes: DataFrame) -> DataFrame:
    """Distinct ids with their podcast group key and trimmed spelling."""
    return distinct_ids(episodes).select(
        "*",
        podcast_key(F.col("Podcast_Name")).alias("_podcast_key"),
        strip_ws(F.col("Podcast_Name")).alias("_spelling"),
    )


def _best_spelling(count: Column, spelling: Column) -> Column:
    """The spelling held by most ids, ties to the smallest: the minimum of (-count, spelling)."""
    return F.min(F.struct((-count).alias("neg"), spelling.alias("s"))).getField("s")


def podcast_table(episodes: DataFrame) -> DataFrame:
    """Per podcast group: key, display name, ids, mean label and mean length.

    Two aggregations, both partial + final: by (group, spelling), then by group. A show that
    holds a third of all rows ships one partial row per map task, and the display name is
    chosen in the same pass as the statistics.
    """
    per_spelling = podcast_groups(episodes).groupBy("_podcast_key", "_spelling").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(LABEL).alias("_label_sum"),
        F.count(LABEL).alias("_label_n"),
        F.sum("Episode_Length").alias("_length_sum"),
        F.count("Episode_Length").alias("_length_n"),
    )
    return per_spelling.groupBy("_podcast_key").agg(
        _best_spelling(F.col("_n"), F.col("_spelling")).alias("podcast"),
        F.sum("_n").alias("episodes"),
        F.try_divide(F.sum("_label_sum"), F.sum("_label_n")).alias("mean_listening"),
        F.try_divide(F.sum("_length_sum"), F.sum("_length_n")).alias("mean_length"),
    )


def podcast_stats(episodes: DataFrame) -> DataFrame:
    """Per podcast group: ids, share of all ids, mean label, mean length.

    The group table is checkpointed to the shared folder, so the share's denominator is a
    scalar subquery over that small table instead of a second pass over the rows.
    """
    ensure_checkpoint_dir(episodes.sparkSession)
    table = podcast_table(episodes).checkpoint(eager=True)
    total = table.agg(F.sum("episodes")).scalar()
    return table.select(
        "podcast", "episodes", F.try_divide(F.col("episodes"), total).alias("share"), "mean_listening", "mean_length"
    )


def top_podcasts(episodes: DataFrame, n: int = 10) -> DataFrame:
    """The `n` groups with most ids; ties by name, a NULL name last.

    `orderBy` + `limit` keeps only `n` rows per partition before the final merge, so no task
    ever holds all groups.
    """
    from pyspark.sql import Window

    order = [F.col("episodes").desc(), F.col("podcast").asc_nulls_last()]
    top = podcast_table(episodes).select("podcast", "episodes").orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        F.col("rank").cast("int").alias("rank"), "podcast", "episodes"
    )


def top_episodes_per_podcast(episodes: DataFrame, k: int = 3) -> DataFrame:
    """The `k` most listened ids of every podcast group (label desc, id asc).

    The rank filter lets Spark insert a partial per-group limit before the shuffle, so even a
    show holding a third of all rows sends only `k` rows per map task.
    """
    from pyspark.sql import Window

    groups = podcast_groups(episodes).select("_podcast_key", "_spelling", "id", "Episode_Title", LABEL)
    w = Window.partitionBy("_podcast_key").orderBy(F.col(LABEL).desc(), F.col("id").asc())
    top = groups.where(F.col(LABEL).isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    spelling = (
        groups.groupBy("_podcast_key", "_spelling")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_podcast_key")
        .agg(_best_spelling(F.col("_n"), F.col("_spelling")).alias("podcast"))
    )
    return top.join(spelling, "_podcast_key", "left").select(
        "podcast", F.col("rank").cast("int").alias("rank"), "id", "Episode_Title", LABEL
    )
