"""Episode data quality: validation, curation, duplicates, category spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlab.functions.text import normalize_category, strip_ws
from listenlab.sources.tables import CATEGORICAL_FEATURES, EPISODES, LABEL

# Columns the regression job needs, in the order reasons are reported.
REQUIRED_COLUMNS = CATEGORICAL_FEATURES + ["Host_Popularity", "Guest_Popularity", "Episode_Length", "Number_of_Ads", LABEL]

_DOUBLE_COLUMNS = {f.name for f in EPISODES.fields if isinstance(f.dataType, T.DoubleType)}


def _unusable(name: str) -> Column:
    c = F.col(name)
    if name in _DOUBLE_COLUMNS:
        return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return c.isNull()


def validation_reasons() -> Column:
    """Names of the required columns a row breaks (NULL, NaN or infinite), in column order."""
    return F.filter(
        F.array(*[F.when(_unusable(c), F.lit(c)) for c in REQUIRED_COLUMNS]),
        lambda x: x.isNotNull(),
    )


def with_reasons(episodes: DataFrame) -> DataFrame:
    return episodes.withColumn("reasons", validation_reasons())


def _sound() -> Column:
    """Whether a row breaks no rule; much cheaper than listing the rules it breaks."""
    ok = F.lit(True)
    for c in REQUIRED_COLUMNS:
        ok = ok & ~_unusable(c)
    return ok


def quarantine(episodes: DataFrame) -> DataFrame:
    """Rows the job cannot use, with every rule they break; repeats kept."""
    return with_reasons(episodes.where(~_sound())).select("id", "reasons")


def passing(episodes: DataFrame) -> DataFrame:
    """Rows that break no rule, unchanged."""
    return episodes.where(_sound())


def normalize(episodes: DataFrame) -> DataFrame:
    """Canonical category spelling; names and titles only lose outer white space."""
    cols = []
    for f in EPISODES.fields:
        if f.name in CATEGORICAL_FEATURES:
            cols.append(normalize_category(F.col(f.name)).alias(f.name))
        elif f.name in ("Podcast_Name", "Episode_Title"):
            cols.append(strip_ws(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return episodes.select(*cols)


def distinct_ids(episodes: DataFrame) -> DataFrame:
    """One row per id. Rows equal in id are copies, so any copy serves."""
    return episodes.dropDuplicates(["id"])


def clean(episodes: DataFrame) -> DataFrame:
    """Curated episodes: passing rows, one per id, categories normalised."""
    return normalize(distinct_ids(passing(episodes)))


def duplicates(episodes: DataFrame) -> DataFrame:
    """Ids carried by more than one row, with the number of copies."""
    return episodes.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def counts(episodes: DataFrame) -> DataFrame:
    return episodes.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
    )


def unpivot_categories(episodes: DataFrame, columns: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Long form (column_name, value) of the categorical columns, one scan, no shuffle."""
    columns = columns or CATEGORICAL_FEATURES
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return episodes.select(*(extra or []), F.inline(pairs))


def category_variants(episodes: DataFrame) -> DataFrame:
    """Raw spellings that differ from their canonical form, with row counts."""
    long = unpivot_categories(episodes)
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", F.col("value").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical_value", normalize_category(F.col("raw_value")))
        .where(F.col("raw_value") != F.col("canonical_value"))
        .select("column_name", "raw_value", "canonical_value", "rows")
    )


def null_counts(episodes: DataFrame) -> DataFrame:
    """Null count and share of every column, from one aggregation pass."""
    names = episodes.columns
    wide = episodes.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in names],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in names])
    return wide.select(F.inline(pairs), "_total").select(
        "column_name", "nulls", F.try_divide(F.col("nulls"), F.col("_total")).alias("null_share")
    )


QUARANTINE_SCHEMA = "id bigint, reasons array<string>"


def curate(episodes: DataFrame, curated_dir: str, quarantine_dir: str, delivery: str) -> DataFrame:
    """Curate one delivery of episode rows; returns the new curated version.

    Failing rows go to the quarantine table with their reasons, once per named delivery (a
    rerun adds nothing). Passing rows are normalised and merged by id into the curated table:
    the delivered copy of an id replaces the stored one, so rerunning a delivery or receiving
    an id again never duplicates it.
    """
    from listenlab.sources.versioned import append_once, merge_version

    append_once(quarantine(episodes), quarantine_dir, delivery)
    return merge_version(normalize(passing(episodes)), curated_dir, ["id"])
