"""Misspelt categories and names: rare values one slip away from a frequent one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlab.functions.text import normalize_category
from listenlab.operators.episodes import unpivot_categories
from listenlab.session import ensure_checkpoint_dir
from listenlab.sources.tables import CATEGORICAL_FEATURES

SPELLED_COLUMNS = ["Podcast_Name", *CATEGORICAL_FEATURES]


def normalize_spelling(episodes: DataFrame, columns: list[str] = SPELLED_COLUMNS) -> DataFrame:
    """The table with white space and letter case of the given columns in their usual form."""
    return episodes.withColumns({c: normalize_category(F.col(c)) for c in columns})


def misspelt_values(episodes: DataFrame, columns: list[str] = SPELLED_COLUMNS, ratio: int = 10) -> DataFrame:
    """(column_name, value, correction, rows): values with a neighbour at least `ratio` times as frequent.

    Neighbours differ by one inserted, removed or replaced character, or by two adjacent ones that
    traded places. The correction is the most frequent neighbour, ties to the smallest. Nulls are
    ignored.

    No pairs of values are compared. Each value is looked up with a character removed and with two
    exchanged. Values that are equal once the same place is cut out form a group, and the most
    frequent of the group is the only one that can correct the others.
    """
    ensure_checkpoint_dir(episodes.sparkSession)
    long = unpivot_categories(episodes, columns).where("value IS NOT NULL")
    values = long.groupBy("column_name", "value").agg(F.count("*").alias("rows")).checkpoint()
    places = values.withColumn("at", F.explode(F.sequence(F.lit(1), F.greatest(F.length("value"), F.lit(1)))))
    part = lambda start, size: F.substring("value", start, size)
    at, rest = F.col("at"), F.length("value")
    removed = F.concat(part(F.lit(1), at - 1), part(at + 1, rest))
    exchanged = F.concat(part(F.lit(1), at - 1), part(at + 1, F.lit(1)), part(at, F.lit(1)), part(at + 2, rest))
    best = lambda rows, value: F.min(F.struct((-F.col(rows)).alias("less"), F.col(value).alias("value"))).alias("best")

    edited = places.select("column_name", "value", "rows", F.explode(F.array(removed, F.when(at < rest, exchanged))).alias("other"))
    known = values.select("column_name", F.col("value").alias("other"), F.col("rows").alias("other_rows"))
    met = edited.join(known, ["column_name", "other"]).where("value <> other")
    both_ways = met.select(
        "column_name",
        F.inline(F.array(
            F.struct("value", "rows", "other", "other_rows"),
            F.struct(F.col("other").alias("value"), F.col("other_rows").alias("rows"), F.col("value").alias("other"), F.col("rows").alias("other_rows")),
        )),
    )
    cut = places.withColumn("cut", removed)
    leaders = cut.groupBy("column_name", "at", "cut").agg(best("rows", "value"), F.count("*").alias("n")).where("n > 1")
    replaced = cut.join(leaders, ["column_name", "at", "cut"]).select(
        "column_name", "value", "rows", F.col("best.value").alias("other"), (-F.col("best.less")).alias("other_rows")
    )
    return (
        both_ways.unionByName(replaced)
        .where(F.col("other_rows") >= ratio * F.col("rows"))
        .groupBy("column_name", "value", "rows")
        .agg(best("other_rows", "other"))
        .select("column_name", "value", F.col("best.value").alias("correction"), "rows")
    )


def corrected(episodes: DataFrame, corrections: DataFrame, columns: list[str] = SPELLED_COLUMNS) -> DataFrame:
    """The rows with every misspelt value replaced by its correction. Corrections are not chained."""
    for c in columns:
        own = corrections.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("correction").alias("_correction"))
        episodes = episodes.join(own, c, "left").withColumn(c, F.coalesce("_correction", c)).drop("_correction")
    return episodes
