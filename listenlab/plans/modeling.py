"""Encoding, splitting and boosted-tree jobs over the episodes table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.operators import exact_boosting as exact
from listenlab.operators import episodes as curation
from listenlab.operators import features, model_use, regression, sampling
from listenlab.operators.effects import listening_effects as fitted_effects
from listenlab.plans._sql import keyed_bucket
from listenlab.session import new_work_dir
from listenlab.sources.tables import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, read_table

log = logging.getLogger(__name__)


def _episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "episodes")


# ---------------------------------------------------------------- encoding


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered vocabulary of each categorical column."""
    return features.category_vocabulary(_episodes(spark, data_dir))


def _vocab_sql(where: str = "TRUE") -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM episodes "
        f"WHERE {c} IS NOT NULL AND ({where}) GROUP BY {c}"
        for c in CATEGORICAL_FEATURES
    )


CATEGORY_VOCABULARY_SQL = (
    "SELECT column_name, value, rows, CAST(row_number() OVER (PARTITION BY column_name "
    f"ORDER BY rows DESC, value) - 1 AS INTEGER) AS label_index FROM ({_vocab_sql()})"
)

_ALL_CATEGORIES = " AND ".join(f"{c} IS NOT NULL" for c in CATEGORICAL_FEATURES)
_SLOT_NAMES = ["genre_slot", "day_slot", "time_slot", "sentiment_slot"]


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot of the 1 in each categorical's indicator block (NULL for the dropped last value)."""
    return features.one_hot_slots(_episodes(spark, data_dir), CATEGORICAL_FEATURES, _SLOT_NAMES)


_VOCAB_COMPLETE = (
    "SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name "
    f"ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx, count(*) OVER (PARTITION BY column_name) AS k "
    f"FROM ({_vocab_sql(_ALL_CATEGORIES)})"
)

ONE_HOT_ENCODE_SQL = (
    f"WITH v AS ({_VOCAB_COMPLETE}) SELECT e.id, "
    + ", ".join(
        f"(SELECT CASE WHEN idx < k - 1 THEN idx END FROM v WHERE column_name = '{c}' AND value = e.{c}) AS {s}"
        for c, s in zip(CATEGORICAL_FEATURES, _SLOT_NAMES)
    )
    + f" FROM episodes e WHERE {_ALL_CATEGORIES}"
)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled feature list of every complete episode row."""
    return features.feature_vectors(_episodes(spark, data_dir))


_ALL_FEATURES = " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_FEATURES + CATEGORICAL_FEATURES)
_VOCAB_FEATURES = (
    "SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name "
    f"ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx, count(*) OVER (PARTITION BY column_name) AS k "
    f"FROM ({_vocab_sql(_ALL_FEATURES)})"
)


def _block_sql(c: str) -> str:
    return (
        f"(SELECT list_transform(range(k - 1), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END) "
        f"FROM v WHERE column_name = '{c}' AND value = e.{c})"
    )


FEATURE_VECTORS_SQL = (
    f"WITH v AS ({_VOCAB_FEATURES}) SELECT e.id, list_concat(["
    + ", ".join(f"CAST(e.{c} AS DOUBLE)" for c in NUMERIC_FEATURES)
    + "], "
    + ", ".join(_block_sql(c) for c in CATEGORICAL_FEATURES[:2])
    + ", list_concat("
    + ", ".join(_block_sql(c) for c in CATEGORICAL_FEATURES[2:])
    + f")) AS features FROM episodes e WHERE {_ALL_FEATURES}"
)


# ---------------------------------------------------------------- splits


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 80/20 assignment of every distinct id (stable under any repartitioning)."""
    ids = _episodes(spark, data_dir).select("id").distinct()
    return sampling.keyed_split(ids, "id")


TRAIN_TEST_SPLIT_SQL = (
    f"SELECT id, CASE WHEN {keyed_bucket('id')} >= 8000 THEN 'test' ELSE 'train' END AS split "
    "FROM (SELECT DISTINCT id FROM episodes)"
)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 80/20 split of every episode row."""
    return sampling.random_split_labels(_episodes(spark, data_dir).select("id"), 0.8, 123)


def split_layout_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much `randomSplit(seed=123)` test membership moves when rows are repartitioned first.

    One row per layout ('as_read', 'repartitioned'): test rows, test share, distinct test ids,
    and the ids in test under both layouts with their share of the as-read test ids.
    """
    # `randomSplit` draws by position among the sorted rows of a partition. Rows of one id are copies, so
    # ids alone are in the same order, and only they are shuffled.
    rows = _episodes(spark, data_dir).select("id")
    _, plain_test = sampling.random_split(rows, (0.8, 0.2), 123)
    _, spread_test = sampling.random_split(rows.repartition(8), (0.8, 0.2), 123)
    total = rows.agg(F.count(F.lit(1))).scalar()
    plain = plain_test.groupBy("id").agg(F.count(F.lit(1)).alias("n_plain"))
    spread = spread_test.groupBy("id").agg(F.count(F.lit(1)).alias("n_spread"))
    both = plain.join(spread, "id", "full")
    out = both.agg(
        F.sum("n_plain").alias("plain_rows"),
        F.sum("n_spread").alias("spread_rows"),
        F.count("n_plain").alias("plain_ids"),
        F.count("n_spread").alias("spread_ids"),
        F.count_if(F.col("n_plain").isNotNull() & F.col("n_spread").isNotNull()).alias("shared_ids"),
    )
    layouts = F.array(
        F.struct(F.lit("as_read").alias("layout"), F.col("plain_rows").alias("test_rows"), F.col("plain_ids").alias("test_ids")),
        F.struct(F.lit("repartitioned").alias("layout"), F.col("spread_rows").alias("test_rows"), F.col("spread_ids").alias("test_ids")),
    )
    return out.select(F.inline(layouts), "shared_ids", "plain_ids").select(
        "layout",
        "test_rows",
        (F.col("test_rows") / total).alias("test_share"),
        "test_ids",
        F.col("shared_ids").alias("ids_in_both"),
        F.try_divide(F.col("shared_ids"), F.col("plain_ids")).alias("share_of_as_read_ids"),
    )


# ---------------------------------------------------------------- the regression job


def regression_job(spark: SparkSession, episodes: DataFrame, optimized: bool = False) -> DataFrame:
    """The flagship job on episodes read from CSV: count, encode,
    split 80/20 (seed 123), fit five boosted trees, report held-out RMSE.

    The job's JSON record (runtime_sec, mem_used, rmse, optimized) is printed as one line; the returned
    DataFrame is the one-row result.
    """
    outcome = regression.train_evaluate(spark, episodes, optimized=optimized)
    log.info("Loaded %d rows", outcome.result.first()["n_rows"])
    print(outcome.record_json())
    return outcome.result


def train_evaluate_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job with the keyed split: exact, layout-independent membership."""
    return regression.train_evaluate(spark, _episodes(spark, data_dir), keyed=True).result


def gbt_predict_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the keyed-split model, one per used test row."""
    km = regression.train_keyed(_episodes(spark, data_dir))
    return km.model.transform(km.test).select("id", LABEL, "prediction")


def rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the keyed-split model per raw genre value."""
    km = regression.train_keyed(_episodes(spark, data_dir), keep=["Genre"])
    scored = km.model.transform(km.test)
    err = F.col(LABEL) - F.col("prediction")
    return scored.groupBy(F.col("Genre").alias("genre")).agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting the train mean for every test row (keyed split).

    One aggregation per side of the split: over test rows the squared error around a constant
    m is n (var + (mean - m)^2), so the train mean, the test mean and the test variance are all
    that is needed, with no second pass and no join.
    """
    used = regression.used_rows(_episodes(spark, data_dir)).select("id", LABEL)
    sides = sampling.keyed_split(used, "id").groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean"), F.var_pop(LABEL).alias("var")
    )

    def side(name: str, field: str):
        return F.max(F.when(F.col("split") == name, F.col(field)))

    both = sides.agg(
        F.coalesce(side("train", "n"), F.lit(0)).alias("n_train"),
        F.coalesce(side("test", "n"), F.lit(0)).alias("n_test"),
        side("train", "mean").alias("train_mean"),
        side("test", "mean").alias("test_mean"),
        side("test", "var").alias("test_var"),
    )
    gap = F.col("test_mean") - F.col("train_mean")
    return both.select(
        "n_train", "n_test", "train_mean", F.sqrt(F.col("test_var") + gap * gap).alias("rmse")
    )


_USED = " AND ".join(f"{c} IS NOT NULL" for c in regression.USED_COLUMNS)

BASELINE_RMSE_SQL = (
    f"WITH u AS (SELECT Listening_Time AS y, {keyed_bucket('id')} >= 8000 AS is_test FROM episodes WHERE {_USED}), "
    "t AS (SELECT count(*) AS n_train, avg(y) AS train_mean FROM u WHERE NOT is_test) "
    "SELECT t.n_train, (SELECT count(*) FROM u WHERE is_test) AS n_test, t.train_mean, "
    "(SELECT sqrt(avg((y - t.train_mean) * (y - t.train_mean))) FROM u WHERE is_test) AS rmse FROM t"
)


def gbt_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of the flagship model's trees: split feature, threshold, leaf value, tree weight."""
    used = regression.used_rows(_episodes(spark, data_dir))
    vocab, encoded = features.encode(used)
    train, _ = sampling.random_split(encoded.select("id", LABEL, "features"), (0.8, 0.2), 123)
    model = regression.fit_cached(sampling.spread(train, vocab.n_used))
    return regression.tree_nodes(spark, model, regression.feature_names(encoded))


def gbt_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every feature slot in the keyed-split model, with the column it encodes.

    Tells which episode attributes the trees actually use; summing by source_column gives the
    weight of each original column.
    """
    km = regression.train_keyed(_episodes(spark, data_dir))
    names = regression.feature_names(km.train)
    rows = regression.feature_importance(km.model, names, CATEGORICAL_FEATURES)
    return spark.createDataFrame(rows, "slot int, feature string, source_column string, importance double")


# ---------------------------------------------------------------- the model in use


def predict_unlabelled(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted listening time of every episode that has none.

    The model is trained on all labelled episodes, saved with its encoding in `model_dir` (in the
    shared area by default), and loaded again to predict.
    """
    model_dir = model_dir or new_work_dir(spark, "regression-model")
    episodes = _episodes(spark, data_dir)
    model_use.fit_pipeline(episodes).write().save(model_dir)
    return model_use.predict_unlabelled(episodes, model_dir)


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of tree depths 3 and 5 with 5 and 20 trees, and the best one's test error."""
    return model_use.select_model(_episodes(spark, data_dir))


def predict_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for held-out episodes, each with a range that is right in nine of ten cases."""
    return model_use.predict_ranges(_episodes(spark, data_dir))


def listening_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of listening that each attribute of clean episodes adds, with standard errors."""
    return fitted_effects(curation.clean(_episodes(spark, data_dir)))


# ---------------------------------------------------------------- exact boosting


def gbt_exact_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic five-tree boosting on four coarse features; prediction for every row."""
    rows = exact.binned_rows(_episodes(spark, data_dir))
    trees = exact.fit(rows, exact.BINNED_FEATURES, "y")
    cols = [F.col(f) for f in exact.BINNED_FEATURES]
    return rows.select("id", exact.ensemble_expr(trees, cols).alias("prediction"))


def gbt_staged_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE after each of the five rounds, trained on the keyed train rows."""
    rows = sampling.keyed_split(exact.binned_rows(_episodes(spark, data_dir)), "id")
    staged = exact.staged_test_rmse(
        rows.withColumn("is_test", F.col("split") == "test"), exact.BINNED_FEATURES, "y", "is_test"
    )
    return spark.createDataFrame(staged, "n_trees int, rmse double")
