"""Regression job and sampling laws on the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from listenlab.operators import features, sampling
from listenlab.plans import episodes, modeling
from listenlab.sources.tables import read_table

D = data_dir("sf0.01")


def test_random_split_laws(spark):
    a = modeling.random_split(spark, D)
    rows = a.collect()
    n = len(rows)
    assert n == read_table(spark, D, "episodes").count()
    t = sum(r["split"] == "test" for r in rows) / n
    assert abs(t - 0.2) <= 3 * math.sqrt(0.16 / n) + 0.001
    assert [r["split"] for r in modeling.random_split(spark, D).collect()] == [r["split"] for r in rows]


def test_quantiles_within_rank_bound(spark):
    eps = read_table(spark, D, "episodes")
    got = episodes.numeric_quantiles_approx(spark, D).collect()
    for r in got:
        vals = sorted(x[0] for x in eps.select(F.col(r["column_name"]).cast("double")).where("1=1").collect() if x[0] is not None)
        n = len(vals)
        smaller = sum(v < r["value"] for v in vals)
        smaller_eq = sum(v <= r["value"] for v in vals)
        assert smaller <= r["q"] * n + 0.001 * n and smaller_eq >= r["q"] * n - 0.001 * n


def test_one_hot_needs_two_categories(spark):
    df = spark.createDataFrame([(1, "a", "x", "y", "z")], "id long, Genre string, Publication_Day string, "
                               "Publication_Time string, Episode_Sentiment string")
    try:
        features.one_hot_slots(df)
    except ValueError:
        return
    raise AssertionError("a single category must be refused")


def test_gbt_trees_lists_five_trees(spark):
    nodes = modeling.gbt_trees(spark, D)
    per_tree = {r["tree_id"]: r["tree_weight"] for r in nodes.select("tree_id", "tree_weight").distinct().collect()}
    assert sorted(per_tree) == [0, 1, 2, 3, 4] and per_tree[0] == 1.0 and per_tree[1] == 0.1
    assert nodes.where("is_leaf AND feature IS NOT NULL").count() == 0


def test_learned_vocabulary_matches_string_indexer(spark):
    from listenlab.operators import features

    # Made-up categories with ties, case and space variants, and a NULL.
    rows = [(1, "b", "x"), (2, "a", "x"), (3, "c", "y"), (4, "c", "y"), (5, "B", "x"), (6, None, "z"), (7, " a", "z")]
    df = spark.createDataFrame(rows, "id long, g string, h string")
    vocab = features.learn_vocabulary(df.where("g IS NOT NULL"), ["g", "h"])
    fitted = features.fit_indexer(df.where("g IS NOT NULL"), ["g", "h"])
    assert vocab.labels == [list(x) for x in fitted.labelsArray]
    assert (vocab.n_rows, vocab.n_used) == (6, 6)
    model = features.encoder_from(df.where("g IS NOT NULL").withColumn("n", df.id * 1.0), vocab, ["n"])
    widths = [len(v) - 1 for v in vocab.labels]
    out = model.transform(df.where("g IS NOT NULL").withColumn("n", df.id * 1.0)).first()["features"]
    assert out.size == 1 + sum(widths)


def test_distinct_estimates_within_three_percent(spark):
    from pyspark.sql import functions as F

    from conftest import data_dir
    from listenlab.functions.text import podcast_key
    from listenlab.plans import episodes
    from listenlab.sources.tables import read_table

    for sf in ["sf0.01", "odd"]:
        approx = episodes.podcast_distinct_approx(spark, data_dir(sf)).first()
        exact = read_table(spark, data_dir(sf), "episodes").agg(
            F.count_distinct(podcast_key(F.col("Podcast_Name"))), F.count_distinct("Episode_Title")
        ).first()
        for a, e in zip(approx, exact):
            assert abs(a - e) <= 0.03 * e


def test_vocabulary_counts_rows_and_orders_values(spark):
    from pyspark.sql import functions as F

    from listenlab.operators import features

    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 1), ("c", 1), (None, 1), ("z", 0)], "g string, used int")
    vocab = features.learn_vocabulary(df, ["g"], F.col("used") == 1)
    assert (vocab.labels, vocab.n_rows, vocab.n_used) == ([["c", "a", "b"]], 6, 5)
    none = features.learn_vocabulary(df.limit(0), ["g"])
    assert (none.labels, none.n_rows, none.n_used) == ([[]], 0, 0)


def test_nan_feature_is_kept_not_fatal(spark):
    import math

    from listenlab.operators import features

    # Made-up rows; one numeric feature is NaN, which is not null.
    rows = [(1, 1.0, "a", "x"), (2, float("nan"), "b", "y"), (3, 2.0, "a", "y")]
    df = spark.createDataFrame(rows, "id long, n double, g string, h string")
    vocab = features.learn_vocabulary(df, ["g", "h"])
    out = {r["id"]: r["features"] for r in features.encoder_from(df, vocab, ["n"]).transform(df).collect()}
    assert math.isnan(out[2][0]) and out[1][0] == 1.0 and len(out[3]) == 3


def test_unseen_category_error_keep_or_skip(spark):
    import pytest

    from listenlab.operators import features

    # Made-up rows: the vocabulary is learned on two of them, then applied to a new category.
    seen = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b")], "id long, n double, g string")
    new = spark.createDataFrame([(3, 3.0, "zzz")], "id long, n double, g string")
    vocab = features.learn_vocabulary(seen, ["g"])
    with pytest.raises(Exception):
        features.encoder_from(seen, vocab, ["n"]).transform(new).collect()
    kept = features.encoder_from(seen, vocab, ["n"], handle_invalid="keep").transform(new).first()["features"]
    assert kept.size == 1 + 2 and list(kept) == [3.0, 0.0, 0.0]
    assert features.encoder_from(seen, vocab, ["n"], handle_invalid="skip").transform(new).count() == 0
