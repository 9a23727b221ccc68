"""The saved, tuned and bounded model, effects against a plain least-squares fit, and repaired spelling."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from listenlab.operators.category_typos import misspelt_values
from listenlab.operators.effects import listening_effects
from listenlab.operators.episodes import clean
from listenlab.plans.episodes import repair_categories
from listenlab.sources.tables import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, read_table


@pytest.fixture(scope="module")
def episodes(spark, sf001):
    rows = read_table(spark, sf001, "episodes").limit(6000).cache()
    yield rows
    rows.unpersist()


def test_effects_match_a_plain_fit(spark, episodes):
    rows = clean(episodes).collect()
    effects = {(r.column_name, r.value): (r.effect, r.std_error) for r in listening_effects(clean(episodes)).collect()}
    names, columns = [], []
    for c in NUMERIC_FEATURES:
        names.append((c, None))
        columns.append([min(r[c], 3) if c == "Number_of_Ads" else r[c] for r in rows])
    for c in CATEGORICAL_FEATURES:
        values = [r[c] for r in rows]
        order = sorted(set(values), key=lambda v: (-values.count(v), v))
        for v in order[:-1]:
            names.append((c, v))
            columns.append([float(x == v) for x in values])
    x, y = np.column_stack([*columns, np.ones(len(rows))]), np.array([r[LABEL] for r in rows])
    fitted, squares, *_ = np.linalg.lstsq(x, y)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * squares[0] / (len(rows) - x.shape[1]))
    assert set(effects) == set(names)
    for name, effect, error in zip(names, fitted, errors, strict=False):
        assert effects[name] == pytest.approx((effect, error), rel=1e-6, abs=1e-9)
    assert listening_effects(episodes.limit(0)).count() == 0


def _one_slip(word):
    letters = sorted(set("abcédy") | set(word))
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)
            yield word[:i] + word[i + 1 : i + 2] + word[i] + word[i + 2 :]


def test_misspelt_values_match_a_plain_search(spark):
    chance = random.Random(6)
    words = ["".join(w) for n in (0, 1, 2, 3, 4) for w in itertools.product("abcé", repeat=n)]
    counts = {w: chance.choice([1, 2, 5, 20, 60, 61]) for w in chance.sample(words, 60)} | {"": 2, "Comedy": 40, "Comdey": 2, "Comed": 1}
    rows = [(w, None) for w, n in counts.items() for _ in range(n)]
    table = spark.createDataFrame([*rows, (None, None)], "a string, b string")
    want = {}
    for w, n in counts.items():
        near = {v for v in _one_slip(w) if v in counts and v != w and counts[v] >= 10 * n}
        if near:
            want[w] = (min(near, key=lambda v: (-counts[v], v)), n)
    got = {r.value: (r.correction, r.rows) for r in misspelt_values(table, ["a", "b"]).collect()}
    assert got == want and want["Comdey"][0] == want["Comed"][0] == "Comedy"


def test_repaired_episodes_have_the_frequent_spelling(spark, episodes, tmp_path):
    # Made-up slips in two genres.
    typo = F.when(F.col("id") % 97 == 0, F.lit(" comdey")).when(F.col("id") % 485 == 1, F.lit("Comedyy")).otherwise(F.col("Genre"))
    found = repair_categories(episodes.withColumn("Genre", typo), str(tmp_path / "out")).where("column_name = 'Genre'")
    assert {(r.value, r.correction) for r in found.collect()} == {("Comdey", "Comedy"), ("Comedyy", "Comedy")}
    repaired = spark.read.parquet(str(tmp_path / "out"))
    assert repaired.columns == episodes.columns and repaired.count() == episodes.count()
    assert repaired.where("Genre IN ('Comdey', 'Comedyy')").count() == 0
