"""What each episode attribute adds to listening time: least squares over all features at once."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlab.operators.features import Vocabulary, encoder_from, learn_vocabulary
from listenlab.sources.tables import LABEL, NUMERIC_FEATURES

EFFECTS_SCHEMA = "column_name string, value string, effect double, std_error double"


def listening_effects(episodes: DataFrame, most_ads: int = 3) -> DataFrame:
    """(column_name, value, effect, std_error) of clean episodes.

    Effects are minutes for each unit of a number, or against the rarest value of a category (ties: the
    greatest). More than `most_ads` ads count as that many. A category with a single value has no
    effect. Where features determine each other there is no standard error, and it is null; without
    rows there are no effects.
    """
    rows = episodes.withColumn("Number_of_Ads", F.least("Number_of_Ads", F.lit(most_ads)))
    found = learn_vocabulary(rows)
    varied = [(c, labels) for c, labels in zip(found.columns, found.labels, strict=True) if len(labels) > 1]
    vocab = Vocabulary([c for c, _ in varied], [labels for _, labels in varied], found.n_rows, found.n_used)
    if not vocab.n_used:
        return episodes.sparkSession.createDataFrame([], EFFECTS_SCHEMA)
    encoded = encoder_from(rows, vocab).transform(rows).select(LABEL, "features")
    # The normal equations take one pass, and the data reach the driver as sums only.
    model = LinearRegression(labelCol=LABEL, solver="normal", regParam=0.0).fit(encoded)
    names = [(c, None) for c in NUMERIC_FEATURES] + [(c, value) for c, labels in varied for value in labels[:-1]]
    try:
        errors = model.summary.coefficientStandardErrors
    except (Py4JJavaError, PySparkException):  # a singular system is solved in another way, without errors
        errors = [None] * len(names)
    effects = [(*name, float(effect), error) for name, effect, error in zip(names, model.coefficients, errors, strict=False)]
    return episodes.sparkSession.createDataFrame(effects, EFFECTS_SCHEMA)
