"""Categorical encoding and feature vectors, in the layout the boosted-tree model trains on.

Vocabularies are learned with MLlib's `StringIndexer` (one pass for all four columns; most
frequent value first, ties by value) and encoded with `OneHotEncoder` + `VectorAssembler`,
all JVM-side. A vocabulary lives on the driver, so these are for categories, not identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from listenlab.operators.episodes import unpivot_categories
from listenlab.sources.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def index_col(c: str) -> str:
    return f"{c}_index"


def vec_col(c: str) -> str:
    return f"{c}_vec"


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def category_vocabulary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value, rows, label_index): values by row count desc, ties by value, from 0.

    Values are taken exactly as stored; NULL is ignored. The ranking window only sees the
    aggregated vocabulary, never the rows.
    """
    long = unpivot_categories(df, columns or CATEGORICAL_FEATURES).where(F.col("value").isNotNull())
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counted.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


def fit_indexer(df: DataFrame, columns: list[str] | None = None, handle_invalid: str = "error") -> StringIndexerModel:
    columns = columns or CATEGORICAL_FEATURES
    return StringIndexer(
        inputCols=columns,
        outputCols=[index_col(c) for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    ).fit(df)


def one_hot_slots(df: DataFrame, columns: list[str] | None = None, names: list[str] | None = None) -> DataFrame:
    """Rows with all categoricals present: id and the slot holding the 1 per column.

    A column with k values has k-1 slots; the last index sets none (NULL slot).
    """
    columns = columns or CATEGORICAL_FEATURES
    names = names or [f"{c}_slot" for c in columns]
    rows = complete_rows(df, columns)
    vocab = learn_vocabulary(rows, columns)
    widths = [len(labels) for labels in vocab.labels]
    for c, k in zip(columns, widths):
        if k < 2:
            raise ValueError(f"{c} has {k} value(s); one-hot encoding needs at least 2")
    indexed = rows
    for indexer in indexers_from(vocab):
        indexed = indexer.transform(indexed)
    return indexed.select(
        "id",
        *[
            F.when(F.col(index_col(c)) < k - 1, F.col(index_col(c)).cast("int")).alias(n)
            for c, k, n in zip(columns, widths, names)
        ],
    )


def feature_pipeline(
    numeric: list[str] | None = None,
    categorical: list[str] | None = None,
    output: str = "features",
    handle_invalid: str = "error",
) -> Pipeline:
    """Index -> one-hot (last category dropped) -> assemble numerics then one-hot blocks."""
    numeric = numeric or NUMERIC_FEATURES
    categorical = categorical or CATEGORICAL_FEATURES
    indexer = StringIndexer(
        inputCols=categorical,
        outputCols=[index_col(c) for c in categorical],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    encoder = OneHotEncoder(
        inputCols=[index_col(c) for c in categorical],
        outputCols=[vec_col(c) for c in categorical],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=numeric + [vec_col(c) for c in categorical], outputCol=output, handleInvalid=handle_invalid
    )
    return Pipeline(stages=[indexer, encoder, assembler])


@dataclass
class Vocabulary:
    """Per categorical column, its values most frequent first (ties by value), with the row
    counts of the scan that learned them."""

    columns: list[str]
    labels: list[list[str]]
    n_rows: int
    n_used: int


def learn_vocabulary(df: DataFrame, columns: list[str] | None = None, used: Column | None = None) -> Vocabulary:
    """Vocabularies over the rows where `used` holds (all rows by default), plus the number of
    rows scanned and used, from the one pass of `StringIndexer`'s fit.

    Values are ordered by used rows descending, then by value; NULL is never a label.
    """
    columns = columns or CATEGORICAL_FEATURES
    flag = F.coalesce(used, F.lit(False)) if used is not None else F.lit(True)
    seen = Observation()
    watched = df.select(flag.alias("_used"), *columns).observe(
        seen, F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_used")).alias("n_used")
    )
    model = fit_indexer(watched.where("_used"), columns)
    labels = [list(values) for values in model.labelsArray]
    if not any(labels):  # Spark skips plans that it knows to be empty, and then observes nothing
        return Vocabulary(columns, labels, df.count(), df.where(flag).count())
    return Vocabulary(columns, labels, seen.get["n_rows"], seen.get["n_used"])


def indexers_from(vocab: Vocabulary, handle_invalid: str = "error") -> list[StringIndexerModel]:
    """One MLlib indexer model per column with the learned labels (no further pass over the data).

    Single-column models are used because the multi-column constructor pads shorter label
    arrays with nulls.
    """
    return [
        StringIndexerModel.from_labels(labels, inputCol=c, outputCol=index_col(c), handleInvalid=handle_invalid)
        for c, labels in zip(vocab.columns, vocab.labels)
    ]


def encoder_from(
    df: DataFrame,
    vocab: Vocabulary,
    numeric: list[str] | None = None,
    output: str = "features",
    handle_invalid: str = "error",
) -> PipelineModel:
    """Index -> one-hot (last category dropped) -> assemble, with the given vocabularies.

    The one-hot widths come from the indexer's column metadata, so no stage scans `df`. Rows
    are selected by non-null values, so a NaN feature is a value like any other: the assembler
    keeps it in the vector instead of failing the job.

    `handle_invalid` decides what applying the model to other rows does with a category that is
    NULL or not in the vocabulary: `error` (the default) raises, `skip` drops the row, and `keep`
    gives it the indexer's extra last index, which the one-hot stage drops, so every known value
    gets a slot and an unknown one is all zeros.
    """
    numeric = numeric or NUMERIC_FEATURES
    for c, labels in zip(vocab.columns, vocab.labels):
        if len(labels) < 2:
            raise ValueError(f"{c} has {len(labels)} value(s); one-hot encoding needs at least 2")
    indexers = indexers_from(vocab, handle_invalid)
    indexed = df
    for indexer in indexers:
        indexed = indexer.transform(indexed)
    one_hot = OneHotEncoder(
        inputCols=[index_col(c) for c in vocab.columns],
        outputCols=[vec_col(c) for c in vocab.columns],
        dropLast=True,
    ).fit(indexed)
    assembler = VectorAssembler(
        inputCols=numeric + [vec_col(c) for c in vocab.columns], outputCol=output, handleInvalid="keep"
    )
    return PipelineModel(stages=[*indexers, one_hot, assembler])


def encode(df: DataFrame, numeric: list[str] | None = None, categorical: list[str] | None = None) -> tuple[Vocabulary, DataFrame]:
    """Learn the vocabularies of `df` in one pass and apply index, one-hot and assembly."""
    vocab = learn_vocabulary(df, categorical)
    if vocab.n_rows == 0:
        raise ValueError("cannot learn vocabularies from no rows")
    return vocab, encoder_from(df, vocab, numeric).transform(df)


def feature_vectors(df: DataFrame) -> DataFrame:
    """id and the assembled feature list of every complete row (the label may be NULL)."""
    rows = complete_rows(df, NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    _, encoded = encode(rows)
    return encoded.select("id", vector_to_array("features").alias("features"))
