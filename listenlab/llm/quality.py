"""Text quality as an ordered grade: cumulative-link regression on rated documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from listenlab.llm.descent import minimise
from listenlab.llm.words import by_bytes, hash_each, matching_words, ngram_hashes, text_bytes
from listenlab.session import ensure_checkpoint_dir
from listenlab.sources.tables import read_table

#: The model is fitted on at most this many rated documents, those with the smallest hashed ids.
MAX_RATED = 10_000
#: A feature carries weight if the mean grade of the rated documents that have it is this many
#: standard errors below the mean of all, which chance alone hardly brings about. Only faults count:
#: no number of good words in a long text makes up for one.
MIN_DEVIATION = 4.0
#: Strength of the squared penalty on weights, which keeps rare words from deciding alone.
PENALTY = 1e-3
#: A document is selected if it has the best grade with at least this probability.
MIN_PROBABILITY = 0.5
#: Kinds of characters whose share in a text says something about its form.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\t\r", ".,;:?'\"-()", "!"]
#: Bytes of a word that make a feature: all, or its beginning.
_BEGINNINGS = [None, 4, 6]
_SHARES = np.array([0.0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75])


@dataclass
class GradeModel:
    """P(grade > k) is the logistic function of the weights of a text's features less threshold k."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) of each text (rows) for each k (columns)."""
        owner, hashes = text_features(texts, self.features)
        score = np.zeros(len(texts))
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            weight = np.where(self.features[at] == hashes, self.weights[at], 0.0)
            score = np.bincount(owner, weight, len(texts))
        return _logistic(score[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values if len(known) else np.zeros(len(values), bool)


def text_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature hash) of each distinct word of each text, of word beginnings, and of its form.

    Beginnings let the inflected forms of a word count together. The form is the share of each
    kind of character, and of three-word runs seen before in the text. With `known`, a sorted
    array, other word features are left out.
    """
    words = matching_words(texts)
    codes, distinct = words.encoded()
    of_word, spelled = words.texts_of(), distinct.to_pylist()
    owner, features = [], []
    for length in _BEGINNINGS:
        hashes = np.fromiter((xxh64_intdigest(w[:length], length or 0) for w in spelled), np.uint64, len(spelled))
        values, code_of = np.unique(hashes, return_inverse=True)
        use = np.ones(len(spelled), bool) if known is None else _among(hashes, known)
        held = use[codes]
        pairs = np.unique(of_word[held] * max(len(values), 1) + code_of[codes[held]])
        owner.append(pairs // max(len(values), 1))
        features.append(values[pairs % max(len(values), 1)])

    data, offsets = text_bytes(texts)
    kind = np.full(256, len(_KINDS), np.int64)
    kind[128:] += 1
    for k, characters in enumerate(_KINDS):
        kind[list(characters.encode())] = k
    kinds, size, each = len(_KINDS) + 2, np.diff(offsets), np.arange(len(texts))
    counts = np.bincount(np.repeat(each * kinds, size) + kind[data], minlength=len(texts) * kinds)
    shares = counts.reshape(-1, kinds) / np.maximum(size, 1)[:, None]

    begin, end, of_run = words.shingles(3)
    runs = ngram_hashes(hash_each(distinct)[codes], begin, end, 3) ^ (of_run.astype(np.uint64) << np.uint64(40))
    fresh = np.bincount(of_run[np.unique(runs, return_index=True)[1]], minlength=len(texts))
    repeated = 1 - fresh / np.maximum(np.bincount(of_run, minlength=len(texts)), 1)
    form = np.searchsorted(_SHARES, np.column_stack([shares, repeated])) + np.arange(kinds + 1) * 100
    return (
        np.concatenate([*owner, np.repeat(each, kinds + 1)]),
        np.concatenate([*features, form.ravel().astype(np.uint64)]),
    )


def fit_grades(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> GradeModel:
    """Fit the model on `ratings` (doc_id, grade from 0) of `docs`.

    Of several ratings of a document the lowest counts; null ids and grades are left out. Without
    ratings, or with one grade only, every text gets the best grade with probability 1. Only the
    features that carry weight are gathered.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rated = (
        ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL")
        .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            owner, hashes = text_features(batch["text"])
            order = np.argsort(owner, kind="stable")
            at = np.searchsorted(owner[order], np.arange(len(batch) + 1)).astype(np.int32)
            features = pa.ListArray.from_arrays(pa.array(at), pa.array(hashes[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["grade"], features], ["grade", "features"])

    rows = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(F.broadcast(rated), "doc_id")  # at most max_rated rows of two numbers
        .select("text", "grade")
        .mapInArrow(run, "grade int, features array<long>")
        .checkpoint()
    )
    sizes = {r["grade"]: r["count"] for r in rows.groupBy("grade").count().collect()}
    if len(sizes) < 2:
        return GradeModel(np.empty(0, np.uint64), np.empty(0), np.array([-np.inf]))
    features = telling_features(rows, sizes)

    def keep_telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["features"]
            hashes = pc.list_flatten(lists).to_numpy().view(np.uint64)
            held = _among(hashes, features)
            ends = np.cumsum(pc.list_value_length(lists).to_numpy())
            at = np.concatenate([[0], np.cumsum(held)])[np.concatenate([[0], ends])].astype(np.int32)
            codes = np.searchsorted(features, hashes[held]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.ListArray.from_arrays(pa.array(at), pa.array(codes))], ["grade", "codes"])

    table = rows.mapInArrow(keep_telling, "grade int, codes array<int>").toArrow().combine_chunks()
    grades, lists = table["grade"].to_numpy().astype(np.int64), table["codes"]
    owner = np.repeat(np.arange(len(grades)), pc.list_value_length(lists).to_numpy())
    codes = pc.list_flatten(lists).to_numpy()
    n, levels = len(grades), int(grades.max())
    above = (grades[:, None] > np.arange(levels)).astype(float)

    def gradient(at: np.ndarray) -> np.ndarray:
        weights, thresholds = at[: len(features)], at[len(features) :]
        score = np.bincount(owner, weights[codes], n)
        error = (_logistic(score[:, None] - thresholds) - above) / n
        slope = np.bincount(codes, error.sum(axis=1)[owner], len(features))
        return np.concatenate([slope + PENALTY * weights, -error.sum(axis=0)])

    start = np.concatenate([np.zeros(len(features)), np.linspace(-1, 1, levels) if levels > 1 else [0.0]])
    found = minimise(gradient, start, steps=200, rate=0.1)
    return GradeModel(features, found[: len(features)], np.sort(found[len(features) :]))


def telling_features(rows: DataFrame, sizes: dict[int, int]) -> np.ndarray:
    """The features, ascending, whose documents among `rows` (grade, features) are graded
    MIN_DEVIATION standard errors below the mean; `sizes` has the number of rows of each grade."""
    grades = np.repeat(list(sizes), list(sizes.values()))
    off = F.lit(float(grades.mean())) * F.col("n") - F.col("total")
    found = (
        rows.select("grade", F.explode("features").alias("feature"))
        .groupBy("feature").agg(F.count("*").alias("n"), F.sum("grade").alias("total"))
        .where(off >= F.lit(MIN_DEVIATION * float(grades.std())) * F.sqrt("n"))
        .select("feature").toArrow()
    )
    return np.sort(found["feature"].to_numpy().view(np.uint64))


def grade(docs: DataFrame, model: GradeModel) -> DataFrame:
    """(doc_id, expected_grade, top_probability, selected) for every row of `docs`.

    The whole text counts. A null or empty text is graded by its form alone, as a text without
    words. Only doc_id and text are read; rows come back as often as they came.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            tails = model.tails(batch["text"])
            top = tails[:, -1]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(tails.sum(axis=1)), pa.array(top), pa.array(top >= MIN_PROBABILITY)],
                ["doc_id", "expected_grade", "top_probability", "selected"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, expected_grade double, top_probability double, selected boolean"
    )


def select(docs: DataFrame, model: GradeModel) -> DataFrame:
    """The rows of `docs`, all columns, that `grade` selects."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            yield batch.filter(pa.array(model.tails(batch["text"])[:, -1] >= MIN_PROBABILITY))

    return docs.mapInArrow(run, docs.schema)


def label_grade() -> Column:
    """The grade of a labelled document: 0 it insults, 1 civil but poor text, 2 civil and sound.

    Insults come last because they add up: a text with ten is no nearer to a good one.
    """
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality").isNotNull(), F.col("quality") + 1)


def ratings_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").select("doc_id", label_grade().alias("grade"))


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grades of all `documents` by a model of the `labels`."""
    docs = read_table(spark, sf_dir, "documents")
    return grade(docs, fit_grades(docs, ratings_of(spark, sf_dir)))
