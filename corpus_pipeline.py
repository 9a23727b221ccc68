"""From raw documents to clean, encoded training text, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from listenlab.llm import contamination, language, piece_transducer, quality, simhash
from listenlab.session import new_work_dir
from listenlab.sources.tables import read_table


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are sound and civil by a model of the rated ones. Null and empty texts are graded
    as texts without words; if nothing is rated, all documents stay."""
    return quality.select(docs, quality.fit_grades(docs, quality.ratings_of(spark, sf_dir)))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told from their text; those without a letter, null and empty
    texts among them, go."""
    return language.with_language(docs, language.fit_languages(docs.where(~language.held_out())))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id. Texts without words
    are duplicates of each other."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=2)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark; null and empty texts hold none."""
    return contamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document, with the text that they spell: nulls for a null text, no pieces for
    an empty one."""
    return piece_transducer.encode_and_decode(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], piece_transducer.MODEL_FILE)
    )


STAGES = [
    ("quality", good_text),
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark", no_benchmarks),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`. Each stage's result is kept as Parquet in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
