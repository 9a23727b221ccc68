"""Licence notices in documents: word runs shared with known texts, lined up by their offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlab.sources.tables import read_table

RUN_WORDS = 3
#: Short phrases count only where all their words stand in a row.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Sentences of well-known licences and their notices, which are often cited with small changes.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                 "in compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]
#: A notice is found where this share of its word runs occurs in order.
COVERAGE = 0.7
#: Inserted or left-out words that a notice may have between two of its parts.
MAX_SHIFT = 5
_TEXT = ["doc_id", "text_hash", "n_words"]


def words_of(text: Column) -> Column:
    """The words of a text: A-Z in lower case, ASCII other than letters and digits between them."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_runs(texts: DataFrame) -> DataFrame:
    """The table with a row for each run of RUN_WORDS words in `words`, instead of these: `run`, its
    hash, and the place of its first word. A text with fewer words keeps one row, with nulls."""
    words, names = F.col("words"), [f"w{k}" for k in range(RUN_WORDS)]
    count = F.greatest(F.size(words) - (RUN_WORDS - 1), F.lit(0))
    shifted = [F.slice(words, k + 1, count).alias(name) for k, name in enumerate(names)]
    others = [c for c in texts.columns if c != "words"]
    runs = texts.select(*others, F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "run"))
    return runs.withColumn("hash", F.xxhash64(*[F.col("run")[name] for name in names]))


def notice_runs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Each word run of the given (label, text) pairs: its place as a bit, and the bits of its whole text."""
    rows = [(k, label, text, k < len(phrases)) for k, (label, text) in enumerate([*phrases, *notices])]
    texts = spark.createDataFrame(rows, "notice int, label string, text string, is_phrase boolean")
    texts = texts.withColumn("words", words_of(F.col("text"))).withColumn("length", F.size("words")).drop("text")
    if texts.where(~F.col("length").between(RUN_WORDS, RUN_WORDS + 62)).count():
        raise ValueError(f"a phrase or notice needs {RUN_WORDS} to {RUN_WORDS + 62} words")
    bits = texts.withColumn("parts", F.col("length") - (RUN_WORDS - 1))
    return word_runs(bits).selectExpr("*", "place AS at", "shiftleft(1L, place) AS bit").drop("place")


def find_licenses(
    docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES
) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) of whole texts.

    Every run of three words is looked up among those of the (label, text) pairs. Hits of one notice
    whose place in the document lies equally far from their place in the notice are on one diagonal.
    A phrase stands where a diagonal has all of its runs: `n_base` counts these places, and
    `first_word` and `last_word` are the first and last of them (words count from 0; null if there
    are none). A notice may be changed a little: diagonals up to MAX_SHIFT words apart are merged, and
    it is found if they hold COVERAGE of its runs within about its own length. `base_labels` are those
    of phrases, `labels` those of both, sorted and comma-joined (empty if there are none). `score` is
    the greatest share of any phrase or notice that was seen, 0 if there is nothing.

    Null and empty texts have no words. Rows that are equal in doc_id and text give one row. An empty
    table gives an empty result. Only doc_id and text are read.
    """
    known = notice_runs(docs.sparkSession, phrases, notices)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    runs = word_runs(texts.withColumn("n_words", F.size("words").cast("long")))
    hits = (
        runs.join(F.broadcast(known), ["hash", "run"], "left")  # a few hundred rows, whatever the documents
        .where("notice IS NOT NULL OR place IS NULL OR place = 0")  # each text keeps a row
        .withColumn("diagonal", F.col("place") - F.col("at"))
        .groupBy(*_TEXT, "notice", "label", "is_phrase", "length", "parts", "diagonal")
        .agg(F.bit_or("bit").alias("bits"), F.min("place").alias("begin"), F.max("place").alias("end"))
    )
    along = Window.partitionBy(*_TEXT, "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along)
    is_new = F.col("is_phrase") | F.coalesce(apart > MAX_SHIFT, F.lit(True))
    spans = (
        hits.withColumn("is_new", is_new.cast("int"))
        .withColumn("span", F.sum("is_new").over(along))
        .groupBy(*_TEXT, "notice", "label", "is_phrase", "length", "parts", "span")
        .agg(F.bit_or("bits").alias("bits"), F.min("begin").alias("begin"), F.max("end").alias("end"))
        .withColumn("share", F.bit_count("bits") / F.col("parts"))
        .withColumn("is_base", F.col("is_phrase") & (F.col("share") == 1))
        .withColumn("is_close", F.col("end") - F.col("begin") < F.col("length") + 2 * MAX_SHIFT)
        .withColumn("is_found", F.col("is_base") | (~F.col("is_phrase") & F.col("is_close") & (F.col("share") >= COVERAGE)))
    )
    place = F.when(F.col("is_base"), F.col("begin").cast("long"))
    labels = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(F.col(found), F.col("label")))), ",")
    return spans.groupBy(*_TEXT).agg(
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        labels("is_base").alias("base_labels"),
        labels("is_found").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("text_hash")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices and phrases in all `documents`."""
    return find_licenses(read_table(spark, sf_dir, "documents"))
