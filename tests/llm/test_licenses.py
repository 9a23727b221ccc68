"""Licence notices in small made-up documents, and phrase places against a plain search."""

import random
import re

import pytest

from listenlab.llm.licenses import NOTICES, PHRASES, find_licenses


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _places(text):
    words = _words(text)
    for label, phrase in PHRASES:
        phrase = phrase.split()
        yield from ((k, label) for k in range(len(words)) if words[k : k + len(phrase)] == phrase)


def test_phrases_match_a_plain_search(spark):
    chance = random.Random(4)
    parts = "under the mit license MIT apache License version 2 cc BY nc É – cc-by-nc".split(" ")
    texts = [None, "", "mit", "cc by", "CC BY-NC", "under the mit license " * 4000, "x" * 100_000]
    texts += [chance.choice([" ", ", ", "\n"]).join(chance.choices(parts, k=60)) for _ in range(200)]
    texts += ["Released under the MIT License. Apache License, Version 2.0; under the MITÉ license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS place", "'x' AS words")
    rows = find_licenses(docs.unionByName(docs.limit(20))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = sorted(_places(texts[row.doc_id]))
        starts = [k for k, _ in found]
        assert row.n_words == len(_words(texts[row.doc_id])) and row.n_base == len(found)
        assert (row.first_word, row.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""}
        assert 0 <= row.score <= 1 and (row.score == 1 or not found)
    assert find_licenses(docs.limit(0)).count() == 0


def test_notices_are_found_with_small_changes_only(spark):
    filler = "some other words of a page about the software and its many users "
    texts, want = [], []
    for label, notice in NOTICES:
        words = notice.split()
        changed = [*words[: len(words) // 2], "quite", *words[len(words) // 2 :]]
        texts += [filler + " ".join(changed) + filler, " ".join(words[: len(words) // 3]), " ".join(sorted(words))]
        want += [{label}, set(), set()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: set(r.labels.split(",")) - {""} for r in find_licenses(docs, phrases=[]).collect()}
    assert all(want[i] <= got[i] for i in got)
    assert not any(got[i] for i in got if not want[i])


def test_a_phrase_shorter_than_a_run_is_refused(spark):
    with pytest.raises(ValueError):
        find_licenses(spark.createDataFrame([(1, "x")], "doc_id long, text string"), phrases=[("x", "two words")])
