"""Neighbours, word-pair scores and preference pairs against brute force on small made-up rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from listenlab.llm.fluency import BACKOFF, score
from listenlab.llm.neighbours import TREES, nearest
from listenlab.llm.preferences import format_preferences


def test_neighbours_recall_order_and_odd_vectors(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[100:400] = vectors[100]  # many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>")
    found = defaultdict(dict)
    for r in nearest(table, table.where("vec_id % 50 = 0 OR vec_id > 9000"), k=10).collect():
        found[r.query_id][r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for q, got in found.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(3000) if i != q), key=lambda i: (-round(scores[i], 12), i))[:10]
        assert sorted(got) == list(range(1, 11))
        assert all(got[k][1] == pytest.approx(scores[got[k][0]]) for k in got)
        hits += len({v for v, _ in got.values()} & set(best))
    assert hits / 10 / len(found) >= 0.9
    assert [found[150][k][0] for k in range(1, 11)] == list(range(100, 110))
    assert nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("rows", [2, 30, 500, 5000])
def test_neighbours_of_structureless_vectors_at_every_size(spark, rows):
    vectors = np.random.default_rng(rows).standard_normal((rows, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = range(0, rows, max(1, rows // 100))
    found = defaultdict(set)
    for r in nearest(table, table.where(F.col("vec_id").isin(list(asked)))).collect():
        found[r.query_id].add(r.vec_id)
    due = min(20, rows - 1)
    assert set(found) == set(asked) and all(len(f) == due for f in found.values())
    best = {q: set(np.argsort(-np.where(np.arange(rows) == q, -np.inf, vectors @ vectors[q]))[:due].tolist()) for q in asked}
    assert sum(len(best[q] & found[q]) for q in asked) / due / len(best) >= 0.95


def test_neighbours_are_exact_where_every_row_is_a_candidate(spark):
    vectors = np.random.default_rng(3).integers(-3, 4, (90, 6)).astype(float)  # small integers: many equal scores
    vectors[:, 0] = 5.0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 6), (7, rows[7][1]), (500, [1.0, 2.0]), (501, [2.0, 1.0]), (502, [3.0]), (503, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest(table, table, k=4, candidates=TREES).collect()}
    want = {(500, 1): (501, 4.0), (501, 1): (500, 4.0)}
    for q, scores in enumerate(vectors @ vectors.T):
        best = sorted((i for i in range(90) if i != q), key=lambda i: (-scores[i], i))[:4]
        want |= {(q, place): (i, scores[i]) for place, i in enumerate(best, start=1)}
    assert found == want


def test_scores_match_counted_pairs(spark):
    texts = {1: "The cat, the dog.", 2: "the cat sat", 3: None, 4: "", 5: "unseen words here", 6: "the cat " * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS word")
    words = {i: (t or "").lower().replace(",", "").replace(".", "").split() for i, t in texts.items()}
    single = Counter(w for x in words.values() for w in x)
    pairs = Counter(p for x in words.values() for p in zip([None, *x], x, strict=False))
    total = sum(single.values())
    single[None] = sum(map(bool, words.values()))
    for row in score(docs).collect():
        own = words[row.doc_id]
        mine, once = Counter(zip([None, *own], own, strict=False)), Counter([None, *own])
        want = sum(
            math.log((pairs[a, b] - mine[a, b]) / (single[a] - once[a])) if pairs[a, b] > mine[a, b] else math.log(BACKOFF * single[b] / total)
            for a, b in zip([None, *own], own, strict=False)
        )
        assert row.n_words == len(own) and row.log_score == pytest.approx(want)
    assert score(docs.limit(0)).count() == 0
    more = docs.unionByName(spark.createDataFrame([(100 + k, "") for k in range(9)], "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS word"))
    assert {tuple(r) for r in score(more).where("doc_id < 100").collect()} == {tuple(r) for r in score(docs).collect()}


def test_preferences_share_their_prompt(spark):
    # Chat turns made up for the test.
    start = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?")]
    chosen = [*start, (1, 2, "assistant", "Hi!"), (1, 3, None, None), (2, 0, "user", "same"), (3, 0, "user", "alone"), (None, 0, "user", "x")]
    rejected = [*start, start[0], (1, 2, "assistant", "No."), (2, 0, "user", "same"), (4, 0, "user", "alone")]
    schema = "pair_id long, turn long, role string, text string"
    found = format_preferences(
        spark.createDataFrame(chosen, schema).selectExpr("*", "1 AS part"), spark.createDataFrame(rejected, schema)
    ).orderBy("part", "turn").collect()
    parts = defaultdict(str)
    for r in found:
        parts[r.pair_id, r.part] += r.text
    assert dict(parts) == {
        (1, "prompt"): "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHello?<|im_end|>\n",
        (1, "chosen"): "<|im_start|>assistant\nHi!<|im_end|>\n<|im_start|>user\n<|im_end|>\n",
        (1, "rejected"): "<|im_start|>assistant\nNo.<|im_end|>\n",
    }
    assert [r.text[r.loss_from :] for r in found if r.loss_from] == ["Hi!<|im_end|>\n", "No.<|im_end|>\n"]
