"""Benchmark items inside documents, on small made-up texts."""

import random

from listenlab.llm.contamination import candidates, find_items, without_items

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards quietly boil a pot of green tea today"
FILLER = " ".join(f"filler{k}" for k in range(20_000))


def test_items_are_found_by_exact_containment(spark):
    words = ITEM.split()
    changed = " ".join([*words[:-1], "tomorrow"])  # loses 1 of 16 shingles
    half = " ".join(words[:12])
    docs = [
        (1, f"{FILLER} {ITEM.upper()}! {FILLER}"), (2, changed), (3, half), (4, None), (5, ""), (6, "quick brown"),
        (7, f"x {ITEM.replace(' ', chr(10))}"), (7, ITEM), (8, "a b"), (None, ITEM),
    ]
    items = [(10, ITEM), (10, ITEM), (11, "a b"), (12, None), (None, "x"), (13, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS item_id")
    items = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id")
    found = {(r.doc_id, r.item_id): r.containment for r in find_items(docs, items).collect()}
    assert found == {(1, 10): 1.0, (2, 10): 15 / 16, (7, 10): 1.0, (8, 11): 1.0, (None, 10): 1.0}
    clean = without_items(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 8]  # two words remove nothing
    assert find_items(docs, items.limit(0)).count() == 0 == find_items(docs.limit(0), items).count()


def test_only_pairs_that_share_a_sketch_hash_are_candidates(spark):
    items = spark.createDataFrame([(1, 5, True), (1, 6, False), (2, 6, True)], "item_id long, hash long, in_sketch boolean")
    hits = spark.createDataFrame([(7, 5), (7, 5), (8, 6), (None, 5), (9, 4)], "doc_id long, hash long")
    found = {tuple(r) for r in candidates(hits, items).collect()}
    assert found == {(7, 1), (8, 2), (None, 1)}


def test_items_shorter_than_a_shingle_are_found_inside_documents(spark):
    docs = [(1, f"{FILLER} Green, tea! {FILLER}"), (2, "tea green"), (3, "green tea"), (4, "greens tea"), (5, "so it is so")]
    items = spark.createDataFrame([(1, "green tea"), (2, "is"), (3, "it is so now")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert found == {(1, 1), (3, 1), (5, 2)}


def test_typographic_copies_are_found_and_short_items_remove_nothing(spark):
    typographic = "“The quick—brown fox’ jumps… over\u00a0the lazy dog” – while seven wizards quietly boil a pot of green tea today"
    docs = spark.createDataFrame([(1, typographic), (2, "It is true. None of the above is."), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, "True"), (3, "None of the above"), (4, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in find_items(docs, items).collect()}
    assert found == {(1, 1): 1.0, (2, 2): 1.0, (2, 3): 1.0}
    assert sorted(r.doc_id for r in without_items(docs, items).collect()) == [2, 3]


def test_random_texts_match_a_plain_search(spark):
    chance = random.Random(9)
    text = lambda n: [chance.choice("abcdefgh") for _ in range(n)]
    items = {k: text(chance.randint(1, 30)) for k in range(40)}
    common = text(6)  # many items share a phrase
    items |= {40 + k: common + text(8) for k in range(20)}
    docs = {}
    for k in range(60):
        item = list(chance.choice(list(items.values())))
        if chance.random() < 0.5:
            item[chance.randrange(len(item))] = "x"
        docs[k] = text(chance.randint(0, 40)) + item + text(20)
    runs = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    want = set()
    for i, item in items.items():
        own = runs(item, min(5, len(item)))
        want |= {(d, i) for d, words in docs.items() if len(own & runs(words, min(5, len(item)))) >= 0.8 * len(own) - 1e-9}
    table = lambda rows, key: spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], f"{key} long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(table(docs, "doc_id"), table(items, "item_id")).collect()} == want
