"""Spelling variants against a comparison of all pairs of small made-up words."""

import random
import re
from collections import Counter

from listenlab.llm.spelling import near_words, spelling_variants


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def _texts():
    chance = random.Random(5)
    words = ["".join(chance.choice("abÉé") for _ in range(chance.randint(5, 10))) for _ in range(150)]
    counts = {w: chance.choice([1, 2, 3, 25, 300]) for w in words}
    counts |= {"aaabbbéé": 300, "aaabbbééa": 25, "aaabbbééab": 2}  # a chain of forms
    drawn = [w for w, n in counts.items() for _ in range(n)]
    chance.shuffle(drawn)
    odd = [None, "", "12 -- 34", "Straßen_STRASSEN", "x" * 5000, "the Ωmega" * 3]
    return odd + [chance.choice([" ", "0", "\n", "ł"]).join(drawn[i : i + 40]) for i in range(0, len(drawn), 40)]


def test_variants_match_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    counts = Counter(_lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in counts if _near(v, w)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    forms = {w: f for w, f in best.items() if counts[f] >= 10 * counts[w]}
    want = {}
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        want[w] = (forms.get(w), root, n, len(near[w]), counts.get(forms.get(w)))
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert got == want
    assert any(forms.get(f) for f in forms.values())
    assert spelling_variants(docs.limit(0)).count() == 0


def test_large_groups_are_searched_in_parts(spark):
    words = [(f"prefix{a}{b}{c}", 10 * a + b) for a in range(9) for b in range(9) for c in "xyz"]
    table = spark.createDataFrame(words, "word string, n long")
    whole, parts = ({tuple(r) for r in near_words(table, per_index=n).collect()} for n in (4096, 10))
    assert whole == parts and len(whole) == len(words)
