"""Near-duplicate groups against a brute-force search over all pairs of small made-up texts."""

import random
import re

from xxhash import xxh64_intdigest

from listenlab.llm.components import connected_components
from listenlab.llm.simhash import keep_one, links, near_duplicates


def _fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    while True:
        after = {n: min([group[n], *(group[m] for m in nodes if linked(n, m))]) for n in nodes}
        if after == group:
            return group
        group = after


def _texts():
    chance = random.Random(3)
    words = [f"word{k}É" for k in range(60)]
    texts = [None, "", " \t\n", "One", "one", "two words", "Two\twords", "ß" * 3000]
    for _ in range(12):
        long = [chance.choice(words) for _ in range(400)]
        texts.append(" ".join(long))
        for _ in range(4):
            long = list(long)
            long[chance.randrange(400)] = "changed"
            texts.append("\n".join(long))
    return texts


def test_groups_match_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(7 * i % 997, t, i) for i, t in enumerate(texts)], "doc_id long, text string, simhash int")
    got = {r.doc_id: (r.simhash % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    prints = {7 * i % 997: _fingerprint(t) for i, t in enumerate(texts)}
    want = _smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(texts)
    kept = keep_one(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_fewer_bits_and_empty_table(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = dict(enumerate(map(_fingerprint, texts)))
    for bits in (0, 1):
        want = _smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= bits)
        assert {r.doc_id: r.component_id for r in near_duplicates(docs, max_bits=bits).collect()} == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.root, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 140)), [300, 301]]


def test_fingerprints_are_joined_without_the_driver(spark):
    joined = links(spark.range(200).withColumnRenamed("id", "simhash"))
    assert joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
