"""The distributed Merkle tree against a plain recursive one over small made-up rows."""

from hashlib import sha256

from listenlab.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root of the nodes, and each one's siblings on the way to it."""
    ways = [[] for _ in nodes]
    members = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    ways[leaf] += [nodes[j] for j in run if j != k]
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        nodes = [_hash(nodes[k] for k in run) for run in runs]
    return nodes[0], ways


def _leaf(row):
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def _expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(r for r in rows if r[2] == lang)
        trees[lang] = (own, *_tree([_leaf(r) for r in own]))
    root, upper = _tree([trees[lang][1] for lang in langs])
    return {
        row[0]: (_leaf(row), subroot, root, _hash(way + above))
        for (own, subroot, ways), above in zip(trees.values(), upper, strict=True)
        for row, way in zip(own, ways, strict=True)
    }


def _rows(sizes):
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    texts = [None, "", "Ünï", "Long" * 5000, "plain"]
    return [(7 * k % 100_003, "s" if k % 3 else None, lang, k, texts[k % 5] if k % 7 else f"T{k}") for k, lang in enumerate(langs)]


def test_proofs_match_a_plain_tree(spark):
    # One leaf, full runs, a lone last node, and more leaves than a block or two levels of blocks hold.
    rows = _rows({None: 1, "": 8, "de": 9, "en": 4700, "es": 64, "É": 513, "zz": 2})
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS position", "'x' AS branch", "2 AS node").repartition(7)
    changed = docs.selectExpr("doc_id", "source", "lang", "n_chars", "CASE WHEN doc_id % 2 = 0 THEN lower(text) ELSE text END AS text")
    found = m.manifest(docs, changed.where("doc_id <> 7")).collect()
    want = _expected(rows)
    assert {r.doc_id: tuple(r)[1:5] for r in found} == want and len(found) == len(rows)
    texts = {r[0]: r[4] for r in rows}
    for r in found:
        text = texts[r.doc_id] or ""
        same = r.doc_id % 2 or text == text.lower()
        assert r.verified == (r.folded_root == r.root) == bool(same and r.doc_id != 7)
        assert (r.folded_root is None) == (r.doc_id == 7)


def test_small_and_odd_tables(spark):
    one = [(5, None, None, None, None)]
    found = m.manifest(spark.createDataFrame(one, SCHEMA)).collect()
    assert [tuple(r)[1:5] for r in found] == [_expected(one)[5]] and found[0].verified
    repeated = spark.createDataFrame(_rows({"en": 20}) * 3, SCHEMA)
    assert m.manifest(repeated).where("verified").count() == 60
    assert m.manifest(repeated.limit(0)).count() == 0


def test_blocks_of_blocks(spark):
    nodes = [_hash([str(k)]) for k in range(700)]
    table = spark.createDataFrame([("b", k, 700, n) for k, n in enumerate(nodes)], "branch string, position long, count long, node string")
    root, ways = _tree(nodes)
    for row in m.witnesses(table, levels=1).collect():
        assert row.root == root and "".join(s.left + s.right for s in row.steps) == "".join(ways[row.position])
