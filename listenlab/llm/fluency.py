"""How usual a document's word pairs are: stupid-backoff language-model scores as joins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.llm.words import hash_each, matching_words
from listenlab.sources.tables import read_table

#: What a pair of words that no other text has scores, times its second word's frequency.
BACKOFF = 0.4
#: Bytes of text whose n-grams are counted together before they are shuffled.
BLOCK_BYTES = 8 << 20
#: Bytes of text for each part of the count table. Both only set how finely the work is split.
PART_BYTES = 16 << 20
#: Keys of the n-gram without words, which occurs once a word, and of the start of a text with words.
_ANY, _START = np.uint64(0), np.uint64(1)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word, its text's number and whether it is the first there; and the 64-bit keys of
    all words, followed by those of their pairs with the word before (or the start of the text)."""
    words = matching_words(texts)
    codes, distinct = words.encoded()
    word = hash_each(distinct)[codes]
    opens = np.zeros(len(word), bool)
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    before = np.where(opens, _START, np.roll(word, 1))
    pair = ((before * np.uint64(0x9E3779B97F4A7C15)) ^ word) * np.uint64(0xC2B2AE3D27D4EB4F)
    return words.texts_of(), opens, np.concatenate([word, pair])


def _pack(keys: np.ndarray) -> bytes:
    """Ascending keys as gaps, all first bytes, then all second ones: the shuffle's compression
    removes the high bytes, which are zero."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view(np.uint64).ravel(), dtype=np.uint64)


def _block_counts(parts: int):
    """The n-grams of a block of texts, one row for each part of the count table."""

    def run(block: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks()
        owner, opens, ngrams = _ngrams(texts)
        keys, counts = np.unique(ngrams, return_counts=True)
        keys = np.concatenate([[_ANY, _START], keys])
        counts = np.concatenate([[len(owner), opens.sum()], counts])
        part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        at = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        spans = list(zip(at[:-1], at[1:], strict=True))
        return pa.table({
            "block": pa.array([block["block"][0].as_py()] * len(spans), pa.int64()),
            "part": pa.array(part[at[:-1]]),
            "keys": pa.array([_pack(keys[a:b]) for a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
        })

    return run


def _corpus_counts(part: pa.Table) -> pa.Table:
    """For every n-gram of every block in one part of the count table, its count in the corpus."""
    blocks = [_unpack(k) for k in part["keys"].to_pylist()]
    counts = np.frombuffer(b"".join(part["counts"].to_pylist()), np.int64)
    _, which = np.unique(np.concatenate(blocks), return_inverse=True)
    total = np.bincount(which, weights=counts).astype(np.int64)[which]
    ends = np.cumsum([len(b) for b in blocks])
    return pa.table({
        "block": part["block"], "part": part["part"],
        "counts": pa.array([t.tobytes() for t in np.split(total, ends[:-1])], pa.binary()),
    })


def _block_scores(block: pa.Table, found: pa.Table) -> pa.Table:
    """Number of words and log score of each text of a block, from the counts of its n-grams."""
    owner, opens, ngrams = _ngrams(block["text"].combine_chunks())
    counts = np.frombuffer(b"".join(found.sort_by("part")["counts"].to_pylist()), np.int64)
    words, texts = counts[:2]
    _, which = np.unique(ngrams, return_inverse=True)
    del ngrams
    # What a text repeats of itself doesn't make it usual, so pairs are counted in the other texts.
    _, mine, times = np.unique(np.tile(owner, 2) * len(counts) + which, return_inverse=True, return_counts=True)
    total = counts[2:][which]
    word, pair = np.split(total - times[mine], 2)
    del which, mine, times
    before = np.where(opens, texts - 1, np.roll(word, 1))
    share = np.where(pair > 0, pair / np.maximum(before, 1), BACKOFF * total[: len(word)] / max(words, 1))
    return pa.table({
        "doc_id": block["doc_id"],
        "n_words": pa.array(np.bincount(owner, minlength=len(block))),
        "log_score": pa.array(np.bincount(owner, weights=np.log(share), minlength=len(block))),
    })


def score(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for every doc_id of `docs`.

    The corpus of a text is all other texts of `docs`. A word scores count(pair) / count(word before)
    there if its pair with the word before occurs, else BACKOFF times its share of the words of all
    texts; a text's first word is paired with the start of the text. Texts without words don't count. `log_score` sums the logarithms over the whole text. Words
    are compared in lower case, letters and digits only, by 64-bit hashes.

    Texts are spread over blocks by a hash. Each block's n-grams are counted there first and then
    join the count table, which is partitioned by the n-grams' hashes; so a frequent pair costs
    one entry a block. The counts go back to the blocks, which sum them for each document.

    Rows with the same doc_id are texts of their own, whose scores are added up. A document without words (null, empty)
    has 0 words, score 0 and a null mean. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1))
    texts = texts.withColumn("block", block)
    counted = texts.groupBy("block").applyInArrow(
        _block_counts(size // PART_BYTES + 1), "block long, part long, keys binary, counts binary"
    )
    found = counted.groupBy("part").applyInArrow(_corpus_counts, "block long, part long, counts binary")
    scores = texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _block_scores, "doc_id long, n_words long, log_score double"
    )
    return scores.groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score")
    ).withColumn("mean_log_score", F.try_divide("log_score", "n_words"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all `documents` by the word pairs of all of them."""
    return score(read_table(spark, sf_dir, "documents"))
