"""Benchmark items inside training documents: sketch search, then exact containment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlab.llm.words import by_bytes, matching_words, ngram_hashes
from listenlab.session import ensure_checkpoint_dir
from listenlab.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Shorter items ("True", "none of the above") are found in clean documents too, so they remove none.
REMOVING_WORDS = 8
#: Bits of the filter that every task gets (2 MB), whatever the number of benchmark items.
FILTER_BITS = 1 << 24


def _shingles(texts: DataFrame, key: str, sizes: list[int], bits: np.ndarray | None = None) -> DataFrame:
    """Distinct (key, shingle, hash) of every text for each size, or only those whose hash is in the
    filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            words = matching_words(batch["text"])
            begin, end, owner = map(np.concatenate, zip(*(words.shingles(size) for size in sizes), strict=True))
            hashes = ngram_hashes(words.hashes(), begin, end, max(sizes))
            if bits is not None:
                at = hashes & np.uint64(FILTER_BITS - 1)
                hit = np.flatnonzero(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
                begin, end, owner, hashes = begin[hit], end[hit], owner[hit], hashes[hit]
            once = np.unique(np.stack([owner.astype(np.uint64), hashes]), axis=1, return_index=True)[1]
            begin, end = begin[once], end[once]
            spans = zip(begin.tolist(), end.tolist(), strict=True)
            found = [
                b" ".join(words.data[words.starts[w] : words.ends[w]].tobytes() for w in range(a, b)).decode()
                for a, b in spans
            ]
            yield pa.RecordBatch.from_arrays(
                [batch[key].take(pa.array(owner[once])), pa.array(found, pa.string()), pa.array(hashes[once].view(np.int64))],
                [key, "shingle", "hash"],
            )

    return texts.select(F.col(key).cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"{key} long, shingle string, hash long"
    )


def _filter(shingles: DataFrame) -> np.ndarray:
    """A bitmap of FILTER_BITS bits that has a bit set for each hash."""
    at = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = shingles.groupBy(F.shiftright(at, 5).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST((hash & {FILTER_BITS - 1}) & 31 AS INT))")).alias("bits")
    )
    table = words.toArrow()
    out = np.zeros(FILTER_BITS // 32, "<u4")
    out[table["word"].to_numpy()] = table["bits"].to_numpy().astype(np.uint32)
    return out.view(np.uint8)


def find_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, containment: float = CONTAINMENT
) -> DataFrame:
    """(doc_id, item_id, shared, containment): each item found in each document, however long.

    A document holds an item if at least `containment` of the item's distinct word shingles occur
    in it; words are compared in lower case, letters and digits only. The search compares MinHash
    sketches of the items, partitioned by size: an item of up to n shingles (n a power of two)
    keeps its smallest hashes, those that the fewest items share first, more than a share
    1 - `containment` of n of them. A document that holds the item cannot miss them all, so no item
    escapes. Only pairs that share a sketch hash
    are then checked, on the texts of all shingles.

    An item with fewer words than a shingle has the whole sequence as its only shingle, and is found
    wherever a document has these words in a row. A text without words matches nothing. Items without item_id are left out. Rows with the
    same id count as one text. Empty tables give an empty result. Only the ids and texts are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    by_item = Window.partitionBy("item_id")
    item_shingles = _shingles(items.where("item_id IS NOT NULL"), "item_id", [shingle_words]).distinct()
    item_shingles = (
        item_shingles.withColumn("n", F.count("*").over(by_item))
        .withColumn("items", F.count("*").over(Window.partitionBy("hash")))
        .withColumn("place", F.row_number().over(by_item.orderBy("items", "hash", "shingle")))
        .withColumn("size", F.expr("power(2, ceil(log2(n)))"))
        .withColumn("in_sketch", F.col("place") <= F.floor((1 - F.lit(containment)) * F.col("size") + 1e-9) + 1)
        .drop("place", "size", "items")
        .checkpoint()
    )
    length = F.size(F.split("shingle", " "))
    short = [r[0] for r in item_shingles.select(length).where(length < shingle_words).distinct().collect()]
    hits = _shingles(docs, "doc_id", [shingle_words, *short], _filter(item_shingles)).distinct().checkpoint()
    pairs = candidates(hits, item_shingles).join(item_shingles.select("item_id", "shingle", "n"), "item_id")
    held = hits.select(F.col("doc_id").alias("holder"), F.col("shingle").alias("held"))
    return (
        pairs.join(held, (F.col("shingle") == F.col("held")) & F.col("doc_id").eqNullSafe(F.col("holder")))
        .groupBy("doc_id", "item_id", "n")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= F.lit(containment) * F.col("n") - 1e-9)
        .select("doc_id", "item_id", "shared", (F.col("shared") / F.col("n")).alias("containment"))
    )


def candidates(hits: DataFrame, item_shingles: DataFrame) -> DataFrame:
    """Distinct (doc_id, item_id) of documents that have a hash of the item's sketch."""
    sketches = item_shingles.where("in_sketch").select("item_id", "hash")
    return hits.select("doc_id", "hash").join(sketches, "hash").select("doc_id", "item_id").distinct()


def without_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, containment: float = CONTAINMENT
) -> DataFrame:
    """The rows of `docs` that hold no benchmark item of REMOVING_WORDS words or more."""
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    found = find_items(docs, items.where(F.size(words) >= REMOVING_WORDS), shingle_words, containment).select("doc_id").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in any of the `documents`."""
    return find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
