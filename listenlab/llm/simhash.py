"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.llm.components import connected_components, shuffled
from listenlab.llm.words import LOWER_ASCII, WHITE_SPACE, by_bytes, split_words
from listenlab.session import ensure_checkpoint_dir
from listenlab.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_AT_ONCE = 1 << 16
_KEY = "__id_text"


def fingerprints_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The unsigned 64-bit SimHash of each text; zero for a text without words."""
    words = split_words(texts, WHITE_SPACE, LOWER_ASCII)
    joined, starts, ends = words.joined()
    begin, end, owner = words.shingles(shingle_words)
    counts = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(begin), _AT_ONCE):
        part = slice(at, at + _AT_ONCE)
        spans = zip(starts[begin[part]].tolist(), ends[end[part] - 1].tolist(), strict=True)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans), "<u8", len(begin[part])
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        edges = np.flatnonzero(np.diff(owner[part], prepend=-1))
        counts[owner[part][edges]] += np.add.reduceat(bits, edges, axis=0, dtype=np.int32)
    total = np.bincount(owner, minlength=len(texts))
    majority = 2 * counts > total[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) for every row of `docs`, over the whole text. A null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            found = fingerprints_of(batch["text"], shingle_words).view("<i8")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, simhash long"
    )


def bit_counts(fingerprint: str) -> str:
    """SQL: how many bits are set in each of 16 four-bit segments, packed as 16 four-bit numbers."""
    return "(" + " + ".join(f"(shiftrightunsigned({fingerprint}, {k}) & {0x1111111111111111}L)" for k in range(4)) + ")"


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct `simhash` values at `max_bits` (0 to 2) or fewer bits.

    Every fingerprint is a point: its number of set bits in each of 16 segments. Flipping a bit
    moves the point by one, so the Manhattan distance of two points is at most the number of
    differing bits, and two fingerprints within two bits meet in a grid cell at one step or less
    from either. Fingerprints that are alone in all of their cells go. For the others, each cell
    is searched exactly: two fingerprints are within two bits if and only if one value is at most
    one bit from both, and such a value lies in the cell where they meet. At most 65 fingerprints
    surround a value; they are tied to the smallest of them, so no group yields all its pairs.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    point = bit_counts("simhash")
    cells = (
        fingerprints.selectExpr("simhash", f"{point} AS point", "explode(sequence(-1, 31)) AS k")
        .selectExpr("*", "greatest(k, 0) DIV 2 * 4 AS shift", "CASE WHEN k < 0 THEN 0 WHEN k % 2 = 0 THEN 1 ELSE -1 END AS step")
        # A segment of four bits has no fewer than none and no more than four bits set.
        .where("(shiftrightunsigned(point, shift) & 15) + step BETWEEN 0 AND 4")
        .selectExpr("simhash", "shift", "step", "point + step * shiftleft(1L, shift) AS cell")
    )
    shared = cells.groupBy("cell").count().where("count > 1").select("cell")
    middles = f"""CASE WHEN step = 0 THEN array(named_struct('value', simhash, 'bits', 0))
        ELSE filter(
            transform(sequence(0, 3), k -> named_struct('value', simhash ^ shiftleft(1L, shift + k), 'bits', 1)),
            x -> {bit_counts("x.value")} = cell) END"""
    around = (
        cells.join(shuffled(shared), "cell")
        .selectExpr("simhash", f"explode({middles}) AS middle")
        .groupBy("middle.value")
        .agg(F.sort_array(F.collect_set(F.struct("middle.bits", "simhash"))).alias("near"))
        .where("size(near) > 1")
    )
    return (
        around.selectExpr("near[0] AS hub", "explode(slice(near, 2, 64)) AS other")
        .where(F.col("hub.bits") + F.col("other.bits") <= max_bits)
        .select(F.col("hub.simhash").alias("a"), F.col("other.simhash").alias("b"))
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, simhash, component_id) for every row of `docs` (doc_id, text).

    Documents link when their fingerprints differ in at most `max_bits` bits; `component_id` is
    the smallest doc_id that links lead to, the document's own included. Texts without words
    (null, empty or white space) have fingerprint zero and link like any other. Repeated rows come
    back as often as they came; a null doc_id is no candidate for the smallest. An empty table
    gives an empty result. Only doc_id and text are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = simhash(docs, shingle_words).checkpoint()
    values = signed.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(values, max_bits)).withColumnRenamed("node", "simhash")
    rooted = values.join(shuffled(roots), "simhash", "left").withColumn("root", F.coalesce("root", "simhash")).checkpoint()
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(shuffled(groups), "root").select("simhash", "component_id")
    return signed.join(shuffled(components), "simhash").select("doc_id", "simhash", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each group the smallest doc_id stays, once."""
    found = near_duplicates(docs, shingle_words, max_bits)
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    kept = found.where("doc_id = component_id OR component_id IS NULL").select(key.alias(_KEY)).distinct()
    # Both steps go by the same column, so that texts are shuffled once.
    return docs.withColumn(_KEY, key).join(shuffled(kept), _KEY, "left_semi").dropDuplicates([_KEY]).drop(_KEY)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicates among all `documents`: fingerprint and group of each."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
