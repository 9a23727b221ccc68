"""Spelling variants: words one letter apart, with the usual form of each rare one."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlab.llm.words import LOWER_ASCII, by_bytes, split_words, text_bytes
from listenlab.session import ensure_checkpoint_dir

MIN_LETTERS = 7
MIN_COUNT = 2
#: A word is taken for a variant of a near one that is at least this many times as frequent.
RATIO = 10
#: Words in one position index. Larger groups are searched index by index.
WORDS_PER_INDEX = 4096


class PositionIndex:
    """For each position and letter, the set of words that have it there, as the bits of an integer."""

    def __init__(self, words: list[str]) -> None:
        self._all = (1 << len(words)) - 1
        self._at: dict[tuple[int, str], int] = defaultdict(int)
        self._of_length: dict[int, int] = defaultdict(int)
        for k, word in enumerate(words):
            self._of_length[len(word)] |= 1 << k
            for at in enumerate(word):
                self._at[at] |= 1 << k

    def near(self, word: str, beyond: int | None = None, replacing: bool = True) -> int:
        """The words that become `word` by one inserted, deleted or, if `replacing`, replaced letter.

        With `beyond`, those that share the first `beyond` letters with it are left out.

        Letter by letter, `exact` holds the words without an error so far; `replaced`, `longer` and
        `shorter` those with one error, which compare at the same, the next and the previous position.
        """
        at, exact = self._at.get, self._all
        replaced = longer = shorter = known = 0
        for i, letter in enumerate(word):
            if i == beyond:
                known = exact
            here = at((i, letter), 0)
            longer = (longer | exact) & at((i + 1, letter), 0)
            shorter = (shorter & at((i - 1, letter), 0)) | exact
            replaced = (replaced & here) | exact
            exact &= here
        if len(word) == beyond:
            known = exact
        size, of_length = len(word), self._of_length.get
        found = replaced & ~exact & of_length(size, 0) if replacing else 0
        found |= (longer | exact) & of_length(size + 1, 0)
        found |= shorter & of_length(size - 1, 0)
        return found & ~known


def only_letters(texts: pa.Array) -> pa.Array:
    """The texts in UTF-8 with a space for each byte that is no part of a letter A-Z, a-z or À-ÿ."""
    data, offsets = text_bytes(texts)
    first = data == 0xC3  # the letters À-ÿ, and no others, start with this byte
    letter = first.copy()
    letter[1:] |= first[:-1]
    letter |= (data | 32 >= ord("a")) & (data | 32 <= ord("z"))
    spaced = np.where(letter, data, np.uint8(32))
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each run of letters (A-Z, a-z, À-ÿ) occurs; only A-Z are lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, most=1 << 22):
            codes, words = split_words(only_letters(batch["text"]), b" ", LOWER_ASCII).encoded()
            counts = np.bincount(codes, minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([words.cast(pa.large_string()).cast(pa.string()), pa.array(counts)], ["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _halves(words: DataFrame, min_letters: int) -> DataFrame:
    """(key, rest, beyond, is_shorter, word, n): two words one letter apart share a key, and their
    rests are one letter apart as well.

    The shorter of them has s letters. Either both begin with the same s // 2 letters, or both end
    with the same others, so a word has a key for each end and each s that it can be part of. Two
    words of s + 1 letters meet under s + 1.
    """
    size, half = F.length("word"), F.floor(F.col("s") / 2).cast("int")
    begins = F.struct(
        F.concat_ws(" ", "s", F.lit("begin"), F.substring("word", F.lit(1), half)).alias("key"),
        F.substring("word", half + 1, size).alias("rest"),
        F.lit(None).cast("int").alias("beyond"),
    )
    kept = size - (F.col("s") - half)
    ends = F.struct(
        F.concat_ws(" ", "s", F.lit("end"), F.substring("word", kept + 1, size)).alias("key"),
        F.substring("word", F.lit(1), kept).alias("rest"),
        half.alias("beyond"),  # words that also begin alike have met under that key
    )
    return (
        words.select("word", "n", F.explode(F.array(size - 1, size)).alias("s"))
        .where(F.col("s") >= min_letters)
        .select("word", "n", (size == F.col("s")).alias("is_shorter"), F.inline(F.array(begins, ends)))
    )


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS, per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """(word, n_near, near_n, near): how many words of (word, n) are one letter from each word, and
    the most frequent of them, ties to the smallest. Words without any are left out."""
    halves = _halves(words, min_letters)
    large = halves.groupBy("key").count().where(F.col("count") > per_index)
    parts = F.coalesce(F.ceil(F.col("count") / per_index), F.lit(1)).cast("int")
    # Searches take long for the few bytes that they read, so Spark is not to join their partitions.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Every word of a group asks each of its indexes, and is itself in one of them.
    asked = (
        halves.join(large, "key", "left")
        .withColumn("home", F.pmod(F.xxhash64("word"), parts).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("guest", F.col("home") != F.col("part"))
        .select("key", "part", "guest", "n", "word", "rest", "beyond", "is_shorter")
        .repartition(tasks, "key", "part")
        .sortWithinPartitions("key", "part", "guest", F.desc("n"), "word")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        schema = pa.schema({"word": pa.string(), "n_near": pa.int64(), "near_n": pa.int64(), "near": pa.string()})
        found: list[dict] = []
        for _, group in groupby(rows, itemgetter(0, 1)):
            members, index = [], None
            for guest, asking in groupby(group, itemgetter(2)):
                if not guest:
                    members = asking = list(asking)
                    if len(members) == 1:
                        continue
                if not members:
                    break
                index = index or PositionIndex([m[5] for m in members])
                for *_, word, rest, beyond, is_shorter in asking:
                    near = index.near(rest, beyond, is_shorter)
                    if near:
                        # Members come most frequent first, so the lowest bit is the best.
                        best = members[(near & -near).bit_length() - 1]
                        found.append({"word": word, "n_near": near.bit_count(), "near_n": best[3], "near": best[4]})
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (
        asked.mapInArrow(search, "word string, n_near long, near_n long, near string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at each word of (word, form) ends.

    Each pass doubles the steps behind every row, and a form is far more frequent than its word, so
    a few passes do.
    """
    ensure_checkpoint_dir(forms.sparkSession)
    chains = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = chains.join(onward, "root", "left").checkpoint()
        chains = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further IS NOT NULL").isEmpty():
            return chains


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word of the whole texts.

    Words are runs of letters (A-Z, a-z, À-ÿ) with A-Z in lower case, at least `min_letters` long
    and found `min_count` times in all. `n_near` counts the words that differ by one inserted,
    deleted or replaced letter. The most frequent of them (ties: the smallest) is the word's `form`
    if it occurs at least `ratio` times as often; otherwise `form` and `form_n` are null. `root` is
    the end of the chain of forms, or the word itself. Null and empty texts have no words, repeated
    rows count as often as they come, and an empty table gives an empty result. Only `text` is read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).checkpoint()
    is_form = F.col("near_n") >= ratio * F.col("n")
    known = (
        words.join(near_words(words, min_letters), "word", "left")
        .select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        )
        .checkpoint()
    )
    roots = last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
