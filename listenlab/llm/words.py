"""Words of whole Arrow text columns as numpy positions, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: ASCII characters that are no letters or digits, which split words in matching and scoring.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
LOWER_ASCII = bytes.maketrans(_UPPER, _LOWER)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of several texts. Word i is `data[starts[i]:ends[i]]`; text t has the words from
    `first[t]` to `first[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def texts_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def joined(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The words with a single space after each, and their starts and ends in there."""
        lengths = self.ends - self.starts
        starts = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1].astype(np.int64)
        out = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
        inside = np.ones(len(out), bool)
        inside[starts + lengths] = False
        out[inside] = self._packed()
        return out.tobytes(), starts, starts + lengths

    def _packed(self) -> np.ndarray:
        delta = np.zeros(len(self.data) + 1, np.int8)
        delta[self.starts] = 1
        delta[self.ends] -= 1
        return self.data[np.cumsum(delta[:-1], dtype=np.int8).view(bool)]

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """A code for each word, and the distinct words (binary) in the order of their codes."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int64)
        packed = np.ascontiguousarray(self._packed())
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        ).dictionary_encode()
        return words.indices.to_numpy(zero_copy_only=False), words.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        codes, words = self.encoded()
        return hash_each(words)[codes]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end word and text of every run of `size` words.

        A text with fewer words has one shingle, the whole sequence; one without words has none.
        """
        counts = np.diff(self.first)
        n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        texts = np.repeat(np.arange(len(counts)), n)
        begin = np.arange(n.sum()) + np.repeat(self.first[:-1] - np.concatenate([[0], np.cumsum(n)])[:-1], n)
        return begin, np.minimum(begin + size, self.first[texts + 1]), texts


def hash_each(words: pa.Array) -> np.ndarray:
    """64-bit hashes of distinct words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of word runs from the hashes of their words; order and length count."""
    out = (end - begin).astype(np.uint64)
    last = len(words) - 1
    for k in range(size):
        at = begin + k
        mixed = (out ^ words[np.minimum(at, last)]) * _MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        out = np.where(at < end, mixed, out)
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, separators: bytes, translate: bytes | None = None) -> Words:
    """Words of each text: runs of bytes other than `separators`, after a byte translation."""
    data, offsets = text_bytes(column)
    if translate:
        data = np.frombuffer(translate, np.uint8)[data]
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    after = edge.copy()
    after[1:] |= ~inside
    before = edge.copy()
    before[:-1] |= ~inside
    starts = np.flatnonzero(inside & after[:-1])
    ends = np.flatnonzero(inside & before[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def matching_words(column: pa.Array) -> Words:
    """Words for matching texts: lower case, letters, marks and digits of any script only."""
    lower = pc.utf8_lower(column.cast(pa.large_string()))
    return split_words(pc.replace_substring_regex(lower, r"[^\x00-\x7F\pL\pM\pN]+", " "), PUNCTUATION)


def by_bytes(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most `most` bytes of text each, or one row if it is longer."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < len(lengths):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + most, side="right")))
            yield batch.slice(at, to - at)
            at = to
        pa.default_memory_pool().release_unused()  # several tasks share an executor's memory
