"""How many tokens each section of a document takes, from one encoding of the whole document."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.llm.words import by_bytes, text_bytes
from listenlab.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's makers split text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Which section gets a token that lies in several: that of its first or last character, or the
#: one with most of its characters (the first of equals).
RULES = ("first", "last", "most")


@lru_cache(2)
def _encoder(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the number of bytes of each token."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def attribute(
    token_starts: np.ndarray, token_ends: np.ndarray, sections: np.ndarray, rule: str = "most"
) -> np.ndarray:
    """The section of each token. Sections follow one another and begin at `sections`, rising."""
    first = np.searchsorted(sections, token_starts, side="right") - 1
    last = np.searchsorted(sections, token_ends - 1, side="right") - 1
    if rule != "most":
        return {"first": first, "last": last}[rule]
    bounds, best = np.append(sections, token_ends[-1:]), first.copy()
    for t in np.flatnonzero(first != last):
        held = np.arange(first[t], last[t] + 1)
        share = np.minimum(bounds[held + 1], token_ends[t]) - np.maximum(bounds[held], token_starts[t])
        best[t] = held[share.argmax()]
    return best


def count_by_line(docs: DataFrame, ranks_path: str, rule: str = "most") -> DataFrame:
    """(doc_id, section, start_char, end_char, n_tokens): the tokens of each line of each document.

    A line ends with its line feed. Every document is encoded once, as a whole, and each token's
    character span is joined to the lines; one that crosses a border counts for one line only, by
    `rule` (one of RULES), so the counts add up to the document's own. A null or empty text has one
    empty section without tokens. Rows with the same doc_id are counted apart, in rows of their
    own. Only doc_id and text are read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = _encoder(ranks)
        for batch in by_bytes(batches):
            data, offsets = text_bytes(batch["text"])
            begins = (data & 0xC0) != 0x80
            chars = np.append(np.cumsum(begins) - 1, begins.sum())
            ids = [np.array(encoder.encode_ordinary(t), np.int64) for t in batch["text"].to_pylist() if t]
            ends = np.cumsum(lengths[np.concatenate(ids)] if ids else np.empty(0, np.int64))
            # A token may begin or end inside a character; its span takes the whole character.
            token_starts = chars[np.append(0, ends)[:-1]]
            token_ends = chars[ends - 1] + 1
            text_at = chars[offsets]
            line_at = chars[np.flatnonzero(data == 10) + 1]
            sections = np.union1d(text_at[:-1][np.diff(offsets) > 0], np.setdiff1d(line_at, text_at[-1:]))
            counts = np.bincount(attribute(token_starts, token_ends, sections, rule), minlength=len(sections))
            # Empty texts share their place with the text after them, so their rows are added last.
            filled, empty = np.flatnonzero(np.diff(offsets)), np.flatnonzero(np.diff(offsets) == 0)
            owner = filled[np.searchsorted(text_at[filled], sections, side="right") - 1]
            own_first = np.searchsorted(sections, text_at[owner])
            until = np.append(sections, text_at[-1:])[1:]
            none = np.zeros(len(empty), np.int64)
            columns = [np.arange(len(sections)) - own_first, sections - text_at[owner], until - text_at[owner], counts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(np.concatenate([owner, empty])))]
                + [pa.array(np.concatenate([c, none]).astype(np.int64)) for c in columns],
                ["doc_id", "section", "start_char", "end_char", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, section long, start_char long, end_char long, n_tokens long"
    )


def document_line_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens by line of all `documents`, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return count_by_line(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
