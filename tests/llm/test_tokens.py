"""Encodings against the tokenizers' own libraries."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from listenlab.llm import piece_transducer, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    None, "", " ", " a  b\nc\td ", "a▁b ▁ ▁a", "<s> x </s>", "日本語テキスト 😀 \x00 é́", "a" * 3000, "   lead", "\n\n\n  x",
    "y      z" + " " * 40, "12345 1e9 $$$###",
]


def test_pieces_equal_the_library_and_round_trip(spark):
    path = os.path.join(FOLDER, piece_transducer.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string").selectExpr("*", "0 AS pieces")
    docs = docs.unionByName(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).selectExpr("doc_id + 1000 AS doc_id", "text", "0 AS pieces"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = piece_transducer.encode_and_decode(docs, path).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id]
        assert row.pieces == (None if text is None else library.encode(text))
        assert row.decoded == (None if text is None else text.replace("▁", " "))


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_line_counts_add_up_to_the_whole_document(spark, rule):
    path = os.path.join(FOLDER, token_counts.RANKS_FILE)
    with open(path, "rb") as file:
        encoder, _ = token_counts._encoder(file.read())
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    lines = {}
    for row in token_counts.count_by_line(docs, path, rule).collect():
        lines.setdefault(row.doc_id, {})[row.section] = row
    for i, text in enumerate(t or "" for t in ODD):
        own = [lines[i][k] for k in range(len(lines[i]))]
        pieces = text.split("\n")
        want = [p + "\n" for p in pieces[:-1]] + ([pieces[-1]] if pieces[-1] or not text else [])
        assert [text[r.start_char : r.end_char] for r in own] == want
        assert sum(r.n_tokens for r in own) == len(encoder.encode_ordinary(text))


def test_crossing_tokens_follow_the_rule():
    starts, ends, sections = np.array([0, 2, 9]), np.array([2, 9, 10]), np.array([0, 3, 5])
    assert [token_counts.attribute(starts, ends, sections, r).tolist() for r in token_counts.RULES] == [
        [0, 0, 2], [0, 2, 2], [0, 2, 2]
    ]


def test_null_lists_decode_to_null():
    with open(os.path.join(FOLDER, piece_transducer.MODEL_FILE), "rb") as file:
        transducer = piece_transducer.compiled(file.read())
    assert transducer.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [None, ""]
