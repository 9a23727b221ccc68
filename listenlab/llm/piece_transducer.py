"""SentencePiece encoding and decoding as a shortest path through a weighted transducer."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from listenlab.llm.words import by_bytes, text_bytes
from listenlab.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
_BPE = 2
#: Longer stretches between spaces, as in Chinese or encoded data, hardly come twice.
_WORD_BYTES = 64
_SPACE = "▁"
_BLOCKED = float("inf")


class PieceTransducer:
    """A compiled SentencePiece model of the BPE kind with byte fallback.

    Three transducers are composed with each input. The normaliser writes a space as the model's
    space sign and puts one before the text. The piece transducer reads any piece of the
    vocabulary in one step. Byte fallback reads a character that is in no piece as its UTF-8
    bytes. A step costs nothing if the model would leave its piece and the one before apart, and
    infinitely much if it would have merged across their border. Only one path over a text has a
    finite cost, so the shortest path is the model's own encoding.

    Pieces never reach over a space that follows another character, so texts are cut there and
    each distinct stretch of a batch is searched once.
    """

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != _BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only BPE models that keep their text as it is are supported")
        if not rules.add_dummy_prefix:
            raise ValueError("only models that put a space before the text are supported")
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = len(self._processor)
        names = [self._processor.id_to_piece(i) for i in range(size)]
        plain = [not (self._processor.is_byte(i) or self._processor.is_control(i) or self._processor.is_unknown(i)) for i in range(size)]
        self._scores = {p: self._processor.get_score(i) for i, p in enumerate(names) if plain[i]}
        if any(_SPACE in p.lstrip(_SPACE) for p in self._scores):
            raise ValueError("only models whose pieces begin with their spaces are supported")
        if any(c not in self._scores for p in self._scores for c in p):
            raise ValueError("only models that have each of their characters as a piece are supported")
        self._names = names
        # The piece transducer: states by character, "" leads to the id of the piece that ends there.
        self._start: dict = {}
        for i in filter(plain.__getitem__, range(size)):
            state = self._start
            for character in names[i]:
                state = state.setdefault(character, {})
            state[""] = i
        self._byte_ids = {int(p[1:-1], 16): i for i, p in enumerate(names) if self._processor.is_byte(i)}
        spelled = [
            p.replace(_SPACE, " ").encode() if plain[i] else bytes([int(p[1:-1], 16)]) if self._processor.is_byte(i) else b""
            for i, p in enumerate(names)
        ]
        self._spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self._spelled_at = np.concatenate([[0], np.cumsum([len(x) for x in spelled])])
        self.border_cost = lru_cache(1 << 17)(self._border_cost)
        self._known_path = lru_cache(1 << 18)(self._shortest_path)

    def shortest_path(self, stretch: bytes) -> bytes:
        """The path of a stretch; those of short ones are remembered, as they are words that come again."""
        return (self._known_path if len(stretch) <= _WORD_BYTES else self._shortest_path)(stretch)

    def _merged(self, text: str) -> list[str]:
        """What the model makes of a short text by its merges: best score first, then leftmost."""
        parts = list(text)
        while True:
            joins = [(-self._scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self._scores]
            if not joins:
                return parts
            i = min(joins)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _border_cost(self, before: int, piece: int) -> float:
        parts = [self._names[i] for i in (before, piece) if i >= 0]
        return 0.0 if self._merged("".join(parts)) == parts else _BLOCKED

    def _shortest_path(self, stretch: bytes) -> bytes:
        """Ids, as 32-bit numbers, on the path of cost zero, found depth-first and longest piece first.

        A position can be reached by one such path at most, so one that leads nowhere is left out
        from then on.
        """
        text = stretch.decode().replace(" ", _SPACE)
        cost_of, size = self.border_cost, len(text)
        path, ends, dead = [-1], [0], set()
        while (at := ends[-1]) < size:
            state, steps = self._start, []
            for end in range(at, size):
                state = state.get(text[end])
                if state is None:
                    break
                if "" in state:
                    steps.append((end + 1, state[""]))
            for end, piece in reversed(steps or [(at + 1, -1)]):
                if end not in dead and (piece < 0 or not cost_of(path[-1], piece)):
                    path.append(piece)
                    ends.append(end)
                    break
            else:
                dead.add(at)
                path.pop()
                ends.pop()
        if -1 not in path[1:]:
            return array("i", path[1:]).tobytes()
        # A character that is in no piece is spelled in bytes.
        spelled = (
            [piece] if piece >= 0 else map(self._byte_ids.get, text[end - 1].encode())
            for piece, end in zip(path[1:], ends[1:], strict=True)
        )
        return array("i", chain.from_iterable(spelled)).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The piece ids of each text; null for null, none for an empty text."""
        data, offsets = text_bytes(pc.replace_substring(texts, _SPACE, " "))
        filled = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[filled], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        border = data == 32
        border[1:] &= data[:-1] != 32
        border[offsets[filled]] = True
        cuts = np.append(np.flatnonzero(border), len(data)).astype(np.int64)
        stretches = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        paths = [self.shortest_path(s) for s in stretches.dictionary.to_pylist()]
        flat = np.frombuffer(b"".join(paths), np.int32)
        at = np.concatenate([[0], np.cumsum([len(p) // 4 for p in paths], dtype=np.int64)])
        ids, ends = _gather(flat, at, stretches.indices.to_numpy(zero_copy_only=False))
        of_text = ends[np.searchsorted(cuts[:-1], offsets)]
        mask = texts.is_null() if texts.null_count else None
        return pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), pa.array(ids), mask=mask)

    def decode(self, pieces: pa.Array) -> pa.Array:
        """The text of each list of piece ids, without the space that was put before it."""
        ids = pieces.flatten().to_numpy(zero_copy_only=False)
        lengths = pieces.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        data, ends = _gather(self._spelled, self._spelled_at, ids)
        at, data = ends[np.concatenate([[0], np.cumsum(lengths)])].tolist(), data.tobytes()
        texts = [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(at, at[1:], strict=False)]
        return pa.array(texts, pa.string(), mask=pieces.is_null().to_numpy(zero_copy_only=False))


def _gather(flat: np.ndarray, at: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts `flat[at[c]:at[c + 1]]` of all codes in a row, and where each begins (and the end)."""
    lengths = np.diff(at)[codes] if len(codes) else np.empty(0, np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return flat[np.repeat(at[codes] - ends[:-1], lengths) + np.arange(ends[-1])], ends


@lru_cache(2)
def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model file's bytes, compiled once per Python process."""
    return PieceTransducer(model)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, pieces, n_pieces, decoded) for every row of `docs`, over the whole text.

    `decoded` is the text that the pieces spell, equal to the input. A null text gives nulls, an
    empty one no pieces. Rows come back as often as they came. Only doc_id and text are read. The
    model file is read where the job is started and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in by_bytes(batches):
            pieces = transducer.encode(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pieces, pieces.value_lengths(), transducer.decode(pieces)],
                ["doc_id", "pieces", "n_pieces", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, pieces array<int>, n_pieces int, decoded string"
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All `documents` as piece ids of the model in the folder that TOKENIZER_DIR names."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_and_decode(read_table(spark, sf_dir, "documents"), model_path)
