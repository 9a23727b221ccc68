"""Language of a text in two steps: its family, then the language within the family."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlab.llm.descent import minimise
from listenlab.llm.words import PUNCTUATION, by_bytes, text_bytes
from listenlab.sources.tables import read_table

#: Related languages by their ISO 639-1 codes. A language in no family is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "da", "sv", "no", "nb", "nn", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"],
    "uralic": ["fi", "et", "hu"],
}
#: The machines are fitted on about this many texts of each language, chosen by hashed id.
TEXTS_PER_LANGUAGE = 800
#: With many languages fewer texts of each are taken, about this many in all (at most 32 kB each on the driver).
TEXTS_IN_ALL = 4800
UNDETERMINED = "und"
_BINS = 1 << 13
_SPACES = bytes(32 if b in PUNCTUATION or chr(b).isdigit() else b for b in range(256))


def trigram_bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed bin of each run of three bytes in lower-case texts, and each text's first run.

    Digits and punctuation count as spaces. Runs do not reach into the next text.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    data = np.frombuffer(_SPACES, np.uint8)[data].astype(np.uint32)
    padded = np.append(data, np.full(2, 32, np.uint32))
    code = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
    lengths = np.diff(offsets)
    for back in (1, 2):  # the last two runs of a text end with spaces
        at = offsets[1:][lengths >= back] - back
        code[at] = (code[at] >> np.uint32(8 * (3 - back))) << np.uint32(8 * (3 - back)) | np.uint32(0x2020 >> (8 * (back - 1)))
    return (code * np.uint32(2654435761)) >> np.uint32(32 - 13), offsets


def has_letter(texts: pa.Array) -> np.ndarray:
    """Which texts have a letter of any script; null has none."""
    return pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)


@dataclass
class Machines:
    """One-versus-one linear support vector machines over the share of each bin in a text."""

    names: list[str]
    weights: np.ndarray
    biases: np.ndarray

    def decide(self, bins: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with the most votes (ties: the larger sum of margins) and its support, 0 to 1."""
        lengths = np.diff(offsets)
        votes = np.zeros((len(lengths), len(self.names)))
        support = np.ones((len(lengths), len(self.names)))
        for k, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            total = np.concatenate([[0.0], np.cumsum(self.weights[k][bins], dtype=np.float64)])
            margin = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(lengths, 1) + self.biases[k]
            chance = 1 / (1 + np.exp(-np.clip(2 * margin, -500, 500)))
            votes[:, a] += (margin >= 0) + chance / 1e3
            votes[:, b] += (margin < 0) + (1 - chance) / 1e3
            support[:, a] = np.minimum(support[:, a], chance)
            support[:, b] = np.minimum(support[:, b], 1 - chance)
        best = votes.argmax(axis=1)
        return best, support[np.arange(len(best)), best]


def _fit_machine(texts: list[tuple[np.ndarray, np.ndarray]], first: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias that tell the `first` of `texts` (filled bins, roots of their shares) from the others."""
    x = np.zeros((len(texts), _BINS), np.float32)
    for row, (bins, roots) in zip(x, texts, strict=True):
        row[bins] = np.square(roots.astype(np.float32))
    side = np.where(first, 1.0, -1.0)
    importance = np.where(first, 0.5 / first.sum(), 0.5 / (~first).sum())

    def gradient(at: np.ndarray) -> np.ndarray:
        short = np.maximum(0, 1 - side * (x @ at[:-1].astype(np.float32) + at[-1]))
        pull = -2 * importance * side * short
        return np.append(pull.astype(np.float32) @ x + 1e-6 * at[:-1], pull.sum())

    found = minimise(gradient, np.zeros(_BINS + 1), steps=120, rate=2.0)
    return found[:-1].astype(np.float32), found[-1]


def _fit_machines(names: list[str], owner: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]]) -> Machines:
    """A machine for each two classes. Only their texts are spread out over all bins, and only for its fit."""
    weights, biases = [], []
    for a, b in combinations(range(len(names)), 2):
        rows = np.flatnonzero((owner == a) | (owner == b))
        weight, bias = _fit_machine([texts[k] for k in rows], owner[rows] == a)
        weights.append(weight)
        biases.append(bias)
    return Machines(names, np.array(weights), np.array(biases))


@dataclass
class LanguageModel:
    """Machines that tell families apart, and for each family those that tell its languages apart."""

    families: Machines
    languages: list[Machines]

    def knows_any(self) -> bool:
        """Whether a language was learned; `und` is none."""
        return any(name != UNDETERMINED for machines in self.languages for name in machines.names)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each text; `und` and 0 for null and for no letters."""
        bins, offsets = trigram_bins(texts)
        family, score = self.families.decide(bins, offsets)
        found = np.full(len(texts), UNDETERMINED, object)
        for k, machines in enumerate(self.languages):
            language, support = machines.decide(bins, offsets)
            mine = family == k
            found[mine] = np.array(machines.names, object)[language[mine]]
            score[mine] *= support[mine]
        lettered = has_letter(texts)
        return np.where(lettered, found, UNDETERMINED), np.where(lettered & (found != UNDETERMINED), score, 0.0)


def sample_texts(
    examples: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, texts_in_all: int = TEXTS_IN_ALL
) -> DataFrame:
    """(lang, text) of about `texts_per_language` documents of each language, chosen by hashed id, or
    of as many as keep all languages together at about `texts_in_all`."""
    usable = examples.select(F.col("doc_id").cast("long"), "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = usable.groupBy("lang").count()  # one row a language
    sizes = sizes.withColumn("most", F.least(F.lit(texts_per_language), texts_in_all / F.count("*").over(Window.partitionBy())))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return usable.join(F.broadcast(sizes), "lang").where(chance * F.col("count") < F.col("most")).select("lang", "text")


def fit_languages(examples: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on `examples` (doc_id, text, lang). Null texts and languages are left out.

    Without examples every text is undetermined; with one language, every text with a letter has it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            bins, offsets = trigram_bins(batch["text"])
            filled, roots = [], []
            for a, b in zip(offsets, offsets[1:], strict=False):
                root = np.sqrt(np.bincount(bins[a:b], minlength=_BINS) / max(b - a, 1)).astype(np.float16)
                held = np.flatnonzero(root).astype(np.uint16)
                filled.append(held.tobytes())
                roots.append(root[held].tobytes())
            columns = [batch["lang"], pa.array(filled, pa.binary()), pa.array(roots, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bins", "roots"])

    rows = sample_texts(examples, texts_per_language).mapInArrow(run, "lang string, bins binary, roots binary").toArrow()
    spoken = np.array(rows["lang"].to_pylist(), object)
    texts = [
        (np.frombuffer(bins, np.uint16), np.frombuffer(roots, np.float16))
        for bins, roots in zip(rows["bins"].to_pylist(), rows["roots"].to_pylist(), strict=True)
    ]
    del rows
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    languages = sorted(set(spoken))
    families = sorted({family_of.get(x, x) for x in languages})
    if not languages:
        return LanguageModel(Machines([UNDETERMINED], np.empty((0, _BINS)), np.empty(0)), [])
    of_family = np.array([families.index(family_of.get(x, x)) for x in spoken])
    within = []
    for k in range(len(families)):
        names = [x for x in languages if family_of.get(x, x) == families[k]]
        mine = of_family == k
        within.append(_fit_machines(names, np.array([names.index(x) for x in spoken[mine]]), [texts[i] for i in np.flatnonzero(mine)]))
    return LanguageModel(_fit_machines(families, of_family, texts), within)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`, from the whole text alone.

    A null text, or one without a letter, is `und` with score 0. Rows come back as often as they
    came. Only doc_id and text are read, whatever other columns there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            language, score = model.predict(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(language, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs`, all columns, whose language can be told.

    A model that learned no language cannot tell any apart; then every text with a letter stays.
    """
    knows_any = model.knows_any()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            texts = batch["text"]
            yield batch.filter(pa.array(model.predict(texts)[0] != UNDETERMINED if knows_any else has_letter(texts)))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """Documents that no model learns from: a fixed quarter, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all `documents`; `held_out` marks those that the model did not learn from."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
