"""A bidirectional LSTM that tells the main text of a page from what surrounds it."""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from zlib import crc32

import numpy as np

from listenlab.llm.descent import minimise
from listenlab.llm.html_blocks import Block

_PATH_BINS, _WORD_BINS, _FORM, _HIDDEN = 256, 32, 7, 12
_INPUTS = _PATH_BINS + _WORD_BINS + _FORM

#: Elements that hold an article, and words that name its parts in classes and ids.
MAIN_TAGS = ["article", "main", "div", "section", "td"]
MAIN_NAMES = [
    "article", "content", "post", "entry", "story", "main", "body", "text", "article body", "post content",
    "entry content", "main content", "page content", "article text", "story body", "blog post",
]
#: Elements around an article, and words that name them.
AROUND_TAGS = ["nav", "header", "footer", "aside", "form", "dialog", "menu"]
AROUND_NAMES = [
    "nav", "navbar", "navigation", "menu", "header", "masthead", "topbar", "footer", "sidebar", "side", "aside",
    "widget", "related", "recommended", "more", "popular", "trending", "ad", "ads", "advert", "advertisement",
    "sponsored", "sponsor", "promo", "promotion", "banner", "cookie", "cookies", "consent", "notice", "gdpr",
    "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "login", "search", "form", "share",
    "social", "breadcrumb", "breadcrumbs", "pagination", "pager", "tags", "copyright", "legal", "disclaimer",
    "comments", "comment", "comment list", "comment body", "replies", "reply", "respond", "discussion", "disqus",
    "toolbar", "skip", "print", "author box", "site header", "site footer", "page header",
]
#: Other words of classes and ids, many of them made up by programs, say nothing about a block.
_TELLING = {word for name in MAIN_NAMES + AROUND_NAMES for word in name.split()}


def _bin(word: str, bins: int) -> int:
    return crc32(word.encode()) % bins


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """A row for each block: its hashed tag path, its hashed words, its form, and whether the blocks
    before and after it stand in the same elements."""
    out = np.zeros((len(blocks), _INPUTS), np.float32)
    paths = [None, *(block.path for block in blocks), None]
    for k, (row, block) in enumerate(zip(out, blocks, strict=True), 1):
        for names in block.path:
            tag, *words = names.split()
            for word in [tag, *_TELLING.intersection(words)]:
                row[_bin(word, _PATH_BINS)] = 1
        for name in block.path[-1:]:
            row[_bin("in " + name.split()[0], _PATH_BINS)] = 1
        words = block.text.split()
        for word in words:
            row[_PATH_BINS + _bin(word, _WORD_BINS)] += 0.2 / len(words)  # words tell less than tags
        ends = block.text[-1] in ".!?…\"'»”"
        row[-_FORM:] = [math.log1p(len(words)) / 5, block.linked, ends, block.text.count(",") / len(words), block.path == paths[k - 1], block.path == paths[k + 1], 1]
    return out


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Lstm:
    """One direction. The four gates' weights lie side by side: input, forget, output, candidate."""

    of_input: np.ndarray
    of_state: np.ndarray

    def run(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States (step, page, unit) of inputs (step, page, input), and what `back` needs."""
        steps, pages, _ = x.shape
        from_input = x @ self.of_input
        state, cell = np.zeros((pages, _HIDDEN), np.float32), np.zeros((pages, _HIDDEN), np.float32)
        states, kept = np.empty((steps, pages, _HIDDEN), np.float32), []
        for t in range(steps):
            gates = from_input[t] + state @ self.of_state
            gates[:, : 3 * _HIDDEN] = _squash(gates[:, : 3 * _HIDDEN])
            gates[:, 3 * _HIDDEN :] = np.tanh(gates[:, 3 * _HIDDEN :])
            let, keep, show, new = np.split(gates, 4, axis=1)
            before, cell = (state, cell), keep * cell + let * new
            state = show * np.tanh(cell)
            states[t] = state
            kept.append((before, gates, cell))
        return states, kept

    def back(self, x: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weights from the gradient of the states."""
        at_gates = np.zeros((*x.shape[:2], 4 * _HIDDEN), np.float32)
        of_state, on_state, on_cell = np.zeros_like(self.of_state), 0, 0
        for t in range(len(x) - 1, -1, -1):
            (state, before), gates, cell = kept[t]
            let, keep, show, new = np.split(gates, 4, axis=1)
            total, shown = slope[t] + on_state, np.tanh(cell)
            on_cell = on_cell + total * show * (1 - shown**2)
            at_gates[t] = np.concatenate([
                on_cell * new * let * (1 - let), on_cell * before * keep * (1 - keep),
                total * shown * show * (1 - show), on_cell * let * (1 - new**2),
            ], axis=1)
            of_state += state.T @ at_gates[t]
            on_state, on_cell = at_gates[t] @ self.of_state.T, on_cell * keep
        return np.tensordot(x, at_gates, ([0, 1], [0, 1])), of_state


class BlockLabeller:
    """Reads a page's blocks in both directions, so that each label rests on the whole page."""

    shapes = [(_INPUTS, 4 * _HIDDEN), (_HIDDEN, 4 * _HIDDEN)] * 2 + [(2 * _HIDDEN + 1, 1)]

    def __init__(self, weights: np.ndarray) -> None:
        ends = np.cumsum([a * b for a, b in self.shapes])
        parts = [w.reshape(s) for w, s in zip(np.split(weights.astype(np.float32), ends[:-1]), self.shapes, strict=True)]
        self._forth, self._back, self._out = Lstm(*parts[:2]), Lstm(*parts[2:4]), parts[4]

    def _pass(self, x: np.ndarray, lengths: np.ndarray) -> tuple:
        turned = _turn(x, lengths)
        forth, kept_forth = self._forth.run(x)
        back, kept_back = self._back.run(turned)
        states = np.concatenate([forth, _turn(back, lengths), np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        return _squash(states @ self._out)[..., 0], states, turned, kept_forth, kept_back

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text. Pages of like length are read together."""
        labels: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            longest = len(pages[order[-1]])
            now = order[-max(1, 4096 // longest) :]
            del order[-len(now) :]
            x, lengths = _stacked([pages[k] for k in now])
            chance = self._pass(x, lengths)[0]
            for column, k in enumerate(now):
                labels[k] = chance[: lengths[column], column] > 0.5
        return labels

    def gradient(self, x: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The gradient of the mean log loss over all blocks."""
        chance, states, turned, kept_forth, kept_back = self._pass(x, lengths)
        real = np.arange(len(x))[:, None] < lengths
        error = ((chance - wanted) * real / real.sum())[..., None].astype(np.float32)
        on_states = error * self._out[:, 0]
        forth = self._forth.back(x, kept_forth, on_states[..., :_HIDDEN])
        back = self._back.back(turned, kept_back, _turn(on_states[..., _HIDDEN:-1], lengths))
        out = np.tensordot(states, error, ([0, 1], [0, 1]))
        return np.concatenate([g.ravel() for g in (*forth, *back, out)])


def _turn(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's steps in reverse; the padding stays at the end."""
    step = np.arange(len(x))[:, None]
    return np.take_along_axis(x, np.where(step < lengths, lengths - 1 - step, step)[..., None], axis=0)


def _stacked(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), _INPUTS), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k] = page
    return x, lengths


def example_page(chance: random.Random, passages: list[str]) -> tuple[list[Block], list[bool]]:
    """A page with known labels: passages laid out as an article with menus, notices and comments.

    The article and its wrappers may have telling names or none.
    """
    blocks: list[Block] = []
    labels: list[bool] = []

    def wrappers(most: int) -> tuple[str, ...]:
        return tuple(chance.choices(["div", "div", "div page"], k=chance.randint(0, most)))

    outer = ("html", "body", *wrappers(3))

    def add(path: tuple[str, ...], main: bool, count: int, short: bool, linked: float) -> None:
        if short:
            inner = chance.choice([("ul", "li"), ("p",), (), ("div",), ("ul", "li")])
        else:
            inner = chance.choice([
                *[("p",)] * 6, ("div",), (), ("ul", "li"), ("ol", "li"), ("blockquote", "p"), ("pre",), ("figure", "figcaption"),
                ("table", "tr", "td"), ("table", "tbody", "tr", "td"), ("dl", "dd"),
            ])
        for _ in range(count):
            words = chance.choice(passages).split()
            size = chance.randint(1, 8) if short else chance.choice([chance.randint(1, 12), chance.randint(8, 80), len(words)])
            at = chance.randrange(max(1, len(words) - size))
            text = " ".join(words[at : at + size]) or "-"
            if not short and chance.random() < 0.7:
                text = text.rstrip(",;:.") + "."
            blocks.append(Block(text, path + inner, linked))
            labels.append(main)

    def around(count: int, inside: tuple[str, ...] = outer) -> None:
        for _ in range(count):
            tag = chance.choice(AROUND_TAGS) if chance.random() < 0.4 else chance.choice(["div", "div", "section", "ul", "p", "span"])
            short = chance.random() < 0.6
            name = chance.choice(AROUND_NAMES) if tag not in AROUND_TAGS or chance.random() < 0.4 else ""
            # Without a telling name or tag, only a list of links is sure to be no article.
            links = short and chance.random() < 0.7
            if links and chance.random() < 0.3:
                name = ""
            path = (f"{tag} {name}".strip(), *wrappers(1))
            if chance.random() < 0.3:
                blocks.append(Block(" ".join(chance.choice(passages).split()[:3]) or "-", (*inside, *path, chance.choice(["h2", "h3", "h4"])), 0.0))
                labels.append(False)
            add(inside + path, False, chance.randint(3 if links else 1, 7 if short else 4), short, float(links))

    around(chance.randint(0, 4))
    tag = chance.choice(MAIN_TAGS)
    name = chance.choice([chance.choice(MAIN_NAMES), ""])
    article = (*outer, f"{tag} {name}".strip())
    heading = "header" if chance.random() < 0.4 and tag in ("article", "main") else ""
    if chance.random() < 0.8:
        path = (*article, *([heading] if heading else wrappers(1)), chance.choice(["h1", "h1", "h2"]))
        blocks.append(Block(" ".join(chance.choice(passages).split()[:10]) or "-", path, 0.0))
        labels.append(True)
    article += wrappers(2)
    if chance.random() < 0.3:
        article += (f"div {chance.choice(MAIN_NAMES)}",)
    for _ in range(chance.randint(1, 4)):
        add(article, True, chance.randint(1, 8), False, 0.0)
        if chance.random() < 0.25:
            around(1, article)
        if chance.random() < 0.25:
            blocks.append(Block(" ".join(chance.choice(passages).split()[:6]) or "-", (*article, chance.choice(["h2", "h3"])), 0.0))
            labels.append(True)
    around(chance.randint(0, 5), article if chance.random() < 0.15 else outer)
    return blocks, labels


def fit_labeller(passages: list[str], pages: int = 500, steps: int = 120, seed: int = 11) -> np.ndarray:
    """The weights of a labeller fitted on `pages` example pages made of the passages."""
    chance = random.Random(seed)
    examples = [example_page(chance, passages or ["text"]) for _ in range(pages)]
    x, lengths = _stacked([block_vectors(blocks) for blocks, _ in examples])
    wanted = np.zeros(x.shape[:2], np.float32)
    for k, (_, labels) in enumerate(examples):
        wanted[: len(labels), k] = labels
    size = sum(a * b for a, b in BlockLabeller.shapes)
    start = np.random.default_rng(seed).normal(0, 0.15, size)
    order = np.argsort(lengths)
    batches = [order[k::4] for k in range(4)]
    turn = iter(range(steps))

    def gradient(at: np.ndarray) -> np.ndarray:
        now = batches[next(turn) % len(batches)]
        longest = lengths[now].max()
        return BlockLabeller(at).gradient(x[:longest, now], lengths[now], wanted[:longest, now]) + 1e-5 * at

    return minimise(gradient, start, steps, rate=0.03)
