"""Main text of web pages, from a recurrent labeller over all blocks of a page.

A page is cut into blocks, the texts between block-level tags.  Each block
becomes a vector of its hashed tag path and hashed words, and a bidirectional
LSTM reads the vectors of the whole page, so that what surrounds a block helps
to decide whether it belongs to the article.

Nobody labels blocks by hand.  Pages that mark their article up supply the
labels: blocks inside ``article`` or ``main`` are text unless a menu, notice,
form or the like encloses them.  Where no page does, containers named like an
article serve instead, and on pages without those all that nothing of that kind
encloses.  Training pages are varied, with other names for
the article and made-up surroundings, so that the labeller does not depend on
one layout.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text, then tags, then text.
_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
_SPACE = re.compile(r"\s+")

#: Names of article containers, and of what stands around or inside them.
ARTICLE = "article main content post entry story body-text article-body post-content entry-content".split()
AROUND = (
    "nav menu header footer sidebar aside notice cookie banner ad ads advert sponsored promo form comment comments"
    " related share social newsletter subscribe breadcrumb pagination widget login search dialog button select"
).split()

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 32, 16
INPUT = PATH_SIZE + WORD_SIZE + 3


class Block(NamedTuple):
    """Names on the way to a block (tags, classes, ids and roles) and its text."""

    path: tuple[str, ...]
    text: str


def blocks(page: str | None) -> list[Block]:
    """The non-empty blocks of a page, with references decoded and white space folded."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()

    def close_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            found.append(Block(path, text))
        parts.clear()

    for token in _TOKENS.finditer(page or ""):
        tag = token[3]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(token[0])
            continue
        tag = tag.lower()
        if tag in _INLINE:
            continue
        close_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in _EMPTY and not token[4].endswith("/"):
            # A paragraph ends where the next block begins.
            while stack and stack[-1][0] == "p":
                stack.pop()
            if tag == "li" and stack and stack[-1][0] == "li":
                stack.pop()
            names = [tag]
            if token[4]:
                names += [n for m in _NAMES.findall(token[4]) for n in "".join(m).lower().split()]
            stack.append((tag, tuple(names)))
        path = tuple(name for _, names in stack for name in names)
    close_block()
    return found


def _bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % size


def _vectors(page: list[Block]) -> np.ndarray:
    out = np.zeros((len(page), INPUT), np.float32)
    known: dict[tuple[str, ...], np.ndarray] = {}
    for i, (path, text) in enumerate(page):
        if path not in known:
            known[path] = row = np.zeros(PATH_SIZE, np.float32)
            for name in path:
                row[_bucket(name, PATH_SIZE)] = 1
        out[i, :PATH_SIZE] = known[path]
        words = text.split(" ")
        hashed = np.bincount([_bucket(word, WORD_SIZE) for word in words], minlength=WORD_SIZE)
        out[i, PATH_SIZE:-3] = hashed / len(words)
        out[i, -3:] = np.log1p(len(words)) / 5, text[-1] in ".!?", 1
    return out


class Labeller(NamedTuple):
    """Weights: both directions of the LSTM, then the output layer."""

    forward: np.ndarray
    backward: np.ndarray
    output: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(weights: np.ndarray, inputs: np.ndarray, training: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states of one direction for ``inputs`` (page, place, feature), and what ``training`` needs."""
    pages, places, _ = inputs.shape
    driven = inputs @ weights[:INPUT]
    hidden = cell = np.zeros((pages, HIDDEN), np.float32)
    out, kept = np.empty((pages, places, HIDDEN), np.float32), []
    for t in range(places):
        raw = driven[:, t] + hidden @ weights[INPUT:]
        gates, new = _sigmoid(raw[:, : 3 * HIDDEN]), np.tanh(raw[:, 3 * HIDDEN :])
        into, keep, show = np.split(gates, 3, axis=1)
        before, cell = (hidden, cell), keep * cell + into * new
        hidden = show * np.tanh(cell)
        out[:, t] = hidden
        if training:
            kept.append((into, keep, show, new, cell, *before))
    return out, kept


def _unread(weights: np.ndarray, inputs: np.ndarray, kept: list, slope: np.ndarray) -> np.ndarray:
    """Gradient of one direction's weights, given the slope on its hidden states."""
    grad = np.zeros_like(weights)
    d_hidden = d_cell = np.zeros((len(inputs), HIDDEN), np.float32)
    for t in range(len(kept) - 1, -1, -1):
        into, keep, show, new, cell, hidden_before, cell_before = kept[t]
        d_hidden = d_hidden + slope[:, t]
        shown = np.tanh(cell)
        d_cell = d_cell + d_hidden * show * (1 - shown**2)
        d_raw = np.hstack(
            [
                d_cell * new * into * (1 - into),
                d_cell * cell_before * keep * (1 - keep),
                d_hidden * shown * show * (1 - show),
                d_cell * into * (1 - new**2),
            ]
        )
        grad[:INPUT] += inputs[:, t].T @ d_raw
        grad[INPUT:] += hidden_before.T @ d_raw
        d_hidden, d_cell = d_raw @ weights[INPUT:].T, d_cell * keep
    return grad


def _flip(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every page read from its last block to its first; padding stays behind."""
    place = lengths[:, None] - 1 - np.arange(values.shape[1])
    return values[np.arange(len(values))[:, None], np.where(place < 0, np.arange(values.shape[1]), place)]


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(page) for page in pages])
    out = np.zeros((len(pages), lengths.max(), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        out[i, : len(page)] = page
    return out, lengths


def label(model: Labeller, pages: list[np.ndarray]) -> list[np.ndarray]:
    """Probability of every block of every page to be article text."""
    out = [np.empty(0)] * len(pages)
    order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
    while order:
        # Pages of like length side by side, some 8,000 places at a time.
        width = len(pages[order[-1]])
        group, order = order[-max(1, 8000 // width) :], order[: -max(1, 8000 // width)]
        inputs, lengths = _pad([pages[i] for i in group])
        ahead, _ = _read(model.forward, inputs)
        back = _flip(_read(model.backward, _flip(inputs, lengths))[0], lengths)
        chance = _sigmoid(np.concatenate([ahead, back], axis=2) @ model.output[:-1] + model.output[-1])
        for i, row, length in zip(group, chance, lengths, strict=True):
            out[i] = row[:length]
    return out


def _truth(page: list[Block]) -> list[bool]:
    """Which blocks of a training page are article text."""
    names = {name for block in page for name in block.path}
    containers = next((c for c in ({"article", "main"}, set(ARTICLE)) if c & names), names)
    return [not containers.isdisjoint(b.path) and not any(name in AROUND for name in b.path) for b in page]


def _varied(page: list[Block], rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A training page: another name for the article, and made-up blocks around and inside it."""
    truth = _truth(page)
    container = ("article",) if rng.random() < 0.5 else ("div", str(rng.choice(ARTICLE)))
    renamed = [
        Block(tuple(n for name in b.path for n in (container if name in ("article", "main") else (name,))), b.text)
        for b in page
    ]
    inside = [i for i, yes in enumerate(truth) if yes]
    for _ in range(rng.integers(0, 5)):
        text = page[rng.integers(len(page))].text
        place = int(rng.integers(len(renamed) + 1))
        name = str(rng.choice(AROUND))
        tag = (name,) if rng.random() < 0.3 else (str(rng.choice(["div", "section", "aside"])), name)
        within = inside and rng.random() < 0.4
        path = ("html", "body", *(container if within else ()), *tag, *(("p",) if rng.random() < 0.5 else ()))
        renamed.insert(place, Block(path, text))
        truth.insert(place, False)
    return renamed, np.array(truth, np.float32)


def _sampled(pages: DataFrame, page: str, most: int) -> list[list[Block]]:
    """Blocks of at most ``most`` different pages with the least hashes, shortest page first.

    A bound on the hash leaves few more pages than are wanted, and is raised
    while it leaves too few.
    """
    place = F.pmod(F.xxhash64(page), F.lit(1 << 40))
    share = 4 * most / max(pages.count(), 1)
    while True:
        few = pages.select(page).where(place < int(min(share, 1) * (1 << 40))).distinct()
        rows = few.orderBy(place, page).limit(most).collect()
        if len(rows) == most or share >= 1:
            return sorted(filter(None, (blocks(row[0]) for row in rows)), key=len)
        share *= 16


def train_labeller(pages: DataFrame, page: str = "html", sample: int = 300, steps: int = 150, seed: int = 5) -> Labeller:
    """A labeller from at most ``sample`` whole pages, if possible such that mark up their article.

    The pages are chosen by a hash of their content; copies count once.
    """
    rows = _sampled(pages.where(F.col(page).rlike(r"(?i)<(article|main)\b")), page, sample)
    rows = rows or _sampled(pages.where(F.col(page).isNotNull()), page, sample)
    rng = np.random.default_rng(seed)
    shape = (INPUT + HIDDEN, 4 * HIDDEN)
    weights = [rng.normal(0, 0.1, s).astype(np.float32) for s in (shape, shape, 2 * HIDDEN + 1)]
    for w in weights[:2]:
        w[INPUT - 1, HIDDEN : 2 * HIDDEN] = 1  # Remember by default.
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if rows else 1):
        # Pages of like length together; fewer of them if they are long.
        longest = int(rng.integers(len(rows)))
        near = np.arange(max(0, longest - 150), longest + 1)
        batch = [_varied(rows[i], rng) for i in rng.choice(near, max(1, min(48, 4000 // len(rows[longest]))))]
        inputs, lengths = _pad([_vectors(b) for b, _ in batch])
        truth = _pad([t[:, None] for _, t in batch])[0][:, :, 0]
        used = np.arange(inputs.shape[1]) < lengths[:, None]
        flipped = _flip(inputs, lengths)
        ahead, kept_ahead = _read(weights[0], inputs, True)
        back, kept_back = _read(weights[1], flipped, True)
        both = np.concatenate([ahead, _flip(back, lengths)], axis=2)
        miss = (_sigmoid(both @ weights[2][:-1] + weights[2][-1]) - truth) * used / used.sum()
        slope = miss[:, :, None] * weights[2][:-1]
        grads = [
            _unread(weights[0], inputs, kept_ahead, slope[:, :, :HIDDEN]),
            _unread(weights[1], flipped, kept_back, _flip(slope[:, :, HIDDEN:], lengths)),
            np.append(np.einsum("pth,pt->h", both, miss), miss.sum()),
        ]
        for i, grad in enumerate(grads):
            mean[i] = 0.9 * mean[i] + 0.1 * grad
            square[i] = 0.99 * square[i] + 0.01 * grad**2
            pace = 0.02 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            weights[i] = (weights[i] - pace * mean[i] / (np.sqrt(square[i]) + 1e-8)).astype(np.float32)
    return Labeller(*weights)


def extract_text(pages: DataFrame, model: Labeller, page: str = "html") -> DataFrame:
    """``pages`` with ``text``: the blocks of the article, in page order, joined by spaces.

    A null page, or one without article text, gives an empty text.  An existing
    column named text is replaced.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for begin in range(0, len(batch), 500):
                parsed = [blocks(p if isinstance(p, str) else None) for p in batch.iloc[begin : begin + 500]]
                chances = label(model, [_vectors(row) for row in parsed])
                texts += [
                    " ".join(b.text for b, chance in zip(row, found, strict=True) if chance >= 0.5)
                    for row, found in zip(parsed, chances, strict=True)
                ]
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("text", extract(page))
