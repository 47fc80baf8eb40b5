"""Vectorised word hashing shared by the Python-side text operators.

A batch of texts is encoded once as one byte buffer.  Word boundaries and
64-bit word hashes then come from a handful of numpy passes over that buffer,
so the cost per word stays far below that of a Python loop.  Hashes depend only
on the bytes, never on the process, so executors agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)

#: Texts are worked on in groups of about this many characters, which bounds
#: the numpy buffers; a longer single text is its own group.
CHUNK_CHARS = 250_000

#: Bytes outside ``[^\x20\x09-\x0D]+``: ASCII white space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes outside ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``: all ASCII but 0-9 and a-z.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


class Words(NamedTuple):
    """All words of some texts, in order; ``text[i]`` is the text of word i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    sums: np.ndarray
    scale: np.ndarray


def _powers(base: np.uint64, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of any byte spans of the buffer; equal bytes hash alike."""
    return mix((words.sums[ends] - words.sums[starts]) * words.scale[starts])


def read_words(texts: Sequence[str | None], separators: np.ndarray, lower: bool = False) -> Words:
    """Words of ``texts``: the longest runs of bytes not in ``separators``.

    ``separators`` must hold the line feed, which parts the texts.  ``lower``
    folds A-Z only.  A null text has no words.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = b"\n".join(encoded) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    text_starts = np.concatenate([[0], np.cumsum([len(x) + 1 for x in encoded])]).astype(np.int64)
    text = np.searchsorted(text_starts, starts, "right") - 1
    words = Words(np.empty(0, np.uint64), starts, ends, text, data, text_starts, sums, _powers(_BASE_INVERSE, len(data) + 1))
    return words._replace(hashes=span_hashes(words, starts, ends))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first-word positions of every run of ``n`` words of one text."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * _STEP + words.hashes[k : k + count]
    first = np.flatnonzero(words.text[:count] == words.text[n - 1 :])
    return mix(total[first]), first


def chunks(texts: Sequence[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` of about ``CHUNK_CHARS`` characters each."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= CHUNK_CHARS:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
