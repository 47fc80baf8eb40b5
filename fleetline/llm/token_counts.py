"""Token counts per section of a document, from one encoding of the whole.

Encoding sections one by one gives other tokens than encoding the document, so
the document is encoded once and every token is mapped to the bytes it covers.
Sections are byte intervals too; joining the two tells which section a token
belongs to.  A token that crosses a boundary belongs to the section that holds
most of its bytes, the earlier one on a tie.  Counts therefore add up to the
tokens of the document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the rank files of byte-level BPE vocabularies expect text to be split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def allocate(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """The section of every token; both sides cover the same bytes without gaps."""
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    for token in np.flatnonzero(last > first):
        edges = [starts[token], *section_ends[first[token] : last[token]], token_ends[token]]
        first[token] += int(np.argmax(np.diff(edges)))
    return first


def count_by_line(docs: DataFrame, identity: str, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line: ``identity``, ``line`` from 0 and ``n_tokens``.

    A line feed belongs to the line it ends.  Null and empty texts have no
    rows; an empty line has a row.  ``vocabulary`` is a ``.tiktoken`` file that
    the driver reads, by default byte_bpe_50k.tiktoken in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("array<long>")
    def per_line(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        lengths = np.zeros(max(shared.value.values(), default=0) + 1, np.int64)
        for token, rank in shared.value.items():
            lengths[rank] = len(token)

        def count(text: str | None) -> np.ndarray | None:
            if not isinstance(text, str) or not text:
                return None
            data = np.frombuffer(text.encode(), np.uint8)
            ends = np.flatnonzero(data == 0x0A) + 1
            if not len(ends) or ends[-1] < len(data):
                ends = np.append(ends, len(data))
            tokens = np.asarray(encoding.encode_ordinary(text), np.int64)
            return np.bincount(allocate(np.cumsum(lengths[tokens]), ends), minlength=len(ends))

        for batch in batches:
            yield pd.Series([count(text) for text in batch], dtype=object)

    counted = docs.select(identity, per_line(text).alias("counts"))
    # The outer form keeps Spark from encoding twice to skip empty texts.
    return counted.select(identity, F.posexplode_outer("counts").alias("line", "n_tokens")).where("line IS NOT NULL")
