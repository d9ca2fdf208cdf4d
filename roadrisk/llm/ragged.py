"""Words of Arrow text columns as flat numpy arrays, for use inside Spark tasks.

A column of texts becomes one array of word codes plus the position where each text starts, so
that counting, hashing and comparing words are array operations over a whole chunk of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in chunks of about this many bytes, which bounds a task's memory whatever
# the number of rows in an Arrow batch. A single longer text makes a chunk of its own.
CHUNK_BYTES = 8 << 20


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows, in order, in slices of at most ``limit`` text bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, before + limit, side="right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


def slices(text: bytes, end: bytes, size: int) -> Iterator[bytes]:
    """A long text in parts of about ``size`` bytes, cut after bytes that match pattern ``end``."""
    start = 0
    while len(text) - start > size and (cut := re.compile(end).search(text, start + size)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


@dataclass
class Words:
    """``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``, as places in
    ``vocabulary``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words between ASCII white space (space and \\t to \\r); a null text has none.

    ``lower`` turns A-Z, and no other letter, into a-z first.
    """
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    filled = codes != empty
    before = np.concatenate([[0], np.cumsum(filled)])
    return Words(before[parts.offsets.to_numpy()], codes[filled], coded.dictionary)


def spaced_words(texts: pa.Array, lead: int = 0) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Texts cut before each run of spaces: where each text starts, the code of each part, and the
    distinct parts, each a word with all spaces before it. ``lead`` spaces are added to each text.
    """
    parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
    coded = parts.flatten().dictionary_encode()
    codes, starts = coded.indices.to_numpy().astype(np.int64), parts.offsets.to_numpy()
    words = coded.dictionary.to_pylist()
    last, first = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    last[starts[1:] - 1] = first[starts[:-1]] = True  # every text has at least one part
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    at = np.flatnonzero((codes != empty) | last)  # an empty part only adds a space to the next
    begin = np.concatenate([np.zeros(min(len(at), 1), np.int64), at[:-1] + 1])
    spaces = at - begin + 1 - (1 - lead) * first[begin]
    keys, codes = np.unique(spaces * max(len(words), 1) + codes[at], return_inverse=True)
    before, word = np.divmod(keys, max(len(words), 1))
    distinct = [" " * k + words[w] for k, w in zip(before.tolist(), word.tolist())]
    return np.searchsorted(at, starts), codes, distinct


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's part, 0 for an empty part."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def inside(starts: np.ndarray, width: int) -> np.ndarray:
    """Positions from which ``width`` items still lie within the same text."""
    n = int(starts[-1])
    ends = np.repeat(starts[1:], np.diff(starts))
    at = np.arange(n)
    return at[at + width <= ends]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over the whole range (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
