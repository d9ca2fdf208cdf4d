"""Packing of tokenised documents into training sequences of equal length.

Each document is tokenised once. Its full windows are sequences of their own; what is left of each
document, one piece shorter than a window, is packed with others. For each batch of pieces,
non-negative least squares finds how often to repeat each combination of two or three lengths that
fills a window, so that together they use up the batch's length histogram. The rounded solution
places most pieces whole. The rest fill up sequences greedily, cut where a sequence is full.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import ragged
from roadrisk.sources.tables import read_table

WINDOW = 2048
END_ID = 1
LONG_BLANK = re.compile(r"\s{100000}")
# How byte-level vocabularies split text before merging; every such vocabulary file shares it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.lru_cache(maxsize=4)
def encoder(path: str):
    """A fast encoder with the vocabulary of a byte-level ``tokenizer.json`` file.

    In such files an id is also the token's rank among the merges, and printable Latin-1 characters
    stand for their own bytes, characters from 256 on for the other bytes in order.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    own = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


@functools.lru_cache(maxsize=4)
def _plain_encoder(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text under the vocabulary file at ``path``, without added tokens.

    The fast encoder can't split very long runs of white space; texts that have one take the plain
    way.
    """
    if LONG_BLANK.search(text):
        ids = _plain_encoder(path).encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32)
    return encoder(path).encode_to_numpy(text, allowed_special="all")


def combinations(lengths: np.ndarray, window: int, most: int = 20_000) -> np.ndarray:
    """Rows of two or three of the given distinct lengths that add up to ``window``; 0 pads pairs.

    All pairs are there. Of many triples, each length gets about as many as any other, spread over
    the whole range of lengths that go with it, so that there are about ``most`` rows. Pieces of
    lengths that no row uses up are packed greedily.
    """
    lengths = lengths[lengths < window]
    rest = window - lengths
    pairs = lengths[np.isin(rest, lengths) & (lengths <= rest)]
    found = [np.stack([pairs, window - pairs, np.zeros_like(pairs)], 1)]
    share = max(most // max(len(lengths), 1), 1)
    for first in lengths:
        third = window - first - lengths
        second = lengths[(lengths >= first) & (third >= lengths) & np.isin(third, lengths)]
        if len(second) > share:
            second = second[np.linspace(0, len(second) - 1, share).astype(int)]
        found.append(np.stack([np.full_like(second, first), second, window - first - second], 1))
    return np.concatenate(found)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Non-negative repeats of ``combos`` whose lengths come nearest to ``histogram``.

    Least squares by multiplicative updates, which keep every count non-negative.
    """
    target = histogram.astype(float)
    target[0] = 0
    used = combos > 0
    x = np.where(used, target[combos], np.inf).min(1) / 2
    wanted = target[combos].sum(1)
    for _ in range(rounds):
        made = np.bincount(combos[used], np.broadcast_to(x[:, None], combos.shape)[used],
                           len(target))
        x *= wanted / np.maximum((made[combos] * used).sum(1), 1e-12)
    return x


def plan(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Groups of pieces that fill a window each, and the pieces left, longest first."""
    order = np.argsort(-lengths, kind="stable")
    queues: dict[int, list[int]] = {}
    for piece in order[::-1].tolist():
        queues.setdefault(int(lengths[piece]), []).append(piece)
    combos = combinations(np.unique(lengths), window)
    groups = []
    if len(combos):
        x = repeat_counts(combos, np.bincount(lengths, minlength=window + 1))
        for k in np.argsort(-x, kind="stable"):
            parts = [n for n in combos[k].tolist() if n]
            for _ in range(max(round(float(x[k])), 1)):
                if any(len(queues[n]) < parts.count(n) for n in parts):
                    break
                groups.append([queues[n].pop() for n in parts])
    left = sorted((p for q in queues.values() for p in q), key=lambda p: (-lengths[p], p))
    return groups, left


class _Sequences:
    """Pieces of one task's documents as they get their places."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.open: list[tuple] = []  # pieces waiting for a full sequence
        self.held = 0

    def put(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Give (doc, start, ids, doc_tokens) pieces the next sequence, in order."""
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids), ids.tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def fill(self, piece: tuple) -> Iterator[tuple]:
        """Add a piece to the open sequence; cut it where the sequence is full."""
        doc, start, ids, total = piece
        while len(ids):
            taken = ids[:self.window - self.held]
            self.open.append((doc, start, taken, total))
            self.held += len(taken)
            start, ids = start + len(taken), ids[len(taken):]
            if self.held == self.window:
                yield from self.put(self.open)
                self.open, self.held = [], 0

    def close(self) -> Iterator[tuple]:
        """Put what is open into sequences as long as powers of two, which need no padding."""
        rest, self.open = self.open, []
        full = self.window
        while self.held:
            self.window = 1 << (self.held.bit_length() - 1)
            after, self.held = self.held - self.window, 0
            pieces, rest = rest, []
            for doc, start, ids, total in pieces:
                room = self.window - self.held
                if room and len(ids):
                    self.open.append((doc, start, ids[:room], total))
                    self.held += min(room, len(ids))
                if len(ids) > room:
                    rest.append((doc, start + room, ids[room:], total))
            yield from self.put(self.open)
            self.open, self.held = [], after
        self.window = full


def pack(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
         text_column: str = "text", window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of every row's tokens, placed in sequences of ``window`` tokens.

    One row per piece: the document's id, ``start`` (its tokens before the piece), ``length``,
    ``ids`` (token ids as little-endian unsigned 32-bit numbers), ``doc_tokens`` (all tokens,
    ``end_id`` included), ``sequence_id`` and ``offset`` in the sequence. Null and empty texts are
    a single ``end_id``. Sequences are full but for the last few of each task, whose lengths are
    powers of two, so none needs padding. Repeated rows and rows with a null id are packed one by
    one; an empty table gives no rows; other columns are not read. Each task packs the documents
    it reads, so texts are never shuffled, and a task run again gives the same sequences.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def batch(chunk_ids: pa.Array, placed: list[tuple]) -> pa.RecordBatch:
        doc, start, length, ids, total, sequence, offset = zip(*placed)
        return pa.RecordBatch.from_arrays(
            [chunk_ids.take(pa.array(doc)), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64()),
             pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], names)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(window, TaskContext.get().partitionId() << 33)
        kept = None  # ids of documents with pieces in the open sequence
        for chunk in ragged.text_chunks(batches):
            ids, before = chunk.column("id"), 0
            if kept is not None:
                before = len(kept)
                ids = pa.concat_arrays([kept, ids])
            placed, rests = [], []
            for doc, text in enumerate(chunk.column("text").to_pylist(), before):
                tokens = np.append(token_ids(text or "", tokenizer_path),
                                   np.uint32(end_id)).astype("<u4")
                full = len(tokens) - len(tokens) % window
                for at in range(0, full, window):
                    placed += sequences.put([(doc, at, tokens[at:at + window], len(tokens))])
                if full < len(tokens):
                    rests.append((doc, full, tokens[full:], len(tokens)))
            groups, left = plan(np.array([len(r[2]) for r in rests], np.int64), window)
            for group in groups:
                placed += sequences.put([rests[i] for i in group])
            for i in left:
                placed += sequences.fill(rests[i])
            if placed:
                yield batch(ids, placed)
            # Only pieces of the open sequence, fewer than a window has tokens, are carried on.
            kept = ids.take(pa.array([p[0] for p in sequences.open], pa.int64()))
            sequences.open = [(i, *p[1:]) for i, p in enumerate(sequences.open)]
        if kept is not None and (last := list(sequences.close())):
            yield batch(kept, last)

    packed = rows.mapInArrow(
        pack_task, f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                   "sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("id", id_column)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack`` with the byte-level vocabulary in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(docs, os.path.join(folder, "byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
