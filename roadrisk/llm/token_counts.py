"""Token counts of whole texts under a sentence-piece vocabulary with byte fallback.

Byte-pair merges never cross from a letter to the space before the next word, so a text falls into
pre-tokens (a word with the spaces before it) that are merged on their own. A chunk's distinct
pre-tokens are held as one ragged array of symbols; in each pass every unfinished pre-token applies
its lowest-rank pair at the same time, and the symbols that survive are the tokens. Counts of
pre-tokens met before are kept, so frequent words are merged once per Python worker.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import ragged
from roadrisk.sources.tables import read_table

SPACE = "▁"  # how the vocabulary writes a space
NEVER = np.iinfo(np.int64).max
# Most pre-tokens whose counts a worker remembers; beyond it the memory starts afresh.
REMEMBERED = 1_000_000


class PieceMerges:
    """The merges that a sentence-piece vocabulary allows, as sorted arrays."""

    def __init__(self, pieces: list[str], scores: list[float]):
        ids = {p: i for i, p in enumerate(pieces)}
        self.base = len(pieces) + 1  # the last id stands for characters outside the vocabulary
        self.of_char = np.full(0x110000, len(pieces), np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        order = {s: r for r, s in enumerate(sorted(set(scores), reverse=True))}
        pairs = sorted((ids[p[:k]] * self.base + ids[p[k:]], order[scores[i]], i)
                       for p, i in ids.items() for k in range(1, len(p))
                       if p[:k] in ids and p[k:] in ids)
        self.keys, self.ranks, self.merged = np.array(pairs, np.int64).reshape(-1, 3).T.copy()

    @classmethod
    @functools.lru_cache(maxsize=4)
    def load(cls, path: str) -> PieceMerges:
        """Read a sentence-piece model file; control, unknown and byte pieces never match text."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                         or model.is_unused(i))]
        return cls([model.id_to_piece(i) for i in plain], [model.get_score(i) for i in plain])

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NEVER`` if they don't merge) and merged symbol of each pair."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER), self.merged[at]

    def count(self, pretokens: list[str]) -> np.ndarray:
        """Tokens of each pre-token; a character outside the vocabulary counts its UTF-8 bytes."""
        points = np.frombuffer("".join(pretokens).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self.of_char[points]
        owner = np.repeat(np.arange(len(pretokens)), [len(p) for p in pretokens])
        tokens = np.zeros(len(pretokens), np.int64)
        extra = (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        np.add.at(tokens, owner, np.where(symbols == self.base - 1, extra, 0))
        while len(symbols):
            ranks, merged = self.look_up(symbols[:-1], symbols[1:])
            ranks = np.append(np.where(owner[:-1] == owner[1:], ranks, NEVER), NEVER)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            best = np.minimum.reduceat(ranks, starts)
            done = best == NEVER
            tokens[owner[starts[done]]] += lengths[done]
            at = self._chosen(symbols, owner, ranks, merged, np.repeat(best, lengths))
            symbols = symbols.copy()
            symbols[at] = merged[at]
            keep = ~np.repeat(done, lengths)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return tokens

    def _chosen(self, symbols, owner, ranks, merged, best) -> np.ndarray:
        """Where each pre-token merges its best pair in this pass.

        Equal pairs merge from the left without overlap. Should one of them form a new pair that
        ranks no lower than the pair itself, that new pair comes first, so the ones to its right
        wait for a later pass.
        """
        at = np.flatnonzero((ranks == best) & (ranks != NEVER))
        if not len(at):
            return at
        fresh = np.diff(at, prepend=-2) != 1
        at = at[(at - at[fresh][np.cumsum(fresh) - 1]) % 2 == 0]
        after_one = np.diff(at, prepend=-3) == 2
        left = np.where(after_one, merged[np.maximum(at - 2, 0)], symbols[np.maximum(at - 1, 0)])
        right = np.minimum(at + 2, len(symbols) - 1)
        before, _ = self.look_up(left, merged[at])
        after, _ = self.look_up(merged[at], symbols[right])
        before[(at == 0) | (owner[np.maximum(at - 1, 0)] != owner[at])] = NEVER
        after[(at + 2 >= len(symbols)) | (owner[right] != owner[at])] = NEVER
        urgent = np.cumsum(np.minimum(before, after) <= best[at])
        earlier = np.concatenate([[0], urgent[:-1]])
        new_owner = np.diff(owner[at], prepend=-1) != 0
        at_start = earlier[new_owner][np.cumsum(new_owner) - 1]
        return at[earlier == at_start]


def pretokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Start of each text, code of each pre-token, and the distinct pre-tokens.

    A pre-token is a word with all spaces before it; the library adds one space before a text.
    """
    starts, codes, words = ragged.spaced_words(pc.replace_substring(texts, SPACE, " "), lead=1)
    return starts, codes, [w.replace(" ", SPACE) for w in words]


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    Counts are those of the vocabulary's own library without begin, end or other added tokens;
    the names of special tokens inside a text are ordinary text. Null and empty texts have 0 bytes
    and 0 tokens. Repeated rows are counted one by one, rows with a null id too; other columns are
    not read. ``model_path`` must be readable on every executor.
    """
    kind = docs.schema[id_column].dataType
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, known = PieceMerges.load(model_path), {}
        for chunk in ragged.text_chunks(batches):
            texts = chunk.column("text")
            starts, codes, distinct = pretokens_of(texts)
            new = [p for p in distinct if p not in known]
            if len(known) + len(new) > REMEMBERED:
                known, new = {}, distinct
            known.update(zip(new, merges.count(new).tolist()))
            each = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
            yield pa.RecordBatch.from_pydict({
                "id": chunk.column("id"),
                "n_bytes": pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                "n_tokens": np.where(pc.equal(pc.fill_null(texts, ""), "").to_numpy(
                    zero_copy_only=False), 0, ragged.sums(each[codes], starts))})

    counted = rows.mapInArrow(count, f"id {kind.simpleString()}, n_bytes bigint, n_tokens bigint")
    return counted.withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                          window: int = 4096) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context window of ``window`` tokens."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > window)
