"""Scores of texts under a byte-level model by context-tree weighting.

Every byte is eight binary decisions. For each context of 0 to ``DEPTH`` bytes, the training texts'
counts give a Krichevsky-Trofimov estimate of each decision; the estimates of all depths are mixed
with the weights of context-tree weighting, which favour the depths that would have coded the
training texts best. A text's score is the log10 of its probability, its code length.

The model is as large as the corpus makes it and is never held in one place. Documents are scored
in chunks of bounded size, and each chunk gets the part of the model that its own texts need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import ragged
from roadrisk.llm.storage import stored
from roadrisk.sources.tables import read_table

DEPTH = 4
SUBTREE = 2  # context bytes that name a subtree, which one task works out
TARGET_BYTES = 32 << 20  # text in a chunk
SLICE_BYTES = 2 << 20  # text whose bytes are held as numbers at a time
HALF = np.log(0.5)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts, and for each byte a number made of the bytes before it, nearest
    first, and the byte itself. Contexts before a text's first byte are zeros."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]
    starts = (offsets - offsets[0]).astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.int64)
    place = np.arange(len(raw)) - np.repeat(starts[:-1], np.diff(starts))
    found = raw.copy()
    for back in range(1, DEPTH + 1):
        before = np.zeros_like(raw)
        before[back:] = raw[:-back] if back < len(raw) else 0
        found += np.where(place >= back, before, 0) << (8 * (DEPTH + 1 - back))
    return starts, found


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's words start, and their 64-bit hashes, A-Z taken as a-z."""
    words = ragged.words_of(texts, lower=True)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64,
                         len(words.vocabulary)).view(np.int64)
    return words.starts, hashes[words.codes]


def looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key among the sorted ``known`` ones; a key that isn't there is an error."""
    at = np.searchsorted(known, keys)
    if len(keys) and (at.max() >= len(known) or (known[at] != keys).any()):
        raise ValueError("the model lacks entries for a chunk: its rows came in another order when "
                         "they were read again; score a stored table")
    return values[at]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from x + 8."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    shift = np.log(np.prod([x + k for k in range(8)], axis=0))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - shift


def kt_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the estimator gives to a sequence with these counts, in any order."""
    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0)
            - np.log(np.pi))


def mixed(contexts: list[np.ndarray], symbols: np.ndarray, counts: np.ndarray,
          below: dict[int, tuple] | None = None) -> tuple[np.ndarray, list[tuple]]:
    """Probability of each of the eight decisions of ``symbols``, mixed over ``contexts``.

    ``contexts`` name each row's context at successive depths, shallowest first; ``counts`` say how
    often the symbol followed. ``below`` gives for each decision the mixed probabilities and, per
    node of the deepest context, the weighted log-probability from depths further down. Returns the
    probabilities, NaN where training never saw the shallowest context, and for each decision the
    keys and weighted log-probabilities of the shallowest context's nodes.
    """
    chances, tops = np.empty((8, len(symbols))), []
    for bit in range(8):
        path = (1 << bit) | (symbols >> (8 - bit))  # the decisions before this one
        one = (symbols >> (7 - bit)) & 1
        chance, inner, child = (None, None, None) if below is None else below[bit]
        for context in reversed(contexts):
            keys, node = np.unique((context << 8) | path, return_inverse=True)
            n = np.bincount(node, counts, len(keys))
            ones = np.bincount(node, counts * one, len(keys))
            own = kt_block(n - ones, ones)
            kt = (np.where(one, ones[node], (n - ones)[node]) + 0.5) / (n[node] + 1)
            if inner is None:
                weighted, new = own, kt
            else:
                first = np.unique(child, return_index=True)[1]
                deeper = np.bincount(node[first], inner, len(keys))
                weighted = np.logaddexp(HALF + own, HALF + deeper)
                share = np.exp(HALF + own - weighted)[node]
                new = np.where(np.isnan(chance), kt, share * kt + (1 - share) * chance)
            chance = np.where(n[node] > 0, new, np.nan)
            inner, child = weighted, node
        chances[bit] = chance
        tops.append((keys, inner))
    return chances, tops


def _subtree(table: pa.Table) -> pa.Table:
    """Mixture over the contexts from ``SUBTREE`` bytes on: a row for each gram, with its eight
    decisions, and one for each node at the top, with its weighted log-probability."""
    gram, count = (table.column(c).to_numpy() for c in ("key", "n"))
    contexts = [gram >> (8 * (DEPTH + 1 - d)) for d in range(SUBTREE, DEPTH + 1)]
    chances, tops = mixed(contexts, gram & 255, count.astype(float))
    nodes, inner = (np.concatenate(x) for x in zip(*tops))
    flat = pa.array(chances.T.ravel())
    lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, 8, dtype=np.int32), flat)
    return pa.table({
        "key": np.concatenate([gram, nodes]), "n": np.concatenate([count, np.zeros_like(nodes)]),
        "inner": pa.array(np.concatenate([np.full(len(gram), np.nan), inner])),
        "chances": pa.concat_arrays([lists, pa.nulls(len(nodes), lists.type)])})


class _Top:
    """The mixture over contexts shorter than ``SUBTREE`` bytes: at most 256 * 256 nodes."""

    def __init__(self, followed: np.ndarray, inner: np.ndarray):
        """``followed[c, s]``: times that ``s`` followed ``c``; ``inner[c, node]``: the summed
        weighted log-probabilities of the longer contexts."""
        self.kt, self.share, self.seen = {}, {}, {}
        self.node = np.array([[(1 << b) | (s >> (8 - b)) for b in range(8)] for s in range(256)])
        self.one = np.array([[(s >> (7 - b)) & 1 for b in range(8)] for s in range(256)])
        for depth in (1, 0):
            n, ones = np.zeros((len(followed), 256)), np.zeros((len(followed), 256))
            for b in range(8):
                np.add.at(n.T, self.node[:, b], followed.T)
                np.add.at(ones.T, self.node[:, b], followed.T * self.one[:, b, None])
            own = kt_block(n - ones, ones)
            weighted = np.logaddexp(HALF + own, HALF + inner)
            self.kt[depth], self.seen[depth] = (ones + 0.5) / (n + 1), n > 0
            self.share[depth] = np.exp(HALF + own - weighted)
            followed, inner = followed.sum(0, keepdims=True), weighted.sum(0, keepdims=True)

    def log10(self, gram: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log10 of each gram's last byte's probability, from the subtrees' decisions."""
        symbol, last = gram & 255, (gram >> (8 * DEPTH)) & 255
        total = np.zeros(len(gram))
        for b in range(8):
            node, one, chance = self.node[symbol, b], self.one[symbol, b], chances[:, b]
            for depth, context in ((1, last), (0, np.zeros_like(last))):
                kt = np.where(one, self.kt[depth][context, node], 1 - self.kt[depth][context, node])
                share = self.share[depth][context, node]
                chance = np.where(np.isnan(chance), kt, share * kt + (1 - share) * chance)
                if depth:
                    chance = np.where(self.seen[depth][context, node], chance, np.nan)
            total += np.log10(chance)
        return total


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct grams and words of each chunk, with their counts in training texts."""
    for part in ragged.text_chunks(batches, limit=2 * SLICE_BYTES):
        chunks = part.column("chunk").to_numpy()
        train = ~part.column("held_out").to_numpy(zero_copy_only=False)
        for chunk in np.unique(chunks):
            rows = pa.array(np.flatnonzero(chunks == chunk))
            texts, used = part.column("text").take(rows), train[rows.to_numpy()]
            for word, (starts, keys) in ((False, grams(texts)), (True, tokens(texts))):
                counted = np.sort(keys[np.repeat(used, np.diff(starts))])
                first = np.flatnonzero(np.diff(counted, prepend=counted[:1] - 1))
                seen, n = counted[first], np.diff(first, append=len(counted))
                new = np.setdiff1d(keys[np.repeat(~used, np.diff(starts))], seen)
                yield pa.RecordBatch.from_pydict({
                    "chunk": np.full(len(seen) + len(new), chunk),
                    "word": np.full(len(seen) + len(new), word),
                    "key": np.concatenate([seen, new]),
                    "n": np.concatenate([n, np.zeros(len(new), np.int64)])})


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                folds: int = 7, held_out: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``, the last two log10 probabilities.

    The models learn from the rows whose id's CRC-32 modulo ``folds`` isn't ``held_out``; rows with
    a null id are learned from. The base is a word model with one added count: each text's tokens
    are its words and one end. Null and empty texts have a score of 0 and one token. Repeated rows
    count and are scored one by one; an empty table gives an empty one. ``docs`` must come from
    storage unsorted and unshuffled, so that its rows arrive alike each time they are read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    number = F.monotonically_increasing_id()
    size, n_docs = rows.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    each = max(TARGET_BYTES * n_docs // max(size or 0, 1), 1)
    part, row = F.shiftright(number, 33), number.bitwiseAND((1 << 33) - 1)
    rows = rows.select("id", "text", F.coalesce(F.pmod(F.crc32(F.col("id").cast("string")), F.lit(
        folds)) == held_out, F.lit(False)).alias("held_out"),
        (part * (1 << 30) + F.floor(row / each)).alias("chunk"))

    found = stored(rows.mapInArrow(_gathered, "chunk bigint, word boolean, key bigint, n bigint")
                   .groupBy("chunk", "word", "key").agg(F.sum("n").alias("n")), "grams")
    totals = found.groupBy("word", "key").agg(F.sum("n").alias("n"))
    n_train = rows.where("not held_out").count()
    words = totals.where("word and n > 0").agg(F.sum("n"), F.count("*")).first()
    train_tokens = (words[0] or 0) + n_train
    distinct = words[1] + (n_train > 0)

    trees = stored(totals.where("not word").select(
        "key", "n", F.shiftright("key", 8 * (DEPTH + 1 - SUBTREE)).alias("tree"))
        .groupBy("tree").applyInArrow(
            _subtree, "key bigint, n bigint, inner double, chances array<double>"), "trees")
    followed, inner = np.zeros((256, 256)), np.zeros((256, 256))
    context, symbol = F.shiftright("key", 8 * DEPTH), F.col("key").bitwiseAND(255)
    for c, s, n in trees.where("chances is not null").groupBy(context, symbol).agg(
            F.sum("n")).collect():
        followed[c, s] = n
    for c, node, total in trees.where("chances is null").groupBy(
            F.shiftright("key", 16), symbol).agg(F.sum("inner")).collect():
        inner[c, node] = total
    top = _Top(followed, inner)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_numpy()
            chances = batch.column("chances").flatten().to_numpy().reshape(-1, 8)
            yield pa.RecordBatch.from_pydict({"key": key, "value": top.log10(key, chances)})

    model = trees.where("chances is not null").select("key", "chances").mapInArrow(
        finish, "key bigint, value double").withColumn("word", F.lit(False)).unionByName(
        totals.where("word").select("key", F.col("n").cast("double").alias("value"), "word"))
    needed = found.select("chunk", "word", "key").join(model, ["word", "key"])
    scale = np.log10(train_tokens + distinct + 1)

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("key")
        is_word = known.column("word").to_numpy()
        key, value = known.column("key").to_numpy(), known.column("value").to_numpy()
        sides = {side: (key[is_word == side], value[is_word == side]) for side in (True, False)}

        parts = []
        for part in ragged.text_chunks(texts.to_batches(), limit=SLICE_BYTES):
            starts, own = tokens(part.column("text"))
            places, gram = grams(part.column("text"))
            count, n_tokens = looked_up(own, *sides[True]), np.diff(starts) + 1
            parts.append(pa.record_batch({
                "id": part.column("id"), "held_out": part.column("held_out"), "n_tokens": n_tokens,
                "n_known": ragged.sums((count > 0).astype(np.int64), starts) + (n_train > 0),
                "train_tokens": np.full(len(n_tokens), train_tokens),
                "base_score": ragged.sums(np.log10(count + 1), starts) + np.log10(n_train + 1)
                - n_tokens * scale,
                "score": ragged.sums(looked_up(gram, *sides[False]), places)}))
        return pa.Table.from_batches(parts)

    scored = rows.groupBy("chunk").cogroup(needed.groupBy("chunk")).applyInArrow(
        score, f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, "
               "train_tokens bigint, base_score double, score double")
    return scored.withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, one fold of them held out from training."""
    return score_texts(read_table(spark, tables_dir, "documents"))
