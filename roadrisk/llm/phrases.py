"""Phrases whose words stand together far more often than their parts suggest, per language.

Two passes over the texts find every frequent phrase without counting the rare ones, which are most
of them. In the first, phrases are numbers. These are dealt to partitions by value, and each
partition keeps a Misra-Gries summary: a bounded table of counters, all lowered when it overflows. A
summary with more counters than the partition's phrases divided by the least count wanted can't lose
a phrase that frequent. In the second pass, the phrases that the summaries kept are counted exactly,
by their words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm import ragged
from roadrisk.llm.storage import rows_per_batch, stored
from roadrisk.sources.tables import read_table

CHUNK_BYTES = 2 << 20
SUMMARY_BYTES = 32 << 20  # texts for each partition of phrases; bounds the size of its summary
HELD = 1 << 20  # phrases that a task gathers before it merges them or passes them on
FILTER_BITS = 1 << 28  # these bits (32 MB) tell tasks which phrases to count, whatever their number

_KINDS = np.zeros(256, np.uint8)  # 0 part of a word, 1 space, 2 end of a piece
_KINDS[[32, 9]], _KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 1, 2
_SPACE = re.compile(rb"[ \t]")


class Phrases:
    """The phrases of up to ``longest`` words in texts of one group.

    ``numbers[k]`` identify the phrases of k + 1 words wherever they occur, ``keys[k]`` only among
    these texts, but without any chance of a mix-up. A phrase lies within one piece of one text.
    ``context`` leading words belong to an earlier slice of the same text: phrases may start there,
    but those that end there as well are left out.
    """

    def __init__(self, texts: list[bytes], group: str, longest: int, context: int = 0):
        raw = np.frombuffer(b"".join(texts), np.uint8)
        inside = _KINDS[raw] == 0
        begins = np.cumsum([0, *map(len, texts)])
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = begins[:-1][begins[:-1] < len(raw)]
        first[heads] = inside[heads]  # a text's first word may follow another text's last one
        self.starts = np.flatnonzero(first)
        letters = np.cumsum(inside, dtype=np.int32)
        offsets = np.append(letters[self.starts] - 1, letters[-1:].sum()).astype(np.int32)
        words = pc.ascii_lower(pa.Array.from_buffers(pa.string(), len(self.starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])])).dictionary_encode()
        self.vocabulary, codes = words.dictionary, words.indices.to_numpy().astype(np.int64)
        # Grows at each end of a piece and at each new text.
        piece = np.cumsum(_KINDS[raw] == 2, dtype=np.int64)[self.starts] + np.searchsorted(
            begins, self.starts, side="right")
        spread = np.array([xxhash.xxh3_64_intdigest(w) for w in self.vocabulary.cast(
            pa.binary()).to_pylist()], np.uint64)
        number = np.full(len(codes), xxhash.xxh3_64_intdigest(group), np.uint64)
        key, size = np.zeros(len(codes), np.int64), max(len(self.vocabulary), 1)
        self.numbers, self.keys, self.n_words = [], [], len(codes) - context
        for k in range(min(longest, len(codes))):
            fits = len(codes) - k
            number = ragged.mix(number[:fits] * np.uint64(0x9E3779B97F4A7C15) + spread[codes[k:]])
            key = key[:fits] * size + codes[k:]
            whole = piece[:fits] == piece[k:]
            whole[:max(context - k, 0)] = False
            self.numbers.append(number[whole])
            self.keys.append(key[whole])

    def counted(self, wanted: Callable[[np.ndarray], np.ndarray]
                ) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """Length, words joined by spaces, and counts of the phrases whose numbers are wanted."""
        size = max(len(self.vocabulary), 1)
        for length, (numbers, keys) in enumerate(zip(self.numbers, self.keys), 1):
            keys, counts = np.unique(keys[wanted(numbers)], return_counts=True)
            places = [keys // size ** k % size for k in reversed(range(length))]
            words = [self.vocabulary.take(pa.array(p)) for p in places]
            yield length, pc.binary_join_element_wise(*words, " "), counts


def _phrases(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[str, Phrases]]:
    """Each group's phrases, some texts at a time; a long text comes in slices cut at spaces."""
    # So few distinct words at a time that ``longest`` of their places fit into 63 bits.
    limit = min(CHUNK_BYTES, 2 << 63 // longest)
    for chunk in ragged.text_chunks(batches, limit=limit):
        texts: dict[str, list[bytes]] = {}
        for group, text in zip(chunk.column("group").to_pylist(),
                               chunk.column("text").cast(pa.binary()).to_pylist()):
            if text:
                texts.setdefault(group, []).append(text)
        for group, own in texts.items():
            start, end, context = 0, limit, 0
            while len(own) == 1 and (cut := _SPACE.search(own[0], end)):
                part = Phrases([own[0][start:cut.start()]], group, longest, context)
                yield group, part
                # The next slice begins with the last words of this one, so no phrase is lost.
                context = min(longest - 1, len(part.starts))
                start = start + int(part.starts[-context]) if context else cut.start()
                end = cut.start() + limit
            yield group, Phrases([own[0][start:]] if start else own, group, longest, context)


def _merged(items: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``items`` in order, with their counts added up."""
    if not len(items):
        return items, counts
    order = np.argsort(items, kind="stable")
    items, counts = items[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
    return items[first], np.add.reduceat(counts, first)


class Summary:
    """A Misra-Gries summary of at most ``capacity`` counters.

    A counter is short of the true count by no more than ``missing``, which is less than the number
    of items counted divided by ``capacity``. Summaries of parts can be added in any order.
    """

    def __init__(self, capacity: int):
        self.capacity, self.missing, self.held = capacity, 0, 0
        self.waiting = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((items, counts))
        self.held += len(items)
        if self.held > self.capacity:  # merge once as much has come in as the table holds
            self._settle()

    def _settle(self) -> tuple[np.ndarray, np.ndarray]:
        items, counts = _merged(*map(np.concatenate, zip(*self.waiting)))
        if len(items) > self.capacity:
            lowered = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.missing += lowered
            left = counts > lowered
            items, counts = items[left], counts[left] - lowered
        self.waiting, self.held = [(items, counts)], 0
        return items, counts

    def frequent(self, least: int) -> np.ndarray:
        """All items that may occur ``least`` times."""
        items, counts = self._settle()
        return items[counts + self.missing >= least]


def frequent_filter(texts: DataFrame, longest: int, least: int, bits: int = FILTER_BITS
                    ) -> Callable[[np.ndarray], np.ndarray]:
    """A test for phrase numbers, true for every phrase that occurs ``least`` times or more.

    Each partition of phrases has its share of ``bits``. Where rare phrases share a bit with a
    frequent one they pass the test too, which costs work but changes no count.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << (size // SUMMARY_BYTES).bit_length()
    share = bits // parts

    def split(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (numbers >> np.uint64(32)) & np.uint64(parts - 1), numbers.astype(np.uint32)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on(items: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            cuts = np.searchsorted(items, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            for part in np.flatnonzero(np.diff(cuts)):
                own = items[cuts[part]:cuts[part + 1]].astype(np.uint32)
                times = counts[cuts[part]:cuts[part + 1]]
                once = times == 1  # most phrases; they need no count
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "n": [int(times.sum())],
                    "once": [own[once].tobytes()], "more": [own[~once].tobytes()],
                    "counts": [times[~once].astype(np.uint32).tobytes()]})

        def together() -> tuple[np.ndarray, np.ndarray]:
            part, item = split(np.concatenate(waiting))
            new, times = np.unique(part << np.uint64(32) | item, return_counts=True)
            return _merged(np.concatenate([items, new]), np.concatenate([counts, times]))

        items, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting, held = [items], 0
        for _, phrases in _phrases(batches, longest):
            waiting += phrases.numbers
            held += sum(map(len, phrases.numbers))
            if held >= HELD:
                items, counts = together()
                waiting, held = [items[:0]], 0
                if len(items) >= HELD // 2:
                    yield from passed_on(items, counts)
                    items, counts = items[:0], counts[:0]
        yield from passed_on(*together())

    gathered = stored(texts.mapInArrow(
        gather, "part int, n bigint, once binary, more binary, counts binary"), "phrase-numbers")
    most = gathered.groupBy("part").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0
    capacity = most // least + 1

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for row in batch.to_pylist():
                own = summaries.setdefault(row["part"], Summary(capacity))
                once = np.frombuffer(row["once"], np.uint32)
                own.add(once, np.broadcast_to(np.int64(1), len(once)))
                own.add(np.frombuffer(row["more"], np.uint32),
                        np.frombuffer(row["counts"], np.uint32).astype(np.int64))
        for part, own in summaries.items():
            found = np.zeros(share, bool)
            found[own.frequent(least) % np.uint32(share)] = True
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                              "found": [np.packbits(found).tobytes()]})

    table = np.zeros((parts, share // 8), np.uint8)
    # A row holds up to ``HELD`` phrases, so tasks must not be sent thousands of rows at once.
    # Each part has a task of its own, since a hash would give some tasks several summaries to hold.
    with rows_per_batch(texts.sparkSession, 8):
        summaries = gathered.repartitionById(parts, "part").mapInArrow(
            summarise, "part int, found binary").collect()
    for part, found in summaries:
        table[part] = np.frombuffer(found, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def wanted(numbers: np.ndarray) -> np.ndarray:
        part, item = split(numbers)
        place = item % np.uint32(share)
        return shared.value[part, place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1

    return wanted


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``group, length, phrase, n``: every phrase that occurs ``least`` times in its group, and
    for each group a row of length 0 with its number of words."""
    wanted = frequent_filter(texts, longest, least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(group: str, length: int, phrases: pa.Array, counts) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "group": pa.array([group] * len(phrases), pa.string()),
                "length": pa.array([length] * len(phrases), pa.int32()),
                "phrase": phrases, "n": pa.array(counts, pa.int64())})

        for group, phrases in _phrases(batches, longest):
            yield rows(group, 0, pa.array([""]), [phrases.n_words])
            for length, words, counts in phrases.counted(wanted):
                yield rows(group, length, words, counts)

    counted = texts.mapInArrow(count, "group string, length int, phrase string, n bigint")
    return counted.groupBy("group", "length", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | (F.col("length") == 0))


def collocations(docs: DataFrame, group_column: str = "lang", text_column: str = "text",
                 longest: int = 3, least: int = 10, top: int = 2000, contained: int = 50
                 ) -> DataFrame:
    """The ``top`` phrases of each group: ``group, rank, phrase, a, l, r, n, score``.

    A phrase is 2 to ``longest`` words in a row without a stop between them, in lower case (A to Z
    only), found ``least`` times or more: ``a``. Cut in two after its first words, its parts occur
    ``l`` and ``r`` times; ``score`` is a million times a * a / (l * r), rounded down, at the cut
    where that is lowest. ``n`` is the number of words in the group. A phrase inside a longer one
    that occurs at least ``contained`` percent as often is left out. Ties go to the more frequent
    phrase, then to the smaller by its UTF-8 bytes.

    A null group is ``und``. Null and empty texts have no words, and neither has an empty table;
    repeated rows each count; other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(f"`{group_column}`"), F.lit("und")).alias("group"),
                        F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    counts = stored(phrase_counts(texts, longest, least), "phrase-counts")
    phrases = counts.where("length > 1").withColumnRenamed("n", "a")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "group", "phrase", "length", "a", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - length)").alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        known = counts.select("group", F.col("phrase").alias(part), F.col("n").alias(name))
        cuts = cuts.join(known, ["group", part])
    # Products of counts pass 64 bits; decimals hold them exactly.
    score = F.expr("(1000000 * CAST(a AS DECIMAL(16, 0)) * CAST(a AS DECIMAL(16, 0))) "
                   "div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.groupBy("group", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2, length - 1), size -> transform(
        sequence(1, length - size + 1),
        i -> array_join(slice(split(phrase, ' '), i, size), ' '))))""")
    around = phrases.where("length > 2").select(
        "group", F.explode(inner).alias("phrase"), "a").groupBy("group", "phrase").agg(
        F.max("a").alias("longer"))
    own = scored.join(around, ["group", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a")))

    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("length = 0").select("group", "n")
    return best.join(words, "group").select(
        "group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
        "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    return collocations(docs).withColumnRenamed("group", "lang")
