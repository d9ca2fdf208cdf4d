"""A text-quality classifier: regularised quadratic discriminant analysis of document statistics.

Each text is reduced once to a few statistics, such as its share of signs or of repeated words, on
scales where they are spread evenly. Good and bad texts each get a mean and a covariance, shrunk
towards a plainer one so that it can be inverted whatever the number of labelled texts. A text's
score compares the log densities of the two classes: its Mahalanobis distance from each, by way of
the Cholesky factor of that class's covariance.

The factors are computed once, from sums over all labelled texts; tasks get them ready for use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from roadrisk.llm import ragged
from roadrisk.llm.storage import stored
from roadrisk.sources.tables import read_table

# Statistics of a text, each with its usual value in prose. Every text counts as having ``PRIOR``
# more items of just that kind, so that a few words are no evidence of anything unusual.
USUAL = {"word_length": 5.5, "capitals": 0.03, "digits": 0.005, "stops": 0.03, "other_signs": 0.002,
         "spaces": 0.15, "line_breaks": 0.005, "distinct_words": 0.8, "pairs_again": 0.02,
         "commonest_word": 0.05, "beyond_ascii": 0.01}
PRIOR = 20
UNIT = 1024  # statistics are kept as whole multiples of 1 / UNIT, so that their sums are exact
CHUNK_BYTES = 2 << 20
STOPS = b".,;:!?'\"()-"

_KINDS = np.full(256, 4, np.uint8)  # 0 capital, 1 small letter, 2 digit, 3 stop, 4 other sign
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58], _KINDS[list(STOPS)] = 0, 1, 2, 3
_KINDS[[32, 9, 11, 12]], _KINDS[[10, 13]], _KINDS[128:] = 5, 6, 7


def _slices(text: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """A long text in parts of about ``size`` bytes, cut at white space if there is any."""
    start = 0
    while len(text) - start > size:
        end = max(text.rfind(b" ", start, start + size), text.rfind(b"\n", start, start + size))
        end = end + 1 if end > start else start + size
        yield text[start:end]
        start = end
    yield text[start:]


def _tallies(texts: pa.Array) -> np.ndarray:
    """Plain counts for each text, one column each; counts of the parts of a text can be added."""
    texts = texts.cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts, kinds = offsets - offsets[0], _KINDS[raw]
    counts = [ragged.sums((kinds == k).astype(np.int32), starts) for k in range(8)]
    words = ragged.words_of(texts.cast(pa.string(), safe=False), lower=True)
    owner, size = words.owner(), max(len(words.vocabulary), 1)
    keys = np.unique(owner * size + words.codes, return_counts=True)
    distinct = np.bincount(keys[0] // size, minlength=len(texts))
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, keys[0] // size, keys[1])
    at = ragged.inside(words.starts, 2)
    pairs = np.unique((words.codes[at] * size + words.codes[at + 1]) % (1 << 40)
                      + (owner[at] << 40))
    return np.stack([*counts, words.counts, distinct, most, np.bincount(owner[at], minlength=len(
        texts)), np.bincount(pairs >> 40, minlength=len(texts))], 1)


def _statistics(tallies: np.ndarray) -> np.ndarray:
    """The statistics of each row of counts, in whole multiples of 1 / ``UNIT``."""
    capitals, small, digits, stops, signs, spaces, breaks, beyond = tallies[:, :8].T
    words, distinct, most, pairs, distinct_pairs = tallies[:, 8:].T
    length = tallies[:, :8].sum(1)
    letters = (length - spaces - breaks + PRIOR * USUAL["word_length"]) / (words + PRIOR)
    shares = {"capitals": (capitals, capitals + small), "digits": (digits, length),
              "stops": (stops, length), "other_signs": (signs, length), "spaces": (spaces, length),
              "line_breaks": (breaks, length), "distinct_words": (distinct, words),
              "pairs_again": (pairs - distinct_pairs, pairs), "commonest_word": (most, words),
              "beyond_ascii": (beyond, length)}
    values = [np.log(letters), *(
        np.log((part + PRIOR * USUAL[name])
               / (np.maximum(whole - part, 0) + PRIOR * (1 - USUAL[name])))
        for name, (part, whole) in shares.items())]  # shares as log odds, which have no bounds
    return np.rint(np.stack(values, 1) * UNIT).astype(np.int64)


def with_statistics(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id`` and ``statistics`` of every row; a null text counts as an empty one.

    Whole texts are read, long ones part by part: a word met in several parts of about 2 MB counts
    as distinct once in each.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.text_chunks(batches, limit=CHUNK_BYTES):
            texts = pc.fill_null(chunk.column("text"), "")
            if len(chunk) == 1 and pc.binary_length(texts)[0].as_py() > CHUNK_BYTES:
                tallies = sum(_tallies(pa.array([part])) for part in _slices(
                    texts.cast(pa.binary())[0].as_py()))
            else:
                tallies = _tallies(texts)
            values = _statistics(tallies)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(USUAL)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("id"), pa.ListArray.from_arrays(offsets, values.ravel())],
                ["id", "statistics"])

    return rows.mapInArrow(measure, StructType([
        rows.schema["id"], StructField("statistics", ArrayType(LongType()))]))


@dataclass
class Discriminant:
    """For each class, bad and good: the log of its share, its mean, the inverse of its
    covariance's Cholesky factor and half the log of the covariance's determinant."""

    log_share: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    half_log_det: np.ndarray

    def probability(self, values: np.ndarray) -> np.ndarray:
        """The probability that each row of statistics is of a good text."""
        density = [share - half - 0.5 * (((values - mean) @ white.T) ** 2).sum(1)
                   for share, mean, white, half in zip(self.log_share, self.means, self.whiteners,
                                                       self.half_log_det)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float = 0.1,
        ridge: float = 0.01) -> Discriminant:
    """A discriminant from each class's number of texts, sums and sums of products of statistics.

    A class's covariance is mixed with that of both classes together: by ``shrinkage``, and more
    for a class of few texts. ``ridge`` is then added to each variance. A class without texts
    gets the mean and covariance of the other, so every text scores the classes' smoothed share.
    """
    size = sums.shape[1]
    total = max(counts.sum(), 1)
    overall = sums.sum(0) / total
    means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], overall)
    scatter = squares - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(0) / total
    whiteners, halves = [], []
    for n, own in zip(counts, scatter):
        weight = max(shrinkage, size / (size + n))
        covariance = (1 - weight) * own / max(n, 1) + weight * pooled + ridge * np.eye(size)
        factor = np.linalg.cholesky(covariance)
        whiteners.append(np.linalg.solve(factor, np.eye(size)))
        halves.append(np.log(np.diag(factor)).sum())
    share = (counts + 1) / (counts.sum() + 2)
    return Discriminant(np.log(share), means, np.array(whiteners), np.array(halves))


def fit_labelled(labelled: DataFrame) -> Discriminant:
    """Fit on all rows of ``statistics`` and ``label`` (0 or 1).

    The sums are taken over whole numbers, so they don't depend on how the rows are dealt out. One
    row per class reaches the driver.
    """
    size = len(USUAL)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    value = [F.col("statistics")[i] for i in range(size)]
    counts, sums, squares = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in labelled.groupBy("label").agg(
            F.count(F.lit(1)), F.array(*(F.sum(v) for v in value)),
            F.array(*(F.sum((value[i] * value[j]).cast("decimal(38,0)")) for i, j in pairs))
            ).collect():
        counts[row[0]] = row[1]
        sums[row[0]] = np.array(row[2], float) / UNIT
        for (i, j), product in zip(pairs, row[3]):
            squares[row[0], i, j] = squares[row[0], j, i] = float(product) / UNIT ** 2
    return fit(counts, sums, squares)


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality", folds: int = 5,
                  least: float = 0.3) -> DataFrame:
    """How likely each text is good: its id, ``held_out``, ``score`` and ``predicted``.

    ``labels`` marks texts by id as good (1) or bad (0). Texts whose id's CRC-32 is a multiple of
    ``folds`` are held out: their labels are never read, so they can test the scores. ``predicted``
    is 1 for scores of ``least`` or more.

    Every row of ``docs`` gets a row, rows with null or empty texts too; those with a null id are
    never held out and have no label. Repeated rows get equal scores, and each counts if labelled.
    Labels other than 0 and 1 count as none; an id labelled twice counts with each label. Without
    any usable label every score is 0.5. An empty table gives no rows; other columns aren't read.
    """
    rows = stored(with_statistics(docs, id_column, text_column), "quality-statistics")
    held_out = F.coalesce(F.crc32(F.col("id").cast("string")) % folds == 0, F.lit(False))
    known = labels.select(F.col(f"`{id_column}`").alias("id"),
                          F.col(f"`{label_column}`").cast("int").alias("label")).where(
        F.col("label").isin(0, 1))
    model = fit_labelled(rows.where(~held_out).join(known, "id").select("statistics", "label"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(USUAL))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"),
                 pa.array(model.probability(values / UNIT))], ["id", "held_out", "score"])

    scored = rows.select("id", held_out.alias("held_out"), "statistics").mapInArrow(
        score, f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, score double")
    return scored.select(F.col("id").alias(id_column), "held_out", "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of them."""
    return score_quality(read_table(spark, tables_dir, "documents"),
                         read_table(spark, tables_dir, "labels"))
