"""Weak supervision of text quality: simple rules vote, their reliability is learned, and each
document gets a posterior probability of being good text.

No rule decides alone. A rule votes good, votes bad or abstains; over all documents,
expectation-maximisation finds how often good and bad texts draw each vote, without any labelled
document. Only the number of documents per combination of votes leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadrisk.llm import ragged
from roadrisk.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
CHUNK_BYTES = 1 << 20  # texts measured at a time; a longer one is measured in parts
HASHES = 1 << 22  # of a long text's windows, about so many are compared at a time
REPEAT_WORDS = 5  # a repeated passage is at least this many words long
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper",
            "n_letters", "n_marks", "n_signs", "n_distinct_words")


def _byte_counts(texts: pa.Array, wanted: bytes) -> np.ndarray:
    """How many bytes of each text are among ``wanted``."""
    table = np.zeros(256, np.int64)
    table[list(wanted)] = 1
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return ragged.sums(table[raw], offsets - offsets[0])


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines holding a word that equal an earlier line of the same text."""
    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    wordy = pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)).to_numpy() > 0
    codes = coded.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy()))
    codes, owner = codes[wordy[codes]], owner[wordy[codes]]
    distinct = np.unique(owner * len(wordy) + codes) // max(len(wordy), 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def repeated_words(words: ragged.Words, width: int = REPEAT_WORDS) -> np.ndarray:
    """Words of each text inside a window of ``width`` words that the text holds twice or more.

    Hashes find the windows that may repeat; those are then compared word by word.
    """
    at, owner = ragged.inside(words.starts, width), words.owner()
    spread = ragged.mix(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64))
    key = ragged.mix(owner[at].astype(np.uint64))
    for k in range(width):
        key = key * np.uint64(0x9E3779B97F4A7C15) + spread[words.codes[at + k]]
    ordered = np.sort(key)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(words.starts) - 1, np.int64)
    found = np.minimum(np.searchsorted(again, key), len(again) - 1)
    at = at[again[found] == key]
    same = owner[at]
    for k in range(width):  # exact: number the distinct (text, words so far)
        _, same = np.unique(same * len(words.vocabulary) + words.codes[at + k],
                            return_inverse=True)
    at = at[np.bincount(same)[same] > 1]
    covered = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + width, -1)
    return ragged.sums((np.cumsum(covered)[:-1] > 0).astype(np.int64), words.starts)


def _distinct(numbers: np.ndarray) -> int:
    """How many different numbers there are, sorting a share of them at a time."""
    shares = len(numbers) // HASHES + 1
    return sum(len(np.unique(numbers[numbers % np.uint64(shares) == np.uint64(k)]))
               for k in range(shares))


def _repeated_in_long_text(words: np.ndarray, width: int = REPEAT_WORDS) -> int:
    """``repeated_words`` of one text, given a 64-bit hash of each of its words.

    Windows are compared by two such hashes, in shares that hold all windows equal to each other.
    """
    shares, covered = len(words) // HASHES + 1, np.zeros(len(words) + width, bool)

    def kept_once(first: np.ndarray, second: np.ndarray, at: np.ndarray) -> tuple:
        """Mark the windows that occur again, and keep one of each kind."""
        order = np.lexsort((second, first))
        first, second, at = first[order], second[order], at[order]
        again = np.zeros(len(at) + 1, bool)
        again[1:-1] = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
        for k in range(width):
            covered[at[again[:-1] | again[1:]] + k] = True
        new = ~again[:-1]
        return first[new], second[new], at[new]

    for share in range(shares):
        found = []
        for start in range(0, len(words) - width + 1, HASHES // 4):
            part = words[start:start + HASHES // 4 + width - 1]
            keys = [np.full(len(part) - width + 1, seed, np.uint64) for seed in (1, 2)]
            for k in range(width):
                keys = [ragged.mix(key + part[k:len(part) - width + 1 + k]) for key in keys]
            own = np.flatnonzero(keys[0] % np.uint64(shares) == np.uint64(share))
            if len(own):
                found.append(kept_once(keys[0][own], keys[1][own], own + start))
        if found:
            kept_once(*map(np.concatenate, zip(*found)))
    return int(covered.sum())


def measured_long_text(text: bytes) -> list[int]:
    """The ``MEASURES`` of one text of any length, read in parts that end with a word or a line.

    Beside the text, memory holds a hash for each word and each different line.
    """
    seen, hashes, chars = np.zeros(256, np.int64), [], 0
    for part in ragged.slices(text, rb"[ \t-\r]", CHUNK_BYTES):
        seen += np.bincount(np.frombuffer(part, np.uint8), minlength=256)
        words = ragged.words_of(pa.array([part], pa.binary()).view(pa.string()))
        spread = np.array([xxhash.xxh3_64_intdigest(w) for w in words.vocabulary.to_pylist()],
                          np.uint64)
        hashes.append(spread[words.codes])
        chars += int(pc.utf8_length(words.vocabulary).to_numpy()[words.codes].sum())
    hashes = np.concatenate(hashes)
    lines, distinct = 0, set()
    for part in ragged.slices(text, b"\n", CHUNK_BYTES):
        wordy = [line for line in part.split(b"\n") if line.strip(b" \t\n\v\f\r")]
        lines += len(wordy)
        distinct.update(map(xxhash.xxh3_128_digest, wordy))

    def count(signs: bytes) -> int:
        return int(seen[list(signs)].sum())

    capitals = count(bytes(range(65, 91)))
    return [len(hashes), chars, count(SYMBOLS), lines - len(distinct),
            _repeated_in_long_text(hashes), capitals, capitals + count(bytes(range(97, 123))),
            count(b"!?"), count(SIGNS), _distinct(hashes)]


def _measured_texts(texts: pa.Array) -> list[np.ndarray]:
    """The ``MEASURES`` of several texts, an array each."""
    words = ragged.words_of(texts)
    chars = pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64)
    pairs = np.unique(words.owner() * len(words.vocabulary) + words.codes)
    return [words.counts, ragged.sums(chars[words.codes], words.starts),
            _byte_counts(texts, SYMBOLS), _duplicate_lines(texts), repeated_words(words),
            _byte_counts(texts, bytes(range(65, 91))),
            _byte_counts(texts, bytes([*range(65, 91), *range(97, 123)])),
            _byte_counts(texts, b"!?"), _byte_counts(texts, SIGNS),
            np.bincount(pairs // max(len(words.vocabulary), 1), minlength=len(texts))]


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the ``MEASURES`` of each whole text as added columns.

    A null or empty text has zeros throughout. Existing columns of those names are replaced.
    """
    docs = docs.drop(*MEASURES)
    place = docs.columns.index(text_column)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.text_chunks(batches, place, CHUNK_BYTES):
            texts = pc.fill_null(chunk.column(place), "")
            if len(texts) == 1 and pc.binary_length(texts)[0].as_py() > CHUNK_BYTES:
                values = [[v] for v in measured_long_text(texts.cast(pa.binary())[0].as_py())]
            else:
                values = _measured_texts(texts)
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns, *(pa.array(v, pa.int64()) for v in values)], names=names)

    names = [*docs.columns, *MEASURES]
    schema = StructType([*docs.schema.fields, *(StructField(m, LongType()) for m in MEASURES)])
    return docs.mapInArrow(measure, schema)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a measured document: 0 bad, 1 good, 2 abstains.

    Lacking one fault says little, so the rules on faults never vote good.
    """
    symbols, repeats = _share("n_symbols", "n_words"), _share("n_repeat_words", "n_words")
    length, capitals = _share("word_chars", "n_words"), _share("n_upper", "n_letters")
    marks, variety = _share("n_marks", "n_words"), _share("n_distinct_words", "n_words")
    signs = _share("n_signs", "word_chars")

    def fault(found: Column) -> Column:
        return F.when(found, 0).otherwise(2)

    return {
        "symbols": fault(symbols > 0.1),
        "signs": F.when(signs > 0.1, 0).when(signs < 0.06, 1).otherwise(2),
        "repeats": fault(repeats > 0.15),
        "capitals": fault(capitals > 0.4),
        "marks": fault(marks > 0.2),
        "variety": fault(variety < 0.15),
        "copied_lines": fault(F.col("n_dup_lines") > 5),
        "word_length": fault(~length.between(2, 14)),
    }


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200
              ) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote combinations seen ``counts`` times.

    Returns the share of good documents and each rule's accuracy: how often it is right when it
    votes. Every rule starts at 0.8 and is held there by a hundredth as many imagined documents,
    which stops the classes from trading places and gives empty input its defined result.
    """
    strength = 1 + 0.01 * counts.sum()
    good, accuracy = 0.8, np.full(votes.shape[1], 0.8)
    for _ in range(rounds):
        chance = posterior(votes, good, accuracy)
        right = np.where(votes == 1, chance[:, None], 1 - chance[:, None]) * counts[:, None]
        cast = votes != 2
        old = accuracy
        accuracy = ((right * cast).sum(0) + 0.8 * strength) / (
            (cast * counts[:, None]).sum(0) + strength)
        good = (chance @ counts + 0.8 * strength) / (counts.sum() + strength)
        if np.abs(old - accuracy).max() < 1e-9:
            break
    return good, accuracy


def posterior(votes: np.ndarray, good: float, accuracy: np.ndarray) -> np.ndarray:
    """Probability that a text with these votes is good; an abstaining rule says nothing."""
    odds = np.log(accuracy / (1 - accuracy))
    score = np.log(good / (1 - good)) + np.where(votes == 1, odds, 0).sum(1) - np.where(
        votes == 0, odds, 0).sum(1)
    return 1 / (1 + np.exp(-score))


def judged(docs: DataFrame, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with its measures, ``base_failed``, ``p_good`` and ``kept`` as added columns.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated passages; such a
    text is never kept. Any other is kept if its posterior probability of being good is ``least``
    or more. Null and empty texts have no words and so fail. Equal texts get equal results; an
    empty table gives an empty one. Existing columns with the added names are replaced.
    """
    votes = rule_votes()
    combination = sum((v * 3 ** i for i, v in enumerate(votes.values())), F.lit(0)).cast("int")
    rows = measured(docs.drop("base_failed", "p_good", "kept"), text_column)
    columns, combo = rows.columns, "votes"
    while combo in columns:
        combo += "_"
    rows = rows.withColumn(combo, combination)
    # At most 3 ** rules combinations reach the driver, whatever the number of documents.
    seen = rows.groupBy(combo).count().collect()
    every = np.arange(3 ** len(votes))
    table = every[:, None] // 3 ** np.arange(len(votes)) % 3
    counts = np.zeros(len(every))
    for votes_cast, n in seen:
        counts[votes_cast] = n
    filled = counts > 0
    good, accuracy = fit_votes(table[filled], counts[filled])
    chance = F.array(*(F.lit(float(p)) for p in posterior(table, good, accuracy)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (rows.withColumn("base_failed", failed).withColumn("p_good", chance[F.col(combo)])
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least)).drop(combo))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the learned rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                               "n_repeat_words", "base_failed", "kept", "p_good")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` whose texts the learned rules keep.

    The verdict is a small left part beside the row, so ``docs`` may have any other columns.
    """
    names = {name: f"own_{i}" for i, name in enumerate(docs.columns)}
    renamed = docs.select(*(F.col(f"`{old}`").alias(new) for old, new in names.items()))
    kept = judged(renamed, names["text"]).where("kept")
    return kept.select(*(F.col(new).alias(old) for old, new in names.items()))
