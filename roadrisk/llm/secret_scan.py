"""Secrets in texts: candidates by form, false alarms removed by a random forest.

Any long run of key-like characters is a candidate; in a run such as ``NAME=value``, the value is,
and the name counts as beside it. Most are harmless: long words, numbers, hashes in prose. A forest
trained on labelled findings judges each by its length, its character transitions, how much of it
ordinary words cover, whether it has the form of a known kind of key, its document's path and the
words beside it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm import ragged
from roadrisk.llm.storage import stored

LEAST = 16  # characters of a run
RUN = re.compile(rf"(?<![\w+/=-])[A-Za-z0-9+/_=-]{{{LEAST},}}")
NAME = re.compile(r"([^=]+)=+(?=[^=])")  # within a run; '=' at its end is padding of the value
KNOWN_FORMS = re.compile(
    r"(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[opsur]_[A-Za-z0-9]{36}|github_pat_\w{22}|glpat-[\w-]{20}"
    r"|[rs]k_(?:live|test)_[A-Za-z0-9]{16}|xox[abeoprs]-[\w-]{10}|AIza[\w-]{35}$|npm_[A-Za-z0-9]{36}$")
BESIDE = 40  # characters before and after a candidate that count as beside it
CUES = re.compile(r"token|secret|passw|pwd|api.?key|access|auth|credential|private", re.I)
SAMPLES = re.compile(r"test|example|sample|mock|fixture|docs?/", re.I)
FEATURES = ("length", "digits", "capitals", "changes", "repeats", "covered", "quoted", "assigned",
            "cued", "sample_path", "known_form")
# Most common words that count as a dictionary, and most labelled findings of each kind
# used for training.
DICTIONARY_WORDS = 20_000
TRAINING_FINDINGS = 50_000


def _covered(value: str, words: frozenset[str]) -> float:
    """Share of a value that known words of 3 to 12 letters cover, taken greedily from the left."""
    value, at, hit = value.lower(), 0, 0
    while at < len(value):
        size = next((n for n in range(min(12, len(value) - at), 2, -1)
                     if value[at:at + n] in words), 0)
        hit += size
        at += size or 1
    return hit / len(value)


def spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each candidate. A run's value counts whatever its length, a name in front of
    a '=' only if it is long enough to be a run itself."""
    for run in RUN.finditer(text):
        start, end = run.span()
        while name := NAME.match(text, start, end):
            if len(name[1]) >= LEAST:
                yield name.span(1)
            start = name.end()
        yield start, end


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def features(value: str, before: str, after: str, path: str, words: frozenset[str]) -> list[float]:
    """Values of ``FEATURES`` for a candidate and what stands beside it."""
    kinds, n = [_kind(c) for c in value], len(value)
    return [float(n), kinds.count(0) / n, kinds.count(2) / n,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / n, 1 - len(set(value)) / n,
            _covered(value, words), float(before[-1:] in "\"'`" and before != ""),
            float(bool(re.search(r"[=:]\s*[\"'`]?$", before))), float(bool(CUES.search(before))),
            float(bool(SAMPLES.search(path))), float(bool(KNOWN_FORMS.match(value)))]


def common_words(docs: DataFrame, text_column: str = "text", most: int = DICTIONARY_WORDS
                 ) -> frozenset[str]:
    """The words of 3 to 12 letters that most documents hold, as a dictionary of bounded size."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_column), F.lit(r"\b\p{L}{3,12}\b"),
                                                  F.lit(0)))
    counted = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    # Stored before it is collected, so that only the chosen words reach the driver, not every
    # partition's candidates for them.
    chosen = stored(counted.where("count > 1").orderBy(F.desc("count"), "word").limit(most)
                    .select("word"), "dictionary")
    return frozenset(r.word for r in chosen.collect())


def candidates(docs: DataFrame, words: frozenset[str], id_column: str = "doc_id",
               text_column: str = "text", path_column: str | None = None) -> DataFrame:
    """One row per candidate in the whole texts: id, ``start`` in characters, ``value_sha256``,
    ``beside`` (a hash of the text around it) and its ``FEATURES``.

    Null and empty texts have none, an empty table gives an empty one. Repeated rows give repeated
    candidates, a null id stays null, and a null path counts as empty. Other columns of ``docs`` are
    not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    path = F.col(path_column).cast("string") if path_column else F.lit("")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(path, F.lit("")).alias("path"))
    names = ["id", "start", "value_sha256", "beside", *FEATURES]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.text_chunks(batches):
            found = []
            for row, (text, path) in enumerate(zip(chunk.column("text").to_pylist(),
                                                   chunk.column("path").to_pylist())):
                for a, b in spans(text or ""):
                    value, before, after = text[a:b], text[max(a - BESIDE, 0):a], text[b:b + BESIDE]
                    found.append((row, a, hashlib.sha256(value.encode()).hexdigest(),
                                  xxhash.xxh3_64_intdigest(f"{before}\0{after}") >> 1,
                                  *features(value, before, after, path, words)))
            if found:
                columns = [pa.array(c) for c in zip(*found)]
                columns[0] = chunk.column("id").take(columns[0])
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"{f} double" for f in FEATURES)
    return rows.mapInArrow(find, f"id {kind}, start bigint, value_sha256 string, "
                                 f"beside bigint, {schema}"
                           ).withColumnRenamed("id", id_column)


class NothingToLearn(ValueError):
    """The labelled findings are all of one kind, or there are none."""


def fit_forest(labelled: DataFrame, most: int = TRAINING_FINDINGS, seed: int = 42) -> PipelineModel:
    """A forest over ``FEATURES`` from findings with a boolean ``is_secret``.

    Trains on at most ``most`` secrets and as many false alarms, each chosen by hash, so that rare
    secrets are never left out. Reads ``labelled`` twice. With no finding, or findings of one kind
    only, it raises ``NothingToLearn``.
    """
    rows = labelled.select(*FEATURES, F.col("is_secret").cast("double").alias("label"))
    secrets, harmless = (rows.where(F.col("label") == kind).orderBy(F.xxhash64(*FEATURES))
                         .limit(most) for kind in (1, 0))
    sample = secrets.union(harmless).persist()
    try:
        kinds = [r["count"] for r in sample.groupBy("label").count().collect()]
        if len(kinds) < 2:
            raise NothingToLearn("labelled findings must hold both secrets and false alarms")
        # Leaves of several findings, where there are enough, so that no single wrong label decides.
        forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed,
                                        minInstancesPerNode=max(1, min(5, min(kinds) // 10)))
        return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                                forest]).fit(sample)
    finally:
        sample.unpersist()


def judged(found: DataFrame, forest: PipelineModel, least: float = 0.5) -> DataFrame:
    """Candidates with ``p_secret`` and ``is_secret``; false alarms stay, marked as such."""
    scored = forest.transform(found).withColumn("p_secret", vector_to_array("probability")[1])
    return scored.drop(*FEATURES, "beside", "features", "rawPrediction", "probability", "prediction"
                       ).withColumn("is_secret", F.col("p_secret") >= least)


def judged_alike(found: DataFrame, is_secret: bool) -> DataFrame:
    """The columns of ``judged``, where labelled findings are all of one kind: so is each candidate."""
    return found.drop(*FEATURES, "beside").withColumn(
        "p_secret", F.lit(float(is_secret))).withColumn("is_secret", F.lit(is_secret))
