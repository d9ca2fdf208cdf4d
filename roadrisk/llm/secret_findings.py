"""Labelled findings for the secret scan, made from the documents.

No table holds findings that people have labelled, so values are labelled by two kinds of evidence.
The first is the text beside a value: a secret has the form of a known kind of key, is quoted and
assigned to a name, or is assigned beside a word such as "token", unless ordinary words make it up (as
in token=request_token). The second is where else the value stands, which the forest never sees: a
secret belongs to one place, while a placeholder or a common setting turns up amid many different
texts. So the forest learns what placeholders look like, and also removes those that occur only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import secret_scan
from roadrisk.llm.storage import stored
from roadrisk.sources.tables import read_table

# A value amid this many different surroundings is no secret. Copies of a document count once.
PLACES = 5


def looks_secret() -> Column:
    """Whether the text beside a candidate speaks for a secret."""
    no_words = (F.col("digits") > 0) | (F.col("covered") < 0.5)
    assigned = (F.col("assigned") == 1) & ((F.col("quoted") == 1) | ((F.col("cued") == 1) & no_words))
    return assigned | (F.col("known_form") == 1)


def labelled_values(found: DataFrame, places: int = PLACES) -> DataFrame:
    """One row per distinct value among candidates: its ``FEATURES`` and ``is_secret``.

    The features are those of the place that speaks most for a secret. An empty table gives an empty
    one.
    """
    place = F.struct(looks_secret().alias("looks_secret"), *secret_scan.FEATURES)
    values = (found.groupBy("value_sha256", "beside").agg(F.max(place).alias("place"))
              .groupBy("value_sha256").agg(F.max("place").alias("place"),
                                           F.count(F.lit(1)).alias("places")))
    return values.select(*(f"place.{f}" for f in secret_scan.FEATURES), (
        F.col("place.looks_secret") & (F.col("places") < places)).alias("is_secret"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates in all documents, judged by a forest trained on the labels made here. Where all
    labels are of one kind, so are the candidates."""
    docs = read_table(spark, tables_dir, "documents")
    found = stored(secret_scan.candidates(docs, secret_scan.common_words(docs),
                                          path_column="source"), "candidates")
    labelled = stored(labelled_values(found), "labelled")
    try:
        return secret_scan.judged(found, secret_scan.fit_forest(labelled))
    except secret_scan.NothingToLearn:
        return secret_scan.judged_alike(found, bool(labelled.where("is_secret").take(1)))
