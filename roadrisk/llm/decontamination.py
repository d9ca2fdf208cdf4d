"""Passages of benchmark items inside training documents, with DataFrame functions only.

An item's windows are all runs of ten of its words. A document holds a window only if it holds each
of the window's shingles in its place, so it is enough to look where the window's rarest shingle
occurs: shingles are ordered by how often the documents hold them, each window is joined on its
first one (the prefix that full containment requires), the place where the window would start is
checked against the document's bounds, and the remaining shingles are compared in their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.storage import stored
from roadrisk.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# A benchmark of up to this many distinct shingles (about 100 MB) is sent to every executor, so
# that the documents' shingles needn't be shuffled; a larger one is joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of letters, digits and all characters beyond ASCII, with A-Z, and only those, in
    lower case."""
    plain = F.octet_length(text) == F.char_length(text)  # lower() is then the same, and faster
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return _split(lowered)


def _split(text: Column) -> Column:
    # Much faster than extracting the words, which copies the text for each of them.
    return F.filter(F.split(text, BETWEEN_WORDS), lambda word: word != "")


def _item_windows(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct windows (``window_id``, ``size``, ``parts``: their shingles in order), and the
    items of each."""
    split = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    places = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    windows = stored(
        split.select("item_id", "words", F.explode(places).alias("at"))
        .select("item_id", F.slice("words", F.col("at"), F.lit(WINDOW_WORDS)).alias("words"))
        .groupBy("words").agg(F.collect_set("item_id").alias("items"))
        .withColumn("window_id", F.monotonically_increasing_id()), "windows")
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    parts = F.transform(F.sequence(F.lit(1), F.size("words") - width + 1),
                        lambda i: F.array_join(F.slice("words", i, width), " "))
    return (windows.select("window_id", F.size("words").alias("size"), width.alias("width"),
                           parts.alias("parts")),
            windows.select("window_id", F.explode("items").alias("item_id")))


def _shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """``id``, ``text_hash``, ``at`` and ``shingle`` for each word and width of the documents."""
    split = docs.select("id", "text_hash", words(F.col("text")).alias("words"))
    each = split.select("id", "text_hash", "words", F.posexplode("words").alias("at", "first"))

    def shingle(width: int) -> Column:
        return F.when(F.col("at") + width <= F.size("words"), F.concat_ws(
            " ", "first", *(F.get("words", F.col("at") + k) for k in range(1, width))))

    if len(widths) == 1:
        return each.select("id", "text_hash", "at", shingle(widths[0]).alias("shingle"))
    return each.select("id", "text_hash", "at",
                       F.explode(F.array(*map(shingle, widths))).alias("shingle"))


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each occurrence of an item window in a document: ``id``, ``text_hash``, ``window_id``,
    ``start`` and ``size`` in words, and the table of ``window_id`` and ``item_id``.

    ``docs`` has ``id``, ``text`` and ``text_hash``, ``items`` has ``item_id`` and ``text``. Rows of
    ``docs`` equal in id and text count once.
    """
    windows, owners = _item_windows(items)
    parts = windows.select("window_id", "size", "width", "parts",
                           F.posexplode("parts").alias("place", "shingle"))
    known = stored(parts.groupBy("shingle").agg(F.min("width").alias("width")), "shingles")
    widths = sorted(r.width for r in known.select("width").distinct().collect())
    small = known.count() <= BROADCAST_SHINGLES
    wanted = known.select("shingle")
    found = stored(_shingles(docs, widths or [SHINGLE_WORDS])
                   .join(F.broadcast(wanted) if small else wanted, "shingle").distinct(), "found")

    often = found.groupBy("shingle").agg(F.count("*").alias("often"))
    rarest = (parts.join(often, "shingle", "left").groupBy("window_id", "size", "parts")
              .agg(F.min(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "shingle", "place"))
                   .alias("rarest")).where("rarest.often > 0")
              .select("window_id", "size", "parts", "rarest.shingle", "rarest.place"))
    start = F.col("at") - F.col("place")
    likely = (found.join(rarest, "shingle").where(start >= 0)
              .select("id", "text_hash", "window_id", "size", start.alias("start"), "parts"))
    expected = likely.select(
        "id", "text_hash", "window_id", "size", "start", F.size("parts").alias("n"),
        F.posexplode("parts").alias("place", "shingle")
    ).withColumn("at", F.col("start") + F.col("place"))
    met = expected.alias("e").join(
        found.alias("f"), F.col("e.id").eqNullSafe(F.col("f.id"))
        & (F.col("e.text_hash") == F.col("f.text_hash")) & (F.col("e.at") == F.col("f.at"))
        & (F.col("e.shingle") == F.col("f.shingle"))).select("e.*")
    whole = met.groupBy("id", "text_hash", "window_id", "start", "size", "n").count()
    return whole.where("count = n").drop("n", "count"), owners


def contamination_report(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", item_id_column: str = "item_id",
                         item_text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``text_hash``, ``n_words``, ``n_hit`` (words inside any
    occurrence of an item window), ``n_items``, ``item_ids`` (as strings, sorted) and
    ``contaminated``.

    An item of fewer than ten words is one window; null texts, and texts without words, have none.
    An item without an id marks words, but is not among ``item_ids``. Repeated rows get equal
    results, empty tables give no hits, and other columns are not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    items = items.select(F.col(item_id_column).alias("item_id"),
                         F.col(item_text_column).alias("text"))
    hits, owners = contaminated(docs, items)
    hits = stored(hits, "hits")

    key = ("id", "text_hash")
    end = F.col("start") + F.col("size")
    covered_to = F.max(end).over(Window.partitionBy(*key).orderBy("start", "size", "window_id")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    fresh = end - F.greatest(F.col("start"), F.coalesce(covered_to, F.lit(0)))
    n_hit = hits.select(*key, F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy(*key).agg(
        F.sum("fresh").alias("n_hit"))
    found = (hits.select(*key, "window_id").distinct().join(owners, "window_id").groupBy(*key)
             .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    result = n_hit.alias("h").join(
        found.alias("f"), F.col("h.id").eqNullSafe(F.col("f.id"))
        & (F.col("h.text_hash") == F.col("f.text_hash")), "left").select("h.*", "f.item_ids")

    counted = docs.select("id", "text_hash", F.size(_split(F.coalesce("text", F.lit("")))).cast(
        "bigint").alias("n_words"))
    none = F.array().cast("array<string>")
    return (counted.alias("d").join(result.alias("r"), F.col("d.id").eqNullSafe(F.col("r.id"))
                                    & (F.col("d.text_hash") == F.col("r.text_hash")), "left")
            .select(F.col("d.id").alias(id_column), "d.text_hash", "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids"))
            .withColumn("n_items", F.size("item_ids").cast("bigint"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat passages of the benchmark, and the items they are from."""
    report = contamination_report(read_table(spark, tables_dir, "documents"),
                                  read_table(spark, tables_dir, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                         "contaminated")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, that hold no passage of an item."""
    hit = contamination_report(docs, items, id_column, text_column).where("contaminated").select(
        F.col(id_column).alias("_hit_id"), F.col("text_hash").alias("_hit_hash"))
    return docs.join(hit, docs[id_column].eqNullSafe(F.col("_hit_id"))
                     & (F.xxhash64(docs[text_column]) == F.col("_hit_hash")), "left_anti")
