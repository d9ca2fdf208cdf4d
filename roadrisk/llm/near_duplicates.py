"""Near-duplicate documents by word shingles and bottom-k sketches.

One hash function orders all shingles; a document's sketch is its ``SKETCH`` smallest hashes. Two
sets with a Jaccard similarity of 0.8 or more share at least ``OVERLAP`` sketch values but for
about one pair in a million (for sets that fit into the sketch, always). So two similar documents
meet in at least one of the inverted lists of their rarest ``size - overlap + 1`` values. The
estimate from the sketch of both sets' union sorts out most pairs that meet, and the exact Jaccard
similarity of the full sets decides on the rest.

Copies are one class from the start. Each list's members are first compared with its most typical
member, which joins most groups of near-copies at a cost in proportion to their size. Members that
stay apart meet again in the rarest shingles of their full sets, which few of them share, and are
compared there in blocks of bounded size, whose tasks return no more links than they have members.
No link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm import ragged
from roadrisk.llm.components import components
from roadrisk.llm.storage import stored
from roadrisk.sources.tables import read_table

SKETCH = 48
OVERLAP = 24
BLOCK = 500  # classes of each side that one task compares at a time
SALTS = 64  # tasks that share a component's classes where they meet its number of blocks


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct 64-bit shingle hashes; A-Z count as a-z.

    A text of fewer than ``width`` words has its whole word sequence as its only shingle.
    """
    words = ragged.words_of(texts, lower=True)
    spread = np.fromiter(map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64,
                         len(words.vocabulary))[words.codes]

    def combined(at: np.ndarray, size: int) -> np.ndarray:
        key = np.full(len(at), size, np.uint64)
        for k in range(size):
            key = key * np.uint64(0x9E3779B97F4A7C15) + spread[at + k]
        return ragged.mix(key).view(np.int64)

    counts = words.counts
    hashes = combined(ragged.inside(words.starts, width), width)
    ends = np.cumsum(np.maximum(counts - width + 1, 0))
    sets = [np.unique(x) for x in np.split(hashes, ends[:-1])]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        sets[i] = combined(words.starts[i:i + 1], int(counts[i]))
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    pa.binary())


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.text_chunks(batches):
            sets = shingle_sets(chunk.column("text"), width)
            yield pa.RecordBatch.from_pydict({
                "id": chunk.column("id"), "text_hash": chunk.column("text_hash"),
                "digest": _digests(sets),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "sketch": _lists([s[:SKETCH] for s in sets])})
    return sketch


def _set_maker(width: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.text_chunks(batches):
            yield pa.RecordBatch.from_pydict({
                "node": chunk.column("node"),
                "items": _lists(shingle_sets(chunk.column("text"), width))})
    return full


def _link_block(percent: int):
    """Links that join a block's queries with its targets, as many as it takes to connect them."""
    def link(table: pa.Table) -> pa.Table:
        nodes, roots = (table.column(c).to_numpy() for c in ("node", "root"))
        sets = table.column("items").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        _, items = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(nodes)), sizes)
        is_query = table.column("query").to_numpy(zero_copy_only=False)
        target = ~is_query[owner]
        order = np.argsort(items[target], kind="stable")
        holders = owner[target][order]
        starts = np.searchsorted(items[target][order], np.arange(items.max(initial=0) + 2))
        ends = np.cumsum(sizes)
        _, group = np.unique(roots, return_inverse=True)
        links = []
        for q in np.flatnonzero(is_query):
            own = items[ends[q] - sizes[q]:ends[q]]
            found = [holders[a:b] for a, b in zip(starts[own], starts[own + 1])]
            common = np.bincount(np.concatenate(found), minlength=len(nodes))
            near = np.flatnonzero((common > 0) & (group != group[q]) & (
                100 * common >= percent * (sizes[q] + sizes - common)))
            joined, first = np.unique(group[near], return_index=True)
            links += [(nodes[q], nodes[near[i]]) for i in first]
            group[np.isin(group, joined)] = group[q]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return link


def _first_row(id_column: str) -> Column:
    """The id and text hash of a group's row with the smallest id; null ids come last."""
    return F.min(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"),
                          "text_hash"))


class _Graph:
    """Classes of equal shingle sets, and the links found between them.

    Figures per value are written before they are joined back: Spark splits the rows of a very
    common value over several tasks only in joins whose inputs were not aggregated in the same stage.
    """

    def __init__(self, docs: DataFrame, width: int, percent: int):
        self.width, self.percent = width, percent
        self.docs = docs
        self.kind = docs.schema["id"].dataType.simpleString()
        self.rows = stored(docs.mapInArrow(
            _sketcher(width), f"id {self.kind}, text_hash bigint, digest binary, n_shingles bigint, "
                          "sketch array<bigint>"), "sketches")
        self.classes = stored(
            self.rows.where("n_shingles > 0").groupBy("digest")
            .agg(_first_row("id").alias("row"), F.first("n_shingles").alias("n"),
                 F.first("sketch").alias("sketch"))
            .select("digest", F.col("row.id").alias("least"), "n", "sketch", "row.text_hash")
            .withColumn("node", F.monotonically_increasing_id()), "classes")
        self.lists = stored(self._inverted_lists(), "lists")
        self.sets = stored(self._full_sets(), "sets")

    def _inverted_lists(self) -> DataFrame:
        """``value``, ``node`` and ``typical`` for the rarest sketch values, in which similar sets
        must meet; sets that share much with many others are typical."""
        values = self.classes.select("node", "n", F.explode("sketch").alias("value"))
        shared = values.groupBy("value").agg(F.count("*").alias("known")).where("known > 1")
        exact = F.col("n") * 100 <= self.percent * SKETCH
        overlap = F.when(exact, F.ceil(F.col("n") * self.percent / 100)).otherwise(OVERLAP)
        size = F.least("n", F.lit(SKETCH))
        # Values of one class only come first in the order, and meet nothing.
        ranked = (values.join(shared, "value").groupBy("node", "n")
                  .agg(F.sort_array(F.collect_list(F.struct("known", "value"))).alias("found"))
                  .withColumn("take", size - overlap + 1 - (size - F.size("found")))
                  .withColumn("typical", F.expr(
                      "aggregate(found, 0D, (sum, f) -> sum + f.known)") / size))
        return (ranked.where("take > 0")
                .select("node", "typical", F.explode(F.expr("slice(found, 1, int(take))")).alias("f"))
                .select("node", "typical", F.col("f.value").alias("value")))

    def _full_sets(self) -> DataFrame:
        """The full shingle sets of the classes that meet others and don't fit into a sketch."""
        meeting = self.lists.groupBy("value").count().where("count > 1").select("value")
        wanted = (self.lists.join(meeting, "value").select("node").distinct()
                  .join(self.classes.where(F.col("n") > SKETCH), "node")
                  .select("node", "least", "text_hash"))
        found = self.docs.join(wanted, F.col("id").eqNullSafe(F.col("least"))
                               & (self.docs["text_hash"] == wanted["text_hash"]))

        return (found.select("node", "text").dropDuplicates(["node"])
                .mapInArrow(_set_maker(self.width), "node bigint, items array<bigint>"))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` whose full sets are similar enough."""
        known = self.classes.select("node", "n", "sketch")
        both = (pairs.join(known.toDF("a", "n_a", "sketch_a"), "a")
                .join(known.toDF("b", "n_b", "sketch_b"), "b")
                .where(self.percent * F.greatest("n_a", "n_b") <= 100 * F.least("n_a", "n_b")))
        common = F.array_intersect("sketch_a", "sketch_b")
        lowest = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
        whole = F.greatest("n_a", "n_b") <= SKETCH
        likely = F.when(whole, _similar(F.size(common), F.col("n_a"), F.col("n_b"), self.percent)
                        ).otherwise(F.size(F.array_intersect(common, lowest)) >= OVERLAP)
        left = stored(both.where(likely).select("a", "b", "n_a", "n_b", whole.alias("sure")),
                      "pairs")
        items = self._items()
        exact = (left.where("not sure").join(items.toDF("a", "items_a"), "a")
                 .join(items.toDF("b", "items_b"), "b")
                 .where(_similar(F.size(F.array_intersect("items_a", "items_b")), F.col("n_a"),
                                 F.col("n_b"), self.percent)))
        return left.where("sure").select("a", "b").union(exact.select("a", "b"))

    def _items(self) -> DataFrame:
        """Full sets; one that fits into a sketch is its own sketch."""
        return self.sets.union(self.classes.where(F.col("n") <= SKETCH).select("node", "sketch"))

    def _rarest(self, roots: DataFrame) -> DataFrame:
        """``value``, ``node`` and ``root`` for the shingles in which classes of two components
        must meet to be similar.

        Similar sets have ``percent`` per cent of each in common. So a class takes part only if other
        components hold that many of its shingles, and all but that many, the rarest, suffice to
        find its partners. Pages that share a template but differ in the rest drop out here.
        """
        members = (self.lists.select("value", "node").join(roots, "node", "left")
                   .select("value", "node", F.coalesce("root", "node").alias("root")))
        apart = stored(
            members.groupBy("value").agg(F.count("*").alias("all"), F.min("root").alias("least"),
                                         F.max("root").alias("most"))
            .where("least < most and all > 2")  # of two members, one was compared with the other
            .select("value"), "apart")
        held = (members.join(apart, "value").select("node", "root").distinct()
                .join(self._items().toDF("node", "items"), "node")
                .select("node", "root", F.ceil(F.size("items") * self.percent / 100).alias("needed"),
                        F.explode("items").alias("value")))
        shared = stored(
            held.groupBy("value").agg(F.count("*").alias("known"), F.min("root").alias("least"),
                                      F.max("root").alias("most"))
            .where("least < most").select("value", "known"), "shared")
        commonest_first = Window.partitionBy("node").orderBy(F.desc("known"), "value")
        return stored(held.join(shared, "value")
                      .withColumn("rank", F.row_number().over(commonest_first))
                      .where("rank >= needed").select("value", "node", "root"), "rarest")

    def _apart(self, roots: DataFrame) -> DataFrame:
        """Links between members of a list that the first comparisons left in two components.

        Those that may still link share one of the rarest shingles of their full sets. Around the
        largest component that holds such a shingle gather all others that hold it. These are the
        queries; they are compared with each other and the component.
        """
        members = self._rarest(roots)
        largest = stored(
            members.groupBy("value", "root").agg(F.count("*").alias("size"))
            .groupBy("value").agg(F.max(F.struct("size", "root")).alias("x"),
                                  F.count("*").alias("apart"))
            .where("apart > 1").select("value", F.col("x.root").alias("hub")), "hubs")
        outside = stored(members.join(largest, "value").where("root != hub")
                         .select("hub", "node", "root").distinct(), "apart")
        core = members.select(F.col("root").alias("hub"), "node").distinct()
        hubs = outside.groupBy("hub").agg(F.count("*").alias("queries"))
        targets = outside.union(core.select("hub", "node", F.col("hub").alias("root")))
        blocks = (targets.groupBy("hub").agg(F.count("*").alias("targets")).join(hubs, "hub")
                  .select("hub", F.ceil(F.col("queries") / BLOCK).alias("rows"),
                          F.ceil(F.col("targets") / BLOCK).alias("columns"),
                          F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))

        def dealt(side: DataFrame, query: bool) -> DataFrame:
            """Each class in its own block of one side, once for every block of the other."""
            own, other = ("row", "column") if query else ("column", "row")
            block = F.pmod(F.xxhash64("node"), F.col(f"{own}s"))
            salted = side.withColumn("salt", F.pmod(F.hash("node"), F.lit(SALTS)))
            return (salted.join(blocks, ["hub", "salt"]).withColumn(own, block)
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                    .select("hub", "row", "column", "node", "root", F.lit(query).alias("query")))

        both = dealt(outside, True).union(dealt(targets, False)).join(self._items().toDF(
            "node", "items"), "node")
        return both.groupBy("hub", "row", "column").applyInArrow(
            _link_block(self.percent), "a bigint, b bigint")

    def linked(self) -> DataFrame:
        """``node`` and ``root`` of every class linked with a smaller one."""
        pivots = stored(self.lists.groupBy("value").agg(
            F.max(F.struct("typical", "node")).alias("pivot")), "pivots")
        pairs = (self.lists.join(pivots, "value")
                 .select(F.least("node", "pivot.node").alias("a"),
                         F.greatest("node", "pivot.node").alias("b")).where("a < b").distinct())
        roots = components(self.verified(pairs))
        return components(roots.toDF("a", "b").union(self._apart(roots)))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_hash``, ``n_shingles``, ``component_id`` and
    ``kept``.

    Texts are linked when the Jaccard similarity of their shingle sets is ``percent`` per cent or
    more (80 at least); ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row that carries it; of several linked texts under that id, one. Null, empty and blank texts
    have no shingles, link with nothing and are kept. Rows with a null id take part: they get the
    smallest id of their component, and are kept only where no linked row has an id. Repeated rows
    get equal results. Other columns of ``docs`` are not read.
    """
    if percent < 80:
        raise ValueError("sketches are sized for similarities of 80 per cent or more")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    graph = _Graph(rows, shingle_words, percent)
    classes = graph.classes.select("digest", "node", "least", "text_hash").join(
        graph.linked(), "node", "left")
    classes = classes.withColumn("root", F.coalesce("root", "node"))
    smallest = classes.groupBy("root").agg(_first_row("least").alias("row")).select(
        "root", F.col("row.id").alias("component_id"), F.col("row.text_hash").alias("kept_hash"))
    named = classes.join(smallest, "root").select("digest", "component_id", "kept_hash")
    found = graph.rows.drop("sketch").join(named, "digest", "left")
    linked = F.col("n_shingles") > 0
    component = F.when(linked, F.col("component_id")).otherwise(F.col("id"))
    kept = F.col("id").eqNullSafe(component) & (~linked | (F.col("text_hash") == F.col("kept_hash")))
    return (found.withColumn("component_id", component)
            .select(F.col("id").alias(id_column), "text_hash", "n_shingles", "component_id",
                    kept.alias("kept")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words, and the one to keep of each."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                         ) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates; all columns stay.

    Rows equal in id and text count as one. Rows without words all stay, but for such repeats.
    """
    kept = near_duplicates(docs, id_column, text_column).where("kept").select(
        F.col(id_column).alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct()
    # The rows travel as a whole, so their column names can't clash with those needed here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"),
                       F.xxhash64(text_column).alias("hash"))
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id"))
                      & (F.col("hash") == F.col("kept_hash")), "left_semi")
            .dropDuplicates(["id", "hash"]).select("row.*"))
