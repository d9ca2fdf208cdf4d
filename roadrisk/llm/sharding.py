"""Shards of nearly equal bytes by a k-d tree over document metadata.

The tree is split level by level. Each node is cut along the metadata dimension in which its
documents spread widest, at the value that deals its bytes to both sides in proportion to their
shards. Those weighted medians are found for all nodes of a level at once, by summing bytes in a
grid and refining the cell that holds the median; only the grid's sums reach the driver. Among
documents with equal metadata a hash decides, which keeps copies together unless they hold too many
bytes for that.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.storage import stored
from roadrisk.sources.tables import read_table

CELLS = 1024
# A cell with less than this share of a shard's bytes is not divided any further.
TOLERANCE = 0.002


@dataclass
class _Cut:
    """A node of ``shards`` shards from ``first`` on, while its cut is being found.

    Documents with ``value`` below ``low`` are known to lie left, with ``left`` bytes in total.
    ``value`` is a dimension or, for documents with the value ``tied`` in it, their tie-breaker.
    """

    first: int
    shards: int
    dimension: str
    low: float
    high: float
    target: float
    spare: float
    left: float = 0.0
    tied: float | None = None
    done: bool = False

    def row(self) -> tuple:
        """What a task needs to know to find a document's side or cell."""
        return (self.first, self.shards // 2, int(self.dimension[1:]), self.tied, float(self.low),
                float(self.high))

    def refine(self, cells: list) -> None:
        """Go into the cell where the bytes on the left reach the target, or end at its edge."""
        for _, _, weight, low, high in cells:
            if self.left + weight < self.target:
                self.left += weight
                continue
            self.low, self.high = low, high
            if weight > self.spare:
                if low == high and self.tied is None:
                    self.tied, self.low, self.high = low, 0.0, 1.0
                    return
                if low < high:
                    return
            if self.target - self.left > weight / 2:  # the cell lies nearer to the left side
                self.low = high + (1e-12 if self.tied is not None else 0.5)
            self.done = True
            return
        self.low, self.done = self.high + 1, True


def _with_cuts(points: DataFrame, cuts: list[_Cut], names: list[str]) -> DataFrame:
    """Documents beside the cut of their node, if it has one; there is at most one per shard.

    As rows rather than literals, the cuts leave the query plan the same for every step.
    """
    table = points.sparkSession.createDataFrame(
        [c.row() for c in cuts],
        "node int, half int, dimension int, tied double, low double, high double")
    own = F.get(F.array(*names), F.col("dimension"))
    return points.join(F.broadcast(table), "node", "left").withColumn("own", own).withColumn(
        "value", F.when(F.col("tied").isNull(), F.col("own")).otherwise(F.col("tie")))


def kd_shards(docs: DataFrame, dimensions: list[str], n_shards: int, weight: str = "size",
              together: Sequence[str] = ()) -> DataFrame:
    """``docs`` with its ``shard``, from 0 to ``n_shards`` - 1, and its ``slot`` there, from 0
    without gaps.

    ``dimensions`` are columns of whole numbers, ``weight`` is a column of positive numbers; in
    both null counts as 0. Rows with equal dimensions may be split by an arbitrary but fixed order,
    in which rows that are also equal in the columns ``together`` follow each other.
    Repeated rows get slots of their own; an empty table gives an empty one. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    half = 1 << 26  # the upper half of a tie-breaker's bits comes from the group, the lower from the row
    rows = stored(docs.drop("shard", "slot").select(
        F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "points")
    points = rows.select(
        "row", F.coalesce(F.col(f"doc.`{weight}`"), F.lit(0)).cast("double").alias("weight"),
        *(F.coalesce(F.col(f"doc.`{d}`"), F.lit(0)).cast("double").alias(f"d{i}")
          for i, d in enumerate(dimensions)),
        ((F.pmod(F.xxhash64(F.lit(0), *(F.col(f"doc.`{c}`") for c in together)), F.lit(half)) * half
          + F.pmod(F.xxhash64("row"), F.lit(half))) / F.lit(float(half * half))).alias("tie"),
        F.lit(0).alias("node"))
    names = [f"d{i}" for i in range(len(dimensions))]
    bounds = [f(n) for n in names for f in (F.min, F.max)]
    whole = points.agg(*bounds).first()
    span = {n: max((whole[2 * i + 1] or 0) - (whole[2 * i] or 0), 1) for i, n in enumerate(names)}

    sizes = {0: n_shards}
    while any(n > 1 for n in sizes.values()):
        cuts = []
        for node, total, *ends in points.groupBy("node").agg(F.sum("weight"), *bounds).collect():
            if sizes[node] > 1:
                limits = {n: (ends[2 * i], ends[2 * i + 1]) for i, n in enumerate(names)}
                widest = max(names, key=lambda n: (limits[n][1] - limits[n][0]) / span[n])
                cuts.append(_Cut(node, sizes[node], widest, *limits[widest],
                                 target=total * (sizes[node] // 2) / sizes[node],
                                 spare=TOLERANCE * total / sizes[node]))
        while pending := [c for c in cuts if not c.done]:
            width = F.greatest(F.col("high") - F.col("low"), F.lit(1e-12)) / CELLS
            cells = (_with_cuts(points, pending, names)
                     .where(F.col("value").between(F.col("low"), F.col("high"))
                            & (F.col("tied").isNull() | (F.col("own") == F.col("tied"))))
                     .withColumn("cell", F.least(F.floor((F.col("value") - F.col("low")) / width),
                                                 F.lit(CELLS - 1)))
                     .groupBy("node", "cell").agg(F.sum("weight"), F.min("value"), F.max("value"))
                     .collect())
            for cut in pending:
                cut.refine(sorted(c for c in cells if c[0] == cut.first))
        right = F.when(F.col("tied").isNull() | (F.col("own") == F.col("tied")),
                       F.col("value") >= F.col("low")).otherwise(F.col("own") > F.col("tied"))
        points = stored(_with_cuts(points, cuts, names).withColumn(
            "node", F.col("node") + F.when(right, F.col("half")).otherwise(0)).select(
            "row", "weight", *names, "tie", "node"), "tree")
        sizes = {first: size for node, n in sizes.items() for first, size in
                 ([(node, n)] if n == 1 else [(node, n // 2), (node + n // 2, n - n // 2)])}

    # Slots: rows before this one in its shard's earlier parts, then in its own part. A part holds
    # what one task wrote, so no ranking grows with the table.
    part = F.shiftright("row", 33)
    placed = points.select("row", F.col("node").cast("int").alias("shard"), part.alias("part"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    slots = placed.withColumn("rank", rank).join(offsets, ["shard", "part"]).select(
        "row", "shard", (F.col("before") + F.col("rank")).cast("bigint").alias("slot"))
    return rows.join(slots, "row").select("doc.*", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 shards of the documents with nearly equal bytes, by language and length.

    Copies of a text agree in both, so they stay together. Their sources differ, which is why the
    source is no dimension here.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.crc32("lang").alias("language"))
    return kd_shards(docs, ["language", "size"], 24, together=["text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
