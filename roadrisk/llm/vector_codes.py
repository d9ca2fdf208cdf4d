"""Compression of vectors into short codes, one byte for each part of a vector.

Components become whole numbers and vectors are cut into equal parts. Each part has a codebook of up
to 256 entries, improved by rounds of Lloyd's algorithm; a vector's code is the index of the nearest
entry to each part. All arithmetic is on whole numbers, so results don't depend on how the rows are
dealt out.

Between rounds every part keeps its entry and its exact distance. If that entry hasn't moved, only
the entries that did can be nearer, so only those are compared; the other parts are compared with
the whole codebook. Only codebooks and their sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from roadrisk.llm.storage import stored
from roadrisk.sources.tables import read_table

TOTAL = StructType([StructField("part", LongType()), StructField("entry", LongType()),
                    StructField("n", LongType()), StructField("sums", ArrayType(LongType()))])


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers, as whole numbers."""
    size = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    largest = points.shape[1] * 4 * int(size) ** 2
    if largest >= 1 << 63:
        raise ValueError("components are too large for exact distances in 64 bits")
    if largest < 1 << 53:  # floating point is exact, and faster
        points, entries = points.astype(np.float64), entries.astype(np.float64)
    return ((points ** 2).sum(1)[:, None] - 2 * (points @ entries.T)
            + (entries ** 2).sum(1)).astype(np.int64)


def nearest(points: np.ndarray, book: np.ndarray, moved: np.ndarray, entry: np.ndarray,
            distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` to each point, and its distance; ties go to the lower index.

    ``entry`` and ``distance`` hold the answer for the codebook before; ``moved`` marks the entries
    that changed since.
    """
    entry, distance = entry.copy(), distance.copy()
    stale = moved[entry]
    if stale.any():
        found = squared_distances(points[stale], book)
        entry[stale] = found.argmin(1)
        distance[stale] = found.min(1)
    active, still = np.flatnonzero(moved), np.flatnonzero(~stale)
    if len(active) and len(still):
        found = squared_distances(points[still], book[active])
        best, least = active[found.argmin(1)], found.min(1)
        better = (least < distance[still]) | ((least == distance[still]) & (best < entry[still]))
        entry[still[better]], distance[still[better]] = best[better], least[better]
    return entry, distance


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    values = column.flatten().to_numpy()
    if len(values) != len(column) * width or (np.diff(column.offsets) != width).any():
        raise ValueError(f"vectors must have {width} components each, like the first")
    return values.reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` with every part assigned anew, and each task's sums per codebook entry.

    The sums are rows of their own: ``total`` is filled in and all other columns are null.
    """
    parts, entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width), np.int64)
        counts = np.zeros((parts, entries), np.int64)
        types = None
        for batch in batches:
            points = _matrix(batch.column("points"), parts * width)
            entry = _matrix(batch.column("entry"), parts)
            distance = _matrix(batch.column("distance"), parts)
            found = [nearest(points[:, p * width:(p + 1) * width], books[p], moved[p], entry[:, p],
                             distance[:, p]) for p in range(parts)]
            for p, (own, _) in enumerate(found):
                np.add.at(sums[p], own, points[:, p * width:(p + 1) * width])
                counts[p] += np.bincount(own, minlength=entries)
            columns = [batch.column("row"), batch.column("points"),
                       *(_lists(np.stack(numbers, 1)) for numbers in zip(*found))]
            types = [c.type for c in columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(points), total_type)], names)
        if types is None:
            return
        part, entry = np.nonzero(counts)
        total = pa.StructArray.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             _lists(sums[part, entry])], fields=list(total_type))
        empty = [pa.nulls(len(part), kind) for kind in types]
        yield pa.RecordBatch.from_arrays([*empty, total], names)

    longs = pa.list_(pa.int64())
    total_type = pa.struct([("part", pa.int64()), ("entry", pa.int64()), ("n", pa.int64()),
                            ("sums", longs)])
    names = ["row", "points", "entry", "distance", "total"]
    numbers = [StructField(n, ArrayType(LongType())) for n in names[1:4]]
    return state.mapInArrow(
        assign, StructType([StructField("row", state.schema["row"].dataType), *numbers,
                            StructField("total", TOTAL)]))


def _updated(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each used entry moved to the mean of its parts, rounded down; unused entries stay."""
    width = books.shape[2]
    totals = state.where("total IS NOT NULL").groupBy("total.part", "total.entry").agg(
        F.sum("total.n").alias("n"),
        F.array(*(F.sum(F.col("total.sums")[i]) for i in range(width))).alias("sums")).collect()
    books = books.copy()
    for part, entry, n, sums in totals:
        books[part, entry] = np.array(sums, np.int64) // n
    return books


def compress(vectors: DataFrame, id_column: str, vector_column: str, parts: int = 4,
             entries: int = 256, rounds: int = 4, scale: int = 1024
             ) -> tuple[DataFrame, np.ndarray]:
    """A code for every vector, and the codebooks (part, entry, position) that decode it.

    One row per row of ``vectors`` with a whole vector: ``row`` (its other columns, whatever their
    names), ``code`` (the nearest entry to each part) and ``error`` (the squared distances, summed).
    A component x counts as floor(``scale`` * x). The codebooks start as the parts of the vectors
    with the smallest ids, nulls last and equal ids by components, so there are fewer than
    ``entries`` if there are fewer vectors.

    Rows whose vector is null or holds a null, infinite or undefined component are left out. Repeated
    rows each count and get equal codes. An empty table gives no rows and empty codebooks. Vectors
    of different lengths, lengths that don't divide into ``parts``, and components so large that a
    distance would pass 64 bits are an error.
    """
    vector = F.col(f"`{vector_column}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector_column]
    whole = vectors.where(vector.isNotNull() & finite).select(
        F.struct(*others).alias("row"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("points"))
    first = whole.orderBy(F.col(f"row.`{id_column}`").asc_nulls_last(), "points").limit(entries)
    start = [r["points"] for r in first.select("points").collect()]
    if start and (len(start[0]) % parts or len({len(p) for p in start}) > 1):
        raise ValueError(f"vectors must have one length that divides into {parts} parts")
    books = np.array(start, np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2) if (
        start) else np.zeros((parts, 0, 0), np.int64)
    nothing = F.array_repeat(F.lit(0).cast("bigint"), parts)
    state = whole.select("row", "points", nothing.alias("entry"), nothing.alias("distance"))
    if start:
        moved = np.ones(books.shape[:2], bool)  # nothing is assigned yet: compare everything
        for _ in range(rounds):
            state = stored(_assigned(state, books, moved), "vector-codes")
            before, books = books, _updated(state, books)
            moved = (books != before).any(2)
            state = state.where("total IS NULL").drop("total")
        state = stored(_assigned(state, books, moved), "vector-codes").where("total IS NULL")
    error = F.aggregate("distance", F.lit(0).cast("bigint"), lambda a, d: a + d)
    return state.select("row", F.col("entry").alias("code"), error.alias("error")), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers and commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every embedding, with its error and that of all with the same label."""
    coded, books = compress(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    digits = F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    rows = coded.select(F.col("row.vec_id").alias("vec_id"), F.col("row.label").alias("label"),
                        F.array_join(digits, "").alias("code"), "error")
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"))
