"""Jobs about the circumstances of severe accidents: how they combine, and which go together."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.labels import label_severity
from roadrisk.plans.common import CLEAN_REPORTS_SQL, clean_reports
from roadrisk.plans.output import materialize
from roadrisk.plans.severity import labelled_sql
from roadrisk.session import run_folder
from roadrisk.sources.schemas import SEVERITY

FACTORS = {"Weather_conditions": "weather", "Light_conditions": "light",
           "Road_surface_type": "surface"}
CONDITIONS = ("Day_of_week", "Age_band_of_driver", "Sex_of_driver", "Type_of_vehicle",
              "Area_accident_occured", "Weather_conditions", "Light_conditions",
              "Road_surface_type", "Cause_of_accident")
SETS_AT_ONCE = 1000


def severe_share_by_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe share for every combination of weather, light and surface, with all subtotals.

    A factor is null where the row sums over it. Clean reports are counted once per combination;
    the subtotals are sums of those few counts.
    """
    labelled = label_severity(clean_reports(spark, tables_dir), SEVERITY)
    counts = labelled.groupBy(*(F.col(c).alias(name) for c, name in FACTORS.items())).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("n_severe"))
    totals = counts.cube(*FACTORS.values()).agg(F.sum("n").alias("n"),
                                                F.sum("n_severe").alias("n_severe"))
    # Without any report, the grand total alone would still be a row.
    return totals.where("n > 0").withColumn("severe_share", F.col("n_severe") / F.col("n"))


# Clean reports and severe share per combination of conditions, with subtotals.
SEVERE_SHARE_BY_CONDITIONS_SQL = f"""
SELECT "Weather_conditions" AS weather, "Light_conditions" AS light, "Road_surface_type" AS surface,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(label) AS BIGINT) AS n_severe,
       sum(label) / count(*) AS severe_share
FROM ({labelled_sql(CLEAN_REPORTS_SQL, ', '.join(f'"{c}"' for c in FACTORS))})
GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0
"""


def frequent_items(severe: DataFrame, columns: Sequence[str], least: int) -> list[tuple[int, str]]:
    """Conditions that at least ``least`` rows meet, as the column's number and the value, in order."""
    values = severe.select(F.posexplode(F.array(*columns)).alias("column", "value"))
    return sorted(tuple(r) for r in values.where("value IS NOT NULL").groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("column", "value").collect())


def count_sets(rows: DataFrame, sets: Sequence[tuple[int, ...]], n_items: int
               ) -> dict[tuple[int, ...], tuple[int, int]]:
    """For each set of items, all of one size, the rows that have them and how many are severe.

    ``rows`` has ``severe`` and ``items``, an array of item numbers below ``n_items``. A task keeps one
    bit per row and item, so that a set costs it a few operations on many rows at once, and returns one
    pair of counts per set.
    """
    order = sorted(sets)  # neighbours share all but their last items

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(order), 2), np.int64)
        for batch in batches:
            items = batch.column("items")
            has = np.zeros((n_items + 1, batch.num_rows), bool)
            has[items.flatten().to_numpy(), np.repeat(
                np.arange(batch.num_rows), items.value_lengths().to_numpy())] = True
            has[n_items] = batch.column("severe").to_numpy(zero_copy_only=False)
            bits = np.packbits(has, axis=1)
            bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)
            for start in range(0, len(order), SETS_AT_ONCE):
                part = np.array(order[start:start + SETS_AT_ONCE])
                both = bits[part[:, 0]]
                for column in part.T[1:]:
                    both &= bits[column]
                totals[start:start + len(part), 0] += np.bitwise_count(both).sum(1, dtype=np.int64)
                both &= bits[n_items]
                totals[start:start + len(part), 1] += np.bitwise_count(both).sum(1, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({
            "place": np.arange(len(order)), "n": totals[:, 0], "n_severe": totals[:, 1]})

    counts = rows.mapInArrow(count, "place bigint, n bigint, n_severe bigint").groupBy("place").agg(
        F.sum("n").alias("n"), F.sum("n_severe").alias("n_severe")).collect()
    return {order[r.place]: (r.n, r.n_severe) for r in counts}


def larger_sets(sets: Collection[tuple[int, ...]], column_of: Sequence[int]) -> list[tuple[int, ...]]:
    """Sets of one more item, at most one per column, whose every part of the old size is in ``sets``."""
    known, by_start = set(sets), defaultdict(list)
    for s in sorted(known):
        by_start[s[:-1]].append(s[-1])
    return [larger for start, ends in by_start.items() for a, b in combinations(ends, 2)
            if column_of[a] != column_of[b]
            and known.issuperset(combinations(larger := (*start, a, b), len(start) + 1))]


def condition_sets(labelled: DataFrame, columns=CONDITIONS, label: str = "label",
                   least_percent: int = 1) -> DataFrame:
    """``conditions, n, n_severe, lift``: sets that go with severe rows more often than chance.

    A condition is a column with one value; a set has any number of them, of which at least
    ``least_percent`` of the severe rows meet all. ``lift`` is the severe share of the rows that meet
    them over the severe share of all rows, and above 1. No severe row: no sets.

    Sets are counted size by size, those of one more condition only where all their parts are frequent.
    At most ``100 / least_percent`` sets are frequent for any choice of columns, however many rows
    there are.
    """
    spark = labelled.sparkSession
    n_all, severe = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0))).first()
    schema = "conditions string, n bigint, n_severe bigint, lift double"
    if not severe:
        return spark.createDataFrame([], schema)
    least = max(-(-severe * least_percent // 100), 1)
    items = frequent_items(labelled.where(F.col(label) == 1), columns, least)

    def number(i: int, column: str) -> Column:
        own = [F.lit(x) for n, (c, value) in enumerate(items) if c == i for x in (value, n)]
        return F.try_element_at(F.create_map(*own), F.col(column)) if own else F.lit(None).cast("int")

    path = run_folder(spark, "condition_items")
    rows = materialize(labelled.select((F.col(label) == 1).alias("severe"), F.array_compact(F.array(*(
        number(i, c) for i, c in enumerate(columns)))).alias("items")), path)
    found, sets = [], [(i,) for i in range(len(items))]
    while sets:
        counts = {s: c for s, c in count_sets(rows, sets, len(items)).items() if c[1] >= least}
        found += [(" & ".join(f"{columns[items[i][0]]}={items[i][1]}" for i in s), n, k,
                   (k / n) / (severe / n_all))
                  for s, (n, k) in counts.items() if k * n_all > n * severe]
        sets = larger_sets(counts, [c for c, _ in items])
    return spark.createDataFrame(found, schema)


def severe_condition_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of circumstances that go with severe accidents more often than chance."""
    return condition_sets(label_severity(clean_reports(spark, tables_dir), SEVERITY))
