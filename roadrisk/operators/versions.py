"""Report versions: keep the latest delivered version of each report, merge feeds.

A report may be delivered twice (identical rows) and amended later (same id, later
``received_at``). The current table holds one row per id: the version with the greatest
``received_at``. Taking a maximum is order-free, so merging batches in any order, or a version
older than one already merged, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: Sequence[str] = ("report_id",),
                    order_col: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``, all columns unchanged.

    ``max_by`` is combined map-side, so each partition sends at most one row per key it holds,
    and many versions of one key are no harder than one.
    """
    keys = list(key)
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col(order_col)).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(
        *df.columns)


def merge_versions(current: DataFrame, updates: DataFrame, key: Sequence[str] = ("report_id",),
                   order_col: str = "received_at") -> DataFrame:
    """Upsert ``updates`` into ``current``: the newer version of each key wins."""
    return latest_versions(current.unionByName(updates), key, order_col)


COMMON_COLUMNS = (
    "received_at", "accident_date", "Time", "Day_of_week", "Age_band_of_driver", "Sex_of_driver",
    "Driving_experience", "Type_of_vehicle", "Area_accident_occured", "Road_surface_type",
    "Light_conditions", "Weather_conditions", "Number_of_vehicles_involved",
    "Number_of_casualties", "Cause_of_accident", "Accident_severity",
)


def tag_feed(df: DataFrame, source: str, id_col: str, agency: str | None = None) -> DataFrame:
    """``source, source_id, agency`` and the common record columns of one feed, by name."""
    agency_col = F.col(agency) if agency else F.lit(None).cast("string")
    return df.select(F.lit(source).alias("source"), F.col(id_col).cast("long").alias("source_id"),
                     agency_col.alias("agency"), *[F.col(c) for c in COMMON_COLUMNS])


def merge_feeds(police: DataFrame, partner: DataFrame) -> DataFrame:
    """One current table over both feeds: latest version per ``(source, source_id)``."""
    both = tag_feed(police, "police", "report_id").unionByName(
        tag_feed(partner, "partner", "partner_report_id", agency="agency"))
    return latest_versions(both, ("source", "source_id"))
