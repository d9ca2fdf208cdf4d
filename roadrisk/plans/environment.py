"""Jobs about road environment: weather, light and road surface."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.frequency import crosstab, top_values_by_column, with_share
from roadrisk.operators.labels import label_by_keywords
from roadrisk.plans.common import (
    CLEAN_REPORTS_SQL,
    SEVERE_LABEL_SQL,
    clean_reports,
    require_columns,
)
from roadrisk.plans.output import materialize, write_table
from roadrisk.session import run_folder
from roadrisk.sources.schemas import ENVIRONMENT_COLUMNS


def environment_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top eight values of each environment factor among clean reports."""
    return top_values_by_column(clean_reports(spark, tables_dir), ENVIRONMENT_COLUMNS, 8)


def environment_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three values of each environment factor among clean reports."""
    return top_values_by_column(clean_reports(spark, tables_dir), ENVIRONMENT_COLUMNS, 3)


def _factor_sql(k: int, with_pct: bool = False) -> str:
    parts = [
        f"SELECT '{c}' AS factor, \"{c}\" AS value, CAST(count(*) AS BIGINT) AS n "
        f"FROM clean WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\"" for c in ENVIRONMENT_COLUMNS]
    pct = ", 100.0 * n / (SELECT count(*) FROM clean) AS pct" if with_pct else ""
    return f"""
WITH clean AS ({CLEAN_REPORTS_SQL})
SELECT factor, value, n, rank{pct} FROM (
  SELECT factor, value, n,
         CAST(row_number() OVER (PARTITION BY factor ORDER BY n DESC, value) AS INTEGER) AS rank
  FROM ({' UNION ALL '.join(parts)})) WHERE rank <= {k}
"""


# Top eight values per environment factor.
ENVIRONMENT_TOP_VALUES_SQL = _factor_sql(8)

# Top three values per environment factor.
ENVIRONMENT_HIGHLIGHTS_SQL = _factor_sql(3)


def weather_light_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports for every observed weather by every observed light value, zero filled."""
    return crosstab(clean_reports(spark, tables_dir), "Weather_conditions", "Light_conditions",
                    row_name="weather", col_name="light")


# All observed (weather, light) pairs with their counts, zero when unseen.
WEATHER_LIGHT_CROSSTAB_SQL = f"""
WITH clean AS ({CLEAN_REPORTS_SQL}),
     w AS (SELECT DISTINCT "Weather_conditions" AS weather FROM clean),
     l AS (SELECT DISTINCT "Light_conditions" AS light FROM clean),
     c AS (SELECT "Weather_conditions" AS weather, "Light_conditions" AS light, count(*) AS n
           FROM clean GROUP BY 1, 2)
SELECT w.weather, l.light, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM w CROSS JOIN l LEFT JOIN c ON c.weather = w.weather AND c.light = l.light
"""


def environment_analysis(clean: DataFrame, out_dir: str) -> DataFrame:
    """The environment page over clean reports, written under ``out_dir``.

    ``result`` holds the top eight values per factor with ``pct`` of all clean rows; beside it
    are the top three per factor and the weather-by-light count table. The reports are scanned
    once, into counts per (weather, light, surface) combination, a table bounded by the three
    vocabularies; everything else is derived from those counts.
    """
    require_columns(clean, ENVIRONMENT_COLUMNS)
    combos = clean.groupBy(*ENVIRONMENT_COLUMNS).agg(F.count(F.lit(1)).alias("n")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        total = combos.agg(F.sum("n")).first()[0] or 0
        top = with_share(top_values_by_column(combos, ENVIRONMENT_COLUMNS, 8, weight="n"), total)
        top = materialize(top.select("factor", "value", "n", "rank", "pct"),
                          os.path.join(out_dir, "result"))
        write_table(top.where(F.col("rank") <= 3).drop("pct"),
                    os.path.join(out_dir, "environment_highlights"))
        write_table(crosstab(combos, "Weather_conditions", "Light_conditions",
                             row_name="weather", col_name="light", weight="n"),
                    os.path.join(out_dir, "weather_light_crosstab"))
    finally:
        combos.unpersist()
    return top


def environment_analysis_page(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """The environment page as one job over the clean police reports."""
    out = out_dir or run_folder(spark, "environment_analysis_page")
    return environment_analysis(clean_reports(spark, tables_dir), out)


# Top eight values per factor with share of all clean rows.
ENVIRONMENT_ANALYSIS_PAGE_SQL = _factor_sql(8, with_pct=True)


def severity_rate_by_environment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of severe clean reports for every weather, light and road-surface value.

    ``factor, value, n, n_severe, severe_pct``, where severe is the keyword severity label. One
    scan feeds all three factors, and counts are combined map-side.
    """
    labelled = label_by_keywords(clean_reports(spark, tables_dir), "Accident_severity")
    long = labelled.select("label", *ENVIRONMENT_COLUMNS).unpivot(
        ["label"], list(ENVIRONMENT_COLUMNS), "factor", "value")
    rates = long.where(F.col("value").isNotNull()).groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("n_severe"))
    return rates.withColumn("severe_pct", F.col("n_severe") * F.lit(100.0) / F.col("n"))


# Share of severe reports per environment value.
SEVERITY_RATE_BY_ENVIRONMENT_SQL = f"""
WITH clean AS (SELECT *, {SEVERE_LABEL_SQL} AS label FROM ({CLEAN_REPORTS_SQL}))
SELECT factor, value, CAST(count(*) AS BIGINT) AS n, CAST(sum(label) AS BIGINT) AS n_severe,
       100.0 * sum(label) / count(*) AS severe_pct
FROM ({' UNION ALL '.join(f"SELECT '{c}' AS factor, \"{c}\" AS value, label FROM clean"
                          for c in ENVIRONMENT_COLUMNS)})
GROUP BY factor, value
"""
