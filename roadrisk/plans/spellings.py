"""One spelling for each category over both agencies' feeds."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadrisk.plans.output import materialize, write_table
from roadrisk.session import run_folder
from roadrisk.sources.schemas import ACCIDENT_REPORTS, PARTNER_REPORTS, TIME
from roadrisk.sources.tables import read_partner_reports, read_reports

TEXT_COLUMNS = tuple(f.name for f in ACCIDENT_REPORTS if isinstance(f.dataType, StringType)
                     and f.name != TIME and f.name in PARTNER_REPORTS.fieldNames())

# Every character with the Unicode property White_Space.
WHITE_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def spelling_key(value: Column) -> Column:
    """Text in lower case with single spaces, equal for all variants of one category."""
    return F.trim(F.regexp_replace(F.lower(value), WHITE_SPACE, " "))


def standard_spellings(police: DataFrame, partner: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """``column_name, value, standard, n_police, n_partner`` for every value in either feed.

    The standard is the variant that the police use most or, if they use none, the partner agency.
    Values are counted before they are compared, so a common one costs no more than a rare one.
    """
    def values(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.select(*columns).unpivot([], list(columns), "column_name", "value").where(
            "value IS NOT NULL").groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias(own)).withColumn(other, F.lit(0).cast("long"))

    counts = values(police, "n_police", "n_partner").unionByName(
        values(partner, "n_partner", "n_police")).groupBy("column_name", "value").agg(
        F.sum("n_police").alias("n_police"), F.sum("n_partner").alias("n_partner"))
    # The partner's counts decide only among variants that the police never use.
    preference = F.struct(-F.col("n_police"), F.when(F.col("n_police") > 0, 0).otherwise(
        -F.col("n_partner")).alias("n"), F.col("value"))
    variants = Window.partitionBy("column_name", spelling_key(F.col("value")))
    return counts.select("column_name", "value", F.min(preference).over(variants)["value"].alias(
        "standard"), "n_police", "n_partner")


def with_standard_spellings(df: DataFrame, spellings: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """``df`` with each value of ``columns`` replaced by its standard; nulls and all rows stay.

    Only values that change are joined. Spark broadcasts those lists that it finds small.
    """
    changed = spellings.where("value <> standard")
    for c in columns:
        own = changed.where(F.col("column_name") == c).select(
            F.col("value").alias("__value"), F.col("standard").alias("__standard"))
        df = df.join(own, F.col(c) == F.col("__value"), "left").withColumn(
            c, F.coalesce("__standard", c)).drop("__value", "__standard")
    return df


def standardise_spellings(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Elect a standard spelling for each category, and write both feeds with it.

    Writes ``spellings`` (the result), ``accident_reports`` and ``partner_reports``. The values that
    change are few among millions of free texts. They are written as ``changed`` as well, so that Spark
    knows how small that list is and broadcasts it, instead of bringing equal values into one task.
    """
    out = out_dir or run_folder(spark, "standardise_spellings")
    police, partner = read_reports(spark, tables_dir), read_partner_reports(spark, tables_dir)
    spellings = materialize(standard_spellings(police, partner), os.path.join(out, "spellings"))
    changed = materialize(spellings.where("value <> standard"), os.path.join(out, "changed"))
    for name, feed in (("accident_reports", police), ("partner_reports", partner)):
        write_table(with_standard_spellings(feed, changed), os.path.join(out, name))
    return spellings


_KEY_SQL = f"trim(regexp_replace(lower(value), '{WHITE_SPACE}', ' ', 'g'))"


def _values_sql(table: str, police: int) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, \"{c}\" AS value, {police} AS police "
                              f"FROM {table}" for c in TEXT_COLUMNS)


# Every category value of both feeds with its standard spelling.
STANDARDISE_SPELLINGS_SQL = f"""
WITH counts AS (
  SELECT column_name, value, CAST(sum(police) AS BIGINT) AS n_police,
         CAST(sum(1 - police) AS BIGINT) AS n_partner
  FROM ({_values_sql('accident_reports', 1)} UNION ALL {_values_sql('partner_reports', 0)})
  WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value,
       first_value(value) OVER (
         PARTITION BY column_name, {_KEY_SQL}
         ORDER BY n_police DESC, CASE WHEN n_police = 0 THEN n_partner END DESC, value) AS standard,
       n_police, n_partner
FROM counts
"""
