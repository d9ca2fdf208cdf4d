"""How far reports that await an assessment differ from those that the severity model knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.functions import hour_of_day
from roadrisk.plans.common import CLEAN_REPORTS_SQL, HOUR_SQL, clean_reports
from roadrisk.sources.schemas import DAY, TIME
from roadrisk.sources.tables import read_incoming_reports

FEATURES = (TIME, DAY, "Sex_of_driver", "Type_of_vehicle", "Weather_conditions",
            "Light_conditions", "Road_surface_type")


def value_drift(known: DataFrame, incoming: DataFrame, columns=FEATURES) -> DataFrame:
    """``column_name, n_missing, n_unseen, distance`` for each of ``columns``.

    ``n_missing`` counts incoming nulls and ``n_unseen`` incoming values that no known row has.
    ``distance`` is half the sum of the differences between a value's two shares, a null being a value
    of its own: 0 for equal shares, 1 for no common value, null if either side has no rows.
    """
    def counts(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.select(*columns).unpivot([], list(columns), "column_name", "value").groupBy(
            "column_name", "value").agg(F.count(F.lit(1)).alias(own)).withColumn(
            other, F.lit(0).cast("long"))

    values = counts(known, "old", "new").unionByName(counts(incoming, "new", "old")).groupBy(
        "column_name", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    whole = Window.partitionBy("column_name")
    gap = F.abs(F.try_divide("old", F.sum("old").over(whole))
                - F.try_divide("new", F.sum("new").over(whole)))
    found = values.withColumn("gap", gap).groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("new"))).alias("n_missing"),
        F.sum(F.when(F.col("value").isNotNull() & (F.col("old") == 0), F.col("new"))).alias(
            "n_unseen"), (F.sum("gap") / 2).alias("distance"))
    names = known.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in (
            "n_missing", "n_unseen")), "distance")


def incoming_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of every severity-model input between clean reports and incoming ones.

    Times are compared by their hour, as the model sees them; a missing time stays missing.
    """
    hour = F.when(F.col(TIME).isNotNull(), hour_of_day(TIME).cast("string"))
    return value_drift(clean_reports(spark, tables_dir).withColumn(TIME, hour),
                       read_incoming_reports(spark, tables_dir).withColumn(TIME, hour))


def _column_sql(column: str) -> str:
    value = (f'CASE WHEN "{TIME}" IS NOT NULL THEN CAST({HOUR_SQL} AS VARCHAR) END'
             if column == TIME else f'"{column}"')
    return f"""
SELECT '{column}' AS column_name,
       CAST(coalesce(sum(new) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS n_missing,
       CAST(coalesce(sum(new) FILTER (WHERE value IS NOT NULL AND old = 0), 0) AS BIGINT) AS n_unseen,
       sum(abs(old / (SELECT count(*) FROM ({CLEAN_REPORTS_SQL}))
               - new / (SELECT count(*) FROM incoming_reports))) / 2 AS distance
FROM (SELECT value, count(*) FILTER (WHERE known) AS old, count(*) FILTER (WHERE NOT known) AS new
      FROM (SELECT {value} AS value, true AS known FROM ({CLEAN_REPORTS_SQL})
            UNION ALL SELECT {value}, false FROM incoming_reports) GROUP BY value)"""


# Drift of each severity-model input between clean and incoming reports.
INCOMING_DRIFT_SQL = " UNION ALL ".join(map(_column_sql, FEATURES))
