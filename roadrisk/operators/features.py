"""Model inputs: sorted-order category codes, hour and weekday number as doubles.

The feature stages are ordinary Spark ML stages so that a fitted model carries its own encoders
and feature list: a ``SQLTransformer`` parses hour and weekday, a ``StringIndexer`` numbers the
categories in code-point order, a second ``SQLTransformer`` turns the codes into plain doubles
(the forest sees codes as ordered numbers, not nominal values), and a ``VectorAssembler`` builds
the feature vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions import CLOCK_PATTERN, DAYS, day_number, hour_of_day

AREA_CATEGORIES = ("Sex_of_driver", "Type_of_vehicle", "Weather_conditions")
SEVERITY_CATEGORIES = AREA_CATEGORIES + ("Light_conditions", "Road_surface_type")
FEATURES_COLUMN = "features"


def _sql_text(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def hour_sql(time_col: str = "Time") -> str:
    """SQL for the hour of day as a double, 0 for times that do not parse (see ``hour_of_day``)."""
    pattern = _sql_text(CLOCK_PATTERN)
    return (f"CAST(coalesce(CASE WHEN `{time_col}` RLIKE {pattern} "
            f"THEN CAST(regexp_extract(`{time_col}`, {pattern}, 1) AS BIGINT) END, 0) AS DOUBLE)")


def day_number_sql(day_col: str = "Day_of_week") -> str:
    """SQL for the weekday number as a double, 1 for unknown names (see ``day_number``)."""
    days = ", ".join(_sql_text(d) for d in DAYS)
    pos = f"array_position(array({days}), `{day_col}`)"
    return f"CAST(CASE WHEN {pos} > 0 THEN {pos} ELSE 1 END AS DOUBLE)"


def encoded_name(col: str) -> str:
    return f"{col}_encoded"


def input_columns(df: DataFrame, categories: Sequence[str], time_col: str = "Time",
                  day_col: str = "Day_of_week") -> list[str]:
    """The columns of ``df`` that the model inputs come from; those that ``df`` lacks are skipped."""
    return [c for c in (time_col, day_col, *categories) if c in df.columns]


def feature_names(columns: Sequence[str], time_col: str = "Time",
                  day_col: str = "Day_of_week") -> list[str]:
    """Names of the model inputs made from ``columns`` (see ``input_columns``), in vector order."""
    parsed = {time_col: "hour", day_col: "day_number"}
    return [parsed.get(c) or encoded_name(c) for c in columns]


def plain_inputs(df: DataFrame, time_col: str = "Time", day_col: str = "Day_of_week") -> DataFrame:
    """``df`` with times cut to the hour and unknown weekdays replaced by the one they count as.

    The model inputs stay the same, and rows that give equal inputs become equal in these columns.
    """
    days = F.array(*map(F.lit, DAYS))
    plain = {time_col: F.concat(hour_of_day(time_col), F.lit(":00:00")),
             day_col: F.element_at(days, day_number(day_col).cast("int"))}
    return df.withColumns({c: value for c, value in plain.items() if c in df.columns})


def fit_feature_stages(df: DataFrame, categories: Sequence[str], time_col: str = "Time",
                       day_col: str = "Day_of_week") -> PipelineModel:
    """Fit the feature stages on ``df`` and return them as one ``PipelineModel``.

    Inputs whose column ``df`` lacks are left out. Codes are fitted on all rows of ``df``. Values not
    seen there, and nulls, get one extra code (the number of known values), so new data can always
    be scored.
    """
    columns = input_columns(df, categories, time_col, day_col)
    categories = [c for c in categories if c in columns]
    parsed = [f"{sql(c)} AS {name}" for c, sql, name in (
        (time_col, hour_sql, "hour"), (day_col, day_number_sql, "day_number")) if c in columns]
    stages = [SQLTransformer(statement=f"SELECT {', '.join(['*', *parsed])} FROM __THIS__")]
    if categories:
        codes = [f"__{c}_code" for c in categories]
        doubles = [f"`{i}` + 0D AS `{encoded_name(c)}`" for c, i in zip(categories, codes)]
        stages += [
            StringIndexer(inputCols=categories, outputCols=codes, stringOrderType="alphabetAsc",
                          handleInvalid="keep").fit(df),
            SQLTransformer(statement=f"SELECT *, {', '.join(doubles)} FROM __THIS__")]
    stages.append(VectorAssembler(inputCols=feature_names(columns, time_col, day_col),
                                  outputCol=FEATURES_COLUMN))
    return PipelineModel(stages=stages)


def feature_table(df: DataFrame, categories: Sequence[str], keys: Sequence[str] = (
        "report_id", "received_at")) -> DataFrame:
    """``keys`` and the scalar model inputs of every row, codes fitted on ``df`` itself."""
    stages = fit_feature_stages(df, categories)
    return stages.transform(df).select(*keys, *feature_names(input_columns(df, categories)))


def category_codes(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """``column_name, value, code``: each distinct non-null value numbered in code-point order.

    The columns are unpivoted and de-duplicated first, so the numbering window only sees each
    column's vocabulary.
    """
    long = df.select(*[F.col(c).cast("string") for c in categories]).unpivot(
        [], list(categories), "column_name", "value")
    values = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("long"))
