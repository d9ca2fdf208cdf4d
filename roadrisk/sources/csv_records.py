"""Reading accident records from CSV files and inferring column types the way a CSV reader does.

Everything is read as text first: Spark's own schema inference would, for example, turn
``7:05:00`` into a timestamp on today's date. Missing-value tokens then become null, and
``infer_types`` decides each column's type with one aggregate over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.functions import INTEGER_PATTERN, NA_TOKENS, NUMBER_PATTERN, null_tokens
from roadrisk.sources.uploads import BOOLEAN_WORDS, split_fields

MALFORMED = "__malformed_line"


def read_records(spark: SparkSession, path: str, schema=None, na_values: Sequence[str] = NA_TOKENS,
                 multiline: bool = False) -> DataFrame:
    """Read CSV files with a header into text columns, missing-value tokens as null.

    Quotes inside quoted fields are doubled (``escape='"'``) and values are never trimmed. Large
    files are read in parallel; ``multiline=True`` allows line breaks inside quoted fields, at the
    price of one task per file. With ``schema`` the columns are read with that schema instead and no
    token is replaced.

    All files must have the same header: one with other names, or the same in another order, stops
    the job, and so does a line with more fields than the header. Missing trailing fields are null.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", multiline).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    fields = schema or reader.option("inferSchema", False).csv(path).schema
    # A column without a name, such as a saved row index, is called by its place once it is read.
    in_header = [T.StructField("" if f.name == f"_c{i}" else f.name, f.dataType)
                 for i, f in enumerate(fields)]
    checked = T.StructType([*in_header, T.StructField(MALFORMED, T.StringType())])
    raw = (reader.schema(checked).option("columnNameOfCorruptRecord", MALFORMED)
           .option("enforceSchema", False).csv(path).toDF(*fields.names, MALFORMED))
    # Spark keeps the text of lines whose number of fields differs from the header's, but only
    # where all columns are read; naming them in the message sees to that.
    line = F.col(MALFORMED)
    surplus = line.isNotNull() & (F.size(split_fields(line)) > len(fields))
    message = F.concat(F.lit("more fields than the header has: "), line, F.lit(", read as "),
                       F.to_json(F.struct(*[F.col(f"`{c}`") for c in fields.names])))
    records = raw.where(F.when(surplus, F.raise_error(message).cast("boolean"))
                        .otherwise(True)).drop(MALFORMED)
    if schema is not None:
        return records
    return records.select(*[null_tokens(F.col(f"`{c}`"), na_values).alias(c)
                            for c in records.columns])


def inferred_column_types(df: DataFrame) -> dict[str, str]:
    """The type each text column would get: ``bigint``, ``double``, ``boolean`` or ``string``.

    One aggregate computes, per column, whether every non-null value is a whole number, a
    decimal number or a boolean word, and whether any value is missing; whole numbers with a
    missing value become ``double``, as in the CSV reader. Whole numbers too long for ``bigint``
    stay text, which keeps all their digits, and so does a column without any row.
    """
    checks = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        checks += [
            F.bool_and(v.isNull() | v.rlike(INTEGER_PATTERN)).alias(f"{c}\x00int"),
            # Casting other text is slow: Spark makes and catches an exception for each value.
            F.bool_and(F.when(v.rlike(INTEGER_PATTERN), v.try_cast("bigint").isNotNull())
                       .otherwise(True)).alias(f"{c}\x00fits"),
            F.bool_and(v.isNull() | v.rlike(NUMBER_PATTERN)).alias(f"{c}\x00num"),
            F.bool_and(F.coalesce(v.isin(list(BOOLEAN_WORDS)), F.lit(False))).alias(f"{c}\x00bool"),
            F.count_if(v.isNull()).alias(f"{c}\x00nulls"),
        ]
    row = df.agg(*checks).first().asDict()
    kinds = {}
    for c in df.columns:
        all_int, all_num = row[f"{c}\x00int"], row[f"{c}\x00num"]
        if all_int is None or (all_int and not row[f"{c}\x00fits"]):
            kinds[c] = "string"
        elif all_int:
            kinds[c] = "bigint" if row[f"{c}\x00nulls"] == 0 else "double"
        elif all_num:
            kinds[c] = "double"
        elif row[f"{c}\x00bool"]:
            kinds[c] = "boolean"
        else:
            kinds[c] = "string"
    return kinds


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each text column of ``df`` to its inferred type (see ``inferred_column_types``)."""
    kinds = inferred_column_types(df)
    out = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        if kinds[c] == "boolean":
            out.append(F.lower(v).cast("boolean").alias(c))
        elif kinds[c] == "string":
            out.append(v.alias(c))
        else:
            out.append(v.cast(kinds[c]).alias(c))
    return df.select(*out)
