"""A severity model for every uploaded file, trained side by side."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadrisk.functions import SEVERE_KEYWORDS, contains_any, day_number, hour_of_day, parse_number
from roadrisk.operators import small_forests
from roadrisk.operators.split import split_sizes
from roadrisk.plans.output import materialize, write_table
from roadrisk.session import run_folder
from roadrisk.sources.schemas import DAY, SEVERITY, TIME
from roadrisk.sources.tables import read_upload_lines
from roadrisk.sources.uploads import (
    complete_lines,
    over_long_lines,
    records_of,
    tokenize_lines,
    upload_headers,
)

FEATURES = (TIME, DAY, "Sex_of_driver", "Type_of_vehicle", "Weather_conditions",
            "Light_conditions", "Road_surface_type")
LEAST_ROWS = 10
# What comes of an upload: one row of figures and encoders, then one per tree and one per test line. A
# row stays small, however many uploads there are and however long they are.
FITTED = pa.schema({
    "upload_id": pa.int64(), "part": pa.string(),
    "n_train": pa.int64(), "n_test": pa.int64(), "n_right": pa.int64(), "reason": pa.string(),
    "encoders": pa.list_(pa.struct({"column_name": pa.string(), "known": pa.list_(pa.string())})),
    "tree": pa.int32(), "feature": pa.list_(pa.int32()), "cut": pa.list_(pa.int32()),
    "child": pa.list_(pa.int32()), "share": pa.list_(pa.float64()),
    "line_no": pa.int32(), "label": pa.int32(), "prediction": pa.int32()})


def label_per_upload(records: DataFrame) -> DataFrame:
    """``records`` with a 0/1 severity ``label``, by the rule that suits each upload as a whole.

    If any severity of an upload is a number, 1 means at least its median number; otherwise 1 means
    a text with a severe keyword.
    """
    medians = records.groupBy("upload_id").agg(
        F.percentile(parse_number(SEVERITY), 0.5).alias("__median"))
    at_least = F.coalesce(parse_number(SEVERITY) >= F.col("__median"), F.lit(False))
    severe = F.when(F.col("__median").isNull(), contains_any(SEVERITY, SEVERE_KEYWORDS)).otherwise(
        at_least)
    return records.join(medians, "upload_id").withColumn("label", severe.cast("int")).drop(
        "__median")


def _fit_upload(table: pa.Table, num_trees: int) -> pa.Table:
    """Train and test one upload's forest, as rows of ``FITTED``; without one, ``reason`` says why."""
    rows = table.to_pandas().sort_values("line_no")
    upload = rows["upload_id"].iloc[0]

    def part(name: str, size: int, **columns) -> pa.Table:
        columns = {"upload_id": [upload] * size, "part": [name] * size} | columns
        return pa.table(columns, pa.schema([FITTED.field(c) for c in columns]))

    def together(*parts: pa.Table) -> pa.Table:
        return pa.concat_tables([FITTED.empty_table(), *parts], promote_options="default")

    labels = rows["label"].to_numpy(np.int64)
    columns = [c for c in FEATURES if rows[c].notna().all()]  # a column is there for all or none
    try:
        sizes = split_sizes({int(c): int(n) for c, n in zip(*np.unique(labels, return_counts=True))})
    except ValueError as problem:
        return together(part("model", 1, reason=[str(problem)]))
    # Codes follow the order of the values and cover all rows, as in the models of the reports.
    known, codes = zip(*(np.unique(rows[c].to_numpy(str), return_inverse=True) for c in columns))
    x = np.stack(codes, 1)
    order = np.random.default_rng(42).permutation(len(rows))
    train = np.zeros(len(rows), bool)
    for label, (n_train, _) in sizes.items():
        train[order[labels[order] == label][:n_train]] = True
    trees = small_forests.fit(x[train], labels[train], num_trees, seed=42)
    found = small_forests.predict(trees, x[~train])
    n_test = len(found)
    return together(
        part("model", 1, n_train=[len(rows) - n_test], n_test=[n_test],
             n_right=[int((found == labels[~train]).sum())],
             encoders=[[{"column_name": c, "known": k.tolist()} for c, k in zip(columns, known)]]),
        part("tree", num_trees, tree=range(num_trees), **{
            name: [getattr(t, name) for t in trees] for name in ("feature", "cut", "child", "share")}),
        part("test", n_test, line_no=rows["line_no"].to_numpy()[~train], label=labels[~train],
             prediction=found))


def fit_upload_models(lines: DataFrame, out_dir: str, num_trees: int = 50) -> DataFrame:
    """Fit a forest on every accepted upload that allows one; one row per accepted upload.

    Writes ``quarantine`` (over-long lines of rejected uploads), ``models`` (the category codes and
    feature list of each fitted forest), ``trees`` (its trees, one a row), ``test_predictions`` and
    ``without_model`` (with reasons) under ``out_dir``. Uploads are files that people send, so one fits into a task; they are trained
    in parallel, each by the task that holds its rows.
    """
    tokens = materialize(tokenize_lines(lines), os.path.join(out_dir, "fields"))
    headers = materialize(upload_headers(tokens), os.path.join(out_dir, "headers"))
    write_table(over_long_lines(tokens, headers), os.path.join(out_dir, "quarantine"))
    accepted = headers.where(~F.col("rejected")).select(
        "upload_id", F.array_intersect(F.array(*map(F.lit, FEATURES)), "header").alias("present"),
        F.array_contains("header", SEVERITY).alias("has_severity"))

    records = records_of(complete_lines(tokens, headers), headers, [*FEATURES, SEVERITY])
    usable = records.join(accepted.where(F.col("has_severity") & (F.size("present") > 0)).select(
        "upload_id"), "upload_id", "left_semi")
    # Two digits keep the hours in order once they are text like the other values.
    inputs = label_per_upload(usable).withColumns({
        TIME: F.when(F.col(TIME).isNotNull(), F.lpad(hour_of_day(TIME).cast("string"), 2, "0")),
        DAY: F.when(F.col(DAY).isNotNull(), day_number(DAY).cast("string"))}).drop(SEVERITY)
    fitted = materialize(
        inputs.groupBy("upload_id").applyInArrow(lambda rows: _fit_upload(rows, num_trees),
                                                 from_arrow_schema(FITTED)),
        os.path.join(out_dir, "fitted"))

    models = fitted.where("part = 'model'")
    write_table(models.where("n_train IS NOT NULL").select("upload_id", "encoders"),
                os.path.join(out_dir, "models"))
    write_table(fitted.where("part = 'tree'").select(
        "upload_id", "tree", "feature", "cut", "child", "share"), os.path.join(out_dir, "trees"))
    write_table(fitted.where("part = 'test'").select("upload_id", "line_no", "label", "prediction"),
                os.path.join(out_dir, "test_predictions"))
    result = accepted.join(models.select("upload_id", "n_train", "n_test", "n_right", "reason"),
                           "upload_id", "left")
    reason = (F.when(~F.col("has_severity"), f"no column {SEVERITY}")
              .when(F.size("present") == 0, "no feature column")
              .otherwise(F.coalesce("reason", F.lit("no complete row"))))
    write_table(result.where("n_train IS NULL").select("upload_id", reason.alias("reason")),
                os.path.join(out_dir, "without_model"))
    return result.select("upload_id", F.array_join("present", ", ").alias("features"), "n_train",
                         "n_test", (F.col("n_right") / F.col("n_test")).alias("accuracy"))


def upload_severity_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Train and evaluate a severity model for every accepted upload on the features it has."""
    out = out_dir or run_folder(spark, "upload_severity_models")
    return fit_upload_models(read_upload_lines(spark, tables_dir), out)
