"""The scheduled job: load and clean the reports once, then run all six analysis pages."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadrisk.operators.cleaning import drop_incomplete
from roadrisk.plans.causes import cause_analysis
from roadrisk.plans.environment import environment_analysis
from roadrisk.plans.models import area_risk, severity_prediction
from roadrisk.plans.output import exists, materialize, write_table
from roadrisk.plans.overview import data_overview
from roadrisk.plans.temporal import temporal_analysis
from roadrisk.session import run_folder
from roadrisk.sources.tables import read_reports

DESCRIPTIVE_PAGES = ("data_overview", "causes", "environment", "temporal")
PAGES = (*DESCRIPTIVE_PAGES, "area_risk", "severity")


def run_analyses(raw: DataFrame, out_dir: str, pages: Sequence[str] = PAGES) -> DataFrame:
    """Clean ``raw`` once into a table of its own, run ``pages`` on it, and write each result.

    ``raw`` is any table with the columns of an accident record; a page whose columns are missing
    names them in a ``ValueError``.

    Each page writes its main result as ``<out_dir>/<page>/result`` and its side outputs beside
    it. Returns one row per page: ``page``, ``result_path`` and ``n_rows`` of the main result.
    """
    clean = materialize(drop_incomplete(raw), os.path.join(out_dir, "clean_reports"))
    runs = {
        "data_overview": lambda d: data_overview(raw, clean, d),
        "causes": lambda d: cause_analysis(clean, d),
        "environment": lambda d: environment_analysis(clean, d),
        "temporal": lambda d: temporal_analysis(clean, d),
        "area_risk": lambda d: area_risk(clean, d),
        "severity": lambda d: severity_prediction(clean, d),
    }
    rows = []
    spark = raw.sparkSession
    for page in pages:
        page_dir = os.path.join(out_dir, page)
        result = runs[page](page_dir)
        path = os.path.join(page_dir, "result")
        if not exists(spark, os.path.join(path, "_SUCCESS")):
            write_table(result, path)
        rows.append((page, path, spark.read.parquet(path).count()))
    schema = T.StructType([T.StructField("page", T.StringType()),
                           T.StructField("result_path", T.StringType()),
                           T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def all_analyses_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every analysis page over the police reports in ``tables_dir``."""
    out = out_dir or run_folder(spark, "all_analyses_run")
    return run_analyses(read_reports(spark, tables_dir), out)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m roadrisk.plans.run_all TABLES_DIR [OUT_DIR]``."""
    import argparse

    from roadrisk.session import build_session

    parser = argparse.ArgumentParser(description="Run every analysis page over the reports.")
    parser.add_argument("tables_dir", help="folder holding accident_reports.parquet")
    parser.add_argument("out_dir", nargs="?", help="new folder for the results")
    args = parser.parse_args(argv)
    spark = build_session()
    for row in all_analyses_run(spark, args.tables_dir, args.out_dir).collect():
        print(f"{row.page}\t{row.n_rows}\t{row.result_path}")


if __name__ == "__main__":
    main()
