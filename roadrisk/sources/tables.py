"""Readers for the report tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadrisk.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema when it has one.

    The declared schema avoids a footer scan for inference and fixes column types; filters and
    projections on the result still reach the Parquet scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The police reports, ``accident_reports``."""
    return read_table(spark, tables_dir, "accident_reports")


def read_partner_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partner agency's feed, ``partner_reports``."""
    return read_table(spark, tables_dir, "partner_reports")


def read_incoming_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports awaiting a severity assessment, ``incoming_reports``."""
    return read_table(spark, tables_dir, "incoming_reports")


def read_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of uploaded CSV files, ``upload_lines``."""
    return read_table(spark, tables_dir, "upload_lines")
