"""Readers that return typed input tables for analysis, with missing values normalized to null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmframe.operators.columns import replace_missing_with_null
from filmframe.operators.records import parse_catalog, parse_distinct_records
from filmframe.sources.tables import read_input


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``titles_raw``, deduplicate it and parse it into the 40 clean columns."""
    return parse_distinct_records(read_input(spark, input_dir, "titles_raw"))


def read_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and parse all rows of ``title_catalog``."""
    return parse_catalog(read_input(spark, input_dir, "title_catalog"))


def read_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all rows of ``title_features``, normalizing missing values to null."""
    return replace_missing_with_null(
        read_input(spark, input_dir, "title_features"), keep=["title_id"]
    )
