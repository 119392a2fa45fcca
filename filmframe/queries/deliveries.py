"""Queries that import and export records as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length

from filmframe.functions.missing import count_nulls
from filmframe.operators.columns import replace_missing_with_null
from filmframe.plans import deliveries
from filmframe.plans.handoffs import write_catalog_csv
from filmframe.runtime import new_scratch_path
from filmframe.schemas import RAW_COLUMNS
from filmframe.sources.exports import classify_lines, build_file_report
from filmframe.sources.tables import read_input


def validate_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, headers and each type of malformed line per export file."""
    return build_file_report(
        classify_lines(read_input(spark, data_dir, "export_lines"))
    )


def load_raw_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export records into the raw schema and quarantine malformed lines."""
    lines = read_input(spark, data_dir, "export_lines")
    return deliveries.load_exports(
        lines, output_dir or new_scratch_path(spark, "exports")
    )["records"]


def append_raw_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new export titles to the raw CSV folder and return its row, value and character counts per title."""
    path = f"{output_dir or new_scratch_path(spark, 'exports')}/titles_raw.csv"
    raw_csv = deliveries.open_raw_csv(read_input(spark, data_dir, "titles_raw"), path)
    deliveries.append_new_titles(raw_csv, read_input(spark, data_dir, "export_lines"))
    records = replace_missing_with_null(
        raw_csv.read().withColumn("stored_id", col("title_id")), keep=["stored_id"]
    )
    return records.groupBy(col("stored_id").alias("title_id")).agg(
        count("*").alias("n_rows"),
        F.sum(len(RAW_COLUMNS) - count_nulls(RAW_COLUMNS)).alias("n_values"),
        F.sum(length(concat_ws("", *RAW_COLUMNS))).alias("n_chars"),
    )


def upsert_current_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export records into a table keyed by ``title_id`` and return each row with its merge action."""
    path = f"{output_dir or new_scratch_path(spark, 'exports')}/current_titles"
    table = deliveries.open_current_titles(
        read_input(spark, data_dir, "titles_raw"), path
    )
    actions = deliveries.upsert_exports(
        table, read_input(spark, data_dir, "export_lines")
    )
    return table.read().join(actions, "title_id", "left").fillna({"action": "kept"})


def snapshot_catalog_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the catalog's CSV snapshot and read it back."""
    catalog = read_input(spark, data_dir, "title_catalog")
    return write_catalog_csv(
        catalog, output_dir or new_scratch_path(spark, "snapshot")
    ).read()
