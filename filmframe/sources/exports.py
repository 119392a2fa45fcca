"""Validation and parsing of CSV exports from other collectors, stored as one row of raw bytes per line.

Spark's CSV reader silently repairs malformed quotes and undecodable bytes. These errors must be
detected instead, so lines are validated against the strict format before being split into fields.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, length, when
from pyspark.sql.types import StructType

from filmframe.functions.csv_text import decoded, field_contents, is_record
from filmframe.functions.missing import MISSING_PLACEHOLDERS
from filmframe.functions.sql import quoted
from filmframe.schemas import RAW_RECORD_SCHEMA

RECORD, HEADER = "record", "header"
LINE_CLASSES = (
    "empty",
    "undecodable",
    "bad_quotes",
    "wrong_width",
    HEADER,
    "no_id",
    RECORD,
)


def _decode_line() -> Column:
    charset = col("charset")
    line_bytes = col("line_bytes")
    return coalesce(
        *(
            when(charset == encoding, decoded(line_bytes, encoding))
            for encoding in ("UTF-8", "ISO-8859-1")
        )
    )


def _starts_with_field(text: Column, values: Sequence[str]) -> Column:
    return text.rlike(rf'\A("?)(?:{"|".join(map(re.escape, values))})\1(?:,|\z)')


def classify_lines(
    lines_df: DataFrame, schema: StructType = RAW_RECORD_SCHEMA
) -> DataFrame:
    """Add each line's decoded ``text`` and its ``line_class``, one of :data:`LINE_CLASSES`."""
    text = col("text")
    well_formed_class = (
        when(_starts_with_field(text, schema.names[:1]), HEADER)
        .when(_starts_with_field(text, MISSING_PLACEHOLDERS), "no_id")
        .otherwise(RECORD)
    )
    line_class = (
        when(length("line_bytes") == 0, "empty")
        .when(text.isNull(), "undecodable")
        .when(is_record(text, len(schema)), well_formed_class)
        .when(is_record(text), "wrong_width")
        .otherwise("bad_quotes")
    )
    return lines_df.withColumn("text", _decode_line()).withColumn(
        "line_class", line_class
    )


def parse_export_records(
    classified_df: DataFrame, schema: StructType = RAW_RECORD_SCHEMA
) -> DataFrame:
    """Parse record lines into the schema's columns, replacing missing-value placeholders with null."""
    split_df = classified_df.filter(col("line_class") == RECORD).withColumn(
        "contents", field_contents(col("text"))
    )
    field_exprs = (
        f"""replace(contents[{i}], '""', '"') AS {quoted(name)}"""
        for i, name in enumerate(schema.names)
    )
    return split_df.selectExpr("line_id", "file_name", *field_exprs).replace(
        list(MISSING_PLACEHOLDERS), None, subset=schema.names
    )


def get_malformed_lines(classified_df: DataFrame) -> DataFrame:
    """Return lines that are neither records nor headers, with their raw bytes and rejection ``reason``."""
    return classified_df.filter(~col("line_class").isin(RECORD, HEADER)).select(
        "line_id",
        "file_name",
        "line_no",
        "charset",
        "line_bytes",
        col("line_class").alias("reason"),
    )


def build_file_report(classified_df: DataFrame) -> DataFrame:
    """Count each file's lines by class and flag whether it starts with a header."""
    line_class = col("line_class")
    count_columns = {
        name: "n_records" if name == RECORD else f"n_{name}" for name in LINE_CLASSES
    }
    return classified_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(
            count_if(line_class == name).alias(column)
            for name, column in count_columns.items()
        ),
        bool_or((col("line_no") == 1) & (line_class == HEADER)).alias(
            "starts_with_header"
        ),
    )
