"""Exploratory analysis job that builds the report tables for the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmframe.operators.association import correlations, regression_lines
from filmframe.operators.columns import replace_missing_with_null
from filmframe.operators.encoding import encode_titles
from filmframe.operators.profiling import profile_columns, titles_per_value
from filmframe.operators.vocabulary import rank_tokens
from filmframe.runtime import map_concurrently
from filmframe.schemas import (
    CLEAN_COLUMNS,
    LABEL_ENCODED_COLUMNS,
    LABEL,
    MEASURE_COLUMNS,
)
from filmframe.sources.tables import write_table

CORRELATION_COLUMNS = ("year", LABEL, *LABEL_ENCODED_COLUMNS)
PREVIEW_ROWS = 5


def compute_encoded_correlations(catalog: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the label-encoded columns, year and rating."""
    return correlations(encode_titles(catalog), CORRELATION_COLUMNS)


def write_exploration_tables(
    catalog: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write the report tables for a typed catalog concurrently. Each scans only the columns it needs."""
    report_builders = {
        "profile": lambda: profile_columns(
            replace_missing_with_null(catalog, keep=CLEAN_COLUMNS[1:]), CLEAN_COLUMNS
        ),
        "preview": lambda: catalog.orderBy("row_id").limit(PREVIEW_ROWS),
        "genre_counts": lambda: rank_tokens(catalog, "genre"),
        "titles_per_year": lambda: titles_per_value(catalog, "year"),
        "regression_lines": lambda: regression_lines(catalog, MEASURE_COLUMNS),
        "correlations": lambda: compute_encoded_correlations(catalog),
    }

    def write_report(name: str) -> tuple[str, DataFrame]:
        return name, write_table(report_builders[name](), output_dir, name)

    return dict(map_concurrently(catalog.sparkSession, write_report, report_builders))
