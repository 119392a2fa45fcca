"""Parse raw rows into typed records, normalizing all missing values to null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from filmframe.functions.dates import duration_minutes, first_year, split_release_text
from filmframe.functions.guide import guide_columns, parse_guide
from filmframe.functions.missing import count_nulls
from filmframe.functions.numbers import decimal_number, parse_dollars, whole_number
from filmframe.operators.columns import replace_missing_with_null
from filmframe.schemas import CLEAN_COLUMNS, RANK_COLUMNS, RAW_COLUMNS

_PARSERS = {
    "year": first_year,
    "duration": duration_minutes,
    "critic_reviews": whole_number,
    "metascore": whole_number,
    "rating": decimal_number,
    "votes": whole_number,
    "popularity": whole_number,
    "popularity_delta": whole_number,
}


def deduplicate_records(raw: DataFrame) -> DataFrame:
    """Deduplicate on all 27 raw columns, keeping the lowest ``row_id`` and the row count as ``n_copies``."""
    deduplicated = raw.groupBy(*RAW_COLUMNS).agg(
        F.min("row_id").alias("row_id"), count("*").alias("n_copies")
    )
    return deduplicated.select("row_id", *RAW_COLUMNS, "n_copies")


def with_dollar_amounts(raw: DataFrame) -> DataFrame:
    """Parse budget and gross as whole dollars and add their difference as ``profit_margin``."""
    parsed = raw.withColumns(
        {name: parse_dollars(col(name)) for name in ("budget", "gross_worldwide")}
    )
    return parsed.withColumn("profit_margin", col("gross_worldwide") - col("budget"))


def with_guide_columns(raw: DataFrame) -> DataFrame:
    """Replace the ``parental_guide`` text with its 15 typed columns."""
    guide = col("parental_guide")
    parsed = raw.withColumn("parental_guide", parse_guide(guide))
    return parsed.withColumns(guide_columns(guide)).drop("parental_guide")


def parse_raw_rows(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse raw rows into ``row_id`` and the 40 clean columns, keeping ``extra_columns``. Invalid values become null.

    Materialize the result before filtering it. Otherwise, predicate pushdown moves the filter ahead
    of the projection and repeats the parsing for each column the filter references.
    """
    columns = {name: parse(col(name)) for name, parse in _PARSERS.items()}
    columns["release_date"], columns["place"] = split_release_text(col("release_date"))
    parsed = with_guide_columns(
        with_dollar_amounts(
            replace_missing_with_null(
                raw.withColumns(columns), keep=["place", *extra_columns]
            )
        )
    )
    return parsed.select("row_id", *CLEAN_COLUMNS, *extra_columns)


def parse_distinct_records(raw: DataFrame) -> DataFrame:
    """Return typed records, deduplicating first so that each distinct record is parsed only once."""
    return parse_raw_rows(deduplicate_records(raw))


def with_completeness(records: DataFrame) -> DataFrame:
    """Add ``n_null`` (the null count across the 40 clean columns) and an ``is_complete`` flag."""
    return records.withColumn("n_null", count_nulls(CLEAN_COLUMNS)).withColumn(
        "is_complete", col("n_null") == 0
    )


def parse_catalog(catalog: DataFrame) -> DataFrame:
    """Parse the catalog's two rank columns as integers and replace placeholder values with null."""
    ranks = {name: whole_number(col(name)) for name in RANK_COLUMNS}
    return replace_missing_with_null(catalog.withColumns(ranks), keep=["title_id"])
