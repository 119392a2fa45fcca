"""Column groups and declared schemas of the film tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps each parental-guide category's column prefix to its page heading.
GUIDE_HEADINGS = {
    "nudity": "Sex & Nudity",
    "violence": "Violence & Gore",
    "profanity": "Profanity",
    "substances": "Alcohol, Drugs & Smoking",
    "frightening": "Frightening & Intense Scenes",
}
GUIDE_COLUMNS = tuple(
    f"{prefix}_{suffix}"
    for prefix in GUIDE_HEADINGS
    for suffix in ("severity", "votes", "total_votes")
)

# The 27 string columns of a raw record, in file order.
RAW_COLUMNS = (
    "title_id",
    "director",
    "writer",
    "cast_members",
    "runtime",
    "sound_mix",
    "color",
    "parental_guide",
    "title_type",
    "year",
    "certificate",
    "duration",
    "genre",
    "release_date",
    "countries",
    "languages",
    "companies",
    "filming_locations",
    "watchlist_count",
    "critic_reviews",
    "metascore",
    "budget",
    "gross_worldwide",
    "rating",
    "votes",
    "popularity",
    "popularity_delta",
)

# Multi-valued columns, delimited by "|".
LIST_COLUMNS = (
    "director",
    "writer",
    "cast_members",
    "sound_mix",
    "genre",
    "countries",
    "languages",
    "companies",
    "filming_locations",
)
# Categorical columns whose value is treated as a single token.
SINGLE_VALUE_COLUMNS = ("color", "certificate", "place")
# Lists of people and companies, whose cardinality grows with the catalog.
CREDIT_COLUMNS = ("director", "writer", "cast_members", "companies")

# A cleaned record has 40 columns: the ID, 18 text columns and 21 numeric columns.
_DROPPED_BY_CLEANING = ("runtime", "parental_guide", "title_type", "watchlist_count")
CLEAN_COLUMNS = (
    *(name for name in RAW_COLUMNS if name not in _DROPPED_BY_CLEANING),
    *GUIDE_COLUMNS,
    "place",
    "profit_margin",
)
TEXT_COLUMNS = tuple(
    name
    for name in CLEAN_COLUMNS
    if name in (*LIST_COLUMNS, *SINGLE_VALUE_COLUMNS, "release_date")
    or name.endswith("_severity")
)
NUMERIC_COLUMNS = tuple(
    name for name in CLEAN_COLUMNS if name not in ("title_id", *TEXT_COLUMNS)
)
# Numeric columns that the catalog still stores as strings, such as "1,204".
RANK_COLUMNS = ("popularity", "popularity_delta")

# The encoded table has nine label-encoded columns, two ranks and nine measures.
LABEL_ENCODED_COLUMNS = (
    "sound_mix",
    "color",
    "certificate",
    "genre",
    "countries",
    "languages",
    "release_date",
    "place",
    "filming_locations",
)
MEASURE_COLUMNS = (
    "year",
    "duration",
    "critic_reviews",
    "metascore",
    "budget",
    "gross_worldwide",
    "rating",
    "votes",
    "profit_margin",
)
ENCODED_COLUMNS = (*LABEL_ENCODED_COLUMNS, *RANK_COLUMNS, *MEASURE_COLUMNS)

# Features and label for the rating models.
FEATURE_COLUMNS = (
    "sound_mix",
    "color",
    "year",
    "certificate",
    "duration",
    "genre",
    "release_date",
    "countries",
    "languages",
    "filming_locations",
    "critic_reviews",
    "metascore",
    "budget",
    "votes",
    "popularity",
    "profit_margin",
)
LABEL = "rating"

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_FETCH_TYPES = {
    "url": _TEXT,
    "fetched_at": TimestampNTZType(),
    "status": _INT,
    "html": _TEXT,
}
_CLEAN_TYPES = {
    name: _DOUBLE if name in NUMERIC_COLUMNS else _TEXT for name in CLEAN_COLUMNS
}

TITLE_PAGES_SCHEMA = _build_schema(page_id=_LONG, title_id=_TEXT, **_FETCH_TYPES)
LISTING_PAGES_SCHEMA = _build_schema(page_id=_LONG, **_FETCH_TYPES)
TITLE_FRONTIER_SCHEMA = _build_schema(seq=_LONG, title_id=_TEXT)
RAW_RECORD_SCHEMA = _build_schema(**dict.fromkeys(RAW_COLUMNS, _TEXT))
TITLES_RAW_SCHEMA = _build_schema(row_id=_LONG, **dict.fromkeys(RAW_COLUMNS, _TEXT))
EXPORT_LINES_SCHEMA = _build_schema(
    line_id=_LONG, file_name=_TEXT, line_no=_INT, charset=_TEXT, line_bytes=BinaryType()
)
TITLES_CLEAN_SCHEMA = _build_schema(row_id=_LONG, **_CLEAN_TYPES)
TITLE_CATALOG_SCHEMA = _build_schema(
    row_id=_LONG, **(_CLEAN_TYPES | dict.fromkeys(RANK_COLUMNS, _TEXT))
)
TITLE_FEATURES_SCHEMA = _build_schema(
    row_id=_LONG,
    title_id=_TEXT,
    **{
        name: _DOUBLE if name in MEASURE_COLUMNS else _INT
        for name in (*FEATURE_COLUMNS, LABEL)
    },
)

INPUT_TABLES = {
    "title_pages": TITLE_PAGES_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "title_frontier": TITLE_FRONTIER_SCHEMA,
    "titles_raw": TITLES_RAW_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "title_catalog": TITLE_CATALOG_SCHEMA,
    "title_features": TITLE_FEATURES_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a table is missing required columns or has incompatible types."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`SchemaError` listing any ``columns`` missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks the column(s) {', '.join(missing_columns)}"
        )


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate ``df`` and return it with exactly the columns and types in ``schema``.

    Numeric columns are cast to the declared type. Missing columns and numeric/non-numeric type mismatches
    raise :class:`SchemaError`; a Parquet reader would silently fill missing columns with nulls.
    """
    require_columns(df, schema.names, table_name)
    for field in schema:
        actual_type = df.schema[field.name].dataType
        if isinstance(actual_type, NumericType) != isinstance(
            field.dataType, NumericType
        ):
            raise SchemaError(
                f"{table_name} has {field.name} as {actual_type.typeName()}, not as {field.dataType.typeName()}"
            )
    return df.to(schema)
