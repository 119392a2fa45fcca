"""Repair job that backfills values missing due to failed fetches, using pages stored later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from filmframe.functions.guide import guide_columns, serialize_guide, parse_guide
from filmframe.functions.missing import count_nulls, text_or_null
from filmframe.operators.assembly import merge_parts, part_fields, record_parts
from filmframe.operators.columns import cells, replace_missing_with_null
from filmframe.operators.joins import lookup
from filmframe.operators.pages import PAGE_KINDS, get_title_fetch_state
from filmframe.runtime import has_few_splits, spread
from filmframe.schemas import GUIDE_COLUMNS, RAW_COLUMNS, TITLES_RAW_SCHEMA
from filmframe.sources.tables import materialize_table, write_tables

_GUIDE_COLUMN = "parental_guide"
_REPAIRABLE_COLUMNS = RAW_COLUMNS[1:]


def repair_records(
    raw: DataFrame, pages: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write the repaired rows to ``titles_raw``, and their ``n_gaps`` and ``n_filled`` counts to ``repairs``.

    Missing values, including parental guides with no values, are backfilled where possible from the title's
    current page of the matching kind. All other values are left unchanged, so the job is idempotent.
    Only pages that could supply a missing value are parsed, once each even if the title has duplicate rows.
    """
    flagged = materialize_table(_with_missing_flags(spread(raw)), "raw_with_gaps")
    joined = lookup(
        flagged, _extract_backfill_values(flagged, pages), ["title_id"], "row_id"
    )
    fillable = {
        name: col(f"gaps.{name}") & isnotnull(f"page.{name}")
        for name in _REPAIRABLE_COLUMNS
    }
    repaired = joined.withColumns(
        {
            name: when(can_fill, col(f"page.{name}")).otherwise(col(name))
            for name, can_fill in fillable.items()
        }
    )
    n_missing = _count_true([col(f"gaps.{name}") for name in _REPAIRABLE_COLUMNS])
    n_filled = _count_true(list(fillable.values()))
    return write_tables(
        output_dir,
        titles_raw=repaired.select(*TITLES_RAW_SCHEMA.names),
        repairs=joined.select(
            "row_id", n_missing.alias("n_gaps"), n_filled.alias("n_filled")
        ),
    )


def _count_true(conditions: list[Column]) -> Column:
    return size(array_remove(array(*conditions), False))


def _with_missing_flags(raw: DataFrame) -> DataFrame:
    """Add ``gaps``, a struct with a missing-value flag for each repairable column."""
    values = {name: text_or_null(col(name)) for name in _REPAIRABLE_COLUMNS}
    values[_GUIDE_COLUMN] = coalesce(
        *(value.cast("string") for value in guide_columns(col("parsed")).values())
    )
    missing_flags = struct(
        *(isnull(value).alias(name) for name, value in values.items())
    )
    return (
        raw.withColumn("parsed", parse_guide(col(_GUIDE_COLUMN)))
        .withColumn("gaps", missing_flags)
        .drop("parsed")
    )


def _extract_backfill_values(flagged: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract a ``page`` struct of raw fields per title from the current pages that cover its missing fields."""

    def needs_backfill(kind: str) -> Column:
        field_names = [_GUIDE_COLUMN] if kind == "guide" else part_fields(kind)
        return bool_or(
            _count_true([col(f"gaps.{name}") for name in field_names]) > 0
        ).alias(kind)

    titles = (
        flagged.groupBy("title_id")
        .agg(*map(needs_backfill, PAGE_KINDS))
        .join(get_title_fetch_state(pages), "title_id")
    )
    required_pages = titles.select(
        *(when(col(kind), col(f"{kind}_page_id")).alias(kind) for kind in PAGE_KINDS)
    )
    page_ids = cells(required_pages, PAGE_KINDS).select(col("value").alias("page_id"))
    merged = replace_missing_with_null(
        merge_parts(record_parts(pages, page_ids, deal=has_few_splits(pages))),
        keep=["title_id"],
    )
    guide = when(count_nulls(GUIDE_COLUMNS) < len(GUIDE_COLUMNS), serialize_guide())
    return merged.withColumn(_GUIDE_COLUMN, guide).select(
        "title_id", struct(*_REPAIRABLE_COLUMNS).alias("page")
    )
