"""Page audit job that tracks fetch failures and field extraction rates by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    expr,
    lit,
    to_date,
    try_divide,
    when,
)

from filmframe.operators.extraction import ALL_EXTRACTORS, extract_fields
from filmframe.operators.pages import has_response, is_successful_fetch, filter_by_kind
from filmframe.runtime import create_small_df, spread
from filmframe.sources.tables import materialize_table, write_tables


def write_page_audit(pages: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write ``extraction_report``, by fetch date and field, and ``failed_fetches`` with their status.

    For each field's page kind, the report counts the day's fetches that got a response, succeeded, succeeded but
    yielded no values (``n_blank``), and yielded this field. ``share`` is ``n_values / n_good``. A drop for a single
    field indicates a layout change; a rise in ``n_blank`` means the site returned unexpected content.

    Each page is parsed once and reduced to a bitmask of non-null fields before deduplication.
    """
    fields = [
        (extractor.kind, name)
        for extractor in ALL_EXTRACTORS
        for name in extractor.field_names()
    ]
    bitmask = expr(
        " + ".join(
            f"if({name} IS NULL, 0L, {1 << bit}L)"
            for bit, (_, name) in enumerate(fields)
        )
    )
    metadata_columns = ("page_id", "title_id", "kind", "fetched_at", "status")
    parsed = extract_fields(
        spread(filter_by_kind(pages).select(*metadata_columns, "html")), *ALL_EXTRACTORS
    )
    fetches = materialize_table(
        parsed.select(*metadata_columns, bitmask.alias("found")).distinct(), "fetches"
    )

    outcome_counts = fetches.groupBy(
        to_date("fetched_at").alias("fetch_day"), "kind", "status", "found"
    ).count()
    indexed_fields = [(*field, bit) for bit, field in enumerate(fields)]
    field_lookup = create_small_df(
        pages.sparkSession, indexed_fields, "kind string, field_name string, bit int"
    )
    conditions = {
        "n_fetches": lit(True),
        "n_answered": has_response(),
        "n_good": is_successful_fetch(),
        "n_blank": is_successful_fetch() & (col("found") == 0),
        "n_values": bit_get("found", "bit") == 1,
    }
    report = (
        outcome_counts.join(broadcast(field_lookup), "kind")
        .groupBy("fetch_day", "field_name", "kind")
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
        .withColumn("share", try_divide("n_values", "n_good"))
    )
    failed = fetches.filter(~has_response() | ~is_successful_fetch()).drop("found")
    return write_tables(output_dir, extraction_report=report, failed_fetches=failed)
