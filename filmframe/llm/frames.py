"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, lit, xxhash64

from filmframe.operators.joins import broadcast_if_small
from filmframe.operators.ranking import RANGE_ID_COLUMN, partition_by_range


def document_key_columns() -> list[Column]:
    """Return ``doc_id`` and ``text_hash``, a composite key that identifies documents despite duplicate or null ids."""
    return [col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash")]


def filter_by_document_keys(
    docs: DataFrame, key_table: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join to a materialized table on :func:`document_key_columns`.

    Texts are shuffled only if the key table is too large to broadcast. The join key includes ``doc_id``,
    so a large group of duplicate texts does not skew the shuffle.
    """
    keys = broadcast_if_small(key_table.select("doc_id", "text_hash"))
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        xxhash64(docs["text"]) == keys["text_hash"]
    )
    return docs.join(keys, join_condition, how)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by taking the lowest hashes of ``key``, which must be unique."""
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    key_hash = xxhash64(key, lit("sample"))
    # Prefilter so that tasks emit only the rows likely to end up in the sample.
    fraction = (1.2 * max_rows + 100) / n_rows
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def exclusive_scan(
    df: DataFrame,
    order: Sequence[Column | str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over all preceding rows in ``order``, with 0 for the first row.

    Both mappings map an output name to a non-negative input column. Each range partition is
    scanned by its own task, and only the per-range aggregates are scanned in a single partition.
    """
    scans = [(name, column, F.sum, operator.add) for name, column in sums.items()]
    scans += [
        (name, column, F.max, greatest) for name, column in (maxima or {}).items()
    ]
    partitioned = partition_by_range(df, order)
    global_window = Window.orderBy(RANGE_ID_COLUMN)
    range_window = Window.partitionBy(RANGE_ID_COLUMN).orderBy(*order)

    def aggregate_preceding(agg_expr: Column, window: WindowSpec) -> Column:
        return coalesce(
            agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    totals = partitioned.groupBy(RANGE_ID_COLUMN).agg(
        *(agg(column).alias(name) for name, column, agg, _ in scans)
    )
    prefix_totals = totals.select(
        RANGE_ID_COLUMN,
        *(
            aggregate_preceding(agg(name), global_window).alias(f"_{name}")
            for name, _, agg, _ in scans
        ),
    )
    results = [
        combine(aggregate_preceding(agg(column), range_window), col(f"_{name}")).alias(
            name
        )
        for name, column, agg, combine in scans
    ]
    return partitioned.join(broadcast(prefix_totals), RANGE_ID_COLUMN).select(
        *df.columns, *results
    )
