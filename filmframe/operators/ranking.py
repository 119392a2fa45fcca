"""Ranking and deduplication without shuffling an entire table or group into a single task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from filmframe.runtime import materialize, create_small_df

RANGE_ID_COLUMN = "_range"


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into sorted partitions of roughly equal size.

    Adds the partition id and a ``_position`` that is consecutive within each partition. Range boundaries
    are sampled, so the result is materialized to ensure that retried tasks see the same partitions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        partitioned.withColumns(
            {
                RANGE_ID_COLUMN: spark_partition_id(),
                "_position": monotonically_increasing_id(),
            }
        )
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order_by``, which must have no ties.

    With ``within``, each group is numbered separately; there must be few groups, but they can be of
    any size. Each range partition is numbered independently and then offset by the number of preceding
    rows. Only one summary row per partition and group is collected to the driver.
    """
    partitioned = partition_by_range(df, [*within, *order_by])
    stats = partitioned.groupBy(*within, RANGE_ID_COLUMN).agg(
        count("*").alias("n"), F.min("_position").alias("first")
    )
    running_counts: Counter[tuple] = Counter()
    offsets = []
    for *group, range_id, n_rows, first_position in sorted(
        stats.collect(), key=lambda row: row[RANGE_ID_COLUMN]
    ):
        offsets.append(
            (*group, range_id, start + running_counts[tuple(group)] - first_position)
        )
        running_counts[tuple(group)] += n_rows
    schema = StructType([*stats.schema.fields[:-2], StructField("_shift", LongType())])
    joined = partitioned.join(
        broadcast(create_small_df(df.sparkSession, offsets, schema)),
        [*within, RANGE_ID_COLUMN],
    )
    return joined.select(
        *df.columns, (col("_position") + col("_shift")).alias(output_column)
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_column: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_column, row_number().over(Window.orderBy(*order_by)))
    )


def top_n_rows_per_group(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[Column | str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1. Assumes a small number of groups.

    Spark's window group limit keeps ``n`` rows per group in each task before the shuffle, so a large
    group costs no more than a small one. That optimization only applies up to a configured threshold;
    for larger ``n``, this falls back to range-partitioned numbering.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            output_column,
            row_number().over(Window.partitionBy(group_column).orderBy(*order_by)),
        )
    else:
        ranked = with_row_number(df, order_by, output_column, within=[group_column])
    return ranked.filter(col(output_column) <= n).withColumn(
        output_column, col(output_column).cast("int")
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Unlike a window, this reduces hot keys map-side."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum value of an id column, or 0 if the table is empty. New ids start after this value."""
    return df.agg(F.max(column)).first()[0] or 0
