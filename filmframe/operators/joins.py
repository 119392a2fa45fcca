"""Size-checked broadcast joins, and salted joins for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from filmframe.runtime import materialize

MAX_BROADCAST_BYTES = 64 << 20
# Hash table overhead per row, excluding the row's data.
ROW_OVERHEAD_BYTES = 64
# Use several salt buckets per task to smooth out random imbalance from hash partitioning.
_SLICES_PER_TASK = 8

LookupJoin = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def _fits_in_broadcast(materialized_df: DataFrame, max_bytes: int) -> bool:
    """Check the measured size of the DataFrame against ``max_bytes``.

    Spark has no usable size estimate for a derived table until it has shuffled both sides of the join.
    """
    size_expr = F.sum(octet_length(struct("*").cast("string")) + ROW_OVERHEAD_BYTES)
    return (materialized_df.agg(size_expr).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    materialized_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits in ``max_bytes``; otherwise leave it for a shuffle join."""
    return (
        broadcast(materialized_df)
        if _fits_in_broadcast(materialized_df, max_bytes)
        else materialized_df
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    row_key: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``rows`` to a ``table`` unique on ``join_keys``, using a broadcast if it fits and salting otherwise."""
    materialized_df = materialize(table)
    return choose_lookup_join(materialized_df, max_bytes)(
        rows, materialized_df, join_keys, row_key
    )


def choose_lookup_join(
    materialized_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> LookupJoin:
    """Return the :func:`lookup` join strategy for tables of this size, so repeated joins measure it only once."""
    if _fits_in_broadcast(materialized_df, max_bytes):
        return lambda rows, table, join_keys, row_key: rows.join(
            broadcast(table), list(join_keys), "left"
        )
    return salted_lookup


def salted_lookup(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], row_key: str
) -> DataFrame:
    """Left-join ``rows`` with salting to a ``table`` that is unique on ``join_keys`` and too large to broadcast."""
    return make_salted_joiner(rows, join_keys, row_key)(table)


def make_salted_joiner(
    rows: DataFrame, join_keys: Sequence[str], row_key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`salted_lookup` for ``rows``, computing key frequencies only once.

    Rows are first counted by join key hash. A hot key, whose rows exceed one bucket, is salted by
    ``row_key`` across as many buckets as it needs, and only its lookup row is replicated. There are
    fewer hot keys than buckets, which bounds the size of the hot key broadcast.
    """
    n_buckets = _SLICES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_bucket = max(math.ceil(rows.count() / n_buckets), 1)
    key_hash = xxhash64(
        *(col(name).cast(rows.schema[name].dataType) for name in join_keys)
    ).alias("_key")
    salt_counts_df = rows.groupBy(key_hash).agg(
        ceil(count("*") / rows_per_bucket).alias("_slices")
    )
    hot_keys_df = broadcast(materialize(salt_counts_df.filter(col("_slices") > 1)))
    n_salts = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys_df, "_key", "left")
            .select(*df.columns, salt.alias("_salt"))
        )

    salted_df = add_salt(rows, pmod(xxhash64(row_key), n_salts))
    all_salts = sequence(lit(0), n_salts - 1)
    return lambda table: salted_df.join(
        add_salt(table, explode(all_salts)), [*join_keys, "_salt"], "left"
    ).drop("_salt")
