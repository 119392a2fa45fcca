"""Token frequencies of list columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrays_overlap,
    broadcast,
    col,
    count,
    dense_rank,
    explode,
    expr,
    posexplode,
    size,
    spark_partition_id,
)

from filmframe.functions.sql import array_literal
from filmframe.functions.text import split_list
from filmframe.operators.columns import tokens
from filmframe.operators.joins import salted_lookup
from filmframe.operators.ranking import top_n_rows_per_group, with_row_number
from filmframe.runtime import run_concurrently, materialize

DEFAULT_TOP_K = 200
# Vocabularies up to this size are inlined as literals; larger ones are joined.
MAX_INLINE_TOKENS = 10_000
# This many counters keep the sketch's count error below 1/10,000 of the column's total token count.
SKETCH_COUNTERS = 49_152
_SKETCH_MERGE_GROUPS = 64


def _frequency_order() -> list[Column]:
    return [col("n").desc(), col("token")]


def count_tokens(
    df: DataFrame, list_columns: Sequence[str], scalar_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``(column_name, token, n)`` for each distinct token, counting duplicates within a cell."""
    return (
        tokens(df, list_columns, scalar_columns)
        .groupBy("column_name", "token")
        .agg(count("*").alias("n"))
    )


def top_tokens(
    df: DataFrame,
    list_columns: Sequence[str],
    scalar_columns: Sequence[str] = (),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` most frequent tokens per column with ``n`` and ``rank_no``, breaking ties by code point."""
    return top_n_rows_per_group(
        count_tokens(df, list_columns, scalar_columns),
        "column_name",
        _frequency_order(),
        k,
        "rank_no",
    )


def approximate_top_tokens(
    df: DataFrame,
    list_columns: Sequence[str],
    k: int = DEFAULT_TOP_K,
    counters: int = SKETCH_COUNTERS,
) -> DataFrame:
    """Approximate :func:`top_tokens` by shuffling fixed-size frequent-item sketches instead of every token.

    Adds the exact ``n_tokens`` of each column. A sketch reports only tokens whose counts exceed its error
    bound. If it reports fewer than ``k``, the remaining tokens are all similarly rare, so the result is
    padded with the first of them by code point. Each task shuffles only its first ``k`` padding tokens.
    """
    partial_sketches = (
        tokens(df, list_columns)
        .groupBy("column_name", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(token, {int(counters)})").alias("sketch"),
            count("*").alias("n"),
        )
    )
    estimates_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {int(counters)}), {int(counters)})"
    ranked_sql = f"sort_array(transform({estimates_sql}, top -> named_struct('fewer', -top.count, 'token', top.item)))"
    top_k = materialize(
        partial_sketches.groupBy("column_name").agg(
            F.slice(expr(ranked_sql), 1, k).alias("top"), F.sum("n").alias("n_tokens")
        )
    )
    columns = ("column_name", "rank_no", "token", "n", "n_tokens")
    result = (
        top_k.select("column_name", "n_tokens", posexplode("top"))
        .withColumns(
            {
                "rank_no": col("pos") + 1,
                "token": col("col.token"),
                "n": -col("col.fewer"),
            }
        )
        .select(*columns)
    )
    columns_to_pad = [
        row.column_name
        for row in top_k.filter(size("top") < k).select("column_name").collect()
    ]
    if not columns_to_pad:
        return result
    join_keys = ["column_name", "token"]
    remaining = (
        tokens(df, columns_to_pad)
        .select(*join_keys)
        .join(broadcast(result), join_keys, "left_anti")
    )
    ranked = remaining.withColumn(
        "place", dense_rank().over(Window.partitionBy("column_name").orderBy("token"))
    )
    padding = (
        ranked.filter(col("place") <= k).groupBy(*join_keys).agg(count("*").alias("n"))
    )
    candidates = padding.join(broadcast(top_k.drop("top")), "column_name").unionByName(
        result.drop("rank_no")
    )
    return top_n_rows_per_group(
        candidates, "column_name", _frequency_order(), k, "rank_no"
    ).select(*columns)


@dataclass(frozen=True)
class FrequencyRule:
    """A token is frequent if its count reaches either ``min_count`` or ``min_share`` of the row count."""

    min_count: int = 1230
    min_share: float = 0.05

    def threshold(self, n_rows: int) -> int:
        """Return the minimum count for a token to be frequent in a table with ``n_rows`` rows."""
        return min(self.min_count, math.ceil(Fraction(str(self.min_share)) * n_rows))


def rank_tokens(
    df: DataFrame, column: str, rule: FrequencyRule = FrequencyRule()
) -> DataFrame:
    """Rank all tokens of a list column by frequency, with ``n``, ``rank_no`` and an ``is_frequent`` flag."""
    ranked, n_rows = run_concurrently(
        df.sparkSession,
        lambda: with_row_number(
            count_tokens(df, [column]), _frequency_order(), "rank_no"
        ),
        df.count,
    )
    is_frequent = col("n") >= rule.threshold(n_rows)
    return ranked.select(
        col("token").alias(column), "n", "rank_no", is_frequent.alias("is_frequent")
    )


def filter_by_frequent_tokens(
    df: DataFrame,
    column: str,
    rule: FrequencyRule = FrequencyRule(),
    key: str = "row_id",
    max_inline: int = MAX_INLINE_TOKENS,
) -> DataFrame:
    """Keep rows with at least one frequent token and add ``n_frequent``, their count of distinct frequent tokens."""
    frequent = (
        count_tokens(df, [column])
        .filter(col("n") >= rule.threshold(df.count()))
        .select("token", "n")
    )
    row_tokens = split_list(col(column))
    inline_tokens = [
        row.token for row in frequent.orderBy(*_frequency_order()).take(max_inline + 1)
    ]
    if len(inline_tokens) <= max_inline:
        frequent_array = array_literal(inline_tokens, "string")
        filtered = df.filter(arrays_overlap(row_tokens, frequent_array))
        return filtered.withColumn(
            "n_frequent", size(array_intersect(frequent_array, row_tokens))
        )
    exploded = df.select(key, explode(array_distinct(row_tokens)).alias("token"))
    joined = salted_lookup(exploded, frequent, ["token"], key)
    return df.join(
        joined.dropna().groupBy(key).agg(count("*").cast("int").alias("n_frequent")),
        key,
    )
