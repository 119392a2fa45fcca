"""Pairwise association statistics. Each column pair uses only the rows where both values are present."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    isnotnull,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from filmframe.functions.sql import quoted
from filmframe.runtime import create_small_df


def _compute_pair_moments(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Return ``n``, ``covariance`` and structs ``x`` and ``y`` (name, mean, variance) for each pair in both orders.

    All pairs are computed in a single scan, and each task shuffles one row per pair.
    """
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    stack_args = ", ".join(
        f"{index}, double({quoted(a)}), double({quoted(b)})"
        for index, a, b in indexed_pairs
    )
    moments_df = (
        df.selectExpr(f"stack({len(indexed_pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("n"),
            covar_pop("a", "b").alias("covariance"),
            *(avg(side).alias(f"mean_{side}") for side in "ab"),
            # Merging partial aggregates can give a constant column a variance slightly above zero.
            *(
                when(F.min(side) < F.max(side), var_pop(side))
                .otherwise(0.0)
                .alias(f"var_{side}")
                for side in "ab"
            ),
        )
    )
    pair_names_df = create_small_df(
        df.sparkSession, indexed_pairs, "pair int, name_a string, name_b string"
    )
    named_moments_df = pair_names_df.join(moments_df, "pair", "left")
    a, b = (
        struct(
            *(col(f"{field}_{side}").alias(field) for field in ("name", "mean", "var"))
        )
        for side in "ab"
    )
    ordered_pairs = array_distinct(
        array(struct(a.alias("x"), b.alias("y")), struct(b.alias("x"), a.alias("y")))
    )
    return named_moments_df.select(
        inline(ordered_pairs), coalesce("n", lit(0)).alias("n"), "covariance"
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns; null if either column is constant."""
    r = try_divide("covariance", sqrt("x.var") * sqrt("y.var"))
    return _compute_pair_moments(df, combinations_with_replacement(columns, 2)).select(
        col("x.name").alias("column_a"),
        col("y.name").alias("column_b"),
        "n",
        when(F.abs(r) > 1, signum(r)).otherwise(r).alias("r"),
    )


def regression_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit a least-squares line for every ordered pair of distinct columns; null if x is constant."""
    slope = try_divide(
        when(col("y.var") > 0, col("covariance")).otherwise(0.0), "x.var"
    )
    return _compute_pair_moments(df, combinations(columns, 2)).select(
        col("x.name").alias("x_column"),
        col("y.name").alias("y_column"),
        "n",
        slope.alias("slope"),
        (col("y.mean") - slope * col("x.mean")).alias("intercept"),
    )


def scaled_gap(
    df: DataFrame, count_column: str, score_column: str, scale: float
) -> DataFrame:
    """Return one row with ``mean_gap``, the mean absolute difference between the scores and the rescaled counts.

    Counts are rescaled so that their ``maximum`` maps to ``scale``.
    """
    max_count = lit(df.agg(F.max(count_column)).first()[0]).cast("double")
    abs_diff = F.abs(
        try_divide(col(count_column), max_count) * scale - col(score_column)
    )
    return df.agg(
        count_if(isnotnull(count_column) & isnotnull(score_column)).alias("n"),
        max_count.alias("maximum"),
        avg(abs_diff).alias("mean_gap"),
    )
