"""Histograms and kernel density estimates for distribution plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    try_divide,
    when,
)

from filmframe.operators.columns import cast_to_double, cells
from filmframe.operators.scaling import quartiles
from filmframe.runtime import run_concurrently, materialize, create_small_df, spread

GRID_POINTS = 200
# The grid extends this many bandwidths beyond the minimum and maximum values.
GRID_MARGIN = 3
# Beyond this many bandwidths the Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39


def _bin_count(n: int, low: float, q1: float, q3: float, high: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts."""
    if low == high:
        return 1
    sturges = math.ceil(math.log2(n) + 1)
    return (
        max(sturges, math.ceil((high - low) / (2 * (q3 - q1) * n ** (-1 / 3))))
        if q3 > q1
        else sturges
    )


def histograms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-empty bins of an equal-width histogram for each column. The last bin includes the maximum."""
    quartiles_by_col, counts = run_concurrently(
        df.sparkSession,
        lambda: quartiles(df, columns),
        lambda: df.agg(*(count(name).alias(name) for name in columns)).first(),
    )
    bin_specs_df = create_small_df(
        df.sparkSession,
        [
            (name, _bin_count(counts[name], low, q1, q3, high), low, high - low)
            for name, (low, q1, _, q3, high) in quartiles_by_col.items()
        ],
        "column_name string, n_bins bigint, low double, span double",
    )
    low, span, n_bins, bin_no = map(col, ("low", "span", "n_bins", "bin_no"))
    # For a constant column try_divide() returns null, which least() ignores, so all values go to bin 0.
    bin_index = least(
        floor(try_divide((col("value") - low) * n_bins, span)), n_bins - 1
    )
    values_df = cells(cast_to_double(df, columns), columns).join(
        broadcast(bin_specs_df), "column_name"
    )
    bin_counts_df = values_df.groupBy(
        *bin_specs_df.columns, bin_index.alias("bin_no")
    ).agg(count("*").alias("n_values"))
    return bin_counts_df.select(
        "column_name",
        "bin_no",
        "n_bins",
        (low + bin_no * span / n_bins).alias("bin_start"),
        (low + (bin_no + 1) * span / n_bins).alias("bin_end"),
        "n_values",
    )


def density_curves(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    n_points: int = GRID_POINTS,
    grid_of: Column | None = None,
) -> DataFrame:
    """Compute each column's Gaussian kernel density estimate at ``n_points`` grid points, using Scott's rule.

    ``by`` lists low-cardinality grouping columns, such as a stage; each group gets its own curves.
    ``grid_of`` is a predicate on those columns that selects the group whose grid is shared by all
    curves of a column. A curve requires at least two distinct values. Values are pre-aggregated into
    counts, and each distinct value contributes its weight to the grid points within the kernel cutoff.
    """
    curve_keys = ["column_name", *by]
    values_df = cells(cast_to_double(df, columns), columns, by)
    counts_df = materialize(
        values_df.groupBy(*curve_keys, "value").agg(count("*").alias("weight"))
    )
    value, weight, n, bandwidth, start, step = map(
        col, ("value", "weight", "n", "bandwidth", "start", "step")
    )

    means_df = counts_df.groupBy(*curve_keys).agg(
        (F.sum(value * weight) / F.sum(weight)).alias("mean")
    )
    sum_of_squares = F.sum(weight * (value - col("mean")) ** 2)
    grids_df = (
        counts_df.join(broadcast(materialize(means_df)), curve_keys)
        .groupBy(*curve_keys)
        .agg(
            F.sum(weight).alias("n"),
            sum_of_squares.alias("squares"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .filter(col("low") < col("high"))
        .withColumn("bandwidth", sqrt(col("squares") / (n - 1)) * n**-0.2)
        .withColumn("start", col("low") - GRID_MARGIN * bandwidth)
        .withColumn(
            "step", (col("high") + GRID_MARGIN * bandwidth - start) / (n_points - 1)
        )
    )
    if grid_of is not None:
        column_window = Window.partitionBy("column_name")
        shared_grid = {
            name: F.max(when(grid_of, col(name))).over(column_window)
            for name in ("start", "step")
        }
        grids_df = grids_df.withColumns(
            {name: coalesce(expr, name) for name, expr in shared_grid.items()}
        )
    grids_df = broadcast(
        materialize(grids_df.withColumn("curve_no", monotonically_increasing_id()))
    )

    first_index = greatest(
        floor((value - _KERNEL_CUTOFF * bandwidth - start) / step), lit(0)
    )
    last_index = least(
        ceil((value + _KERNEL_CUTOFF * bandwidth - start) / step), lit(n_points - 1)
    )
    x = start + col("point_no") * step
    distance = (x - value) / bandwidth
    kernel_sums_df = (
        spread(counts_df)
        .join(grids_df, curve_keys)
        .filter(first_index <= last_index)
        .withColumn(
            "point_no",
            explode(sequence(first_index.cast("int"), last_index.cast("int"))),
        )
        .groupBy("curve_no", "point_no")
        .agg(F.sum(weight * exp(-0.5 * distance * distance)).alias("kernels"))
    )
    density = coalesce("kernels", lit(0.0)) / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        grids_df.withColumn("point_no", explode(sequence(lit(0), lit(n_points - 1))))
        .join(kernel_sums_df, ["curve_no", "point_no"], "left")
        .select(
            *curve_keys,
            "point_no",
            "n",
            "bandwidth",
            x.alias("x"),
            density.alias("density"),
        )
    )
