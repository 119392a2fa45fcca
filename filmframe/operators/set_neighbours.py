"""Neighbourhood aggregates over token sets at any distance, without enumerating pairs.

Two sets differ in at most r tokens if and only if removing at most r tokens in total leaves a common subset.
Each set is therefore indexed by its subsets, with ``excess`` holding the number of tokens removed. For example,
all sets of Drama plus one other genre are mutual neighbours, and a self-join would produce every pair. This module
computes only sums and minima per subset instead.
A set of n tokens has about n^r such subsets, so the approach suits small sets and small distances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from filmframe.operators.joins import lookup


def explode_subsets(sets: DataFrame, max_excess: int) -> DataFrame:
    """Explode sorted ``tokens`` into each ``subset`` with up to ``max_excess`` tokens removed, counted in ``excess``."""
    subsets = sets.withColumnRenamed("tokens", "subset").withColumns(
        {"excess": lit(0), "last": size("subset")}
    )
    for step in range(max_excess):
        # Remove tokens from right to left so that each subset is generated once. Position 0 removes nothing.
        positions = sequence(
            lit(0), when(col("excess") == step, col("last")).otherwise(0)
        )
        position, subset = col("place"), col("subset")
        subsets = subsets.withColumn("place", explode(positions)).withColumns(
            {
                "subset": when(
                    position > 0, array_remove(subset, get(subset, position - 1))
                ).otherwise(subset),
                "excess": col("excess") + (position > 0).cast("int"),
                "last": position - 1,
            }
        )
    return subsets.drop("last", "place")


def count_neighbours(subsets: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Return ``(node, reach, density)``, summing ``n_rows`` over all sets within ``reach`` tokens of the node.

    A close neighbour matches on several subsets, so inclusion-exclusion is used to count it once: a subset of
    c tokens with slack for 2m more differences gets the coefficient (-1)^m * C(c - 1, m).
    """
    excesses = range(max(radii) + 1)
    totals = array(
        *(F.sum(when(col("excess") == excess, col("n_rows"))) for excess in excesses)
    )
    joined = lookup(
        subsets,
        subsets.groupBy("subset").agg(totals.alias("totals")),
        ["subset"],
        "node",
    )
    terms = joined.select("*", posexplode("totals").alias("other_excess", "total"))
    slack = col("reach") - col("excess") - col("other_excess")
    coefficient = binomial = lit(1).cast("bigint")
    for m in range(1, max(radii) // 2 + 1):
        binomial = call_function("div", binomial * (m - size("subset")), lit(m))
        coefficient = when(slack >= 2 * m, binomial).otherwise(coefficient)
    within_radius = terms.withColumn("reach", explode(lit(list(radii)))).filter(
        slack >= 0
    )
    return within_radius.groupBy("node", "reach").agg(
        F.sum(coefficient * col("total")).alias("density")
    )


def find_neighbour_minima(
    queries: DataFrame,
    candidates: DataFrame,
    value_column: str,
    group_columns: Sequence[str],
) -> DataFrame:
    """Return partial minima (``lowest``) for each ``node`` in ``queries`` over its neighbours in ``candidates``.

    Both inputs are exploded subsets, and ``group_columns`` must include ``reach``. Each node gets one row per subset
    and neighbour excess within that radius; the minimum of those rows is the minimum over all its neighbours.
    """
    join_keys = [*group_columns, "subset"]
    minima = candidates.groupBy(*join_keys, col("excess").alias("other_excess")).agg(
        F.min(value_column).alias("lowest")
    )
    subset_minima = minima.groupBy(*join_keys).agg(
        collect_list(struct("other_excess", "lowest")).alias("offers")
    )
    joined = lookup(queries, subset_minima, join_keys, "node").select(
        "*", inline("offers")
    )
    return joined.filter(col("excess") + col("other_excess") <= col("reach")).select(
        *group_columns, "node", "lowest"
    )
