"""DBSCAN (Ester et al., 1996) on token sets, without an all-pairs comparison.

The Euclidean distance between binary token vectors is the square root of the number of differing tokens.
For eps < 1 only identical sets are neighbours; for 1 <= eps < sqrt(2) they may differ by one token, and
so on. Identical rows are therefore aggregated into one weighted set, and sets are matched on shared subsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
    when,
)

from filmframe.functions.sql import array_literal
from filmframe.operators.joins import lookup, choose_lookup_join
from filmframe.operators.ranking import with_row_number
from filmframe.operators.set_neighbours import (
    find_neighbour_minima,
    count_neighbours,
    explode_subsets,
)
from filmframe.runtime import materialize, create_small_df

NOISE = -1
# Parameters that identify a clustering. ``reach`` is the maximum number of tokens by which neighbours may differ.
_PARAM_COLUMNS = ("reach", "min_samples")
# Token set graphs have a small diameter, so pointer jumping is only worth its extra join after this many iterations.
_PLAIN_STEPS = 8


def cluster_token_sets(
    df: DataFrame, eps_values: Sequence[float], min_samples_values: Sequence[int]
) -> DataFrame:
    """Run DBSCAN for every combination of ``eps_values`` and ``min_samples_values``.

    ``df`` must have a ``row_id`` and a non-empty array of sorted, distinct ``tokens``.
    Returns ``(eps, min_samples, tokens, n_rows, role, cluster)`` per combination and distinct set.
    Clusters are numbered from 0 by their minimum core ``row_id``, and a border set is assigned to the
    lowest-numbered adjacent cluster. All combinations share one neighbour search and one connected components run.
    """
    if not all(0 < eps < math.inf for eps in eps_values):
        raise ValueError("eps must be finite and above 0")
    reach_by_eps = {
        eps: next(reach for reach in count() if math.sqrt(reach + 1) > eps)
        for eps in eps_values
    }
    reaches = sorted(set(reach_by_eps.values()))
    token_sets_df = materialize(
        df.groupBy("tokens").agg(
            F.min("row_id").alias("node"), F.count("*").alias("n_rows")
        )
    )
    subsets_df = explode_subsets(token_sets_df, reaches[-1])
    points_df = materialize(
        count_neighbours(subsets_df, reaches)
        .withColumn(
            "min_samples",
            explode(array_literal(sorted(set(min_samples_values)), "int")),
        )
        .withColumn("is_core", col("density") >= col("min_samples"))
    )

    def join_subsets(nodes_df: DataFrame) -> DataFrame:
        return (
            nodes_df.filter("reach > 0")
            .join(subsets_df, "node")
            .filter("excess <= reach")
        )

    core_df = points_df.filter("is_core").select(*_PARAM_COLUMNS, "node")
    core_df = _with_roots(
        core_df, materialize(_build_core_edges(join_subsets(core_df)))
    )
    neighbour_roots_df = find_neighbour_minima(
        join_subsets(points_df.filter("NOT is_core")),
        join_subsets(core_df),
        "root",
        _PARAM_COLUMNS,
    )
    border_df = neighbour_roots_df.groupBy(*_PARAM_COLUMNS, "node").agg(
        F.min("lowest").alias("root")
    )
    roots_df = core_df.filter(col("node") == col("root")).drop("node")
    clusters_df = with_row_number(
        roots_df, ["root"], "cluster", within=_PARAM_COLUMNS, start=0
    )
    labelled_df = points_df.join(
        core_df.unionByName(border_df), [*_PARAM_COLUMNS, "node"], "left"
    ).join(token_sets_df, "node")
    role = (
        when(col("is_core"), "core")
        .when(col("root").isNotNull(), "border")
        .otherwise("noise")
    )
    eps_reach_df = create_small_df(
        df.sparkSession, reach_by_eps.items(), "eps double, reach int"
    )
    return (
        lookup(labelled_df, clusters_df, [*_PARAM_COLUMNS, "root"], "node")
        .join(broadcast(eps_reach_df), "reach")
        .withColumns({"role": role, "cluster": coalesce("cluster", lit(NOISE))})
        .select("eps", "min_samples", "tokens", "n_rows", "role", "cluster")
    )


def label_rows(df: DataFrame, clustered_sets_df: DataFrame) -> DataFrame:
    """Return ``(row_id, eps, min_samples, role, cluster)`` for every row and parameter combination."""
    labels_df = clustered_sets_df.groupBy("tokens").agg(
        collect_list(struct("eps", "min_samples", "role", "cluster")).alias(
            "per_setting"
        )
    )
    return lookup(df, labels_df, ["tokens"], "row_id").select(
        "row_id", inline("per_setting")
    )


def _build_core_edges(core_subsets_df: DataFrame) -> DataFrame:
    """Build sparse, bidirectional ``(node, neighbour)`` edges that preserve the connectivity of the core sets.

    For two neighbours sharing a subset, each is linked to the minimum node with the other's ``excess``,
    and those two minimum nodes are linked to each other.
    """
    edges_df = find_neighbour_minima(
        core_subsets_df, core_subsets_df, "node", _PARAM_COLUMNS
    ).filter("node != lowest")
    return edges_df.selectExpr(
        *_PARAM_COLUMNS, "stack(2, node, lowest, lowest, node) AS (node, neighbour)"
    ).distinct()


def _with_roots(core_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``root``, the minimum node ID in each core set's connected component.

    In each iteration, nodes whose root decreased propagate it to their neighbours. After ``_PLAIN_STEPS``
    iterations, each node also adopts its root's root (pointer jumping), so long chains converge in
    a logarithmic number of iterations.
    """
    key_cols = core_df.columns
    state_df = core_df.withColumns({"root": col("node"), "fell": lit(True)})
    lookup_join = choose_lookup_join(state_df)
    for iteration in count():
        active_edges_df = lookup_join(
            edges_df, state_df.filter("fell"), key_cols, "neighbour"
        ).filter("fell")
        messages_df = active_edges_df.select(
            *_PARAM_COLUMNS, col("neighbour").alias("node"), "root"
        )
        if iteration >= _PLAIN_STEPS:
            parents_df = state_df.selectExpr(
                "reach", "min_samples", "node AS root", "root AS next_root"
            )
            grandparents_df = lookup_join(
                state_df, parents_df, ["reach", "min_samples", "root"], "node"
            )
            messages_df = messages_df.unionByName(
                grandparents_df.select(*key_cols, col("next_root").alias("root"))
            )
        state_df = materialize(
            state_df.select(*key_cols, "root", col("root").alias("before"))
            .unionByName(messages_df, allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                F.min("root").alias("root"),
                (F.min("root") < F.min("before")).alias("fell"),
            )
            .filter(col("fell").isNotNull())
        )
        if state_df.filter("fell").isEmpty():
            break
    return state_df.drop("fell")
