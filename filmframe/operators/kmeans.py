"""Batched k-means over multiple values of k and multiple initializations.

An elbow curve needs a hundred fits. MLlib would scan the table separately for each one; here
every scan updates all fits that have not yet converged. Tasks return only per-cluster sums.

Duplicate rows are aggregated into one weighted point, whose random numbers are seeded by a hash of its
coordinates. The centroids therefore depend only on the data and the seed, up to floating-point rounding.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, shiftrightunsigned, xxhash64

from filmframe.operators.columns import cast_to_double
from filmframe.operators.partitions import MatrixBlocks
from filmframe.runtime import materialize, create_small_df, spread

# Sized so that a chunk's point-to-centroid distance matrix fits in the CPU cache.
_CHUNK_ROWS = 512


@dataclass(frozen=True)
class Clustering:
    """Fitted centroids and their inertia, the sum of squared distances from each point to its nearest centroid."""

    centres: np.ndarray
    inertia: float
    n_rows: int


def compute_elbow_curve(
    points_df: DataFrame,
    max_k: int = 10,
    n_init: int = 10,
    seed: int = 42,
    tolerance: float = 1e-4,
    max_iter: int = 300,
) -> list[Clustering]:
    """Return the best of ``n_init`` fits for each k from 1 to ``max_k``, capped at the number of distinct points.

    ``points_df`` must be numeric and contain no nulls. A fit has converged once updating its centroids
    would give a relative decrease in inertia of at most ``tolerance``.
    """
    with MatrixBlocks.of(
        spread(materialize(_to_weighted_points(points_df, seed)))
    ) as matrix:
        seed_centroids = _init_centroids(matrix, len(points_df.columns), max_k, n_init)
        initial_centroids = [
            centroids[:k]
            for k in range(1, seed_centroids.shape[1] + 1)
            for centroids in seed_centroids
        ]
        fits = _run_lloyd_iterations(matrix, initial_centroids, tolerance, max_iter)
        curve: list[Clustering] = []
        for offset in range(0, len(fits), n_init):
            best_fit = min(fits[offset : offset + n_init], key=lambda fit: fit.inertia)
            if curve and best_fit.inertia > curve[-1].inertia:
                # All runs hit poor local minima. Adding a centroid to the previous best fit cannot increase inertia.
                (best_fit,) = _run_lloyd_iterations(
                    matrix,
                    [np.vstack([curve[-1].centres, best_fit.centres[-1]])],
                    tolerance,
                    max_iter,
                )
            curve.append(best_fit)
    return curve


def build_elbow_table(df: DataFrame, max_k: int = 10) -> DataFrame:
    """Run :func:`compute_elbow_curve` on the rows without nulls.

    Returns ``(k, n_rows, inertia, centres)``, with ``centres`` serialized as JSON.
    """
    fits = compute_elbow_curve(df.dropna(), max_k)
    rows = [
        (len(fit.centres), fit.n_rows, fit.inertia, json.dumps(fit.centres.tolist()))
        for fit in fits
    ]
    return create_small_df(
        df.sparkSession, rows, "k int, n_rows bigint, inertia double, centres string"
    )


def _to_weighted_points(points_df: DataFrame, seed: int) -> DataFrame:
    """Deduplicate points into the matrix block layout: hash, row count, then coordinates."""
    weighted_df = (
        cast_to_double(points_df, points_df.columns)
        .groupBy(*points_df.columns)
        .agg(count("*").alias("_weight"))
    )
    # Truncate the hash to 53 bits so that a double can represent it exactly.
    digest = shiftrightunsigned(xxhash64(lit(seed), *points_df.columns), 11).alias(
        "_digest"
    )
    return weighted_df.select(digest, "_weight", *points_df.columns)


def _sample_exponentials(digests: np.ndarray, draw_index: int) -> np.ndarray:
    """Return an exponential variate per point, from position ``draw_index`` of its SplitMix64 sequence."""
    bits = digests.astype(np.uint64) + np.uint64(
        (draw_index + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> shift)) * np.uint64(multiplier)
    return -np.log(((bits >> 12) + 0.5) / (1 << 52))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _init_centroids(
    matrix: MatrixBlocks, n_features: int, max_k: int, n_init: int
) -> np.ndarray:
    """Initialize centroids with k-means++ (Arthur and Vassilvitskii, 2007).

    The first k centroids of each initialization seed its fit for k clusters.
    """
    centroids = np.empty((n_init, 0, n_features))
    while (
        centroids.shape[1] < max_k
        and (next_centroids := _sample_next_centroids(matrix, centroids)) is not None
    ):
        centroids = np.concatenate([centroids, next_centroids[:, np.newaxis]], axis=1)
    return centroids


def _sample_next_centroids(
    matrix: MatrixBlocks, centroids_by_init: np.ndarray
) -> np.ndarray | None:
    """Sample the next centroid for each initialization, or return None if every point is already a centroid.

    A point's score is its weight times its squared distance to the nearest centroid, divided by an exponential
    variate. Taking the maximum score samples in proportion to that product, regardless of partitioning.
    """

    def find_top_candidates(block: np.ndarray, block_index: int) -> list[np.ndarray]:
        digests = block[:, 0]
        weights = block[:, 1]
        points = block[:, 2:]
        candidates = []
        for draw_index, centroids in enumerate(
            centroids_by_init, len(centroids_by_init) * centroids_by_init.shape[1]
        ):
            distances = np.min(
                [_squared_norms(points - centroid) for centroid in centroids] or [1.0],
                axis=0,
            )
            scores = weights * distances / _sample_exponentials(digests, draw_index)
            candidates.append(np.append(scores.max(), points[scores.argmax()]))
        return candidates

    top_candidates = np.array(matrix.maxima(find_top_candidates))
    return (
        top_candidates[:, 1:]
        if len(top_candidates) and top_candidates[:, 0].all()
        else None
    )


def _run_lloyd_iterations(
    matrix: MatrixBlocks,
    initial_centroids: Sequence[np.ndarray],
    tolerance: float,
    max_iter: int,
) -> list[Clustering]:
    """Run Lloyd's algorithm for all fits together. Each fit's inertia always corresponds to its returned centroids."""
    active = dict(enumerate(initial_centroids))
    fits = {}
    for iteration in range(max_iter):
        if not active:
            break
        current, active = active, {}
        for (fit_index, centroids), sums in zip(
            current.items(),
            _compute_cluster_sums(matrix, [*current.values()]),
            strict=True,
        ):
            sizes = sums[:, 0]
            inertia = float(sums[:, 1].sum())
            shifts = sums[:, 2:] / np.maximum(sizes, 1)[:, np.newaxis]
            fits[fit_index] = Clustering(centroids, inertia, round(sizes.sum()))
            # Initial centroids are individual data points, so update them to the cluster means at least once.
            if inertia and (
                iteration == 0 or sizes @ _squared_norms(shifts) > tolerance * inertia
            ):
                active[fit_index] = centroids + shifts
    return [fits[fit_index] for fit_index in range(len(initial_centroids))]


def _compute_cluster_sums(
    matrix: MatrixBlocks, centroids_by_fit: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return each cluster's size and its sums of squared distances and offsets from the centroid, per fit."""
    centroids = np.vstack(centroids_by_fit)
    bounds = np.cumsum([0, *map(len, centroids_by_fit)])

    def aggregate_block(block: np.ndarray, block_index: int) -> list[np.ndarray]:
        chunks = (
            block[offset : offset + _CHUNK_ROWS]
            for offset in range(0, len(block), _CHUNK_ROWS)
        )
        # Shift the origin to the chunk's first point to avoid precision loss with large coordinates.
        sums = sum(
            _compute_chunk_sums(
                chunk[:, 2:] - chunk[0, 2:],
                chunk[:, 1],
                centroids - chunk[0, 2:],
                bounds,
            )
            for chunk in chunks
        )
        return [fit_sums.ravel() for fit_sums in np.split(sums, bounds[1:-1])]

    return [
        sums.reshape(len(fit_centroids), -1)
        for fit_centroids, sums in zip(
            centroids_by_fit, matrix.sums(aggregate_block), strict=True
        )
    ]


def _compute_chunk_sums(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute cluster sums for all fits with two matrix products: one to assign points, one to aggregate them."""
    centroid_sq_norms = _squared_norms(centroids)
    distances = centroid_sq_norms - 2 * (points @ centroids.T)
    assignments = np.zeros_like(distances)
    for start, end in pairwise(bounds):
        assignments[
            np.arange(len(points)), start + distances[:, start:end].argmin(axis=1)
        ] = weights
    totals = assignments.T @ np.column_stack(
        [np.ones(len(points)), _squared_norms(points), points]
    )
    sizes = totals[:, 0]
    sq_norm_sums = totals[:, 1]
    coordinate_sums = totals[:, 2:]
    inertias = (
        sq_norm_sums
        - 2 * np.einsum("ij,ij->i", coordinate_sums, centroids)
        + sizes * centroid_sq_norms
    )
    # Zero out the floating-point cancellation error left when points coincide with their centroid.
    inertias[inertias < 1e-13 * sq_norm_sums] = 0
    return np.column_stack(
        [sizes, inertias, coordinate_sums - sizes[:, np.newaxis] * centroids]
    )
