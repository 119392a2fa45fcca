"""Queries that cluster similar titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, broadcast, col, isnotnull, lit, size

from filmframe.functions.text import LIST_SEPARATOR
from filmframe.operators.encoding import encode_titles
from filmframe.operators.kmeans import build_elbow_table
from filmframe.operators.principal_components import TokenComponents
from filmframe.operators.token_sets import binarize, to_token_set
from filmframe.plans.genres import (
    WIDE_EPS_VALUES,
    WIDE_MIN_SAMPLES_VALUES,
    build_genre_sets,
    write_density_clusters,
    write_genre_clusters,
)
from filmframe.runtime import new_scratch_path
from filmframe.schemas import ENCODED_COLUMNS
from filmframe.sources.catalog import read_catalog
from filmframe.sources.tables import write_tables


def genre_binarize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write multi-hot genre ``vectors`` and their sorted ``vocabulary`` for titles with a frequent genre."""
    binarized = binarize(build_genre_sets(read_catalog(spark, data_dir)))
    vectors = binarized.rows.select(
        "row_id", lit(binarized.size).alias("vector_size"), "positions"
    )
    tables = write_tables(
        output_dir or new_scratch_path(spark, "genres"),
        vectors=vectors,
        vocabulary=binarized.vocabulary,
    )
    positions = array_join(col("positions").cast("array<string>"), ",")
    return tables["vectors"].select(
        "row_id", "vector_size", positions.alias("set_positions")
    )


def genre_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's loadings on the first two principal components, with the component variances."""
    components = TokenComponents.fit(build_genre_sets(read_catalog(spark, data_dir)))
    return components.loadings().withColumnRenamed("token", "genre")


def cast_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each performer's loadings on the first two principal components, which capture cast co-occurrence.

    Unlike the genre vocabulary, the performer vocabulary grows with the catalog.
    """
    casts = read_catalog(spark, data_dir).select(
        to_token_set(col("cast_members")).alias("tokens")
    )
    return (
        TokenComponents.fit(casts.filter(size("tokens") > 0))
        .loadings()
        .withColumnRenamed("token", "performer")
    )


def genre_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run k-means (k=3) on the two genre principal components and flag ten example rows per cluster."""
    tables = write_genre_clusters(
        read_catalog(spark, data_dir), output_dir or new_scratch_path(spark, "genres")
    )
    examples = broadcast(tables["cluster_examples"].select("row_id", "example_no"))
    clusters = tables["genre_clusters"].join(examples, "row_id", "left")
    return clusters.select(
        "row_id",
        "title_id",
        "pc1",
        "pc2",
        "cluster",
        isnotnull("example_no").alias("is_example"),
    )


def genre_dbscan_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each distinct genre set's role (core, border or noise) and cluster for twelve DBSCAN settings."""
    tables = write_density_clusters(
        read_catalog(spark, data_dir), output_dir or new_scratch_path(spark, "genres")
    )
    return _format_genre_set_labels(tables["set_labels"])


def genre_dbscan_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`genre_dbscan_grid`, with ``eps`` large enough that sets one genre substitution apart are neighbors."""
    catalog = read_catalog(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "genres")
    tables = write_density_clusters(
        catalog, output_dir, WIDE_EPS_VALUES, WIDE_MIN_SAMPLES_VALUES
    )
    return _format_genre_set_labels(tables["set_labels"])


def _format_genre_set_labels(set_labels: DataFrame) -> DataFrame:
    genre_set = array_join("tokens", LIST_SEPARATOR).alias("genre_set")
    return set_labels.select(
        "eps", "min_samples", genre_set, "n_rows", "role", "cluster"
    )


def kmeans_elbow(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """Return the k-means inertia and centroids for each k, fitted on the unscaled encoded rows without nulls."""
    return build_elbow_table(
        encode_titles(read_catalog(spark, data_dir)).select(*ENCODED_COLUMNS), max_k
    )
