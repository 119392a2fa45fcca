"""Jobs that cluster titles by genre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from filmframe.operators.dbscan import cluster_token_sets, label_rows
from filmframe.operators.principal_components import TokenComponents
from filmframe.operators.ranking import top_n_rows_per_group
from filmframe.operators.token_sets import to_token_set
from filmframe.operators.vocabulary import FrequencyRule, filter_by_frequent_tokens
from filmframe.runtime import materialize
from filmframe.sources.tables import write_table

EPS_VALUES = (0.9, 0.95, 1.0, 1.05)
MIN_SAMPLES_VALUES = (10, 15, 20)
# These eps values let neighbors differ by up to two and three genres; min_samples is raised to match.
WIDE_EPS_VALUES = (1.5, 1.75)
WIDE_MIN_SAMPLES_VALUES = (50, 200)


def build_genre_sets(
    catalog: DataFrame, rule: FrequencyRule = FrequencyRule()
) -> DataFrame:
    """Keep rows with at least one frequent genre and add all their genres as a ``tokens`` set."""
    filtered = filter_by_frequent_tokens(
        catalog.select("row_id", "title_id", "genre"), "genre", rule
    )
    return filtered.drop("n_frequent").withColumn("tokens", to_token_set(col("genre")))


def write_genre_clusters(
    catalog: DataFrame,
    output_dir: str,
    k: int = 3,
    n_examples: int = 10,
    seed: int = 42,
) -> dict[str, DataFrame]:
    """Run k-means on the first two principal components of the genres.

    Writes ``genre_clusters``, with each catalog row's component scores and cluster, and ``cluster_examples``,
    with the genres of the first rows in each cluster.
    """
    genre_sets = build_genre_sets(catalog)
    projected = TokenComponents.fit(genre_sets).transform(genre_sets)
    assembler = VectorAssembler(inputCols=["pc1", "pc2"], outputCol="features")
    # Aggregate rows with identical genres into one weighted point so k-means iterates over a small table.
    weighted_points = materialize(
        assembler.transform(projected.groupBy("pc1", "pc2").count())
    )
    if weighted_points.isEmpty():
        labeled = projected.withColumn("cluster", lit(0))
    else:
        kmeans = KMeans(
            k=k,
            seed=seed,
            weightCol="count",
            predictionCol="cluster",
            maxIter=300,
            tol=1e-9,
        )
        labeled = kmeans.fit(weighted_points).transform(assembler.transform(projected))
    clusters = write_table(
        labeled.drop("features", "tokens"), output_dir, "genre_clusters"
    )
    examples = top_n_rows_per_group(
        clusters.select("cluster", "row_id", "genre"),
        "cluster",
        ["row_id"],
        n_examples,
        "example_no",
    )
    return {
        "genre_clusters": clusters,
        "cluster_examples": write_table(examples, output_dir, "cluster_examples"),
    }


def write_density_clusters(
    catalog: DataFrame,
    output_dir: str,
    eps_values: Sequence[float] = EPS_VALUES,
    min_samples_values: Sequence[int] = MIN_SAMPLES_VALUES,
) -> dict[str, DataFrame]:
    """Run DBSCAN on the genre sets over a parameter grid, and write ``set_labels`` and ``row_labels``."""
    genre_sets = build_genre_sets(catalog)
    set_labels = write_table(
        cluster_token_sets(genre_sets, eps_values, min_samples_values),
        output_dir,
        "set_labels",
    )
    return {
        "set_labels": set_labels,
        "row_labels": write_table(
            label_rows(genre_sets, set_labels), output_dir, "row_labels"
        ),
    }
