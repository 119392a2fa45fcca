"""Report tables for charting a completed feature run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmframe.operators.association import scaled_gap
from filmframe.operators.distributions import density_curves, histograms
from filmframe.operators.kmeans import build_elbow_table
from filmframe.operators.profiling import titles_per_value
from filmframe.plans.features import read_selected
from filmframe.runtime import map_concurrently
from filmframe.schemas import ENCODED_COLUMNS, FEATURE_COLUMNS, LABEL
from filmframe.sources.tables import read_table, table_path, write_table


def write_feature_report(
    spark: SparkSession, features_dir: str, output_dir: str, review_scale: float = 0.1
) -> dict[str, DataFrame]:
    """Write report tables for the features selected by the run in ``features_dir``.

    Writes ``histograms`` and ``titles_per_year`` from the selected table, ``scaled_histograms`` and
    ``scaled_density`` from the normalized table, the k-means ``elbow`` from the encoded table, and
    ``critic_gap`` if ``critic_reviews`` was selected.
    """
    selected, features = read_selected(spark, features_dir)
    encoded, normalized = (
        read_table(spark, table_path(features_dir, name))
        for name in ("encoded", "normalized")
    )
    scaled_columns = [name for name in features if name in FEATURE_COLUMNS]
    report_builders = {
        "elbow": lambda: build_elbow_table(encoded.select(*ENCODED_COLUMNS)),
        "histograms": lambda: histograms(selected, [*features, LABEL]),
        "titles_per_year": lambda: titles_per_value(selected, "year"),
        "scaled_histograms": lambda: histograms(normalized, scaled_columns),
        "scaled_density": lambda: density_curves(normalized, scaled_columns),
    }
    if "critic_reviews" in features:
        report_builders["critic_gap"] = lambda: scaled_gap(
            selected, "critic_reviews", LABEL, review_scale
        )
    tables = map_concurrently(
        spark,
        lambda name: write_table(report_builders[name](), output_dir, name),
        report_builders,
    )
    return dict(zip(report_builders, tables, strict=True))
