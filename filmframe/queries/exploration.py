"""Exploratory queries over the catalog and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from filmframe.functions.text import last_segment
from filmframe.operators.association import regression_lines, scaled_gap
from filmframe.operators.columns import replace_missing_with_null
from filmframe.operators.distributions import density_curves, histograms
from filmframe.operators.profiling import estimate_cardinality, titles_per_value
from filmframe.operators.vocabulary import (
    FrequencyRule,
    rank_tokens,
    filter_by_frequent_tokens,
)
from filmframe.plans.exploration import (
    compute_encoded_correlations,
    write_exploration_tables,
)
from filmframe.plans.feature_report import write_feature_report
from filmframe.plans.features import fit_scalers, write_feature_tables
from filmframe.runtime import new_scratch_path
from filmframe.schemas import (
    FEATURE_COLUMNS,
    LABEL,
    LIST_COLUMNS,
    MEASURE_COLUMNS,
    TEXT_COLUMNS,
)
from filmframe.sources.catalog import read_catalog, read_features
from filmframe.sources.tables import read_input


def explore_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the exploration job and return its profile of the catalog's 40 columns."""
    catalog = read_catalog(spark, data_dir)
    return write_exploration_tables(
        catalog, output_dir or new_scratch_path(spark, "exploration")
    )["profile"]


def genre_counts(
    spark: SparkSession, data_dir: str, rule: FrequencyRule = FrequencyRule()
) -> DataFrame:
    """Return each genre's count and rank in the catalog, and whether it is frequent under ``rule``."""
    return rank_tokens(read_catalog(spark, data_dir), "genre", rule)


def frequent_genre_titles(
    spark: SparkSession, data_dir: str, rule: FrequencyRule = FrequencyRule()
) -> DataFrame:
    """Return the catalog rows that have at least one frequent genre."""
    return filter_by_frequent_tokens(
        read_catalog(spark, data_dir).select("row_id", "title_id", "genre"),
        "genre",
        rule,
    )


def titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct titles per year; null years form their own group."""
    return titles_per_value(read_catalog(spark, data_dir), "year")


def filming_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows by the last country listed in their filming locations."""
    country = last_segment(col("filming_locations")).alias("filming_country")
    return (
        read_catalog(spark, data_dir).groupBy(country).agg(count("*").alias("n_rows"))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the nine label-encoded columns, the year and the rating."""
    return compute_encoded_correlations(read_catalog(spark, data_dir))


def pairwise_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line for every ordered pair of the catalog's nine measures."""
    return regression_lines(read_catalog(spark, data_dir), MEASURE_COLUMNS)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text column's value and token cardinality, to help choose an encoding."""
    columns = ("title_id", *TEXT_COLUMNS)
    text_values = replace_missing_with_null(
        read_input(spark, data_dir, "title_catalog").select(*columns)
    )
    return estimate_cardinality(text_values, columns, LIST_COLUMNS)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram for each feature and for the rating."""
    return histograms(read_features(spark, data_dir), [*FEATURE_COLUMNS, LABEL])


def scaled_feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's density curve after scaling, to check the scalers' output."""
    features = read_features(spark, data_dir)
    return density_curves(fit_scalers(features).transform(features), FEATURE_COLUMNS)


def critic_rating_gap(
    spark: SparkSession, data_dir: str, scale: float = 0.1
) -> DataFrame:
    """Rescale critic review counts to a maximum of ``scale`` and return the mean absolute difference from the rating."""
    mean_abs_diff = scaled_gap(
        read_features(spark, data_dir), "critic_reviews", LABEL, scale
    )
    return mean_abs_diff.withColumnRenamed("maximum", "max_reviews")


def report_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feature job and its report, and return the union of the histogram, density and elbow points."""
    output_dir = output_dir or new_scratch_path(spark, "features")
    write_feature_tables(read_catalog(spark, data_dir), output_dir)
    report = write_feature_report(spark, output_dir, output_dir)
    totals = broadcast(
        report["histograms"].groupBy("column_name").agg(F.sum("n_values").alias("n"))
    )
    histogram_points = (
        report["histograms"]
        .join(totals, "column_name")
        .selectExpr(
            "'histogram' AS chart",
            "column_name",
            "bin_no AS point_no",
            "n",
            "bin_start AS x",
            "double(n_values) AS y",
        )
    )
    density_points = report["scaled_density"].selectExpr(
        "'density'", "column_name", "point_no", "n", "x", "density"
    )
    elbow_points = report["elbow"].selectExpr(
        "'elbow' AS chart",
        "'all' AS column_name",
        "k AS point_no",
        "n_rows AS n",
        "inertia",
        "centres",
    )
    return histogram_points.union(density_points).unionByName(
        elbow_points, allowMissingColumns=True
    )
