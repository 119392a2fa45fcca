"""Queries that encode, select and scale features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from filmframe.operators.collinearity import VERDICT_SCHEMA, CrossProducts
from filmframe.operators.columns import cells
from filmframe.operators.encoding import encode_titles, fit_dictionary
from filmframe.operators.multi_hot import MultiHotEncoder, to_bit_string
from filmframe.operators.records import parse_raw_rows
from filmframe.operators.scaling import LinearScaler, QuantileNormalizer, quartiles
from filmframe.operators.vocabulary import (
    DEFAULT_TOP_K,
    approximate_top_tokens,
    top_tokens,
)
from filmframe.plans.features import (
    QUANTILE_SCALED,
    SELECTABLE_FEATURES,
    VIF_CANDIDATES,
    VIF_THRESHOLD,
    write_feature_tables,
)
from filmframe.runtime import new_scratch_path, create_small_df, spread
from filmframe.schemas import (
    LABEL_ENCODED_COLUMNS,
    CREDIT_COLUMNS,
    FEATURE_COLUMNS,
    LABEL,
    LIST_COLUMNS,
    SINGLE_VALUE_COLUMNS,
)
from filmframe.sources.catalog import read_catalog, read_features
from filmframe.sources.tables import read_input, write_table, write_tables


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer code (assigned in sort order) and row count of each value in the nine categorical columns."""
    return fit_dictionary(read_catalog(spark, data_dir)).table


def encode_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the catalog as 20 numeric columns: nine label-encoded columns, two ranks and nine measures."""
    return encode_titles(read_catalog(spark, data_dir)).drop("title_id")


def encode_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each raw row with the dictionary fitted on the catalog, mapping unseen values to -1."""
    dictionary = fit_dictionary(read_catalog(spark, data_dir))
    titles = parse_raw_rows(read_input(spark, data_dir, "titles_raw"))
    return encode_titles(titles, dictionary).select("row_id", *LABEL_ENCODED_COLUMNS)


def top_vocabulary(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most frequent tokens (names, genres or locations) in each categorical column."""
    vocabulary = top_tokens(
        read_catalog(spark, data_dir), LIST_COLUMNS, SINGLE_VALUE_COLUMNS, k
    )
    return vocabulary.select("column_name", "token", "rank_no", "n")


def approx_top_vocabulary(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Estimate the ``k`` most credited people and companies using sketches instead of exact counts."""
    return approximate_top_tokens(
        read_catalog(spark, data_dir), CREDIT_COLUMNS, k
    ).withColumnRenamed("n", "approx_n")


def multi_hot_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Multi-hot encode the catalog's top tokens and write the ``indicators`` and ``vocabulary`` tables.

    Returns each column's indicators as a bit string.
    """
    catalog = read_catalog(spark, data_dir)
    encoder = MultiHotEncoder.fit(catalog, LIST_COLUMNS, SINGLE_VALUE_COLUMNS, k)
    tables = write_tables(
        output_dir or new_scratch_path(spark, "indicators"),
        indicators=encoder.transform(spread(catalog)),
        vocabulary=encoder.vocabulary(spark),
    )
    bit_strings = (
        to_bit_string(col(name), len(params["tokens"])).alias(name)
        for name, params in encoder.learned.items()
    )
    return tables["indicators"].select("row_id", *bit_strings)


def multi_hot_decode(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Round-trip the categorical columns through top-``k`` multi-hot encoding to show which tokens a model receives."""
    catalog = read_catalog(spark, data_dir).select(
        "row_id", *LIST_COLUMNS, *SINGLE_VALUE_COLUMNS
    )
    encoder = MultiHotEncoder.fit(catalog, LIST_COLUMNS, SINGLE_VALUE_COLUMNS, k)
    return encoder.decode(encoder.transform(spread(catalog)))


def vif_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's variance inflation factor (VIF) to measure multicollinearity."""
    cross_products = CrossProducts.of(read_catalog(spark, data_dir), VIF_CANDIDATES)
    rows = [
        (feature, cross_products.n_rows, vif)
        for feature, vif in cross_products.inflation_factors().items()
    ]
    return create_small_df(spark, rows, "feature string, n_rows bigint, vif double")


def vif_select(
    spark: SparkSession, data_dir: str, threshold: float = VIF_THRESHOLD
) -> DataFrame:
    """Report which numeric features to drop, and in what order, to bring every VIF below ``threshold``."""
    selection_results = CrossProducts.of(
        read_catalog(spark, data_dir), VIF_CANDIDATES
    ).select(threshold)
    return create_small_df(spark, selection_results, VERDICT_SCHEMA)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature to the range [0, 1]."""
    features = read_features(spark, data_dir).select("row_id", *FEATURE_COLUMNS)
    return LinearScaler.fit_minmax(features, FEATURE_COLUMNS).transform(features)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature using its exact median and interquartile range."""
    features = read_features(spark, data_dir).select("row_id", *FEATURE_COLUMNS)
    return LinearScaler.fit_robust(features, FEATURE_COLUMNS).transform(features)


def approx_robust_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``scaled`` table using approximate quartiles; return each feature's parameters and scaled range."""
    features = read_features(spark, data_dir)
    quartile_stats = quartiles(features, FEATURE_COLUMNS, exact=False)
    scaler = LinearScaler.from_quartiles(FEATURE_COLUMNS, quartile_stats)
    scaled = write_table(
        scaler.transform(features),
        output_dir or new_scratch_path(spark, "scaling"),
        "scaled",
    )
    scaler_params = create_small_df(
        spark,
        [
            (
                (name, *quartile_stats[name][1:4], params[1])
                if params
                else (name, *[None] * 4)
            )
            for name, params in scaler.learned.items()
        ],
        "feature string, q1 double, median double, q3 double, divisor double",
    )
    scaled_stats = (
        cells(scaled, FEATURE_COLUMNS)
        .groupBy(col("column_name").alias("feature"))
        .agg(
            count("*").alias("n"),
            F.min("value").alias("scaled_min"),
            F.max("value").alias("scaled_max"),
        )
    )
    report = scaler_params.join(scaled_stats, "feature", "left").fillna({"n": 0})
    return report.select(
        "feature", "n", *scaler_params.columns[1:], "scaled_min", "scaled_max"
    )


def quantile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map fourteen features to a standard normal distribution using exact quantiles."""
    features = read_features(spark, data_dir).select("row_id", *QUANTILE_SCALED)
    return QuantileNormalizer.fit(features, QUANTILE_SCALED).transform(features)


def approx_quantile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map fourteen features to a standard normal distribution using approximate quantiles (two scans, no shuffle)."""
    features = read_features(spark, data_dir).select(
        "row_id", "title_id", *QUANTILE_SCALED
    )
    return QuantileNormalizer.fit(features, QUANTILE_SCALED, exact=False).transform(
        features
    )


def build_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feature job and return the normalized table, with dropped features as null columns."""
    tables = write_feature_tables(
        read_catalog(spark, data_dir), output_dir or new_scratch_path(spark, "features")
    )
    normalized = tables["normalized"]
    null_columns = {
        name: lit(None).cast("double")
        for name in SELECTABLE_FEATURES
        if name not in normalized.columns
    }
    return normalized.withColumns(null_columns).select(
        "row_id", *SELECTABLE_FEATURES, LABEL
    )
