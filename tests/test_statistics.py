"""Validate statistics and reports against NumPy and pandas reference results."""

import numpy as np
import pandas as pd
import pytest
from filmframe.queries import exploration
from filmframe.sources.catalog import read_catalog
from tests.support import collect_by_key, index_by_row_id, read_pandas


def _compute_gaussian_kde(values, grid_sample):
    def scott_bandwidth(sample):
        return sample.std() * len(sample) ** -0.2

    grid = np.linspace(
        grid_sample.min() - 3 * scott_bandwidth(grid_sample),
        grid_sample.max() + 3 * scott_bandwidth(grid_sample),
        200,
    )
    distances = (grid[:, None] - values.to_numpy(float)) / scott_bandwidth(values)
    return np.exp(-(distances**2) / 2).mean(axis=1) / (
        scott_bandwidth(values) * np.sqrt(2 * np.pi)
    )


def test_correlations_and_regressions_use_pairwise_complete_rows(spark, tiny_dir):
    catalog = index_by_row_id(read_catalog(spark, tiny_dir))
    encoded = catalog[["year", "rating"]].join(
        catalog[["genre", "certificate"]].rank(method="dense")
    )
    actual = collect_by_key(
        exploration.correlation_matrix(spark, tiny_dir), "column_a", "column_b"
    )
    for pair, r in encoded.corr().stack().items():
        assert actual[pair]["r"] == pytest.approx(r)
    for x, y, n, *coefficients in exploration.pairwise_regression(
        spark, tiny_dir
    ).collect():
        complete_rows = catalog[[x, y]].dropna()
        assert n == len(complete_rows) and coefficients == pytest.approx(
            np.polyfit(complete_rows[x], complete_rows[y], 1), rel=1e-6
        )


def test_histograms_and_critic_rating_gap_match_reference(spark, data_dir):
    features = read_pandas(data_dir, "title_features")
    bin_counts = (
        exploration.feature_histograms(spark, data_dir)
        .toPandas()
        .set_index(["column_name", "bin_no"])
        .n_values
    )
    for name in ("budget", "profit_margin", "votes"):
        expected_counts, _ = np.histogram(features[name].dropna(), "fd")
        assert bin_counts[name].to_dict() == {
            bin_no: n for bin_no, n in enumerate(expected_counts) if n
        }
    gaps = (
        features.critic_reviews / (10 * features.critic_reviews.max()) - features.rating
    ).abs()
    expected = (gaps.count(), features.critic_reviews.max(), gaps.mean())
    assert tuple(
        exploration.critic_rating_gap(spark, data_dir).first()
    ) == pytest.approx(expected)


def test_feature_report_matches_feature_job_output(spark, tiny_dir, tmp_path):
    points = (
        exploration.report_feature_tables(spark, tiny_dir, str(tmp_path))
        .toPandas()
        .sort_values("point_no")
    )
    encoded, selected, normalized = (
        read_pandas(tmp_path, name) for name in ("encoded", "selected", "normalized")
    )
    charts = dict(list(points.groupby("chart")))
    numeric_columns = set(selected.columns) - {"row_id", "title_id"}
    assert (
        charts["histogram"].groupby("column_name").y.sum().to_dict()
        == selected[list(numeric_columns)].count().to_dict()
    )
    assert set(charts["density"].column_name) == numeric_columns - {
        "rating",
        "gross_worldwide",
    }
    for name, curve in charts["density"].groupby("column_name"):
        np.testing.assert_allclose(
            curve.y, _compute_gaussian_kde(*[normalized[name].dropna()] * 2), atol=1e-9
        )
    complete_rows = encoded.drop(columns=["row_id", "title_id"]).dropna()
    assert (
        charts["elbow"].point_no.tolist() == list(range(1, 11))
        and charts["elbow"].inertia.is_monotonic_decreasing
    )
    assert charts["elbow"].inertia.iloc[0] == pytest.approx(
        complete_rows.var(ddof=0).sum() * len(complete_rows)
    )
    assert read_pandas(tmp_path, "titles_per_year").n_rows.sum() == len(selected)
