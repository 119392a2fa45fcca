"""Tests that reports return all their rows and jobs complete when the input tables are empty."""

import pytest

from filmframe.queries import cleaning, clustering, collection, exploration, features


@pytest.mark.parametrize(
    ("query", "n_rows", "last_values"),
    [
        (collection.ingest_progress, 1, (0, 0, 0, 0)),
        (cleaning.infer_column_types, 27, (0, 0, 0, 0, "string", False)),
        (exploration.explore_catalog, 40, (0, 0, 0, 0, None, None, None)),
        (exploration.correlation_matrix, 121, (0, None)),
        (exploration.pairwise_regression, 72, (0, None, None)),
        (exploration.critic_rating_gap, 1, (0, None, None)),
        (features.vif_report, 9, (0, None)),
        (features.vif_select, 9, (True, None, None)),
    ],
)
def test_report_returns_all_rows_for_empty_input(
    spark, empty_dir, query, n_rows, last_values
):
    assert [row[-len(last_values) :] for row in query(spark, empty_dir).collect()] == [
        last_values
    ] * n_rows


@pytest.mark.parametrize(
    "query",
    [
        collection.discover_title_ids,
        collection.repair_raw_records,
        collection.audit_page_extraction,
        cleaning.clean_titles,
        features.build_feature_tables,
        clustering.genre_clusters,
        clustering.genre_dbscan_wide,
        clustering.kmeans_elbow,
    ],
)
def test_job_returns_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
