"""Check that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from filmframe.queries import (
    cleaning,
    cleaning_sql,
    clustering,
    clustering_sql,
    collection,
    collection_sql,
    deliveries,
    deliveries_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
)
from tests.support import assert_matches_sql

CASES = [
    (collection.extract_listing_ids, collection_sql.LINKED_TITLES_SQL),
    (collection.current_title_pages, collection_sql.CURRENT_PAGES_SQL),
    (collection.quarantine_failed_titles, collection_sql.FAILED_TITLES_SQL),
    (collection.remaining_title_ids, collection_sql.REMAINING_TITLES_SQL),
    (collection.next_fetch_batch, collection_sql.NEXT_BATCH_SQL),
    (collection.ingest_progress, collection_sql.PROGRESS_SQL),
    (collection.discover_title_ids, collection_sql.DISCOVERED_TITLES_SQL),
    (deliveries.validate_raw_exports, deliveries_sql.FILE_REPORT_SQL),
    (deliveries.load_raw_exports, deliveries_sql.DELIVERED_RECORDS_SQL),
    (deliveries.append_raw_exports, deliveries_sql.MERGED_FOLDER_SQL),
    (deliveries.upsert_current_titles, deliveries_sql.CURRENT_TITLES_SQL),
    (deliveries.snapshot_catalog_csv, deliveries_sql.CATALOG_SNAPSHOT_SQL),
    (cleaning.infer_column_types, cleaning_sql.COLUMN_TYPES_SQL),
    (cleaning.dedupe_raw_titles, cleaning_sql.DISTINCT_ROWS_SQL),
    (cleaning.null_missing_flags, cleaning_sql.NULLED_FLAGS_SQL),
    (cleaning.parse_durations, cleaning_sql.DURATIONS_SQL),
    (cleaning.parse_money_profit, cleaning_sql.MONEY_SQL),
    (cleaning.split_release_dates, cleaning_sql.RELEASES_SQL),
    (cleaning.coerce_numeric_text, cleaning_sql.COERCED_NUMBERS_SQL),
    (cleaning.flatten_parental_guide, cleaning_sql.GUIDE_COLUMNS_SQL),
    (cleaning.unpack_title_lists, cleaning_sql.LIST_TOKENS_SQL),
    (cleaning.type_raw_titles, cleaning_sql.TYPED_RECORDS_SQL),
    (cleaning.sigma_outliers, cleaning_sql.OUTLIERS_SQL),
    (cleaning.impute_mean, cleaning_sql.MEAN_IMPUTED_SQL),
    (cleaning.impute_mode, cleaning_sql.MODE_IMPUTED_SQL),
    (cleaning.impute_by_batch, cleaning_sql.BATCH_IMPUTED_SQL),
    (cleaning.new_category_values, cleaning_sql.NEW_VALUES_SQL),
    (cleaning.clean_genre_counts, cleaning_sql.CLEAN_GENRE_COUNTS_SQL),
    (cleaning.imputation_audit, cleaning_sql.AUDIT_DENSITY_SQL),
    (exploration.explore_catalog, exploration_sql.COLUMN_PROFILE_SQL),
    (exploration.genre_counts, exploration_sql.GENRE_COUNTS_SQL),
    (exploration.frequent_genre_titles, exploration_sql.FREQUENT_GENRE_TITLES_SQL),
    (exploration.titles_per_year, exploration_sql.TITLES_PER_YEAR_SQL),
    (exploration.filming_country_counts, exploration_sql.FILMING_COUNTRIES_SQL),
    (exploration.correlation_matrix, exploration_sql.CORRELATIONS_SQL),
    (exploration.pairwise_regression, exploration_sql.REGRESSION_LINES_SQL),
    (exploration.feature_histograms, exploration_sql.HISTOGRAMS_SQL),
    (exploration.critic_rating_gap, exploration_sql.CRITIC_GAP_SQL),
    (features.label_dictionary, features_sql.DICTIONARY_SQL),
    (features.encode_catalog, features_sql.ENCODED_CATALOG_SQL),
    (features.encode_new_titles, features_sql.ENCODED_NEW_TITLES_SQL),
    (features.top_vocabulary, features_sql.TOP_TOKENS_SQL),
    (features.multi_hot_encode, features_sql.INDICATORS_SQL),
    (features.multi_hot_decode, features_sql.DECODED_INDICATORS_SQL),
    (features.minmax_scale, features_sql.MINMAX_SCALED_SQL),
    (features.robust_scale, features_sql.ROBUST_SCALED_SQL),
    (clustering.genre_binarize, clustering_sql.GENRE_VECTORS_SQL),
    (clustering.genre_dbscan_grid, clustering_sql.DENSITY_CLUSTERS_SQL),
    (clustering.genre_dbscan_wide, clustering_sql.WIDE_DENSITY_CLUSTERS_SQL),
]
parametrize_sql_cases = pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_sql_cases
def test_query_matches_sql_on_sample_data(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@parametrize_sql_cases
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
