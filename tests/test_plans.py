"""Regression tests for physical plan properties that matter on large tables."""

import re

import pytest

from filmframe.queries import cleaning, collection, deliveries, exploration, features
from tests.support import get_physical_plan


def _count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def _get_scanned_columns(plan):
    return {
        name
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "query",
    [
        cleaning.null_missing_flags,
        cleaning.parse_durations,
        cleaning.parse_money_profit,
        cleaning.split_release_dates,
        cleaning.coerce_numeric_text,
        cleaning.flatten_parental_guide,
        cleaning.unpack_title_lists,
        exploration.frequent_genre_titles,
        features.minmax_scale,
        features.robust_scale,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, tiny_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(query(spark, tiny_dir))
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            collection.current_title_pages,
            {"page_id", "title_id", "url", "fetched_at", "status"},
        ),
        (collection.remaining_title_ids, {"seq", "title_id"}),
        (
            deliveries.validate_raw_exports,
            {"file_name", "line_no", "charset", "line_bytes"},
        ),
        (exploration.titles_per_year, {"title_id", "year"}),
        (exploration.filming_country_counts, {"filming_locations"}),
    ],
)
def test_scans_prune_unused_columns(spark, tiny_dir, query, columns):
    assert _get_scanned_columns(get_physical_plan(query(spark, tiny_dir))) == columns


@pytest.mark.parametrize(
    "query", [collection.extract_parental_guide, collection.extract_listing_ids]
)
def test_page_is_parsed_once(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert (
        _count_plan_nodes(plan, "ArrowEvalPython"),
        _count_plan_nodes(plan, "BatchEvalPython"),
    ) == (1, 0)


def test_parental_guide_is_parsed_once(spark, tiny_dir):
    assert (
        get_physical_plan(cleaning.new_category_values(spark, tiny_dir)).count(
            "from_json"
        )
        == 1
    )


def test_next_fetch_batch_uses_one_shuffle_and_no_join(spark, tiny_dir):
    plan = get_physical_plan(collection.next_fetch_batch(spark, tiny_dir))
    assert (
        _count_plan_nodes(plan, "Exchange"),
        _count_plan_nodes(plan, "TakeOrderedAndProject"),
        "Join" in plan,
    ) == (1, 1, False)


def test_top_vocabulary_applies_partial_group_limit_before_shuffle(spark, tiny_dir):
    assert "row_number(), 200, Partial" in get_physical_plan(
        features.top_vocabulary(spark, tiny_dir)
    )


def test_small_dictionaries_reuse_broadcast_and_avoid_shuffles(spark, tiny_dir):
    encoded_df = features.encode_catalog(spark, tiny_dir)
    encoded_df.collect()
    plan = get_physical_plan(encoded_df)
    assert (
        _count_plan_nodes(plan, "Exchange") == 0
        and _count_plan_nodes(plan, "ReusedExchange") >= 8
    )
