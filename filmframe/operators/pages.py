"""Derive fetch state from stored page metadata. This module never reads the ``html`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    struct,
    substring_index,
    when,
)

from filmframe.functions.text import join_list

# The four page kinds that make up a title's record, mapped to their last URL path segment.
URL_SUFFIXES = {
    "main": "",
    "credits": "fullcredits",
    "technical": "technical",
    "guide": "parentalguide",
}
PAGE_KINDS = tuple(URL_SUFFIXES)
CURRENT_PAGE_COLUMNS = tuple(f"{kind}_page_id" for kind in PAGE_KINDS)

NO_ANSWER = "no_answer"
NOT_REQUESTED = "not_requested"


def is_successful_fetch() -> Column:
    """Return whether a fetch succeeded. Error pages may contain stale fields and are never parsed."""
    return col("status") == 200


def has_response() -> Column:
    """Return whether a fetch received an HTTP response, including an error response."""
    return col("status").isNotNull()


def filter_by_kind(pages: DataFrame, *kinds: str) -> DataFrame:
    """Filter pages to the given kinds (all four by default) and add a ``kind`` column."""
    kind_by_suffix = {URL_SUFFIXES[kind]: kind for kind in kinds or PAGE_KINDS}
    suffix = substring_index("url", "/", -1)
    return (
        pages.filter(suffix.isin(*kind_by_suffix))
        .withColumn("kind", suffix)
        .replace(kind_by_suffix, subset="kind")
    )


def get_title_fetch_state(pages: DataFrame) -> DataFrame:
    """Return one row per title with its current page of each kind, fetch counts and missing page kinds.

    The current page is the successful fetch with the latest ``fetched_at``, so later failures and
    late-arriving older fetches do not replace it. A kind is missing until one of its fetches gets a
    response; ``lacking_kinds`` and ``reason`` are null for a title that is ready to be assembled.
    Every column is a plain aggregate, so heavily fetched titles are partially aggregated before the shuffle.
    """
    fetches = (
        filter_by_kind(pages)
        .select("page_id", "title_id", "kind", "fetched_at", "status")
        .distinct()
    )
    current_page_ids = []
    is_missing = {}
    no_response_flags = []
    for kind, column in zip(PAGE_KINDS, CURRENT_PAGE_COLUMNS, strict=True):
        is_kind = col("kind") == kind
        latest_success = F.max(
            when(is_kind & is_successful_fetch(), struct("fetched_at", "page_id"))
        )
        current_page_ids.append(latest_success["page_id"].alias(column))
        is_missing[kind] = ~bool_or(is_kind & has_response())
        no_response_flags.append(is_missing[kind] & bool_or(is_kind))
    reason = when(greatest(*no_response_flags), NO_ANSWER).when(
        greatest(*is_missing.values()), NOT_REQUESTED
    )
    return fetches.groupBy("title_id").agg(
        *current_page_ids,
        count("*").alias("n_fetches"),
        count_if(is_successful_fetch()).alias("n_good"),
        reason.alias("reason"),
        join_list(
            array(*(when(is_missing[kind], kind) for kind in sorted(is_missing)))
        ).alias("lacking_kinds"),
        count_if(~has_response()).alias("n_unanswered"),
        F.max("page_id").alias("last_page_id"),
    )


def with_fetch_state(titles: DataFrame, fetch_state: DataFrame) -> DataFrame:
    """Add the current page ids, ``reason`` and ``lacking_kinds`` to distinct titles, including unfetched ones."""
    never_fetched = col("n_fetches").isNull()
    return titles.join(fetch_state, "title_id", "left").select(
        *titles.columns,
        *CURRENT_PAGE_COLUMNS,
        when(never_fetched, NOT_REQUESTED).otherwise(col("reason")).alias("reason"),
        when(never_fetched, "|".join(sorted(PAGE_KINDS)))
        .otherwise(col("lacking_kinds"))
        .alias("lacking_kinds"),
    )
