"""Queries over stored pages and the crawl frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from filmframe.operators import extraction
from filmframe.operators.assembly import assemble_records
from filmframe.operators.frontier import (
    linked_titles,
    progress_counts,
    remaining_titles,
)
from filmframe.operators.pages import CURRENT_PAGE_COLUMNS, get_title_fetch_state
from filmframe.operators.ranking import top_n_rows
from filmframe.plans.collection import (
    FRONTIER,
    RAW,
    collect_titles,
    extend_frontier,
    open_state_table,
)
from filmframe.plans.page_audit import write_page_audit
from filmframe.plans.repair import repair_records
from filmframe.runtime import materialize, new_scratch_path
from filmframe.sources.tables import read_input, write_table


def _extract(
    spark: SparkSession, data_dir: str, extractor: extraction.Extractor
) -> DataFrame:
    return extraction.extract_pages(
        read_input(spark, data_dir, "title_pages"), extractor
    )


def extract_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the directors, writers and cast from each credits page, in page order."""
    return _extract(spark, data_dir, extraction.CREW)


def extract_technical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the runtime, sound mixes and color from each technical page."""
    return _extract(spark, data_dir, extraction.TECHNICAL_EXTRACTOR)


def extract_parental_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the severity, agreeing votes and total votes for the five categories on each parental guide page."""
    return _extract(spark, data_dir, extraction.GUIDE_EXTRACTOR)


def extract_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the genres and badge fields (type, year, certificate and duration) from each main page."""
    return _extract(spark, data_dir, extraction.BASIC_EXTRACTOR)


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release date, countries, languages, companies and filming locations from each main page."""
    return _extract(spark, data_dir, extraction.DETAILS_EXTRACTOR)


def extract_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the budget and worldwide gross from each main page as unparsed text."""
    return _extract(spark, data_dir, extraction.BOX_OFFICE_EXTRACTOR)


def extract_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the watchlist count, critic review count and critic score from each main page."""
    return _extract(spark, data_dir, extraction.SCORES_EXTRACTOR)


def extract_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rating, votes, popularity rank and rank change from each main page as numbers."""
    return _extract(spark, data_dir, extraction.RATING_EXTRACTOR)


def extract_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title linked from the search listings, with its first occurrence and link counts."""
    return linked_titles(read_input(spark, data_dir, "listing_pages"))


def current_title_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source pages for each title's record: the latest successful fetch of each page type."""
    fetch_state = get_title_fetch_state(read_input(spark, data_dir, "title_pages"))
    return fetch_state.select("title_id", *CURRENT_PAGE_COLUMNS, "n_fetches", "n_good")


def quarantine_failed_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine titles with no HTTP response for at least one page type, so they can be retried."""
    fetch_state = get_title_fetch_state(read_input(spark, data_dir, "title_pages"))
    failed = fetch_state.filter(col("reason").isNotNull()).select(
        "title_id", "reason", "lacking_kinds", "n_unanswered", "last_page_id"
    )
    return write_table(
        failed, output_dir or new_scratch_path(spark, "collection"), "quarantine"
    )


def assemble_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a raw record for each title with responses for all four page types, even if already ingested.

    Use this to rebuild records from the stored pages, for example after a fix to the page layout.
    """
    pages = read_input(spark, data_dir, "title_pages")
    fetched_titles = (
        get_title_fetch_state(pages)
        .filter(isnull("reason"))
        .select("title_id", *CURRENT_PAGE_COLUMNS)
    )
    return assemble_records(materialize(fetched_titles), pages)


def remaining_title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frontier titles that have no raw record yet."""
    return remaining_titles(
        read_input(spark, data_dir, FRONTIER), read_input(spark, data_dir, RAW)
    )


def next_fetch_batch(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Return the next ``size`` titles to fetch, in discovery order."""
    return top_n_rows(
        remaining_title_ids(spark, data_dir), ["first_seq"], size, "queue_no"
    )


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles that are discovered, ingested, pending, and ingested but missing from the frontier."""
    return progress_counts(
        read_input(spark, data_dir, FRONTIER), read_input(spark, data_dir, RAW)
    )


def discover_title_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly discovered titles to the frontier and return them in discovery order."""
    frontier = open_state_table(
        spark, data_dir, output_dir or new_scratch_path(spark, "collection"), FRONTIER
    )
    return extend_frontier(frontier, read_input(spark, data_dir, "listing_pages"))


def ingest_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the collection job and return the raw records that it appended."""
    return collect_titles(
        spark, data_dir, output_dir or new_scratch_path(spark, "collection")
    ).appended.drop("row_id")


def resume_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, quota: int = 100
) -> DataFrame:
    """Ingest up to ``quota`` titles, resume from the saved state, and report the outcome for each pending title.

    The result shows which of the two runs appended each title, its current record count and its rating.
    """
    output_dir = output_dir or new_scratch_path(spark, "collection")
    pending = remaining_title_ids(spark, data_dir)
    first_batch = collect_titles(
        spark, data_dir, output_dir, quota=quota, discover=False
    ).appended
    second_batch = collect_titles(spark, data_dir, output_dir, discover=False).appended
    appended = first_batch.withColumn("run_no", lit(1)).union(
        second_batch.withColumn("run_no", lit(2))
    )
    record_counts = (
        read_input(spark, output_dir, RAW)
        .groupBy("title_id")
        .agg(count("*").alias("n_records"))
    )
    return (
        pending.join(appended, "title_id", "left")
        .join(record_counts, "title_id", "left")
        .select(
            "title_id",
            "first_seq",
            "run_no",
            coalesce("n_records", lit(0)).alias("n_records"),
            "rating",
        )
    )


def repair_raw_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing raw values from the stored pages and return the repaired table with missing-value counts."""
    raw, pages = (read_input(spark, data_dir, name) for name in (RAW, "title_pages"))
    tables = repair_records(raw, pages, output_dir or new_scratch_path(spark, "repair"))
    return tables[RAW].join(tables["repairs"], "row_id")


def audit_page_extraction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the fetch attempts, successful fetches and extracted values per day and field."""
    pages = read_input(spark, data_dir, "title_pages")
    return write_page_audit(pages, output_dir or new_scratch_path(spark, "page_audit"))[
        "extraction_report"
    ]
