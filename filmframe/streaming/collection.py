"""Streaming jobs that incrementally extend the crawl frontier and the raw records.

Both jobs expect pages in ``page_id`` order. Per-title state never expires, so a title is completed
regardless of the delay between its pages, and each micro-batch reads only its own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from filmframe.operators.assembly import as_raw_records, parsed_parts, part_fields
from filmframe.operators.frontier import linked_ids
from filmframe.operators.pages import (
    PAGE_KINDS,
    has_response,
    is_successful_fetch,
    filter_by_kind,
)
from filmframe.operators.ranking import get_max_id, with_row_number
from filmframe.runtime import materialize
from filmframe.schemas import RAW_RECORD_SCHEMA
from filmframe.sources.files import read_text, write_bytes
from filmframe.sources.tables import table_path
from filmframe.streaming.batches import BatchTable, initial_state_path, start
from filmframe.streaming.memory import track_state_by_key, with_initial_state


def track_title_state(
    responses: DataFrame,
    frontier: DataFrame,
    raw: DataFrame,
    initial_state_dir: str,
    *aggregates: Column,
) -> DataFrame:
    """Track per-title flags: ``listed`` (in ``frontier``), ``done`` (in ``raw``) and a response flag per page kind."""
    initial_state = frontier.select("title_id", lit("listed").alias("kind")).union(
        raw.select("title_id", lit("done"))
    )
    flags = {name: col("kind") == name for name in ("listed", "done", *PAGE_KINDS)}
    return track_state_by_key(
        with_initial_state(responses, initial_state, initial_state_dir),
        "title_id",
        flags,
        *aggregates,
    )


def collection_state(flags: Column) -> Column:
    """Map the flags from :func:`track_title_state` to done, ready, partial or waiting, or to null if not listed."""
    response_flags = [flags[kind] for kind in PAGE_KINDS]
    pending_state = (
        when(least(*response_flags), "ready")
        .when(greatest(*response_flags), "partial")
        .otherwise("waiting")
    )
    return when(flags["listed"], when(flags["done"], "done").otherwise(pending_state))


class FrontierStream:
    """Appends titles newly discovered in incoming listing pages to ``discovered_titles``."""

    def __init__(self, spark: SparkSession, output_dir: str, frontier: DataFrame):
        """``frontier`` holds the known titles. New titles are numbered after its highest ``seq``."""
        self._output_dir = output_dir
        self._frontier = frontier
        schema = StructType.fromDDL(
            "seq bigint, title_id string, page_id bigint, link_no int"
        )
        self.discovered = BatchTable(
            spark, table_path(output_dir, "discovered_titles"), schema
        )

    def start(self, listings: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of listing pages."""
        links = listings.filter(is_successful_fetch()).select(
            "page_id", posexplode(linked_ids()).alias("place", "title_id")
        )
        title_state = track_state_by_key(
            with_initial_state(
                links,
                self._frontier.select("title_id", "seq"),
                initial_state_path(self._output_dir, "frontier"),
            ),
            "title_id",
            {"listed": isnull("place"), "linked": isnotnull("place")},
            F.min(struct("page_id", (col("place") + 1).alias("link_no"))).alias(
                "first_link"
            ),
            F.max("seq").alias("seq"),
        )
        listed_or_new = title_state.filter(col("after.listed") | ~col("before.linked"))
        changes = listed_or_new.select(
            "title_id", "after.listed", "seq", "first_link.*"
        )
        writer = changes.writeStream.outputMode("update").foreachBatch(
            self._write_batch
        )
        return start(
            listings.sparkSession, writer, self._output_dir, "frontier", interval
        )

    def _write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Number and write new titles. The last ``seq`` is saved per batch, so a replay starts from the same value."""
        spark = changes.sparkSession
        changes = materialize(changes)
        last_seq_dir = f"{self._output_dir}/_last_seq"
        last_seq = max(
            int(read_text(spark, f"{last_seq_dir}/{batch_id - 1}")) if batch_id else 0,
            get_max_id(changes, "seq"),
        )
        new_titles = changes.filter(~col("listed")).drop("seq")
        numbered_titles = with_row_number(
            new_titles, ["page_id", "link_no"], "seq", start=last_seq + 1
        )
        last_seq += self.discovered.write(numbered_titles, batch_id).count()
        write_bytes(spark, f"{last_seq_dir}/{batch_id}", str(last_seq).encode())


class TitleStream:
    """Appends a pending title's raw record to ``streamed_titles`` once all four page kinds have a response.

    The first response of each kind is used. Pages are parsed before the shuffle, so the state holds only
    extracted fields and no HTML is shuffled.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, frontier: DataFrame, raw: DataFrame
    ):
        """A title is pending if it is in ``frontier`` but not in ``raw``."""
        self._output_dir = output_dir
        self._frontier = frontier
        self._raw = raw
        schema = StructType(
            [*RAW_RECORD_SCHEMA.fields, StructField("completed_page_id", LongType())]
        )
        self.records = BatchTable(
            spark, table_path(output_dir, "streamed_titles"), schema
        )

    def start(self, pages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of title pages."""

        def aggregate_first_part(kind: str) -> Column:
            # A done title's initial row has a null page id and sorts first, which keeps its fields out of the state.
            part = when(
                col("kind").isin(kind, "done"), struct("page_id", *part_fields(kind))
            )
            return F.min(part).alias(kind)

        parts = parsed_parts(filter_by_kind(pages).filter(has_response()))
        initial_state_dir = initial_state_path(self._output_dir, "titles")
        title_state = track_title_state(
            parts,
            self._frontier,
            self._raw,
            initial_state_dir,
            *map(aggregate_first_part, PAGE_KINDS),
        )
        was_ready, is_ready = (
            collection_state(col(flags_col)).eqNullSafe("ready")
            for flags_col in ("before", "after")
        )
        completed_titles = title_state.filter(is_ready & ~was_ready).select(
            "title_id",
            *(f"{kind}.{name}" for kind in PAGE_KINDS for name in part_fields(kind)),
            greatest(*(f"{kind}.page_id" for kind in PAGE_KINDS)).alias(
                "completed_page_id"
            ),
        )
        writer = as_raw_records(
            completed_titles, "completed_page_id"
        ).writeStream.outputMode("update")
        return start(
            pages.sparkSession,
            writer.foreachBatch(self.records.write),
            self._output_dir,
            "titles",
            interval,
        )
