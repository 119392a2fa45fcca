"""Streaming jobs that track each title's latest ratings and collection progress.

Both jobs are streaming aggregations that are insensitive to row order and duplicates. They set no
watermark, because late pages must never be dropped; their state is one small row per title, in RocksDB.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from filmframe.operators.extraction import RATING_EXTRACTOR, extract_fields
from filmframe.operators.pages import has_response, is_successful_fetch, filter_by_kind
from filmframe.runtime import create_small_df
from filmframe.sources.keyed_table import KeyedTable
from filmframe.streaming.batches import initial_state_path, start
from filmframe.streaming.collection import collection_state, track_title_state

PROGRESS_STATES = ("done", "ready", "partial", "waiting")
_RATINGS_SCHEMA = "title_id string, page_id bigint, rating double, votes bigint, popularity bigint, popularity_delta bigint"


class LatestRatingsStream:
    """Upserts each title's latest rating, votes and popularity into ``latest_ratings``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._output_dir = output_dir
        self.ratings = KeyedTable(
            spark,
            f"{output_dir}/latest_ratings",
            StructType.fromDDL(_RATINGS_SCHEMA),
            "title_id",
        )

    def start(self, pages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of title pages. Uses only successfully fetched main pages with a rating."""
        rated_pages = extract_fields(
            filter_by_kind(pages, "main").filter(is_successful_fetch()),
            RATING_EXTRACTOR,
        ).dropna(subset="rating")
        latest_rating = F.max(
            struct("fetched_at", *self.ratings.schema.names[1:])
        ).alias("newest")
        changes = (
            rated_pages.groupBy("title_id")
            .agg(latest_rating)
            .select("title_id", "newest.*")
        )
        writer = changes.writeStream.outputMode("update").foreachBatch(
            self._write_batch
        )
        return start(
            pages.sparkSession, writer, self._output_dir, "latest_ratings", interval
        )

    def _write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the batch. A replayed batch must still be evaluated so that Spark updates its state store."""
        if not self.ratings.upsert(changes, batch_id):
            changes.write.format("noop").mode("overwrite").save()


class ProgressStream:
    """Publishes, after each batch, how many frontier titles are in each of :data:`PROGRESS_STATES`."""

    def __init__(
        self, spark: SparkSession, output_dir: str, frontier: DataFrame, raw: DataFrame
    ):
        """Titles in ``raw`` are done. Others are ready, partial or waiting if all, some or no page kinds have a response."""
        self._output_dir = output_dir
        self._frontier = frontier
        self._raw = raw
        schema = StructType.fromDDL("state string, n_titles bigint")
        self.counts = KeyedTable(
            spark, f"{output_dir}/progress_counts", schema, "state", snapshot_every=1
        )

    def start(self, pages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of title pages."""
        responses = (
            filter_by_kind(pages).filter(has_response()).select("title_id", "kind")
        )
        title_state = track_title_state(
            responses,
            self._frontier,
            self._raw,
            initial_state_path(self._output_dir, "progress"),
        )
        transitions = title_state.select(
            *(
                collection_state(col(flags_col)).alias(flags_col)
                for flags_col in ("before", "after")
            )
        )
        writer = transitions.writeStream.outputMode("update").foreachBatch(
            self._write_batch
        )
        return start(pages.sparkSession, writer, self._output_dir, "progress", interval)

    def _write_batch(self, transitions: DataFrame, batch_id: int) -> None:
        """Apply the batch's state transitions to the counts. Initial titles transition from null; replays are ignored."""
        counts = Counter(dict(self.counts.read().collect()))
        for old_state, new_state, n_titles in (
            transitions.groupBy("before", "after").count().collect()
        ):
            counts[old_state] -= n_titles
            counts[new_state] += n_titles
        rows = [(state, counts[state]) for state in PROGRESS_STATES]
        self.counts.upsert(
            create_small_df(self.counts.spark, rows, self.counts.schema), batch_id
        )
