"""Streaming job that cleans raw records as they are appended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnull, lit, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from filmframe.operators.imputation import FillValues
from filmframe.operators.records import (
    deduplicate_records,
    parse_raw_rows,
    with_completeness,
)
from filmframe.plans.cleaning import COMPLETE, IMPUTED, with_outcomes
from filmframe.runtime import run_concurrently, materialize
from filmframe.schemas import (
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    TEXT_COLUMNS,
    TITLES_CLEAN_SCHEMA,
)
from filmframe.sources.tables import table_path
from filmframe.streaming.batches import BatchTable, start
from filmframe.streaming.memory import track_state_by_key


class CleaningStream:
    """Parses and imputes new raw records, then appends them to the ``complete`` or ``imputed`` table.

    Rows are expected in ``row_id`` order. Records are deduplicated across batches; the state
    store holds only the SHA-256 fingerprint of each record.
    Spark's streaming ``dropDuplicates`` would keep an arbitrary duplicate within a batch, not the first.
    """

    def __init__(self, spark: SparkSession, output_dir: str, fill_values: FillValues):
        """Initialize the job with pre-fitted ``fill_values``, so imputation is independent of batch boundaries."""
        self._output_dir = output_dir
        self._fills = fill_values
        self.complete = BatchTable(
            spark, table_path(output_dir, "complete"), TITLES_CLEAN_SCHEMA
        )
        self.imputed = BatchTable(
            spark, table_path(output_dir, "imputed"), TITLES_CLEAN_SCHEMA
        )

    @classmethod
    def filling_from(cls, catalog_df: DataFrame, output_dir: str) -> CleaningStream:
        """Create a job that imputes missing values with the means and modes of a typed catalog."""
        return cls(
            catalog_df.sparkSession,
            output_dir,
            FillValues.fit(catalog_df, NUMERIC_COLUMNS, TEXT_COLUMNS),
        )

    def records(self) -> DataFrame:
        """Return the records written to both tables so far, with an ``outcome`` column."""
        return with_outcomes(
            {COMPLETE: self.complete.read(), IMPUTED: self.imputed.read()}
        )

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw rows."""
        state_df = track_state_by_key(
            raw_df.select(_record_fingerprint()), "fingerprint", {"seen": lit(True)}
        )
        new_fingerprints_df = state_df.filter(~col("before.seen")).select("fingerprint")
        writer = raw_df.unionByName(
            new_fingerprints_df, allowMissingColumns=True
        ).writeStream.outputMode("update")
        return start(
            raw_df.sparkSession,
            writer.foreachBatch(self._write_batch),
            self._output_dir,
            "cleaning",
            interval,
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Clean and write a micro-batch. ``batch_df`` is the union of incoming rows and first-seen fingerprints."""
        batch_df = materialize(batch_df)
        records_df = deduplicate_records(batch_df.filter(isnull("fingerprint"))).select(
            "*", _record_fingerprint()
        )
        new_records_df = records_df.join(
            batch_df.select("fingerprint").dropna(), "fingerprint"
        )
        cleaned_df = self._fills.transform(
            materialize(with_completeness(parse_raw_rows(new_records_df)))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.complete.write(
                cleaned_df.filter(col("is_complete")), batch_id
            ),
            lambda: self.imputed.write(
                cleaned_df.filter(~col("is_complete")), batch_id
            ),
        )


def _record_fingerprint() -> Column:
    """Hash the raw columns with SHA-256. JSON encoding keeps column boundaries and nulls unambiguous."""
    return unhex(sha2(to_json(array(*RAW_COLUMNS)), 256)).alias("fingerprint")
