"""File source and idempotent sink shared by the streaming jobs."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from filmframe.runtime import session_defaults, create_small_df
from filmframe.sources.files import has_committed_files, read_text, write_bytes

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def initial_state_path(output_dir: str, job_name: str) -> str:
    """Return the path to a job's copy of the static rows used to initialize its state."""
    return f"{output_dir}/_seeds/{job_name}"


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    job_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in ``output_dir``.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped. Otherwise, it processes the
    available data and stops. State is stored off-heap in RocksDB unless the session configures another provider.

    A new checkpoint restarts batch IDs at 0, which the sink tables would treat as replays. The query ID is
    therefore stored alongside the tables, and starting without that query's checkpoint raises an error.
    """
    checkpoint_dir = f"{output_dir}/_checkpoints/{job_name}"
    query_id_path = f"{output_dir}/_query_ids/{job_name}"
    saved_query_id = read_text(spark, query_id_path)
    metadata = read_text(spark, f"{checkpoint_dir}/metadata")
    if saved_query_id and saved_query_id != json.loads(metadata or "{}").get("id"):
        raise RuntimeError(
            f"{checkpoint_dir} did not write these tables; restore the old one or use a new folder"
        )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with session_defaults(spark, _STATE_SETTINGS):
        query = triggered_writer.option("checkpointLocation", checkpoint_dir).start()
    if not saved_query_id:
        write_bytes(spark, query_id_path, str(query.id).encode())
    return query


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one partition per micro-batch.

    Spark may replay a batch after a failure. The replay overwrites that batch's partition, which
    gives exactly-once semantics.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return (
            self._load(self.path)
            if has_committed_files(self.spark, self.path)
            else create_small_df(self.spark, [], self.schema)
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch to its partition and return a DataFrame that reads the written files."""
        partition_path = f"{self.path}/batch_id={batch_id}"
        df.select(*self.schema.names).write.mode("overwrite").parquet(partition_path)
        return self._load(partition_path)

    def _load(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
