"""Keyed state for streaming jobs, so that a micro-batch never has to read the job's history.

A *flag* is a per-key boolean that rows can set but never reset, such as "has a record" or "its credits page
has a response". The flags are a streaming aggregation in the state store: each batch is reduced to one row
per key before the shuffle, and only those keys are looked up. Static tables are loaded once, as
*initial state* rows that are unioned with the input stream.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, struct, when

from filmframe.sources.files import exists, files_digest, touch


def with_initial_state(
    stream_df: DataFrame, initial_state: DataFrame, initial_state_dir: str
) -> DataFrame:
    """Add the static ``initial_state`` rows to the next batch of ``stream_df``. Missing columns are null.

    The rows are staged in ``initial_state_dir``, which the checkpoint tracks like any other source. A restart
    stages them again only if their source files have changed, or if they are not backed by files.
    """
    spark = initial_state.sparkSession
    input_files = [unquote(uri) for uri in initial_state.inputFiles()]
    marker_path = f"{initial_state_dir}/copied/{files_digest(spark, input_files)}"
    if not input_files or not exists(spark, marker_path):
        initial_state.write.mode("append").parquet(f"{initial_state_dir}/rows")
        touch(spark, marker_path)
    initial_state_stream = spark.readStream.schema(initial_state.schema).parquet(
        f"{initial_state_dir}/rows"
    )
    return stream_df.unionByName(initial_state_stream, allowMissingColumns=True)


def track_state_by_key(
    df: DataFrame, key: str, flags: Mapping[str, Column], *aggregates: Column
) -> DataFrame:
    """Return one row per key in each batch, with running ``aggregates`` and two flag structs. Use in update mode.

    ``before`` holds the values of ``flags`` before the batch, and ``after`` their values once it is applied.

    Each flag stores the min and max timestamp of the batches that set it, and is new if both equal the current
    batch's. Spark logs that timestamp, so a replay sees the same value, and clocks need not agree across restarts.
    """
    batch_time = current_timestamp()
    time_aggregates = []
    before = []
    after = []
    for name, condition in flags.items():
        set_at = when(condition, col("_batch_time"))
        first_set_at = col(f"_first_{name}")
        last_set_at = col(f"_last_{name}")
        time_aggregates += [
            F.min(set_at).alias(f"_first_{name}"),
            F.max(set_at).alias(f"_last_{name}"),
        ]
        before.append(
            (
                isnotnull(first_set_at)
                & ((first_set_at != batch_time) | (last_set_at != batch_time))
            ).alias(name)
        )
        after.append(isnotnull(first_set_at).alias(name))
    state = (
        df.withColumn("_batch_time", batch_time)
        .groupBy(key)
        .agg(*aggregates, *time_aggregates)
    )
    output_columns = state.columns[: 1 + len(aggregates)]
    return state.select(
        *output_columns, struct(*before).alias("before"), struct(*after).alias("after")
    )
