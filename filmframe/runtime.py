"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmframe.sources.files import remove

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_MAX_COMPILED_BYTES = "8000"
# Maximum number of independent actions, such as grid search fits, to run concurrently.
CONCURRENCY_SETTING = "spark.filmframe.concurrentJobs"
DEFAULT_CONCURRENCY = "10"
_MAX_ROWS_PER_FIT_TASK = 500_000
_SEARCH_TASKS = 5
_MAX_ROWS_PER_SEARCH_TASK = 1_000_000
# Directories of the innermost scratch space, keyed by thread ID. Unlike thread-local storage, this can be pickled with a task.
_scratch_dirs: dict[int, list[str]] = {}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Executors hold several copies of each Arrow batch, and rows with HTML or long text are large.
    ARROW_BATCH_BYTES_KEY: "10m",
    # Capturing a Python call site for each expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("filmframe").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the settings that are not already set on the session."""
    return session_settings(
        spark,
        {
            name: settings[name]
            for name in settings
            if spark.conf.get(name, None) is None
        },
    )


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit whole-stage codegen to methods small enough to JIT-compile.

    By default, Spark fuses a wide table's expressions into one method, even if it exceeds the JIT size limit.
    Run chained joins outside this context: losing whole-stage codegen costs them far more than the limit saves.
    """
    return session_defaults(spark, {METHOD_LIMIT_SETTING: _MAX_COMPILED_BYTES})


def limit_arrow_batches(spark: SparkSession) -> None:
    """Apply the Arrow batch size limit used by :func:`build_session`, unless one is already set.

    The setting is not restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SESSION_DEFAULTS[ARROW_BATCH_BYTES_KEY])


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="filmframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory and register it with the active scratch space, if any."""
    path = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scratch_dirs.get(threading.get_ident(), []).append(path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the paths this thread allocated with :func:`new_scratch_path` inside the context.

    Data that must outlive the context must be written before it exits, to a path allocated outside it.
    """
    thread_id = threading.get_ident()
    outer_paths, _scratch_dirs[thread_id] = _scratch_dirs.get(thread_id), []
    try:
        yield
    finally:
        scratch_paths = _scratch_dirs.pop(thread_id)
        if outer_paths is not None:
            _scratch_dirs[thread_id] = outer_paths
        for path in scratch_paths:
            remove(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def has_few_splits(df: DataFrame) -> bool:
    """Return whether ``df`` has too few input splits to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if n_splits <= 2 * parallelism:
        # A small Parquet file often has a single row group, so only one of its splits reads any data.
        n_splits = min(n_splits, len(df.inputFiles()) or n_splits)
    return n_splits < parallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive processing.

    A large table already has enough splits and is returned unchanged, without a shuffle.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_few_splits(df)
        else df
    )


def repartition_deterministically(
    df: DataFrame, n_rows: int, min_rows_per_task: int, for_search: bool = False
) -> DataFrame:
    """Repartition and sort by ``row_id`` alone, so that seeded training is reproducible on any cluster.

    Training runs hundreds of short jobs, so partition size grows with partition count up to a row limit.
    Hyperparameter search uses fewer, larger partitions: its concurrent fits already saturate the cores, each reads
    only about half of the rows, and every extra partition shuffles another set of statistics for all tree nodes.
    """
    n_partitions = max(
        math.sqrt(n_rows / min_rows_per_task), n_rows / _MAX_ROWS_PER_FIT_TASK, 1
    )
    if for_search:
        n_partitions = min(
            n_partitions, max(_SEARCH_TASKS, n_rows / _MAX_ROWS_PER_SEARCH_TASK)
        )
    return df.repartition(math.ceil(n_partitions), "row_id").sortWithinPartitions(
        "row_id"
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as per-column statistics.

    Arrow avoids starting a Python worker, and a single partition produces one ordered output file.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: float = math.inf,
) -> list[Result]:
    """Run an independent Spark action for each item concurrently, inheriting the caller's job group and tags."""
    n_threads = min(
        int(spark.conf.get(CONCURRENCY_SETTING, DEFAULT_CONCURRENCY)), max_workers
    )
    with ThreadPoolExecutor(max(int(n_threads), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument actions concurrently with :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
