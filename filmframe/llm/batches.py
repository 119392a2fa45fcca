"""Helpers for processing Arrow batches in size-bounded slices and for vectorized operations on ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Per-row overhead added to the text size, so slices of very short texts are also bounded.
_ROW_BYTES = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 10 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    cumulative = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - sizes[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already configured, since executors hold several copies of each batch."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on large rows, using small batches and releasing unused worker memory after each task."""
    _limit_arrow_batch_size(df.sparkSession)

    def run_task(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_task, schema)


def map_texts(
    text: Column | str,
    func: Callable[..., pa.Array],
    result_type: str,
    max_bytes: int,
    *extra_cols: Column | str,
) -> Column:
    """Apply ``func`` to a text column and any ``extra_cols``, about ``max_bytes`` of text at a time.

    Null texts are passed to ``func`` as empty strings.
    """
    _limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(result_type)
    def map_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *extra_arrays in batches if extra_cols else zip(batches):
            for row_slice in slice_texts(texts, max_bytes):
                yield func(
                    texts[row_slice].fill_null(""),
                    *(array[row_slice] for array in extra_arrays),
                )
        pa.default_memory_pool().release_unused()

    return map_slices(
        (col(text) if isinstance(text, str) else text).cast("string"), *extra_cols
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes. The array must not contain nulls."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, replacing invalid UTF-8 with U+FFFD. The array must not contain nulls."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``sizes[i]`` values that begin at ``starts[i]`` and increase by ``step``."""
    offsets = sizes_to_offsets(sizes) * step
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(0, offsets[-1], step)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(rows: pa.ListArray) -> np.ndarray:
    """Return the offsets of ``rows`` relative to ``rows.flatten()``."""
    offsets = rows.offsets.to_numpy()
    return offsets - offsets[0]


def concat_lists_by_row(sublists: pa.ListArray, rows: pa.ListArray) -> pa.ListArray:
    """Concatenate ``sublists``, one per element of ``rows.flatten()``, into a single list per row."""
    return make_list_array(
        list_offsets(sublists)[list_offsets(rows)], sublists.flatten()
    )


def merge_by_mask(mask: np.ndarray, if_true: pa.Array, if_false: pa.Array) -> pa.Array:
    """Recombine arrays split by ``mask``, taking rows from ``if_true`` where it is set and ``if_false`` elsewhere."""
    return pa.concat_arrays([if_true, if_false]).take(
        np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
