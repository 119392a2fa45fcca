"""Hamming distance join on 64-bit fingerprints, using a Gray-order hierarchical index (Tang et al., 2015).

Fingerprints that are adjacent in Gray order share most of their leading bits. Each index node covers a
contiguous range of fingerprints and stores the bits that are 1 in all of them and the bits that are 0 in all.
A node pair is pruned, along with its subtrees, if those common bits already exceed the distance threshold.

Fingerprints are also bucketed so that every matching pair shares a bucket, which keeps the search from
slowing down as the corpus grows. The sorted entries are split into segments of bounded size, regardless of
bucket skew. Index levels below a segment are arrays within one task; levels above it are DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_or,
    col,
    explode,
    inline,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
)

from filmframe.llm.batches import make_list_array, make_struct_array
from filmframe.sources.tables import materialize_table

SEGMENT_ENTRIES = 1 << 14
_MATCHING_BLOCKS = 2
_FANOUT, _TABLE_FANOUT_BITS = 4, 6
_PAIRS_PER_BATCH = 1 << 14
# A segment id packs the range partition id in the high bits and the index within that partition in the low bits.
_RANGE_SHIFT = 32
_SEGMENT_SCHEMA = (
    "node bigint, first bigint, last bigint, ones bigint, zeros bigint,"
    " head array<bigint>, tail array<bigint>, links array<struct<a: bigint, b: bigint>>"
)


class _TreeLevel(NamedTuple):
    """One index level: each node's first and last bucket, and the bits set and unset in all its fingerprints."""

    first: np.ndarray
    last: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray


def gray_rank(fingerprint: Column) -> Column:
    """Return the fingerprint's position in the reflected Gray code sequence, starting at the minimum int64."""
    rank = fingerprint
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(lit(-(1 << 63)))


def bucket_masks(max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    By the pigeonhole principle, at least two of the ``max_distance + 2`` blocks must match.
    """
    n_blocks = max_distance + _MATCHING_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, _MATCHING_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, segment_entries: int = SEGMENT_ENTRIES
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect distinct ``fingerprint`` values into near-duplicate clusters.

    The connected components are exactly those of the graph of all pairs within ``max_distance``. Each search
    returns a spanning forest, so the edge count of a dense cluster is linear in its size.
    """
    fingerprint = col("fingerprint")
    buckets = array_distinct(
        array(
            *(fingerprint.bitwiseAND(lit(mask)) for mask in bucket_masks(max_distance))
        )
    )
    entries = fingerprints.select(
        fingerprint, gray_rank(fingerprint).alias("rank")
    ).withColumn("bucket", explode(buckets))
    sorted_entries = (
        entries.repartitionByRange("bucket", "rank")
        .sortWithinPartitions("bucket", "rank")
        .drop("rank")
    )

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << _RANGE_SHIFT)
        for batch in batches:
            for start in range(0, batch.num_rows, segment_entries):
                yield _search_segment(
                    next(segment_ids), batch.slice(start, segment_entries), max_distance
                )

    def search_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tail, head in zip(batch["tail"], batch["head"], strict=True):
                combined = np.concatenate(
                    [tail.values.to_numpy(), head.values.to_numpy()]
                )
                levels = _build_levels(np.zeros(len(combined), np.int64), combined)
                yield pa.RecordBatch.from_struct_array(
                    _find_spanning_edges(levels, max_distance, len(tail))
                )

    segments = materialize_table(
        sorted_entries.mapInArrow(search_segments, _SEGMENT_SCHEMA), "index_segments"
    )
    boundaries = (
        _find_candidate_segment_pairs(segments, max_distance)
        .join(segments.select(col("node").alias("a"), "tail"), "a")
        .join(segments.select(col("node").alias("b"), "head"), "b")
        .repartition("a", "b")
    )
    cross_segment_edges = boundaries.select("tail", "head").mapInArrow(
        search_boundaries, "a bigint, b bigint"
    )
    return segments.select(inline("links")).union(cross_segment_edges)


def _find_candidate_segment_pairs(segments: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the upper levels to find segments ``a`` < ``b`` that share a bucket and may contain a match."""
    used_bits = segments.agg(bit_or("node")).first()[0] or 0
    intra_partition_shifts = range(
        _TABLE_FANOUT_BITS,
        (used_bits % (1 << _RANGE_SHIFT)).bit_length(),
        _TABLE_FANOUT_BITS,
    )
    shifts = [
        0,
        *intra_partition_shifts,
        *range(_RANGE_SHIFT, used_bits.bit_length(), _TABLE_FANOUT_BITS),
        63,
    ]
    pairs = segments.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("a"), col("id").alias("b")
    )
    candidate_condition = (
        "x.node <= y.node AND x.last >= y.first"
        f" AND bit_count((x.ones & y.zeros) | (x.zeros & y.ones)) <= {max_distance:d}"
    )
    aggregations = {"first": F.min, "last": F.max, "ones": bit_and, "zeros": bit_and}
    for shift, parent_shift in reversed(list(zip(shifts, shifts[1:]))):
        nodes = segments.groupBy(shiftright("node", shift).alias("node"))
        nodes = nodes.agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )
        children = nodes.select(shiftright("node", parent_shift - shift), struct("*"))
        child_pairs = pairs.join(children.toDF("a", "x"), "a").join(
            children.toDF("b", "y"), "b"
        )
        pairs = child_pairs.filter(candidate_condition).select(
            col("x.node").alias("a"), col("y.node").alias("b")
        )
    return pairs.filter("a < b")


def _search_segment(
    segment_id: int, entries: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Return a segment's root node, its internal edges, and the entries in its first and last buckets.

    Only those two buckets can extend into other segments.
    """
    buckets = entries["bucket"].to_numpy()
    fingerprints = entries["fingerprint"].to_numpy()
    levels = _build_levels(buckets, fingerprints)
    columns = {
        "head": fingerprints[buckets == buckets[0]],
        "tail": fingerprints[buckets == buckets[-1]],
        "links": _find_spanning_edges(levels, max_distance),
    }
    list_columns = {
        name: make_list_array([0, len(values)], values)
        for name, values in columns.items()
    }
    return pa.record_batch({"node": [segment_id]} | levels[-1]._asdict() | list_columns)


def _build_levels(buckets: np.ndarray, fingerprints: np.ndarray) -> list[_TreeLevel]:
    levels = [_TreeLevel(buckets, buckets, fingerprints, ~fingerprints)]
    reducers = (np.minimum, np.maximum, np.bitwise_and, np.bitwise_and)
    while len(levels[-1].first) > 1:
        starts = np.arange(0, len(levels[-1].first), _FANOUT)
        levels.append(
            _TreeLevel(
                *(
                    ufunc.reduceat(field, starts)
                    for ufunc, field in zip(reducers, levels[-1], strict=True)
                )
            )
        )
    return levels


def _find_spanning_edges(
    levels: list[_TreeLevel], max_distance: int, boundary: int | None = None
) -> pa.StructArray:
    """Self-join the tree depth first and return a spanning forest of the matches.

    If ``boundary`` is given, only compare entries on opposite sides of it.
    """
    fingerprints = levels[0].ones
    labels = np.arange(len(fingerprints))
    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    stack = [(len(levels), np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        height -= 1
        level, span = levels[height], _FANOUT**height
        a, b = (a[:, None] * _FANOUT + left_child).ravel(), (
            b[:, None] * _FANOUT + right_child
        ).ravel()
        is_valid = (a <= b) & (b < len(level.first))
        if boundary is not None:
            is_valid &= (a * span < boundary) & ((b + 1) * span > boundary)
        a, b = a[is_valid], b[is_valid]

        diff_bits = (level.ones[a] & level.zeros[b]) | (level.zeros[a] & level.ones[b])
        is_candidate = (level.last[a] >= level.first[b]) & (
            np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        )
        a, b = a[is_candidate], b[is_candidate]
        # Skip node pairs whose entries are all in the same connected component already.
        starts = np.arange(0, len(labels), span)
        min_label = np.minimum.reduceat(labels, starts)
        max_label = np.maximum.reduceat(labels, starts)
        spans_components = (min_label[a] != max_label[b]) | (
            max_label[a] != min_label[b]
        )
        a, b = a[spans_components], b[spans_components]
        if height == 0:
            labels = _union_components(labels, a, b)
        else:
            chunks = (
                slice(start, start + _PAIRS_PER_BATCH)
                for start in range(0, len(a), _PAIRS_PER_BATCH)
            )
            stack += [(height, a[chunk], b[chunk]) for chunk in chunks]
    non_roots = np.flatnonzero(labels != np.arange(len(labels)))
    return make_struct_array(
        a=fingerprints[non_roots], b=fingerprints[labels[non_roots]]
    )


def _union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of each pair ``a``, ``b`` and label every entry with its component's lowest index."""
    while len(a):
        a, b = labels[a], labels[b]
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        np.minimum.at(labels, b, a)
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
    return labels
