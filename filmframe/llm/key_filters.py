"""Bloom filters over 64-bit hash keys, built on executors and probed by Python workers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col

from filmframe.llm.batches import Batches, slice_by_size

# Baseline bytes per key, and the maximum factor by which a filter is oversized when the memory budget allows.
_BYTES_PER_KEY, _MAX_SPARE = 1.5, 32
_CHUNK_BYTES = 1 << 16
_CHUNK_SCHEMA = "part int, start bigint, bits binary"


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter with a power-of-two size in bytes. The first probe depends only on a key's upper 32 bits."""

    bits: np.ndarray
    n_probes: int

    def add(self, keys: np.ndarray) -> None:
        """Insert unsigned 64-bit keys."""
        for byte_indices, masks in self._probes(keys):
            np.bitwise_or.at(self.bits, byte_indices, masks)

    def screen(self, high_bits: np.ndarray) -> np.ndarray:
        """Prefilter keys by their upper 32 bits and return the indices of possible members.

        This takes one lookup per key and gives few false positives when the filter is sparse.
        """
        return np.flatnonzero(
            self.bits.take(high_bits >> (33 - len(self.bits).bit_length())) > 0
        )

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with occasional false positives but no false negatives."""
        return np.all(
            [
                self.bits[byte_indices] & masks
                for byte_indices, masks in self._probes(keys)
            ],
            axis=0,
        )

    def _probes(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _ in range(self.n_probes):
            bit_indices = (keys >> (62 - len(self.bits).bit_length())).view(np.int64)
            yield bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)
            keys = keys * np.uint64(0x9E3779B97F4A7C15)


def build_filters(index: DataFrame, max_bytes: int) -> Iterator[dict[int, BloomFilter]]:
    """Build a Bloom filter on ``key`` for each ``part`` of a materialized table.

    Yields at least one group of filters, each group totalling at most ``max_bytes``. A filter that would
    exceed that budget on its own is capped, which raises its false positive rate.
    """
    key_counts = dict(
        sorted(index.groupBy("part").agg(approx_count_distinct("key")).collect())
    )
    required_bytes = 2 ** np.ceil(
        np.log2(_BYTES_PER_KEY * np.array(list(key_counts.values())))
    )
    sizes = np.clip(required_bytes, 8, 1 << max_bytes.bit_length() - 1).astype(np.int64)
    for group in slice_by_size(sizes, max_bytes):
        scale = min(
            1 << int(max_bytes // sizes[group].sum()).bit_length() - 1, _MAX_SPARE
        )
        yield _populate_filters(
            index,
            dict(zip(list(key_counts)[group], (scale * sizes[group]).tolist())),
            3 if scale >= 16 else 8,
        )
    if not key_counts:
        yield {}


def _populate_filters(
    index: DataFrame, sizes: Mapping[int, int], n_probes: int
) -> dict[int, BloomFilter]:
    """Build partial filters in each task and merge them chunk by chunk before collecting to the driver."""

    def create_empty_filters() -> dict[int, BloomFilter]:
        return {
            part: BloomFilter(np.zeros(size, np.uint8), n_probes)
            for part, size in sizes.items()
        }

    def build_partial_filters(batches: Batches) -> Batches:
        filters = create_empty_filters()
        for parts, keys in (
            (batch["part"].to_numpy(), batch["key"].to_numpy().view(np.uint64))
            for batch in batches
        ):
            for part in np.unique(parts).tolist():
                filters[part].add(keys[parts == part])
        for part, bloom_filter in filters.items():
            for start in range(0, len(bloom_filter.bits), _CHUNK_BYTES):
                yield _pack_chunk(
                    part, start, bloom_filter.bits[start : start + _CHUNK_BYTES]
                )

    def merge_chunks(batches: Batches) -> Batches:
        merged = defaultdict(np.uint8)
        for part, start, bits in (
            chunk for batch in batches for chunk in _unpack_chunks(batch)
        ):
            merged[part, start] = merged[part, start] | bits
        return (_pack_chunk(*chunk_key, bits) for chunk_key, bits in merged.items())

    keys = index.filter(col("part").isin(*sizes)).select("part", "key")
    filters = create_empty_filters()
    chunks = (
        keys.mapInArrow(build_partial_filters, _CHUNK_SCHEMA)
        .repartition("part", "start")
        .mapInArrow(merge_chunks, _CHUNK_SCHEMA)
    )
    for part, start, bits in _unpack_chunks(chunks.toArrow()):
        filters[part].bits[start : start + len(bits)] = bits
    return filters


def _pack_chunk(part: int, start: int, bits: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "start": [start],
            "bits": [bits.tobytes()],
        }
    )


def _unpack_chunks(
    chunks: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, int, np.ndarray]]:
    bits = (np.frombuffer(content.as_buffer(), np.uint8) for content in chunks["bits"])
    return zip(
        chunks["part"].to_pylist(), chunks["start"].to_pylist(), bits, strict=True
    )
