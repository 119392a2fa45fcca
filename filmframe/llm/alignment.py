"""Compute the exact word-level edit distance between items and their candidate passages in a text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from filmframe.llm.batches import (
    slice_by_size,
    list_offsets,
    make_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    make_struct_array,
)
from filmframe.llm.words import Words

MATCHES_TYPE = "array<struct<item_no: bigint, item_id: bigint, distance: bigint, start: bigint, end: bigint>>"
_CELLS_PER_BATCH = 1 << 18


class _Spans(NamedTuple):
    """Contiguous ranges in an array of word hashes, given by start index and length."""

    hashes: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> _Spans:
        return _Spans(self.hashes, self.firsts[indices], self.sizes[indices])

    def tagged(self) -> np.ndarray:
        """Return all word hashes, salted with the span index so the same word differs across spans."""
        return self.hashes[concat_ranges(self.firsts, self.sizes)] + np.repeat(
            np.arange(len(self.sizes)), self.sizes
        )


def verified_copies(texts: pa.Array, suspicions: pa.ListArray) -> pa.ListArray:
    """Return each text's verified matches as :data:`MATCHES_TYPE`, with ``start`` and ``end`` in code points.

    A candidate in ``suspicions`` matches if its ``words`` occur between word offsets ``low`` and ``high`` within an
    edit distance of ``edits``. Alignment is skipped if the passage is missing more than ``edits`` of those words.
    """
    words = Words(texts)
    text_indices = suspicions.value_parent_indices().to_numpy()
    candidates = suspicions.flatten()
    bounds = words.offsets[text_indices], words.offsets[text_indices + 1]
    low, high = (
        np.clip(bounds[0] + candidates.field(name).to_numpy(), *bounds)
        for name in ("low", "high")
    )
    passages = _Spans(words.hashes().view(np.int64), low, high - low)
    max_edits = candidates.field("edits").to_numpy()
    item_offsets = list_offsets(candidates.field("words"))
    items = _Spans(
        candidates.field("words").flatten().to_numpy(),
        item_offsets[:-1],
        np.diff(item_offsets),
    )

    verified = [np.empty((4, 0), np.int64)]
    size_order = np.argsort(items.sizes)
    for size_bucket in np.split(
        size_order, run_starts(np.frexp(items.sizes[size_order])[1])[1:]
    ):
        for pairs in (
            size_bucket[row_slice]
            for row_slice in slice_by_size(items.sizes[size_bucket], _CELLS_PER_BATCH)
        ):
            pairs = pairs[
                _count_missing_words(items.take(pairs), passages.take(pairs))
                <= max_edits[pairs]
            ]
            if len(pairs):
                distance, first, last = _align(items.take(pairs), passages.take(pairs))
                verified.append(
                    np.stack([pairs, distance, first, last])[
                        :, distance <= max_edits[pairs]
                    ]
                )
    verified = np.concatenate(verified, axis=1)
    pairs, distance, first, last = verified[:, np.argsort(verified[0])]
    id_fields = {
        name: candidates.field(name).take(pairs) for name in ("item_no", "item_id")
    }
    matches = make_struct_array(
        **id_fields, distance=distance, **words.spans(first, last)
    )
    return make_list_array(
        np.searchsorted(text_indices[pairs], np.arange(len(texts) + 1)), matches
    )


def _count_missing_words(items: _Spans, passages: _Spans) -> np.ndarray:
    return np.add.reduceat(
        ~np.isin(items.tagged(), passages.tagged()),
        sizes_to_offsets(items.sizes)[:-1],
        dtype=np.int64,
    )


def _align(
    items: _Spans, passages: _Spans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's minimum edit distance to a span of its passage, and that span's first and last word index.

    Each dynamic programming cell packs its cost and alignment start as ``cost * unit + start_column``.
    """
    columns = np.arange(passages.sizes.max() + 1)
    unit = len(columns)
    words = passages.hashes.take(passages.firsts[:, None] + columns[:-1], mode="clip")
    dp_row = np.tile(columns, (len(items.sizes), 1))
    last_row = np.empty_like(dp_row)
    for row in range(items.sizes.max()):
        is_mismatch = (
            words != items.hashes.take(items.firsts + row, mode="clip")[:, None]
        )
        diagonal = dp_row[:, :-1] + is_mismatch * unit
        dp_row += unit
        np.minimum(dp_row[:, 1:], diagonal, out=dp_row[:, 1:])
        dp_row = np.minimum.accumulate(dp_row - columns * unit, axis=1) + columns * unit
        last_row[items.sizes == row + 1] = dp_row[items.sizes == row + 1]
    last_row[columns > passages.sizes[:, None]] = np.iinfo(np.int64).max
    distance, first = np.divmod(last_row.min(axis=1), unit)
    return (
        distance,
        passages.firsts + first,
        passages.firsts + last_row.argmin(axis=1) - 1,
    )
