"""An LSH forest (Bawa, Condie and Ganesan, 2005) over one shard of vectors.

Each tree is a sorted array of hashes with one bit per random hyperplane, so rows that share a prefix
with a query are contiguous. Rows are augmented with an extra component that equalizes their norms, which
reduces maximum inner product search to angular nearest neighbour search (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import numpy as np

from filmframe.llm.batches import slice_by_size, concat_ranges

HASH_BITS = 32
_ROWS_PER_BATCH = 1 << 9
_ENTRIES_PER_BATCH = 1 << 19


class PrefixForest:
    """An LSH index over the rows of ``vectors``, which must all be non-zero."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int):
        self._n_rows = len(vectors)
        self._n_trees = n_trees
        shape = (vectors.shape[1] + 1, n_trees * HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.einsum("rd,rd->r", scaled, scaled)
        hashes = self._hash(scaled, np.sqrt(squared_norms.max() - squared_norms))
        order = np.argsort(hashes, axis=1)
        self._strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def candidates(self, queries: np.ndarray, budget: int) -> np.ndarray:
        """Return a mask per query selecting at least ``budget`` candidate rows, or all rows if there are fewer.

        The search starts at the longest prefix that a query shares with any row. It then shortens the prefix
        one bit at a time across all trees until enough distinct candidates have been collected.
        """
        hashes = self._hash_queries(queries)
        low = np.searchsorted(self._strings, hashes)
        high = low.copy()
        adjacent_xor = np.minimum(
            *(self._strings.take(idx, mode="clip") ^ hashes for idx in (low - 1, low))
        )
        max_depths = common_prefix_length(adjacent_xor.min(axis=0))
        masks = np.zeros((len(queries), self._n_rows), bool)
        is_pending = np.ones(len(queries), bool)
        n_hits = np.zeros(len(queries), np.int64)
        for depth in range(max_depths.max(), -1, -1):
            active = np.flatnonzero(is_pending & (max_depths >= depth))
            suffix_mask = (1 << (HASH_BITS - depth)) - 1
            new_low = np.searchsorted(self._strings, hashes[:, active] & ~suffix_mask)
            new_high = np.searchsorted(
                self._strings, hashes[:, active] | suffix_mask, "right"
            )
            self._mark(masks, active, new_low, low[:, active])
            self._mark(masks, active, high[:, active], new_high)
            low[:, active], high[:, active], n_hits[active] = (
                new_low,
                new_high,
                (new_high - new_low).sum(axis=0),
            )
            for query_idx in active[n_hits[active] >= min(budget, self._n_rows)]:
                is_pending[query_idx] = np.count_nonzero(masks[query_idx]) < min(
                    budget, self._n_rows
                )
        return masks

    def budgets_needed(
        self, queries: np.ndarray, target_rows: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Return, per query, the smallest budget at which :meth:`candidates` includes each target row."""
        row_hashes = np.empty((self._n_trees, self._n_rows), np.uint32)
        np.put_along_axis(
            row_hashes,
            self._rows.reshape(row_hashes.shape),
            self._strings.reshape(row_hashes.shape),
            axis=1,
        )
        budgets = []
        for query_hashes, rows in zip(
            self._hash_queries(queries).T.astype(np.uint32), target_rows, strict=True
        ):
            depths = common_prefix_length(
                (row_hashes ^ query_hashes[:, None]).min(axis=0)
            )
            n_deeper_rows = self._n_rows - np.cumsum(np.bincount(depths))
            budgets.append(n_deeper_rows[depths[rows]] + 1)
        return budgets

    def _hash_queries(self, queries: np.ndarray) -> np.ndarray:
        return self._hash(
            queries / np.abs(queries).max(axis=1, keepdims=True), np.zeros(len(queries))
        )

    def _hash(self, vectors: np.ndarray, extra_component: np.ndarray) -> np.ndarray:
        """Return hashes by tree and row. The high bits hold the tree index so that all trees sort into one array."""
        augmented = np.column_stack([vectors, extra_component]).astype(np.float32)
        batches = np.split(
            augmented, range(_ROWS_PER_BATCH, len(augmented), _ROWS_PER_BATCH)
        )
        bits = np.concatenate(
            [np.packbits(batch @ self._planes > 0, axis=1) for batch in batches]
        )
        return (
            np.ascontiguousarray(bits.view(">u4").T, np.int64)
            | np.arange(self._n_trees)[:, None] << HASH_BITS
        )

    def _mark(
        self,
        masks: np.ndarray,
        query_indices: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        sizes = (stops - starts).T.ravel()
        starts = starts.T.ravel()
        offsets = np.repeat(query_indices * self._n_rows, self._n_trees)
        for batch in slice_by_size(sizes, _ENTRIES_PER_BATCH):
            masks.ravel()[
                np.repeat(offsets[batch], sizes[batch])
                + self._rows[concat_ranges(starts[batch], sizes[batch])]
            ] = True


def common_prefix_length(hash_xor: np.ndarray) -> np.ndarray:
    """Return the number of leading bits that two hashes share, given their XOR."""
    return HASH_BITS - np.frexp(hash_xor.astype(np.float64))[1]
