"""Exact top-k search in an FP-tree (Han, Pei and Yin, 2000) of documents, by depth-first branch and bound.

Each document is a path of its terms in descending frequency order, so documents with the same common terms
share a prefix. Each subtree stores its maximum count per term and its minimum length norm. Scores increase
with the former and decrease with the latter, so these values give an upper bound for the whole subtree.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from filmframe.llm.batches import sizes_to_offsets, concat_ranges


class TermVectors(NamedTuple):
    """Sparse vectors in CSR layout. Row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]`` and must be non-empty."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray


def bm25_term_weight(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the BM25 term frequency weight (k1 = 0.8) for the given counts and length norms, in millionths."""
    return 1_000_000_000 * counts // (1_000 * counts + 8 * norms)


class TopKDocuments:
    """The current top ``k`` documents per item, in descending score order. Empty slots have a score of 0."""

    def __init__(self, n_items: int, k: int):
        self.scores = np.zeros((n_items, k), np.int64)
        self.doc_ids = np.full((n_items, k), np.iinfo(np.int64).min)

    def admits(
        self, items: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each document outranks its item's k-th result. Ties go to the lower id."""
        kth_scores = self.scores[items, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (doc_ids < self.doc_ids[items, -1])
        )

    def enter(self, items: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Insert one document per item. The items must be distinct and the documents must pass :meth:`admits`."""
        self.scores[items, -1], self.doc_ids[items, -1] = scores, doc_ids
        order = np.lexsort((self.doc_ids[items], -self.scores[items]))
        for array in (self.scores, self.doc_ids):
            array[items] = np.take_along_axis(array[items], order, axis=1)


class DocumentTree:
    """An FP-tree of documents whose term ids are below ``n_terms`` and assigned in descending frequency order.

    Single-child chains are collapsed, and multiway branches are stored as balanced binary subtrees.
    The first nodes are the leaves (documents) in path order, and the last node is the root.
    """

    def __init__(
        self,
        documents: TermVectors,
        norms: np.ndarray,
        doc_ids: np.ndarray,
        n_terms: int,
    ):
        self._n_docs = n_docs = len(doc_ids)
        doc_indices = np.repeat(np.arange(n_docs), np.diff(documents.offsets))
        paths = np.sort(doc_indices * n_terms + documents.terms) - doc_indices * n_terms
        order, prefix_lengths = _sort_paths(paths, documents.offsets)
        self._children = _build_branch_nodes(prefix_lengths)

        self._max_counts = np.zeros(
            (2 * n_docs - 1, n_terms), np.min_scalar_type(documents.values.max())
        )
        self._max_counts[np.argsort(order)[doc_indices], documents.terms] = (
            documents.values
        )
        min_norms = norms[order].tolist()
        min_ids = doc_ids[order].tolist()
        heights = [1] * n_docs
        for node, (left, right) in enumerate(self._children.tolist(), n_docs):
            np.maximum(
                self._max_counts[left],
                self._max_counts[right],
                out=self._max_counts[node],
            )
            min_norms.append(min(min_norms[left], min_norms[right]))
            min_ids.append(min(min_ids[left], min_ids[right]))
            heights.append(max(heights[left], heights[right]) + 1)
        self._min_norms = np.array(min_norms)
        self._min_ids = np.array(min_ids)
        self._height = heights[-1]

    def search(self, queries: TermVectors, top_k: TopKDocuments) -> int:
        """Update ``top_k`` in place for items given as weighted terms, and return the number of bounds computed.

        Each item has its own stack and visits the child with the higher bound first. All items advance
        in lockstep, so each step takes only a few vectorized operations.
        """
        items = np.arange(len(queries.offsets) - 1)
        node_stacks = np.full((len(items), self._height), 2 * self._n_docs - 2)
        bound_stacks = np.zeros_like(node_stacks)
        bound_stacks[:, 0] = self._bounds(queries, items, node_stacks[:, 0])
        stack_sizes = np.ones_like(items)
        n_bounds = len(items)
        while len(items := np.flatnonzero(stack_sizes)):
            stack_sizes[items] -= 1
            nodes = node_stacks[items, stack_sizes[items]]
            bounds = bound_stacks[items, stack_sizes[items]]
            is_candidate = top_k.admits(items, bounds, self._min_ids[nodes])
            # A leaf's bound is its document's exact score.
            leaf_mask = is_candidate & (nodes < self._n_docs)
            branch_mask = is_candidate & (nodes >= self._n_docs)
            if leaf_mask.any():
                top_k.enter(
                    items[leaf_mask], bounds[leaf_mask], self._min_ids[nodes[leaf_mask]]
                )
            if not branch_mask.any():
                continue
            items = items[branch_mask]
            children = self._children[nodes[branch_mask] - self._n_docs]
            bounds = self._bounds(queries, items.repeat(2), children.ravel()).reshape(
                -1, 2
            )
            n_bounds += bounds.size
            delta = bounds[:, 1] - bounds[:, 0]
            ids = self._min_ids[children]
            rows = np.arange(len(items))
            best_side = np.where(delta == 0, ids[:, 1] < ids[:, 0], delta > 0).astype(
                int
            )
            for side in (1 - best_side, best_side):
                node_stacks[items, stack_sizes[items]] = children[rows, side]
                bound_stacks[items, stack_sizes[items]] = bounds[rows, side]
                stack_sizes[items] += top_k.admits(
                    items, bounds[rows, side], ids[rows, side]
                )
        return n_bounds

    def _bounds(
        self, queries: TermVectors, items: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the scores in the node's subtree for each (item, node) pair."""
        sizes = queries.offsets[items + 1] - queries.offsets[items]
        positions = concat_ranges(queries.offsets[items], sizes)
        pair_indices = np.repeat(np.arange(len(items)), sizes)
        counts = self._max_counts.take(
            (nodes * self._max_counts.shape[1])[pair_indices] + queries.terms[positions]
        )
        nonzero = np.flatnonzero(counts)
        term_scores = np.zeros(len(positions), np.int64)
        weights = bm25_term_weight(
            counts[nonzero].astype(np.int64),
            self._min_norms[nodes][pair_indices[nonzero]],
        )
        term_scores[nonzero] = queries.values[positions[nonzero]] * weights
        return np.add.reduceat(term_scores, sizes_to_offsets(sizes)[:-1])


def _sort_paths(
    paths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic order of the paths and the common prefix length of each adjacent pair in that order."""
    path_bytes = paths.astype(">u4").tobytes()
    keys = [
        path_bytes[4 * start : 4 * end] for start, end in pairwise(offsets.tolist())
    ]
    order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
    starts = offsets[order]
    sizes = np.diff(offsets)[order]
    overlaps = np.minimum(sizes[:-1], sizes[1:])
    mismatches = np.flatnonzero(
        paths[concat_ranges(starts[:-1], overlaps)]
        != paths[concat_ranges(starts[1:], overlaps)]
    )
    pair_offsets = sizes_to_offsets(overlaps)
    first_mismatch = np.append(mismatches, pair_offsets[-1])[
        np.searchsorted(mismatches, pair_offsets[:-1])
    ]
    return order, np.minimum(first_mismatch - pair_offsets[:-1], overlaps)


def _build_branch_nodes(prefix_lengths: np.ndarray) -> np.ndarray:
    """Return each branch node's two children, bottom-up. A range of paths splits at its shortest common prefix."""
    n_docs = len(prefix_lengths) + 1
    ranges = [(0, n_docs - 1)] if n_docs > 1 else []
    branches = []

    def assign_node_id(first: int, last: int) -> int:
        if first == last:
            return first
        ranges.append((first, last))
        return 2 * n_docs - 1 - len(ranges)

    for first, last in ranges:
        split_points = np.flatnonzero(
            prefix_lengths[first:last] == prefix_lengths[first:last].min()
        )
        split = first + int(split_points[len(split_points) // 2])
        branches.append((assign_node_id(first, split), assign_node_id(split + 1, last)))
    return np.array(branches[::-1], np.int64).reshape(-1, 2)
