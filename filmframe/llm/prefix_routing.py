"""Partition an LSH forest across tasks by hash prefix.

Trees are organized into groups called *groves*, whose hashes start with the same few hyperplanes. Each grove
stores every row once and is partitioned into ranges by those bits, so a query only searches the range matching
its prefix. Longer prefixes give smaller ranges, but need more groves to co-locate neighbours in at least one.
If neighbours are barely closer than other rows, partitioning is not worth the cost, and a single grove with
an empty prefix is used.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, lit, posexplode

from filmframe.llm.batches import make_list_array
from filmframe.llm.prefix_forest import HASH_BITS, common_prefix_length

MAX_GROVES = 32
# Searching a shard for one query costs about as much as indexing this many rows.
ROWS_PER_VISIT = 20


@dataclass(frozen=True)
class Routing:
    """Routes vectors to ``n_groves`` groves by their first ``bits`` hash bits. ``longest`` is the maximum row norm."""

    longest: float
    seed: int
    n_groves: int = 1
    bits: int = 0

    def fitted(
        self,
        pairs: pa.Table,
        sample_vectors: pa.Array,
        searches_per_row: float,
        recall: float,
    ) -> Routing:
        """Return the cheapest routing that co-locates a fraction ``recall`` of the (``query``, ``neighbour``) pairs.

        ``sample_vectors`` is a sample of the indexed rows, and ``searches_per_row`` is the number of shard
        searches per row without any routing.
        """
        query_hashes = self._strings(pairs["query"].combine_chunks(), MAX_GROVES, True)
        shared_bits = common_prefix_length(
            query_hashes
            ^ self._strings(pairs["neighbour"].combine_chunks(), MAX_GROVES, False)
        )
        max_bits = np.quantile(
            np.maximum.accumulate(shared_bits, axis=1),
            1 - recall,
            axis=0,
            method="lower",
        )
        sample_hashes = self._strings(sample_vectors, MAX_GROVES, False)
        random_shared_bits = common_prefix_length(
            query_hashes
            ^ np.random.default_rng(self.seed).choice(sample_hashes, len(pairs))
        )
        costs = [
            n_groves
            * (
                1
                + ROWS_PER_VISIT
                * searches_per_row
                * np.mean(random_shared_bits >= bits)
            )
            for n_groves, bits in enumerate(max_bits, 1)
        ]
        return replace(
            self,
            n_groves=int(np.argmin(costs)) + 1,
            bits=int(max_bits[np.argmin(costs)]),
        )

    def ascended(self) -> Routing:
        """Return a routing with one grove and half the prefix length, for queries whose ranges had too few rows."""
        return replace(self, n_groves=1, bits=self.bits // 2)

    def spread(self, df: DataFrame, is_query: bool) -> DataFrame:
        """Replicate each row once per ``grove`` and add its hash ``prefix`` in that grove."""

        @arrow_udf("array<bigint>")
        def compute_prefixes(embeddings: pa.Array) -> pa.Array:
            prefixes = self._strings(embeddings, self.n_groves, is_query) >> (
                HASH_BITS - self.bits
            )
            return make_list_array(
                np.arange(len(embeddings) + 1) * self.n_groves, prefixes.ravel()
            )

        prefixes_col = (
            compute_prefixes("embedding") if self.bits else array(lit(0).cast("bigint"))
        )
        return df.select("*", posexplode(prefixes_col).alias("grove", "prefix"))

    def _strings(
        self, embeddings: pa.Array, n_groves: int, is_query: bool
    ) -> np.ndarray:
        """Return hashes by vector and grove. The extra component pads rows to the maximum norm and is 0 for queries."""
        hashes = np.empty((len(embeddings), n_groves), np.int64)
        dims = pc.list_value_length(embeddings).to_numpy()
        for dim in np.unique(dims).tolist():
            vectors = (
                embeddings.filter(dims == dim).flatten().to_numpy().reshape(-1, dim)
                / self.longest
            )
            extra_component = np.sqrt(
                np.maximum(1 - np.einsum("rd,rd->r", vectors, vectors), 0)
            ) * (not is_query)
            planes = np.random.default_rng([self.seed, dim]).standard_normal(
                (n_groves * HASH_BITS, dim + 1)
            )
            sign_bits = np.column_stack([vectors, extra_component]) @ planes.T > 0
            hashes[dims == dim] = np.packbits(sign_bits, axis=1).view(">u4")
        return hashes
