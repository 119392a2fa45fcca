"""Approximate nearest neighbour search by inner product.

Embeddings and queries are co-partitioned into ranges by hash prefix (see :mod:`.prefix_routing`). Large ranges,
such as dense clusters of similar vectors, are split into shards of bounded size. Each shard is searched with a
:class:`PrefixForest`, and Spark merges the per-shard top-k results. The prefix length and the candidate budget
are both calibrated against a brute-force search on a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from filmframe.llm.batches import Batches
from filmframe.llm.frames import bounded_sample
from filmframe.llm.prefix_forest import PrefixForest
from filmframe.llm.prefix_routing import ROWS_PER_VISIT, Routing
from filmframe.operators.joins import LookupJoin, choose_lookup_join
from filmframe.sources.tables import materialize_table

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RANGE_KEYS = ("length", "grove", "prefix")
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours``, the candidate budget per query and shard, and the recall measured on the sample."""

    neighbours: DataFrame
    budget: int
    sample_recall: float
    routing: Routing
    work: int
    """Estimated cost: rows indexed plus shard searches, with each search weighted as ``ROWS_PER_VISIT`` rows."""


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the ``k`` nearest neighbours, calibrated to ``target_recall`` on at most ``sample_queries`` queries."""

    k: int = 20
    target_recall: float = 0.96
    sample_queries: int = 200
    n_trees: int = 128
    shard_rows: int = 1 << 14
    block_queries: int = 1 << 13
    seed: int = 42

    def run(self, embeddings: DataFrame, queries: DataFrame) -> SearchResult:
        """Search ``embeddings`` for ``queries``; both have ``vec_id`` and ``embedding`` columns.

        The neighbours have ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact inner product as
        ``score``, with ties broken by lowest id. A query never matches its own id, and returns all rows if
        there are at most ``k``. Rows are dropped if their id is null or their vector is null, empty, zero or
        has a null or non-finite component. Only vectors of the same dimension are compared. Rows are
        deduplicated by id, keeping the lexicographically smallest vector. The result is empty if either
        input is empty.
        """
        vectors_df = materialize_table(_prepare_embeddings(embeddings), "vectors")
        queries_df = materialize_table(_prepare_embeddings(queries), "query_vectors")
        sample_df = materialize_table(
            bounded_sample(queries_df, "vec_id", self.sample_queries), "sample_queries"
        )
        ground_truth = self._true_pairs(vectors_df, sample_df)
        routing = self._routing(vectors_df, queries_df, ground_truth)
        ranges = self._ranges(vectors_df, queries_df, routing)
        budget, recall = self._calibrate(ranges, sample_df, ground_truth)
        results_df = self._searched(ranges, queries_df, budget)
        cost = ranges.work()
        while ranges.routing.bits:
            results_df = materialize_table(results_df, "neighbours")
            completed_df = results_df.filter(col("rank") == self.k).select(
                col("query_id").alias("vec_id")
            )
            pending_df = materialize_table(
                queries_df.join(completed_df, "vec_id", "left_anti"), "query_vectors"
            )
            if pending_df.isEmpty():
                break
            ranges = self._ranges(vectors_df, pending_df, ranges.routing.ascended())
            results_df = self._merged(
                results_df.union(self._searched(ranges, pending_df, budget))
                .drop("rank")
                .distinct()
            )
            cost += ranges.work()
        return SearchResult(
            results_df.select("query_id", "rank", "vec_id", "score"),
            budget,
            recall,
            routing,
            cost,
        )

    def _true_pairs(self, vectors_df: DataFrame, sample_df: DataFrame) -> pa.Table:
        """Find the sample's exact neighbours by brute force, with both vectors as ``query`` and ``neighbour``."""
        all_queries = sample_df.toArrow()

        def search_brute_force(batches: Batches) -> Batches:
            for table in map(pa.table, batches):
                for dim in set(table["length"].unique()) & set(
                    all_queries["length"].unique()
                ):
                    unpacked = (
                        _unpack_embeddings(side.filter(pc.field("length") == dim))
                        for side in (table, all_queries)
                    )
                    (ids, vectors), (query_ids, queries) = unpacked
                    top_k = [
                        self._best(vectors, ids != query_id, query)
                        for query_id, query in zip(query_ids, queries)
                    ]
                    yield from _build_result_table(query_ids, ids, top_k).to_batches()

        exact_df = self._merged(
            vectors_df.mapInArrow(search_brute_force, _RESULT_SCHEMA)
        )
        with_queries_df = exact_df.join(
            sample_df.selectExpr("vec_id AS query_id", "embedding AS query"), "query_id"
        )
        pairs_df = vectors_df.selectExpr("vec_id", "embedding AS neighbour").join(
            broadcast(with_queries_df), "vec_id"
        )
        return pairs_df.toArrow().sort_by(
            [("query_id", "ascending"), ("rank", "ascending")]
        )

    def _routing(
        self, vectors_df: DataFrame, queries_df: DataFrame, ground_truth: pa.Table
    ) -> Routing:
        """Choose a routing that uses at most half of the recall loss allowed by ``target_recall``."""
        squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
        n_rows, max_norm = vectors_df.agg(count("*"), sqrt(F.max(squared_norm))).first()
        default_routing = Routing(max_norm or 1.0, self.seed)
        if n_rows <= self.shard_rows or not len(ground_truth):
            return default_routing
        sample_vectors = (
            bounded_sample(vectors_df, "vec_id", len(ground_truth))
            .toArrow()
            .sort_by("vec_id")["embedding"]
            .combine_chunks()
        )
        return default_routing.fitted(
            ground_truth,
            sample_vectors,
            queries_df.count() / self.shard_rows,
            (1 + self.target_recall) / 2,
        )

    def _ranges(
        self, vectors_df: DataFrame, queries_df: DataFrame, routing: Routing
    ) -> _Ranges:
        row_counts_df, query_counts_df = (
            routing.spread(df, is_query)
            .groupBy(*_RANGE_KEYS)
            .agg(count("*").alias(count_col))
            for df, is_query, count_col in (
                (vectors_df, False, "n_rows"),
                (queries_df, True, "n_queries"),
            )
        )
        sizes_df = row_counts_df.join(query_counts_df, list(_RANGE_KEYS)).withColumns(
            {
                "n_shards": ceil(col("n_rows") / self.shard_rows),
                "n_blocks": ceil(col("n_queries") / self.block_queries),
            }
        )
        sizes_df = materialize_table(sizes_df, "range_sizes")
        return _Ranges(vectors_df, routing, sizes_df, choose_lookup_join(sizes_df))

    def _searched(
        self, ranges: _Ranges, queries_df: DataFrame, budget: int
    ) -> DataFrame:
        def search_shard(
            ids: np.ndarray,
            vectors: np.ndarray,
            query_ids: np.ndarray,
            queries: np.ndarray,
        ) -> pa.Table:
            forest = PrefixForest(vectors, self.n_trees, self.seed)
            top_k = []
            for start in range(0, len(query_ids), _QUERIES_PER_BATCH):
                masks = forest.candidates(
                    queries[start : start + _QUERIES_PER_BATCH], budget
                )
                for query_idx, mask in enumerate(masks, start):
                    top_k.append(
                        self._best(
                            vectors,
                            mask & (ids != query_ids[query_idx]),
                            queries[query_idx],
                        )
                    )
            return _build_result_table(query_ids, ids, top_k)

        results_df = ranges.visit(queries_df, search_shard)
        return self._merged(
            results_df.distinct() if ranges.routing.n_groves > 1 else results_df
        )

    def _calibrate(
        self, ranges: _Ranges, sample_df: DataFrame, ground_truth: pa.Table
    ) -> tuple[int, float]:
        """Return the smallest candidate budget that meets the target recall on the sample, and the recall achieved."""
        true_query_ids = ground_truth["query_id"].to_numpy()
        true_neighbour_ids = ground_truth["vec_id"].to_numpy()

        def measure_budgets(
            ids: np.ndarray,
            vectors: np.ndarray,
            query_ids: np.ndarray,
            queries: np.ndarray,
        ) -> pa.Table:
            target_rows = [
                np.flatnonzero(
                    np.isin(ids, true_neighbour_ids[true_query_ids == query_id])
                )
                for query_id in query_ids
            ]
            budgets = PrefixForest(vectors, self.n_trees, self.seed).budgets_needed(
                queries, target_rows
            )
            return _build_result_table(
                query_ids, ids, list(zip(target_rows, budgets, strict=True))
            )

        if not len(ground_truth):
            return self.k + 1, 1.0
        min_budgets = np.sort(
            ranges.visit(sample_df, measure_budgets)
            .groupBy("query_id", "vec_id")
            .min("score")
            .toArrow()[2]
        )
        budget = max(
            int(min_budgets[: math.ceil(self.target_recall * len(ground_truth))][-1]),
            self.k + 1,
        )
        return budget, float(np.sum(min_budgets <= budget) / len(ground_truth))

    def _best(
        self, vectors: np.ndarray, mask: np.ndarray, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` rows selected by ``mask``.

        Uses ``einsum`` because BLAS can round the scores of identical rows differently.
        """
        rows = np.flatnonzero(mask)
        scores = np.einsum("rd,d->r", vectors.take(rows, axis=0), query)
        if len(rows) > self.k:
            meets_cutoff = scores >= np.partition(scores, -self.k)[-self.k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.argsort(-scores, kind="stable")[: self.k]
        return rows[top_k], scores[top_k]

    def _merged(self, results_df: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return results_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= self.k
        )


@dataclass(frozen=True)
class _Ranges:
    """The rows to index, their routing, and the ``sizes`` of the prefix ranges that have both rows and queries."""

    rows: DataFrame
    routing: Routing
    sizes: DataFrame
    lookup: LookupJoin

    def visit(
        self, queries_df: DataFrame, search_fn: Callable[..., pa.Table]
    ) -> DataFrame:
        """Call ``search_fn`` with the ids and vectors of every (shard, query block) pair in each range."""

        def group_vectors(
            df: DataFrame, is_query: bool, shard: Column, block: Column
        ) -> GroupedData:
            with_sizes_df = self.lookup(
                self.routing.spread(df, is_query), self.sizes, _RANGE_KEYS, "vec_id"
            )
            columns = (
                "vec_id",
                "embedding",
                *_RANGE_KEYS,
                shard.alias("shard"),
                block.alias("block"),
            )
            return (
                with_sizes_df.dropna(subset="n_rows")
                .select(*columns)
                .groupBy(*_RANGE_KEYS, "shard", "block")
            )

        def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not shard.num_rows or not block.num_rows:
                return _build_result_table([], np.empty(0, np.int64), [])
            return search_fn(*_unpack_embeddings(shard), *_unpack_embeddings(block))

        shards = group_vectors(
            self.rows, False, _hash_bucket("n_shards"), _explode_buckets("n_blocks")
        )
        blocks = group_vectors(
            queries_df, True, _explode_buckets("n_shards"), _hash_bucket("n_blocks")
        )
        return shards.cogroup(blocks).applyInArrow(search_cogroup, _RESULT_SCHEMA)

    def work(self) -> int:
        n_searches = col("n_queries") * col("n_shards")
        return (
            self.sizes.agg(
                F.sum(col("n_rows") * col("n_blocks") + ROWS_PER_VISIT * n_searches)
            ).first()[0]
            or 0
        )


def _prepare_embeddings(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", size("embedding"))
    )


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("vec_id"), col(count_col))


def _explode_buckets(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _unpack_embeddings(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_table = table.sort_by("vec_id")
    components = sorted_table["embedding"].combine_chunks().flatten().to_numpy()
    return sorted_table["vec_id"].to_numpy(), components.reshape(table.num_rows, -1)


def _build_result_table(
    query_ids: np.ndarray, ids: np.ndarray, results: list[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    return pa.table(
        {
            "query_id": pa.array(
                np.repeat(query_ids, [len(rows) for rows, _ in results]), pa.int64()
            ),
            "vec_id": np.concatenate([ids[:0], *(ids[rows] for rows, _ in results)]),
            "score": np.concatenate([np.empty(0), *(scores for _, scores in results)]),
        }
    )
