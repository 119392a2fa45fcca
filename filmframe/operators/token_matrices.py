"""Tall matrices with one row per token, and their products with the co-occurrence matrix of weighted token sets.

The co-occurrence matrix is never materialized: token rows are summed per set, and each weighted sum is
scatter-added back to the set's tokens. For a small vocabulary, the matrix is an array shipped in the task closure.
Otherwise it is a DataFrame of row blocks, and only its Gram matrix is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    xxhash64,
)

from filmframe.operators.joins import salted_lookup
from filmframe.operators.partitions import KEYED_VECTORS, keyed_vectors, vector_sums
from filmframe.operators.token_sets import with_token_indices
from filmframe.runtime import materialize

_TOKENS_PER_BLOCK = 25_000
_MEMBERS_PER_GROUP = 500_000
_BLOCK_SCHEMA = "block bigint, numbers binary"
_ROUTE_SCHEMA = "block bigint, group bigint, places binary, members binary"


@dataclass(frozen=True)
class InlineMatrix:
    """A matrix held on the driver. Each co-occurrence product scans the sets once without shuffling them."""

    sets: DataFrame
    vocabulary: pa.Table
    values: np.ndarray

    @classmethod
    def random(cls, sets: DataFrame, vocabulary: pa.Table, width: int) -> InlineMatrix:
        """Create a random matrix for ``sets`` (tokens, weight) and their full ``vocabulary`` (token, share)."""
        indexed = materialize(
            with_token_indices(sets, vocabulary["token"].to_pylist()).select(
                "positions", "weight"
            )
        )
        return cls(
            indexed,
            vocabulary,
            np.random.default_rng(0).standard_normal((len(vocabulary), width)),
        )

    def gram(self) -> np.ndarray:
        """Return the Gram matrix (pairwise inner products of the columns)."""
        return self.values.T @ self.values

    def times(self, coefficients: np.ndarray) -> InlineMatrix:
        """Right-multiply by a small matrix."""
        return replace(self, values=self.values @ coefficients)

    def extended(self) -> InlineMatrix:
        """Append the columns' products with the co-occurrence matrix, followed by the token shares."""
        matrix = self.values

        def compute_partial_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                positions, set_indices = (
                    array.to_numpy()
                    for array in (batch[0].flatten(), batch[0].value_parent_indices())
                )
                tokens, inverse = np.unique(positions, return_inverse=True)
                weights = batch["weight"].to_numpy()
                scores = (
                    weights * np.bincount(set_indices, column[positions], len(weights))
                    for column in matrix.T
                )
                yield keyed_vectors(
                    tokens,
                    np.column_stack(
                        [np.bincount(inverse, score[set_indices]) for score in scores]
                    ),
                )

        products = np.array(
            vector_sums(self.sets.mapInArrow(compute_partial_products, KEYED_VECTORS))
        )
        return replace(
            self,
            values=np.column_stack(
                [matrix, products, self.vocabulary["share"].to_numpy()]
            ),
        )

    def table(self) -> DataFrame:
        """Return a DataFrame with ``token``, ``share`` and the matrix columns."""
        return self.sets.sparkSession.createDataFrame(
            pa.table(_rows(self.vocabulary, self.values))
        ).coalesce(1)


@dataclass(frozen=True)
class TableMatrix:
    """A distributed matrix stored as row blocks, lazily right-multiplied by the small matrix ``mix``.

    Tokens are hash-partitioned into blocks and sets into groups, both of bounded size, and are joined on token only
    once. During multiplication, each block sends each group the rows it needs as a single array, so a token's row
    is shuffled at most once per group.
    """

    places: DataFrame
    """One row per ``token`` with its ``share``, ``block`` and row index within the block (``place``)."""
    routes: DataFrame
    """Per ``block`` and ``group``: the row indices the group needs (``places``) and its set entries (``members``)."""
    blocks: DataFrame
    """One row per ``block`` with its serialized array (``numbers``), whose last column holds the shares."""
    mix: np.ndarray
    n_multiplied: int = 0
    """Number of leading columns in ``numbers`` that are followed by their cached co-occurrence products."""

    @classmethod
    def random(cls, sets: DataFrame, vocabulary: DataFrame, width: int) -> TableMatrix:
        """Create a random matrix for ``sets`` (tokens, weight) and their full ``vocabulary`` (token, share)."""
        block = _assign_partition(
            vocabulary, "token", vocabulary.count() / _TOKENS_PER_BLOCK
        )
        row_index = row_number().over(Window.partitionBy("block").orderBy("token")) - 1
        token_locations = materialize(
            vocabulary.withColumn("block", block).withColumn("place", row_index)
        )
        group = _assign_partition(
            sets,
            "tokens",
            sets.agg(F.sum(size("tokens"))).first()[0] / _MEMBERS_PER_GROUP,
        )
        sets_with_ids = sets.withColumns(
            {"group": group, "set_id": monotonically_increasing_id()}
        )
        members = materialize(
            sets_with_ids.select(
                "group", "set_id", "weight", explode("tokens").alias("token")
            )
        )
        indexed_members = salted_lookup(
            members, token_locations.drop("share"), ["token"], "set_id"
        ).drop("token")
        routes = materialize(
            indexed_members.groupBy("block", "group").applyInArrow(
                _build_route, _ROUTE_SCHEMA
            )
        )

        def create_random_block(tokens: pa.Table) -> pa.Table:
            block_id = tokens["block"][0].as_py()
            shares = tokens.sort_by("place")["share"].to_numpy()
            values = np.random.default_rng(block_id).standard_normal(
                (len(shares), width)
            )
            return pa.table(
                {
                    "block": [block_id],
                    "numbers": [_serialize_array(np.column_stack([values, shares]))],
                }
            )

        blocks = (
            token_locations.drop("token")
            .groupBy("block")
            .applyInArrow(create_random_block, _BLOCK_SCHEMA)
        )
        return cls(
            token_locations, routes, materialize(blocks), np.eye(width + 1, width)
        )

    def gram(self) -> np.ndarray:
        """Return the Gram matrix (pairwise inner products of the columns)."""
        coefficients = self.mix

        def compute_block_grams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, values in _multiply_blocks(batches, coefficients):
                yield keyed_vectors([0], [(values.T @ values).ravel()])

        return vector_sums(self.blocks.mapInArrow(compute_block_grams, KEYED_VECTORS))[
            0
        ].reshape(coefficients.shape[1], -1)

    def times(self, coefficients: np.ndarray) -> TableMatrix:
        """Right-multiply by a small matrix."""
        return replace(self, mix=self.mix @ coefficients)

    def extended(self) -> TableMatrix:
        """Append the columns' products with the co-occurrence matrix, followed by the token shares.

        Linear combinations of already multiplied columns reuse the cached products instead of reading the sets.
        """
        coefficients, n_cached, (n_stored, width) = (
            self.mix,
            self.n_multiplied,
            self.mix.shape,
        )
        is_new = coefficients[n_cached:].any(axis=0)
        cached_coefficients = (
            np.eye(n_stored, n_cached, -n_cached) @ coefficients[:n_cached, ~is_new]
        )
        base_blocks = self._blocks_times(
            np.hstack([coefficients, cached_coefficients, np.eye(n_stored)[:, -1:]])
        )
        new_blocks = self._blocks_times(coefficients[:, is_new]).groupBy("block")
        routed = new_blocks.cogroup(self.routes.groupBy("block")).applyInArrow(
            _attach_block_rows, f"{_ROUTE_SCHEMA}, numbers binary"
        )
        sums = routed.groupBy("group").applyInArrow(
            _aggregate_token_sums, f"{_BLOCK_SCHEMA}, places binary"
        )

        def merge_products(block: pa.Table, partial_sums: pa.Table) -> pa.Table:
            block_values = _deserialize_array(block["numbers"][0])
            new_products = np.zeros((len(block_values), is_new.sum()))
            products = np.empty((len(block_values), width))
            for row_indices, values in zip(
                partial_sums["places"], partial_sums["numbers"], strict=True
            ):
                new_products[_deserialize_array(row_indices)] += _deserialize_array(
                    values
                )
            products[:, is_new], products[:, ~is_new] = (
                new_products,
                block_values[:, width:-1],
            )
            extended = np.hstack(
                [block_values[:, :width], products, block_values[:, -1:]]
            )
            return pa.table(
                {"block": block["block"], "numbers": [_serialize_array(extended)]}
            )

        blocks = (
            base_blocks.groupBy("block")
            .cogroup(sums.groupBy("block"))
            .applyInArrow(merge_products, _BLOCK_SCHEMA)
        )
        return replace(
            self,
            blocks=materialize(blocks),
            mix=np.eye(2 * width + 1),
            n_multiplied=width,
        )

    def table(self) -> DataFrame:
        """Return a DataFrame with ``token``, ``share`` and the matrix columns."""

        def label_rows(block: pa.Table, tokens: pa.Table) -> pa.Table:
            return pa.table(
                _rows(tokens.sort_by("place"), _deserialize_array(block["numbers"][0]))
            )

        columns_ddl = "".join(
            f", {name} double" for name in _column_names(self.mix.shape[1])
        )
        cogrouped = (
            self._blocks_times(self.mix)
            .groupBy("block")
            .cogroup(self.places.groupBy("block"))
        )
        return materialize(
            cogrouped.applyInArrow(
                label_rows, f"token string, share double{columns_ddl}"
            )
        )

    def _blocks_times(self, coefficients: np.ndarray) -> DataFrame:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, values in _multiply_blocks(batches, coefficients):
                yield pa.record_batch(
                    {"block": [block], "numbers": [_serialize_array(values)]}
                )

        return self.blocks.mapInArrow(multiply, _BLOCK_SCHEMA)


def _assign_partition(df: DataFrame, key: str, n_partitions: float) -> Column:
    """Hash ``key`` to a partition id. A partition count above one is rounded up to a multiple of the core count."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return pmod(
        xxhash64(key),
        lit(n_cores * math.ceil(n_partitions / n_cores) if n_partitions > 1 else 1),
    )


def _build_route(members: pa.Table) -> pa.Table:
    """Build a route, encoding each member as its set id, set weight and token index into the route's ``places``."""
    row_indices, local_indices = np.unique(
        members["place"].to_numpy(), return_inverse=True
    )
    serialized = _serialize_array(
        np.stack(
            [members["set_id"].to_numpy(), members["weight"].to_numpy(), local_indices]
        )
    )
    route_keys = {name: members[name][:1] for name in ("block", "group")}
    return pa.table(
        route_keys
        | {"places": [_serialize_array(row_indices)], "members": [serialized]}
    )


def _attach_block_rows(block: pa.Table, routes: pa.Table) -> pa.Table:
    block_values = _deserialize_array(block["numbers"][0])
    rows = [
        _serialize_array(block_values[_deserialize_array(row_indices)])
        for row_indices in routes["places"]
    ]
    return routes.append_column("numbers", pa.array(rows, pa.binary()))


def _aggregate_token_sums(routes: pa.Table) -> pa.Table:
    """Sum the token rows of each set in a group, then accumulate the weighted set sums per token."""
    members, rows = (
        [_deserialize_array(blob) for blob in routes[name]]
        for name in ("members", "numbers")
    )
    offsets = np.cumsum([0, *map(len, rows)])
    set_ids, weights, local_indices = np.hstack(members)
    token_indices = local_indices + np.repeat(
        offsets[:-1], [chunk.shape[1] for chunk in members]
    )
    set_indices = np.unique(set_ids, return_inverse=True)[1]
    values = np.vstack(rows).T.copy()
    for column in values:
        column[:] = np.bincount(
            token_indices,
            weights * np.bincount(set_indices, column[token_indices])[set_indices],
        )
    sums = [_serialize_array(chunk) for chunk in np.split(values.T, offsets[1:-1])]
    return pa.table(
        {"block": routes["block"], "numbers": sums, "places": routes["places"]}
    )


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := BytesIO(), array)
    return buffer.getvalue()


def _deserialize_array(blob: pa.Scalar) -> np.ndarray:
    return np.load(BytesIO(blob.as_py()))


def _multiply_blocks(
    batches: Iterator[pa.RecordBatch], coefficients: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block, blob in zip(batch["block"], batch["numbers"], strict=True):
            yield block.as_py(), _deserialize_array(blob) @ coefficients


def _column_names(width: int) -> list[str]:
    return [f"column_{index}" for index in range(width)]


def _rows(
    vocabulary: pa.RecordBatch | pa.Table, values: np.ndarray
) -> dict[str, Sequence]:
    value_columns = dict(zip(_column_names(values.shape[1]), values.T, strict=True))
    return {"token": vocabulary["token"], "share": vocabulary["share"]} | value_columns
