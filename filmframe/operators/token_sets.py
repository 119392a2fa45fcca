"""Token sets and their multi-hot encoding over the full vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, collect_list, explode, sort_array

from filmframe.functions.text import split_list
from filmframe.operators.dictionary import LabelDictionary
from filmframe.operators.joins import salted_lookup
from filmframe.operators.multi_hot import to_indicator_vectors, nonzero_indices
from filmframe.operators.vocabulary import MAX_INLINE_TOKENS


def to_token_set(text: Column) -> Column:
    """Split a delimited string into distinct tokens, sorted by code point."""
    return sort_array(array_distinct(split_list(text)))


def _with_vector(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    return to_indicator_vectors(
        df.withColumn("vector", col("tokens")), {"vector": vocabulary}
    )


def with_token_indices(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add ``positions``, the sorted indices of ``tokens`` in a small vocabulary. Unknown tokens are ignored."""
    return (
        _with_vector(df, vocabulary)
        .withColumn("positions", nonzero_indices(col("vector")))
        .drop("vector")
    )


@dataclass(frozen=True)
class BinarizedSets:
    """Token sets encoded as indices into their sorted vocabulary."""

    rows: DataFrame
    """The input rows with ``positions``, the sorted nonzero indices of each multi-hot vector."""
    vocabulary: DataFrame
    """``(position, token, n_rows)``."""
    size: int


def binarize(
    df: DataFrame, key: str = "row_id", max_inline: int = MAX_INLINE_TOKENS
) -> BinarizedSets:
    """Multi-hot encode non-empty ``tokens`` sets over their full vocabulary, inlined if small to avoid a shuffle."""
    exploded = df.select(key, explode("tokens").alias("token"))
    dictionary = LabelDictionary.fit(exploded, ["token"])
    vocabulary = dictionary.table.selectExpr(
        "int(code) AS position", "value AS token", "n AS n_rows"
    )
    inline_rows = sorted(vocabulary.take(max_inline + 1))
    if len(inline_rows) <= max_inline:
        return BinarizedSets(
            with_token_indices(df, [row.token for row in inline_rows]),
            vocabulary,
            len(inline_rows),
        )
    indexed = salted_lookup(exploded, vocabulary, ["token"], key)
    positions = indexed.groupBy(key).agg(
        sort_array(collect_list("position")).alias("positions")
    )
    return BinarizedSets(df.join(positions, key), vocabulary, vocabulary.count())
