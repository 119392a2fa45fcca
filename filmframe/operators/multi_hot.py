"""Multi-hot encoding and decoding of token columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    get,
    lit,
    overlay,
    transform,
    unwrap_udt,
    when,
)

from filmframe.functions.sql import array_literal, quoted
from filmframe.functions.text import LIST_SEPARATOR
from filmframe.operators.columns import cell_tokens
from filmframe.operators.fitted import FittedTransformer
from filmframe.operators.vocabulary import DEFAULT_TOP_K, top_tokens
from filmframe.runtime import create_small_df


def to_indicator_vectors(
    df: DataFrame, vocabularies: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace token arrays with sparse binary vectors whose features are named ``<column>_<token>``."""
    encoded = df.withColumns({name: coalesce(name, array()) for name in vocabularies})
    vectors = {}
    for name, vocabulary in vocabularies.items():
        if vocabulary:
            vectorizer = CountVectorizerModel.from_vocabulary(
                list(vocabulary), name, f"_vector_{name}", binary=True
            )
            encoded = vectorizer.transform(encoded)
            vector = col(f"_vector_{name}")
        else:
            vector = array_to_vector(array_literal([], "double"))
        attributes = [
            {"idx": index, "name": f"{name}_{token}"}
            for index, token in enumerate(vocabulary)
        ]
        metadata = {
            "ml_attr": {"attrs": {"binary": attributes}, "num_attrs": len(vocabulary)}
        }
        vectors[name] = vector.alias(name, metadata=metadata)
    return encoded.select(*(vectors.get(name, name) for name in df.columns))


def nonzero_indices(vector: Column) -> Column:
    """Return the indices of the nonzero entries of a sparse or dense vector, in ascending order."""
    fields = unwrap_udt(vector)
    indices = transform(
        fields["values"],
        lambda value, index: when(
            value != 0, coalesce(get(fields["indices"], index), index)
        ),
    )
    return array_compact(indices)


def to_bit_string(vector: Column, size: int) -> Column:
    """Format an indicator vector of ``size`` features as a string of ``0`` and ``1`` characters."""
    return aggregate(
        nonzero_indices(vector),
        lit("0" * size),
        lambda acc, i: overlay(acc, lit("1"), i + 1),
    )


class MultiHotEncoder(FittedTransformer):
    """Encodes categorical columns as indicator vectors over their most frequent tokens.

    The vectors are sparse and include feature name metadata, so ``VectorAssembler`` can pass them to
    any MLlib model. Out-of-vocabulary tokens are ignored, and missing values encode as all zeros.
    """

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        list_columns: Sequence[str],
        scalar_columns: Sequence[str] = (),
        k: int = DEFAULT_TOP_K,
    ) -> MultiHotEncoder:
        """Learn the top ``k`` tokens of each column, ordered by descending frequency."""
        learned = {
            name: {"is_list": name in list_columns, "tokens": []}
            for name in (*list_columns, *scalar_columns)
        }
        for row in sorted(
            top_tokens(df, list_columns, scalar_columns, k).collect(),
            key=lambda row: row.rank_no,
        ):
            learned[row.column_name]["tokens"].append(row.token)
        return cls(learned)

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return one row per indicator with its source column, position, token and feature name."""
        rows = [
            (name, spec["is_list"], position, token, f"{name}_{token}")
            for name, spec in self.learned.items()
            for position, token in enumerate(spec["tokens"])
        ]
        schema = "column_name string, is_list boolean, position int, token string, feature string"
        return create_small_df(spark, rows, schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tokens = {
            name: cell_tokens(col(name), lit(spec["is_list"]))
            for name, spec in self.learned.items()
        }
        vocabularies = {name: spec["tokens"] for name, spec in self.learned.items()}
        return to_indicator_vectors(dataset.withColumns(tokens), vocabularies)

    def as_columns(self, encoded: DataFrame) -> DataFrame:
        """Expand the vectors into one ``<column>_<token>`` column per indicator, for tools without vector support."""
        arrays = encoded.withColumns(
            {name: vector_to_array(col(name)) for name in self.learned}
        )
        passthrough_columns = [
            quoted(name) for name in encoded.columns if name not in self.learned
        ]
        indicators = [
            f"tinyint({quoted(name)}[{position}]) AS {quoted(f'{name}_{token}')}"
            for name, spec in self.learned.items()
            for position, token in enumerate(spec["tokens"])
        ]
        return arrays.selectExpr(*passthrough_columns, *indicators)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each vector into its tokens, joined in vocabulary order. A zero vector yields an empty string."""
        return encoded.withColumns(
            {
                name: _decode_tokens(col(name), **spec)
                for name, spec in self.learned.items()
            }
        )


def _decode_tokens(vector: Column, tokens: Sequence[str], is_list: bool) -> Column:
    vocabulary = array_literal(tokens, "string")
    decoded = transform(nonzero_indices(vector), lambda index: get(vocabulary, index))
    return array_join(decoded if is_list else F.slice(decoded, 1, 1), LIST_SEPARATOR)
