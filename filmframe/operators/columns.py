"""Column utilities: select by data type, normalize missing values and unpivot to long format."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit, posexplode, when
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from filmframe.functions.missing import MISSING_PLACEHOLDERS, count_nulls
from filmframe.functions.text import split_list


def _columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return _columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return _columns_of_type(df, StringType)


def replace_missing_with_null(
    df: DataFrame,
    placeholders: Sequence[str] = MISSING_PLACEHOLDERS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace placeholder strings, NaN and infinities with null in all columns except ``keep``.

    Apply this after reading a table, since the other operators treat only null as missing.
    """
    string_cols = [name for name in text_columns(df) if name not in keep]
    float_cols = [
        name for name in _columns_of_type(df, DoubleType, FloatType) if name not in keep
    ]
    return df.replace(list(placeholders), None, subset=string_cols).replace(
        [math.nan, math.inf, -math.inf], None, subset=float_cols
    )


def split_by_null(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with no nulls in ``columns`` and rows with at least one."""
    is_complete = count_nulls(columns) == 0
    return df.filter(is_complete), df.filter(~is_complete)


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double."""
    double_cols = _columns_of_type(df, DoubleType)
    return df.withColumns(
        {name: col(name).cast("double") for name in columns if name not in double_cols}
    )


def cells(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot non-null values to ``(*ids, column_name, value)`` rows, so one aggregation covers all columns."""
    value_cols = list(columns) or [lit(None).cast("string").alias("no_column")]
    return df.unpivot(list(ids), value_cols, "column_name", "value").filter(
        col("value").isNotNull()
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, n)`` for each distinct non-null value, using map-side aggregation."""
    return cells(df, columns).groupBy("column_name", "value").agg(count("*").alias("n"))


def cell_tokens(value: Column, is_list: Column) -> Column:
    """Split a list value into an array of tokens; any other non-null value becomes a single token."""
    return when(is_list, split_list(value)).when(value.isNotNull(), array(value))


def tokens(
    df: DataFrame,
    list_cols: Sequence[str],
    scalar_cols: Sequence[str] = (),
    ids: Sequence[str] = (),
) -> DataFrame:
    """Explode columns into one ``(*ids, column_name, token_no, token)`` row per token; ``token_no`` is 1-based."""
    token_array = cell_tokens(col("value"), col("column_name").isin(list(list_cols)))
    exploded_df = cells(df, [*list_cols, *scalar_cols], ids).select(
        *ids, "column_name", posexplode(token_array).alias("token_no", "token")
    )
    return exploded_df.withColumn("token_no", col("token_no") + 1)
