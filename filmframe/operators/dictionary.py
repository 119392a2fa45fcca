"""Label encoding: map each string to its index among a column's sorted distinct values.

MLlib's ``StringIndexer`` holds every label in one process. Names and delimited lists have a cardinality
close to the row count, so the dictionary is stored as a DataFrame and applied with a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    octet_length,
    when,
)

from filmframe.operators.columns import cells, value_counts
from filmframe.operators.joins import (
    MAX_BROADCAST_BYTES,
    ROW_OVERHEAD_BYTES,
    salted_lookup,
)
from filmframe.operators.ranking import with_row_number
from filmframe.runtime import materialize

UNSEEN_CODE = -1


@dataclass(frozen=True)
class LabelDictionary:
    """Value-to-code mappings for a set of string columns."""

    table: DataFrame
    """``(column_name, value, code, n)``, where ``n`` is the value's row count in the training data."""
    columns: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> LabelDictionary:
        """Assign 0-based codes to each column's distinct values, in code point order."""
        indexed_df = with_row_number(
            value_counts(df, columns),
            ["value"],
            "code",
            within=["column_name"],
            start=0,
        )
        return cls(
            indexed_df.select("column_name", "value", "code", "n"), tuple(columns)
        )

    def encode(
        self,
        df: DataFrame,
        row_key: str = "row_id",
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Replace values with their codes. Unseen values map to :data:`UNSEEN_CODE` and nulls are preserved.

        Dictionaries that together fit in ``max_broadcast_bytes`` are broadcast to avoid a shuffle.
        The rest share one salted join, whose result is joined back on the unique ``row_key``. That join
        runs last, so the rows are shuffled without the original strings of any encoded column.
        """
        broadcast_cols = self._columns_within(max_broadcast_bytes)
        shuffle_cols = [name for name in self.columns if name not in broadcast_cols]
        joined_df = df
        # Use a composite key of column name and value so that all joins reuse a single broadcast.
        entries_df = materialize(
            self._entries(broadcast_cols).select(
                concat("column_name", lit(":"), "value"), "code"
            )
        )
        for name in broadcast_cols:
            codes_df = broadcast(entries_df.toDF(f"_entry_{name}", f"_code_{name}"))
            joined_df = joined_df.join(
                codes_df, concat(lit(f"{name}:"), name) == col(f"_entry_{name}"), "left"
            )
        joined_df = joined_df.withColumns(
            {f"_has_{name}": isnotnull(name) for name in self.columns}
        )
        if shuffle_cols:
            joined_df = joined_df.join(
                self._codes_by_shuffle(df, shuffle_cols, row_key), row_key, "left"
            )
        code_exprs = {
            name: when(col(f"_has_{name}"), coalesce(f"_code_{name}", lit(UNSEEN_CODE)))
            for name in self.columns
        }
        return joined_df.withColumns(code_exprs).select(*df.columns)

    def values(self, column: str, n: int) -> list[str]:
        """Return the first ``n`` values of ``column``, ordered by code."""
        return [row.value for row in self._entries([column]).orderBy("code").take(n)]

    def _entries(self, columns: Sequence[str]) -> DataFrame:
        return self.table.filter(col("column_name").isin(list(columns))).drop("n")

    def _columns_within(self, budget_bytes: int) -> list[str]:
        """Return the columns whose dictionaries together fit in ``budget_bytes``, taking the smallest first."""
        size_expr = F.sum(
            octet_length("value") + octet_length("column_name") + ROW_OVERHEAD_BYTES
        )
        sizes = dict(self.table.groupBy("column_name").agg(size_expr).collect())
        selected_cols = []
        for name in sorted(self.columns, key=lambda name: sizes.get(name, 0)):
            budget_bytes -= sizes.get(name, 0)
            if budget_bytes >= 0:
                selected_cols.append(name)
        return selected_cols

    def _codes_by_shuffle(
        self, df: DataFrame, columns: Sequence[str], row_key: str
    ) -> DataFrame:
        # Key order matters: the join sorts on a prefix of its first key and only compares full rows on ties.
        codes_df = salted_lookup(
            cells(df, columns, [row_key]),
            self._entries(columns),
            ["value", "column_name"],
            row_key,
        )
        return codes_df.groupBy(row_key).agg(
            *(
                F.max(when(col("column_name") == name, col("code"))).alias(
                    f"_code_{name}"
                )
                for name in columns
            )
        )
