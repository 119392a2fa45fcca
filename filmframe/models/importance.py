"""Permutation importance (Breiman, 2001): the increase in a model's error when one feature is permuted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from filmframe.functions.sql import quoted
from filmframe.models.split import SEED
from filmframe.operators.ranking import with_row_number
from filmframe.schemas import LABEL


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], key: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Add a ``donor`` struct with the ``columns`` of another random row, using each row as a donor exactly once.

    Rows are ordered by a seeded hash of the unique ``key``, and each takes its values from the next row.
    This gives a global permutation, independent of partitioning, with one sort and one join.
    """
    ordered_df = with_row_number(df, [xxhash64(lit(seed), key), key], "_place", start=0)
    previous_index = pmod(col("_place") - 1, lit(ordered_df.count() or 1))
    donors_df = ordered_df.select(
        previous_index.alias("_place"), struct(*columns).alias("donor")
    )
    return ordered_df.join(donors_df, "_place").drop("_place")


def compute_permutation_errors(
    model: Transformer, df: DataFrame, features: Sequence[str], seed: int = SEED
) -> dict[str | None, float | None]:
    """Return the MAE per permuted feature, with the baseline MAE under key None. Values are None for empty input.

    All features share one permutation, which makes their errors easier to compare, and are scored in one pass.
    """
    abs_error = F.abs(col("prediction") - col(LABEL))
    baseline_df = model.transform(df).select(
        "row_id", LABEL, *features, abs_error.alias("_plain")
    )
    feature_index = explode(sequence(lit(0), lit(len(features) - 1)))
    exploded_df = with_permuted_columns(baseline_df, features, seed=seed).withColumn(
        "_shuffled", feature_index
    )
    feature_exprs = (
        f"if(_shuffled = {index}, donor.{name}, {name}) AS {name}"
        for index, name in enumerate(map(quoted, features))
    )
    scored_df = model.transform(
        exploded_df.selectExpr("_shuffled", "_plain", LABEL, *feature_exprs)
    )
    # Compute the increase per row, so a feature that changes no prediction gets exactly the baseline error.
    mean_errors = sorted(
        scored_df.groupBy("_shuffled")
        .agg(avg("_plain"), avg(abs_error - col("_plain")))
        .collect()
    )
    if not mean_errors:
        return dict.fromkeys([*features, None])
    baseline_error = mean_errors[0][1]
    return {
        features[index]: baseline_error + increase for index, _, increase in mean_errors
    } | {None: baseline_error}
