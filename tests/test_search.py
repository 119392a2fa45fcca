"""Tests for stopping and resuming hyperparameter searches, and for permutation feature importance."""

import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import SQLTransformer
from filmframe.models.importance import (
    compute_permutation_errors,
    with_permuted_columns,
)
from filmframe.queries import features
from tests.support import index_by_row_id


def test_permutation_errors_use_one_global_permutation_across_partitions(
    spark, many_partitions
):
    select_exprs = (
        "id AS row_id",
        "id / 300 AS a",
        "id % 7 AS b",
        "1 AS c",
        "a AS rating",
    )
    df = spark.range(0, 3_000, 1, 6).selectExpr(*select_exprs)
    permuted_ids = index_by_row_id(
        with_permuted_columns(df.repartition(3), ["row_id"]).selectExpr(
            "row_id", "donor.row_id AS donor"
        )
    ).donor
    assert (
        sorted(permuted_ids) == list(range(3_000))
        and abs(np.corrcoef(permuted_ids, permuted_ids.index)[0, 1]) < 0.1
    )
    model = SQLTransformer(statement="SELECT *, a * c AS prediction FROM __THIS__")
    expected = {
        "a": pytest.approx(np.abs(permuted_ids - permuted_ids.index).mean() / 300),
        "b": 0,
        "c": 0,
        None: 0,
    }
    assert compute_permutation_errors(model, df, ["a", "b", "c"]) == expected
    assert compute_permutation_errors(model, df.limit(0), ["a", "c"]) == {
        "a": None,
        "c": None,
        None: None,
    }
