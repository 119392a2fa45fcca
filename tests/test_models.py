"""Tests for train/test splits, tuning, persistence and scoring. Models are evaluated by their held-out error."""

import inspect
import json
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from filmframe.models.trees import (
    Booster,
    fit_with_mean_imputation,
    regression_forest_params,
)
from tests.support import index_by_row_id, read_pandas


def _load_rated_titles(folder):
    pdf = index_by_row_id(read_pandas(folder, "title_features"))
    return pdf[np.isfinite(pdf.rating)]


def _assert_beats_mean_baseline(result):
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    assert np.isfinite(result.prediction).all()
    assert (test.prediction - test.rating).abs().mean() <= 0.85 * (
        train.rating.mean() - test.rating
    ).abs().mean()


def test_boosting_round_reduces_fitted_residual_by_ten_percent(spark):
    # The rating is 4a + b, so the first stump fits a and leaves a residual of ±0.5 for the second.
    df = spark.range(400).selectExpr(
        "id % 2 AS a", "id div 2 % 2 AS b", "double(4 * a + b) AS rating"
    )
    model = fit_with_mean_imputation(
        Booster(n_rounds=2, max_depth=1).regressor(), df, ["a", "b"], {"a": 0, "b": 0}
    )
    predictions = sorted(
        row.prediction for row in model.transform(df.distinct()).collect()
    )
    assert predictions == pytest.approx([0.45, 0.55, 4.45, 4.55])


@pytest.mark.parametrize(
    ("depth", "n_features", "room"),
    [(6, 38, 4), (10, 16, 8), (10, 9_000, 512), (15, 2, 512)],
)
def test_memory_budget_is_sized_for_one_tree_level(depth, n_features, room):
    assert (
        regression_forest_params(depth, 10_000_000, n_features)["maxMemoryInMB"] == room
    )


def test_fit_bypasses_vector_assembler_without_changing_predictions(spark, monkeypatch):
    # Most rows are nearly all zeros, so VectorAssembler stores them as sparse vectors.
    feature_exprs = {
        f"x{step}": f"if(id % {step} = 0, sin(id), 0)" for step in range(2, 8)
    } | {"gaps": "nullif(id % 3, 2)"}
    select_exprs = (f"{expr} AS {name}" for name, expr in feature_exprs.items())
    df = spark.range(0, 600, 1, 2).selectExpr(
        "id AS row_id", *select_exprs, "x2 + x3 + id % 3 AS rating"
    )
    regressor = RandomForestRegressor(labelCol="rating", numTrees=3, maxDepth=4, seed=1)
    with monkeypatch.context() as patch:
        patch.setattr(
            VectorAssembler,
            "transform",
            lambda *_: pytest.fail("the fit ran the assembler"),
        )
        model = fit_with_mean_imputation(
            regressor, df, list(feature_exprs), dict.fromkeys(feature_exprs, 0.5)
        )
    assembled_df = PipelineModel(model.stages[:-1]).transform(df)
    scored_dfs = (
        model.transform(df),
        regressor.fit(assembled_df).transform(assembled_df),
    )
    actual, expected = (
        index_by_row_id(scored_df.select("row_id", "prediction"))
        for scored_df in scored_dfs
    )
    assert actual.equals(expected) and actual.prediction.nunique() > 10
