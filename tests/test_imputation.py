"""Tests for the random forest imputers and the cleaning job."""

import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from filmframe.plans.audit import (
    AUDITED_NUMERIC_COLUMNS,
    AUDITED_TEXT_COLUMNS,
    audit_imputation,
)
from filmframe.queries import cleaning, cleaning_sql
from filmframe.schemas import NUMERIC_COLUMNS, TEXT_COLUMNS
from tests.support import index_by_row_id, read_pandas, run_duckdb_query


@pytest.fixture(scope="module")
def records(data_dir):
    typed_records = index_by_row_id(
        run_duckdb_query(cleaning_sql.TYPED_RECORDS_SQL, data_dir)
    )
    return typed_records.astype(dict.fromkeys(NUMERIC_COLUMNS, float))


@pytest.fixture
def planted(spark):
    """Build data where ``size`` and ``twice`` are derived from ``x``, each null in a different 20% of the rows."""
    x = (col("id") * 37 % 100).cast("double")
    is_observed = col("id") % 5 != 0
    return spark.range(400).select(
        col("id").alias("row_id"),
        x.alias("x"),
        when(is_observed, 2 * x).alias("twice"),
        when(col("id") % 5 != 1, when(x < 42, "small").otherwise("large")).alias(
            "size"
        ),
        when(is_observed, 0.1).alias("constant"),
        when(is_observed, "same").alias("only"),
        lit(None).cast("double").alias("no_number"),
        lit(None).cast("string").alias("no_text"),
    )


def _find_missing_cells(records, columns):
    is_missing = records[list(columns)].isna().stack()
    return set(is_missing[is_missing].index)


def _assert_filled_table(folder, records, imputed_cells, columns):
    fill_values = imputed_cells.pivot(
        index="row_id", columns="column_name", values="value"
    )
    expected = records[list(columns)].combine_first(fill_values)[list(columns)]
    assert (
        index_by_row_id(read_pandas(folder, "filled"))[list(columns)] == expected
    ).all(axis=None)


def test_metascore_forest_learns_from_other_columns(spark, data_dir, records):
    result = index_by_row_id(cleaning.impute_metascore_forest(spark, data_dir))
    observed = records.metascore
    imputed = result[result.was_imputed]
    np.testing.assert_array_equal(result.observed, observed)
    np.testing.assert_array_equal(result.metascore, observed.fillna(result.estimate))
    assert (result.was_imputed == observed.isna()).all()
    assert result.estimate.between(observed.min(), observed.max()).all()
    assert ((result.estimate - observed) ** 2).mean() < 0.9 * observed.var(ddof=0)
    assert imputed.metascore.corr(records.rating) > 0.1


def test_imputes_all_numeric_nulls_with_forest_predictions(
    spark, data_dir, records, tmp_path
):
    imputed_cells = (
        cleaning.impute_numeric_forests(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert sorted(
        zip(imputed_cells.row_id, imputed_cells.column_name, strict=True)
    ) == sorted(_find_missing_cells(records, NUMERIC_COLUMNS))
    for name, group in imputed_cells.groupby("column_name"):
        assert group.value.between(records[name].min(), records[name].max()).all()
        np.testing.assert_allclose(group.column_sd, records[name].std(ddof=0))
        assert (group.train_rmse < group.column_sd).all()
    assert (
        index_by_row_id(
            imputed_cells[imputed_cells.column_name == "budget"]
        ).value.corr(records.gross_worldwide)
        > 0.4
    )
    _assert_filled_table(tmp_path, records, imputed_cells, NUMERIC_COLUMNS)


def test_imputes_all_text_nulls_with_observed_values(
    spark, data_dir, records, tmp_path
):
    imputed_cells = (
        cleaning.impute_category_forests(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert sorted(
        zip(imputed_cells.row_id, imputed_cells.column_name, strict=True)
    ) == sorted(_find_missing_cells(records, TEXT_COLUMNS))
    for name, group in imputed_cells.groupby("column_name"):
        frequencies = records[name].value_counts(normalize=True)
        assert set(group.method) == {
            "forest" if 2 <= len(frequencies) <= 100 else "mode"
        }
        assert set(group.value) <= set(frequencies.index)
        np.testing.assert_allclose(group.mode_share, frequencies.max())
        if len(frequencies) > 100:
            assert (
                set(group.value) == {min(records[name].mode())}
                and (group.train_accuracy == group.mode_share).all()
            )
        if name in ("certificate", "sound_mix"):
            assert (group.train_accuracy > group.mode_share).all()
    _assert_filled_table(tmp_path, records, imputed_cells, TEXT_COLUMNS)


def test_cleaning_job_imputes_nulls_filters_outliers_and_overwrites_output(
    spark, awkward_dir, data_dir, tmp_path
):
    for folder in (data_dir, awkward_dir):
        result = index_by_row_id(cleaning.clean_titles(spark, folder, str(tmp_path)))
        typed_records, mean_imputed, mode_imputed = (
            index_by_row_id(run_duckdb_query(sql, folder))
            for sql in (
                cleaning_sql.TYPED_RECORDS_SQL,
                cleaning_sql.MEAN_IMPUTED_SQL,
                cleaning_sql.MODE_IMPUTED_SQL,
            )
        )
        is_outlier = typed_records.index.isin(
            run_duckdb_query(cleaning_sql.OUTLIERS_SQL, folder).row_id
        )
        assert is_outlier.any()
        expected_outcomes = np.select(
            [~typed_records.is_complete, is_outlier], ["imputed", "outlier"], "complete"
        )
        assert list(result.outcome) == list(expected_outcomes)
        numeric_cols = [name for name in NUMERIC_COLUMNS if name != "metascore"]
        observed = typed_records.metascore.dropna()
        pd.testing.assert_frame_equal(
            result[numeric_cols], mean_imputed[numeric_cols], rtol=1e-9
        )
        pd.testing.assert_frame_equal(
            result[list(TEXT_COLUMNS)], mode_imputed[list(TEXT_COLUMNS)]
        )
        assert (result.metascore[observed.index] == observed).all()
        assert result.metascore.between(observed.min(), observed.max()).all()
        combined = index_by_row_id(read_pandas(tmp_path, "combined"))
        pd.testing.assert_frame_equal(
            combined, result[~is_outlier].drop(columns="outcome")
        )


@pytest.fixture
def wide(spark):
    """Build data with enough predictors that the deepest level of 12 trees exceeds a small per-pass memory budget."""
    predictors = (f"sin(id * {i + 1}) AS x{i}" for i in range(30))
    target = "if(id % 5 = 0, NULL, round(50 * sin(id) + 50 * sin(7 * id))) AS y"
    return spark.range(1_500).selectExpr("id AS row_id", target, *predictors)
