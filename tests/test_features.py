"""Tests for scaling, feature selection, sketches and the feature job, using NumPy and pandas as references."""

import math
from collections import Counter
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from filmframe.functions.missing import MISSING_PLACEHOLDERS
from filmframe.operators.multi_hot import MultiHotEncoder
from filmframe.operators.vocabulary import approximate_top_tokens
from filmframe.queries import exploration, features, features_sql
from filmframe.runtime import create_small_df
from filmframe.schemas import CREDIT_COLUMNS, FEATURE_COLUMNS, LIST_COLUMNS
from tests.support import collect_by_key, index_by_row_id, read_pandas, run_duckdb_query


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _load_feature_values(folder):
    pdf = index_by_row_id(read_pandas(folder, "title_features"))[
        list(FEATURE_COLUMNS)
    ].astype(float)
    return pdf.where(np.isfinite(pdf))


def _load_encoded_catalog(folder):
    return index_by_row_id(
        run_duckdb_query(features_sql.ENCODED_CATALOG_SQL, folder)
    ).astype(float)


def _normalize(values):
    sorted_values = sorted(values.dropna())
    n_intervals = min(1000, len(sorted_values)) - 1
    positions = [
        Fraction(j * (len(sorted_values) - 1), n_intervals)
        for j in range(n_intervals + 1)
    ]
    neighbours = [
        (sorted_values[math.floor(pos)], sorted_values[math.ceil(pos)], float(pos % 1))
        for pos in positions
    ]
    quantiles = np.array(
        [lower + (upper - lower) * weight for lower, upper, weight in neighbours]
    )

    def to_normal_score(x):
        tied_indices = np.flatnonzero(quantiles == x)
        rank = (
            tied_indices.mean()
            if tied_indices.size
            else np.interp(x, quantiles, range(n_intervals + 1))
        )
        probability = (
            0 if x == quantiles[0] else 1 if x == quantiles[-1] else rank / n_intervals
        )
        return NormalDist().inv_cdf(min(max(probability, 1e-7), 1 - 1e-7))

    return values.map(to_normal_score, na_action="ignore").astype(float)


def _compute_vifs(pdf):
    normalized = pdf / np.sqrt((pdf**2).sum())
    vifs = {}
    for name in normalized:
        predictors = normalized.drop(columns=name)
        vifs[name] = (
            1
            / (
                (
                    normalized[name]
                    - predictors @ np.linalg.lstsq(predictors, normalized[name])[0]
                )
                ** 2
            ).sum()
        )
    return vifs


def _select_features(pdf, threshold):
    dropped = {}
    while (
        len(pdf.columns) > 1 and max((vifs := _compute_vifs(pdf)).values()) >= threshold
    ):
        max_vif_col = max(vifs, key=lambda name: round(vifs[name], 7))
        dropped[max_vif_col], pdf = (
            False,
            len(dropped) + 1,
            vifs[max_vif_col],
        ), pdf.drop(columns=max_vif_col)
    return dropped | {
        name: (True, None, vif) for name, vif in _compute_vifs(pdf).items()
    }


def _read_non_missing_values(folder, column):
    return [
        value
        for value in read_pandas(folder, "title_catalog")[column].dropna()
        if value not in MISSING_PLACEHOLDERS
    ]


def _count_tokens(values):
    return Counter(token for value in values for token in value.split("|") if token)


def test_approximate_quartiles_are_within_rank_error(spark, folder, tmp_path):
    report = collect_by_key(
        features.approx_robust_scale(spark, folder, str(tmp_path)), "feature"
    )
    scaled = index_by_row_id(read_pandas(tmp_path, "scaled"))
    for name, values in _load_feature_values(folder).items():
        stats, n = report[name], values.count()
        if n == 0:
            assert list(stats.values()) == [name, 0, *[None] * 6]
            continue
        for quartile, probability in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert (values < stats[quartile]).sum() <= (probability + 0.001) * n + 1
            assert (values <= stats[quartile]).sum() >= (probability - 0.001) * n - 1
        assert (stats["n"], stats["divisor"]) == (n, (stats["q3"] - stats["q1"]) or 1)
        np.testing.assert_allclose(
            scaled[name], (values - stats["median"]) / stats["divisor"]
        )
        assert (stats["scaled_min"], stats["scaled_max"]) == (
            scaled[name].min(),
            scaled[name].max(),
        )


def test_multi_hot_encoder_names_features_and_decodes_vectors(spark):
    rows = [
        (1, "b|a|z|a", "x|y", None),
        (2, "a|b", "x|y", None),
        (3, "z", None, None),
        (4, "b", "w", None),
    ]
    df = create_small_df(
        spark, rows, "id int, genre string, place string, empty string"
    )
    encoder = MultiHotEncoder.fit(df, ["genre", "empty"], ["place"], k=2)
    encoded_df = encoder.transform(df)
    feature_names = ["genre_a", "genre_b", "place_x|y", "place_w"]
    wide_df = encoder.as_columns(encoded_df)
    assert wide_df.columns == ["id", *feature_names]
    assert wide_df.collect() == [
        (1, 1, 1, 1, 0),
        (2, 1, 1, 1, 0),
        (3, 0, 0, 0, 0),
        (4, 0, 1, 0, 1),
    ]
    assert [
        (row.feature, row.is_list) for row in encoder.vocabulary(spark).collect()
    ] == [(name, name.startswith("genre")) for name in feature_names]
    assert [
        attr["name"]
        for attr in encoded_df.schema["genre"].metadata["ml_attr"]["attrs"]["binary"]
    ] == feature_names[:2]
    assembled_df = VectorAssembler(
        inputCols=["genre", "place"], outputCol="features"
    ).transform(encoded_df)
    assert assembled_df.first().features.toArray().tolist() == [1, 1, 1, 0]
    decoded = encoder.decode(encoded_df).collect()
    assert decoded == [
        (1, "a|b", "x|y", ""),
        (2, "a|b", "x|y", ""),
        (3, "", "", ""),
        (4, "b", "w", ""),
    ]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, folder, tmp_path
):
    report = collect_by_key(
        exploration.approx_distinct_values(spark, folder), "column_name"
    )
    assert len(report) == 19
    for name, row in report.items():
        values = _read_non_missing_values(folder, name)
        n_values = pytest.approx(len(set(values)), rel=0.05, abs=2)
        n_tokens = pytest.approx(len(_count_tokens(values)), rel=0.05, abs=2)
        assert row.pop("n_present") == len(values)
        assert (row["approx_values"], row["approx_tokens"]) == (
            n_values,
            n_tokens if name in LIST_COLUMNS else None,
        )

    catalog_df = spark.read.parquet(f"{folder}/title_catalog.parquet")
    catalog_df.union(catalog_df.limit(50)).repartition(5).write.parquet(
        f"{tmp_path}/title_catalog.parquet"
    )
    assert (
        collect_by_key(
            exploration.approx_distinct_values(spark, str(tmp_path)).drop("n_present"),
            "column_name",
        )
        == report
    )


def test_approx_vocabulary_is_exact_within_sketch_capacity(spark, folder):
    rows = sorted(features.approx_top_vocabulary(spark, folder).collect())
    for name in CREDIT_COLUMNS:
        counts = _count_tokens(_read_non_missing_values(folder, name))
        top_tokens = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:200]
        expected = [
            (name, rank, token, n, counts.total())
            for rank, (token, n) in enumerate(top_tokens, 1)
        ]
        assert [row for row in rows if row.column_name == name] == expected


def test_saturated_sketch_bounds_error_and_returns_k_tokens_for_uniform_column(spark):
    rows = [(f"star{n % 5}|extra{n}", f"name{n:04d}") for n in range(5000)]
    df = create_small_df(spark, rows, "skewed string, flat string").repartition(4)
    top_tokens = approximate_top_tokens(df, df.columns, k=5, counters=96).collect()
    heavy_hitters = {
        row.token: row.n for row in top_tokens if row.column_name == "skewed"
    }
    assert heavy_hitters == {
        f"star{n}": pytest.approx(1000, abs=3.5 * 10_000 / 128) for n in range(5)
    }
    uniform_tokens = sorted(row[1:4] for row in top_tokens if row.column_name == "flat")
    assert uniform_tokens == [(n + 1, f"name{n:04d}", 1) for n in range(5)]


@pytest.mark.parametrize("n_frequent", [1, 199])
def test_saturated_sketch_retains_frequent_tokens_that_sort_last(spark, n_frequent):
    n_rows, max_error = 200_000, 20
    names = [
        f"Zz {n // 4 % n_frequent}" if n % 4 == 0 else f"Name {n % 140_000}"
        for n in range(n_rows)
    ]
    df = create_small_df(
        spark, [(name,) for name in names], "director string"
    ).repartition(2)
    top_rows = sorted(approximate_top_tokens(df, ["director"]).collect())
    counts = _count_tokens(names)
    top_tokens = {row.token for row in top_rows}
    assert [(row.rank_no, row.n_tokens) for row in top_rows] == [
        (rank, n_rows) for rank in range(1, 201)
    ]
    assert len(top_tokens) == 200 and top_rows == sorted(
        top_rows, key=lambda row: (-row.n, row.token)
    )
    assert all(
        counts[row.token] and abs(row.n - counts[row.token]) <= max_error
        for row in top_rows
    )
    assert (
        max(n for token, n in counts.items() if token not in top_tokens)
        <= min(map(counts.get, top_tokens)) + 2 * max_error
    )
