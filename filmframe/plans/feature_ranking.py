"""Cross-check feature selection by ranking selected and dropped features by importance to a rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmframe.models.importance import compute_permutation_errors
from filmframe.models.split import TEST, TrainingSet
from filmframe.models.trees import Booster
from filmframe.operators.collinearity import CrossProducts
from filmframe.operators.encoding import encode_with_guide
from filmframe.plans.features import VIF_CANDIDATES, VIF_THRESHOLD, selected_features
from filmframe.runtime import run_concurrently, create_small_df
from filmframe.schemas import ENCODED_COLUMNS, GUIDE_COLUMNS, LABEL
from filmframe.sources.tables import write_table

CANDIDATE_FEATURES = tuple(
    name for name in (*ENCODED_COLUMNS, *GUIDE_COLUMNS) if name != LABEL
)
RANKING_BOOSTER = Booster(n_rounds=30, max_depth=4)
_RANKING_SCHEMA = (
    "feature string, is_selected boolean, n_rated bigint, mae double, shuffled_mae double, importance double,"
    " rank_no int"
)


def write_feature_ranking(
    titles: DataFrame,
    output_dir: str,
    booster: Booster = RANKING_BOOSTER,
    vif_threshold: float = VIF_THRESHOLD,
) -> DataFrame:
    """Write ``feature_ranking``, ranking all candidates by descending permutation ``importance``, then by name.

    A single boosted model is fitted on the training split with all candidates and evaluated on the test split.
    ``is_selected`` flags the columns that the feature job keeps, making important but dropped ones easy to spot.
    """
    spark = titles.sparkSession
    dataset, cross_products = run_concurrently(
        spark,
        lambda: TrainingSet.of(encode_with_guide(titles), CANDIDATE_FEATURES),
        lambda: CrossProducts.of(titles, VIF_CANDIDATES),
    )
    selected = selected_features(cross_products.select(vif_threshold))
    errors = compute_permutation_errors(
        booster.fit(dataset),
        dataset.rows.filter(dataset.rows["split"] == TEST),
        CANDIDATE_FEATURES,
    )
    baseline_mae = errors.pop(None)
    importances = {
        name: None if error is None else error - baseline_mae
        for name, error in errors.items()
    }
    ranked = enumerate(
        sorted(importances, key=lambda name: (-(importances[name] or 0), name)), 1
    )
    rows = [
        (
            name,
            name in selected,
            dataset.n_rated,
            baseline_mae,
            errors[name],
            importances[name],
            rank,
        )
        for rank, name in ranked
    ]
    return write_table(
        create_small_df(spark, rows, _RANKING_SCHEMA), output_dir, "feature_ranking"
    )
