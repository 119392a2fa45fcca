"""Random forests and gradient-boosted trees, built on MLlib.

A fitted model is a standard ``PipelineModel`` of built-in stages that imputes missing inputs. It
supports batch and streaming scoring, and can be loaded without this library.

MLlib's ``CrossValidator`` does not expose per-fold errors and runs folds sequentially, so
grid search is implemented here.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import ClassVar

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col

from filmframe.functions.sql import double_literal, quoted
from filmframe.models.forest_levels import ForestLevels
from filmframe.models.split import SEED, TrainingSet
from filmframe.models.tuning import ModelFamily, Point, Report, Trial
from filmframe.runtime import map_concurrently, shared_folder
from filmframe.schemas import LABEL

# MLlib builds trees on the driver, so limit the total node count across concurrent fits.
MAX_CONCURRENT_NODES = 10_000_000
# Forests up to this node count are read back to score shallower depths. Larger ones need a separate fit per depth.
_MAX_NODES_READ_BACK = 2_000_000
# Beyond this depth, caching each row's node ID is cheaper than sending the trees to executors at every level.
_DEEP_TREE_THRESHOLD = 10
# Memory budget for the split statistics of one pass; more nodes per pass mean fewer passes.
_STATISTICS_MB = 512
# From this row count, keeping each pass's statistics in the CPU cache outweighs the cost of the extra jobs.
_MIN_ROWS_FOR_SMALL_PASSES = 100_000
_SMALL_PASS_MB = 4
# Size of a regression tree node's statistics per feature: four doubles in each of 32 bins.
_NODE_BYTES_PER_FEATURE = 1024
# Each running fit caches its own copy of the rows. Anything that spills to disk is re-read at each tree level.
_CACHED_BYTES_PER_CORE = 256 << 20
_ROW_OVERHEAD_BYTES = 150
# Boosting also caches each row's boxed prediction and error for three rounds; this is their rough size in integers.
_BOOSTER_INTS = 50


def fit_with_mean_imputation(
    regressor: Estimator,
    df: DataFrame,
    features: Sequence[str],
    means: Mapping[str, float],
) -> PipelineModel:
    """Fit ``regressor`` in a pipeline that imputes null, NaN and infinite feature values with ``means``."""
    impute_sql = ", ".join(
        f"if(abs(double({quoted(name)})) < double('inf'), {quoted(name)}, {double_literal(means[name])})"
        f" AS {quoted(f'{name}_filled')}"
        for name in features
    )
    input_columns = [f"{name}_filled" for name in features]
    imputer = SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__")
    # Fitting scans the data three times, and array_to_vector matches VectorAssembler's output in about half the time.
    features_df = imputer.transform(df).withColumn(
        "features", array_to_vector(array(*map(quoted, input_columns)))
    )
    # Boosting needs the checkpoint directory to truncate its lineage.
    shared_folder(df.sparkSession)
    return PipelineModel(
        [
            imputer,
            VectorAssembler(inputCols=input_columns, outputCol="features"),
            regressor.fit(features_df),
        ]
    )


def _build_param_grid(
    size_param: str, sizes: Sequence[int], depths: Sequence[int]
) -> list[Point]:
    """Build the grid ordered by depth, then size, so that ties go to the simpler model."""
    return [
        {size_param: size, "max_depth": depth}
        for depth, size in sorted(set(product(depths, sizes)))
    ]


def _max_concurrent_fits(
    n_trees: Sequence[int], depths: Sequence[int], data: TrainingSet, extra_ints: int
) -> float:
    max_fits_by_nodes = MAX_CONCURRENT_NODES / (
        max(n_trees) * 2 * min(2 ** max(depths), data.n_train)
    )
    return min(
        max_fits_by_nodes,
        max_fits_in_memory(
            data.rows.sparkSession, data.n_train, len(data.features) + extra_ints
        ),
    )


def max_fits_in_memory(spark: SparkSession, n_rows: int, ints_per_row: int) -> float:
    """Estimate how many fits can cache their data at once. Forests cache one int per feature and per tree for each row."""
    cached_bytes = max(n_rows, 1) * (_ROW_OVERHEAD_BYTES + 4 * ints_per_row)
    return spark.sparkContext.defaultParallelism * _CACHED_BYTES_PER_CORE / cached_bytes


def tree_params(max_depth: int) -> dict:
    """Return the MLlib parameters for trees of the given depth."""
    return {
        "maxDepth": max_depth,
        "cacheNodeIds": max_depth > _DEEP_TREE_THRESHOLD,
        "maxMemoryInMB": _STATISTICS_MB,
    }


def regression_forest_params(
    max_depth: int, n_rows: int, n_features: int, small_pass_mb: int = _SMALL_PASS_MB
) -> dict:
    """Return the MLlib parameters for a regression forest whose splits consider all features.

    Each pass aggregates every row into one node per tree being trained. With all trees at once, those nodes span
    100 MB or more, which hurts cache locality. Large tables are therefore processed a few trees per pass, covering
    at least one full tree level. Features are not subsampled, so the node training order does not change the trees.
    """
    params = tree_params(max_depth) | {"featureSubsetStrategy": "all"}
    # The node ID cache is rewritten for all trees after each pass, so minimize the number of passes for deep forests.
    if n_rows < _MIN_ROWS_FOR_SMALL_PASSES or params["cacheNodeIds"]:
        return params
    widest_level_mb = math.ceil(
        2 ** (max_depth - 1) * n_features * _NODE_BYTES_PER_FEATURE / (1 << 20)
    )
    return params | {
        "maxMemoryInMB": min(max(widest_level_mb, small_pass_mb), _STATISTICS_MB)
    }


def _fit(
    regressor: Estimator, data: TrainingSet, held_out_fold: int | None = None
) -> PipelineModel:
    return fit_with_mean_imputation(
        regressor,
        data.fit_rows(held_out_fold),
        data.features,
        data.moments[held_out_fold].mean,
    )


def _group_trials_by_shared_fit(trials: Sequence[Trial]) -> list[dict[int, Trial]]:
    """Group forest trials that can be scored from a single fit. Each group maps depth to trial."""
    groups = defaultdict(dict)
    for trial in trials:
        n_trees = trial.points[0]["n_trees"]
        depth = trial.points[0]["max_depth"]
        needs_separate_fit = n_trees * 2 ** (depth + 1) > _MAX_NODES_READ_BACK
        groups[n_trees, trial.fold, depth if needs_separate_fit else None][
            depth
        ] = trial
    return list(groups.values())


@dataclass(frozen=True)
class Forest(ModelFamily):
    """Random forests tuned over a grid of tree counts and depths. Every split considers all features."""

    name: ClassVar[str] = "forest"
    grid_fields: ClassVar[tuple[str, ...]] = ("n_trees", "max_depth")
    n_trees: Sequence[int] = (500, 800)
    max_depth: Sequence[int] = (10, 15)
    seed: int = SEED

    def grid(self) -> list[Point]:
        return _build_param_grid("n_trees", self.n_trees, self.max_depth)

    def cross_validate(
        self, data: TrainingSet, trials: Sequence[Trial], report: Report
    ) -> None:
        """Report each trial's MAE. A shallow forest is a truncated deeper one, so different depths can share a fit."""
        spark = data.rows.sparkSession

        def evaluate_group(trials_by_depth: Mapping[int, Trial]) -> None:
            *shallower, deepest = depths = sorted(trials_by_depth)
            (params,), fold = trials_by_depth[deepest]
            model = _fit(self._regressor(data, **params), data, fold)
            levels = ForestLevels.of(spark, model.stages[-1]) if shallower else None
            predictions = [
                *(levels.prediction(col("features"), depth) for depth in shallower),
                col("prediction"),
            ]
            mae_exprs = (
                avg(F.abs(prediction - col(LABEL))) for prediction in predictions
            )
            for depth, mae in zip(
                depths,
                model.transform(data.fold_rows(fold)).agg(*mae_exprs).first(),
                strict=True,
            ):
                report(trials_by_depth[depth], [mae])

        max_concurrency = _max_concurrent_fits(
            self.n_trees, self.max_depth, data, max(self.n_trees)
        )
        map_concurrently(
            spark, evaluate_group, _group_trials_by_shared_fit(trials), max_concurrency
        )

    def fit(self, data: TrainingSet, params: Point) -> PipelineModel:
        return _fit(self._regressor(data, **params), data)

    def _regressor(
        self, data: TrainingSet, n_trees: int, max_depth: int
    ) -> RandomForestRegressor:
        params = regression_forest_params(max_depth, data.n_train, len(data.features))
        return RandomForestRegressor(
            labelCol=LABEL, numTrees=n_trees, seed=self.seed, **params
        )


@dataclass(frozen=True)
class Booster:
    """Configuration for a single gradient-boosted model with squared error loss."""

    n_rounds: int = 800
    max_depth: int = 10
    learning_rate: float = 0.1
    seed: int = SEED

    def regressor(self) -> GBTRegressor:
        """Build the MLlib estimator. Its gradient is twice the residual, and its first tree always has weight 1."""
        return GBTRegressor(
            labelCol=LABEL,
            lossType="squared",
            maxIter=self.n_rounds,
            stepSize=self.learning_rate / 2,
            seed=self.seed,
            **tree_params(self.max_depth),
        )

    def fit(self, data: TrainingSet, held_out_fold: int | None = None) -> PipelineModel:
        """Fit on the training rows, excluding ``held_out_fold``."""
        return _fit(self.regressor(), data, held_out_fold)


def _loss_per_round(model: PipelineModel, df: DataFrame, loss: str) -> list[float]:
    *preprocessing_stages, gbt_model = model.stages
    return list(
        gbt_model.evaluateEachIteration(
            PipelineModel(preprocessing_stages).transform(df), loss
        )
    )


def rmse_per_round(model: PipelineModel, df: DataFrame) -> list[float]:
    """Return the RMSE on ``df`` after each boosting round, computed in a single pass."""
    return [math.sqrt(mse) for mse in _loss_per_round(model, df, "squared")]


@dataclass(frozen=True)
class BoostedTrees(ModelFamily):
    """Gradient-boosted trees tuned over a grid of round counts and depths."""

    grid_fields: ClassVar[tuple[str, ...]] = ("n_rounds", "max_depth")
    n_rounds: Sequence[int] = (500, 800, 1200)
    max_depth: Sequence[int] = (10, 15, 20)
    learning_rate: float = 0.1
    seed: int = SEED
    name: str = "boosted_trees"

    def grid(self) -> list[Point]:
        return _build_param_grid("n_rounds", self.n_rounds, self.max_depth)

    def trials(self, data: TrainingSet) -> list[Trial]:
        """Return one trial per depth and fold. Smaller ensembles are prefixes of the largest, so one fit scores all."""
        return [
            Trial(
                [params for params in self.grid() if params["max_depth"] == depth], fold
            )
            for depth, fold in product(
                sorted(set(self.max_depth), reverse=True), data.usable_folds
            )
        ]

    def cross_validate(
        self, data: TrainingSet, trials: Sequence[Trial], report: Report
    ) -> None:
        def evaluate_trial(trial: Trial) -> None:
            largest_model = self._booster(**trial.points[-1]).fit(data, trial.fold)
            mae_per_round = _loss_per_round(
                largest_model, data.fold_rows(trial.fold), "absolute"
            )
            report(
                trial,
                [mae_per_round[params["n_rounds"] - 1] for params in trial.points],
            )

        max_concurrency = _max_concurrent_fits(
            self.n_rounds, self.max_depth, data, _BOOSTER_INTS
        )
        map_concurrently(
            data.rows.sparkSession, evaluate_trial, trials, max_concurrency
        )

    def fit(self, data: TrainingSet, params: Point) -> PipelineModel:
        return self._booster(**params).fit(data)

    def _booster(self, n_rounds: int, max_depth: int) -> Booster:
        return Booster(n_rounds, max_depth, self.learning_rate, self.seed)
