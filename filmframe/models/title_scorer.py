"""A rating model for typed titles that bundles its label dictionaries and imputation values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmframe.functions.missing import count_nulls
from filmframe.models.trees import Booster, fit_with_mean_imputation
from filmframe.operators.dictionary import UNSEEN_CODE, LabelDictionary
from filmframe.operators.encoding import encode_titles, fit_dictionary
from filmframe.operators.imputation import column_means
from filmframe.runtime import run_concurrently, materialize
from filmframe.schemas import LABEL_ENCODED_COLUMNS, FEATURE_COLUMNS, LABEL
from filmframe.sources.tables import read_table, table_path, write_table


@dataclass(frozen=True)
class TitleScorer:
    """Predicts ratings for new titles using the same encoding as in training."""

    dictionary: LabelDictionary
    model: PipelineModel

    @classmethod
    def fit(cls, catalog_df: DataFrame, booster: Booster = Booster()) -> TitleScorer:
        """Fit label encodings on the full typed catalogue, and imputation means and trees on its rated rows."""
        dictionary = fit_dictionary(catalog_df)
        rated_df = materialize(
            encode_titles(catalog_df.dropna(subset=LABEL), dictionary).select(
                *FEATURE_COLUMNS, LABEL
            )
        )
        if rated_df.isEmpty():
            raise ValueError("the catalogue has no rated rows to train on")
        means = {
            name: mean or 0.0
            for name, mean in column_means(rated_df, FEATURE_COLUMNS).items()
        }
        return cls(
            dictionary,
            fit_with_mean_imputation(
                booster.regressor(), rated_df, FEATURE_COLUMNS, means
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TitleScorer:
        """Load a scorer written by :meth:`save`."""
        dictionary = LabelDictionary(
            read_table(spark, table_path(folder, "dictionary")), LABEL_ENCODED_COLUMNS
        )
        return cls(dictionary, PipelineModel.load(f"{folder}/model"))

    def save(self, folder: str) -> None:
        """Save the dictionaries and the model to ``folder``, overwriting any existing versions."""
        run_concurrently(
            self.dictionary.table.sparkSession,
            lambda: write_table(self.dictionary.table, folder, "dictionary"),
            lambda: self.model.write().overwrite().save(f"{folder}/model"),
        )

    def score(self, titles_df: DataFrame) -> DataFrame:
        """Return a ``prediction`` for each typed title, with counts of its missing and unseen feature values."""
        n_unseen = sum(
            col(name).eqNullSafe(UNSEEN_CODE).cast("int")
            for name in LABEL_ENCODED_COLUMNS
            if name in FEATURE_COLUMNS
        )
        return self.model.transform(encode_titles(titles_df, self.dictionary)).select(
            "row_id",
            "title_id",
            LABEL,
            count_nulls(FEATURE_COLUMNS).alias("n_missing"),
            n_unseen.alias("n_unseen"),
            "prediction",
        )
