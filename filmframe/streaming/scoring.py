"""Streaming inference on feature rows with a saved rating model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filmframe.models.split import with_split
from filmframe.operators.columns import replace_missing_with_null
from filmframe.schemas import LABEL
from filmframe.sources.tables import table_path
from filmframe.streaming.batches import start


class ScoringStream:
    """Appends one prediction per feature row to ``predictions``. The query is stateless and never shuffles."""

    def __init__(self, spark: SparkSession, output_dir: str, model_dir: str):
        """Load the model from ``model_dir``, which can hold any model saved by the training job."""
        self._spark = spark
        self._output_dir = output_dir
        self._model = PipelineModel.load(model_dir)
        self._path = table_path(output_dir, "predictions")

    def start(self, features: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of feature rows. Spark's file sink commits each batch exactly once."""
        scored_df = self._model.transform(
            with_split(replace_missing_with_null(features, keep=["title_id"]))
        )
        writer = scored_df.select(
            "row_id", "title_id", LABEL, "split", "prediction"
        ).writeStream.format("parquet")
        return start(
            self._spark,
            writer.option("path", self._path),
            self._output_dir,
            "scoring",
            interval,
        )

    def predictions(self) -> DataFrame:
        """Return the rows scored so far. ``split`` identifies the titles that may have been used in training."""
        return self._spark.read.parquet(self._path)
