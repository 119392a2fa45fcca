"""Base class for fitted transformers with a small learned state."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class FittedTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """An MLlib transformer that applies its learned state to any batch or streaming DataFrame.

    The state must be JSON-serializable and its size independent of the row count. The transformer
    can be saved, loaded and used in a ``PipelineModel`` like any other MLlib stage.
    """

    state = Param(Params._dummy(), "state", "what was learned from the data")

    def __init__(self, learned: dict[str, Any] | None = None):
        super().__init__()
        self._set(state=learned or {})

    @property
    def learned(self) -> dict[str, Any]:
        """The learned state."""
        return self.getOrDefault(self.state)
