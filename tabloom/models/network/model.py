"""Batch inference on a DataFrame with a trained or imported neural network."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from tabloom.features.stages import Stage
from tabloom.functions.decisions import apply_threshold, argmax_class
from tabloom.functions.numeric import sigmoid
from tabloom.models.network.layers import Network
from tabloom.models.scoring import batch_score_column


@dataclass(eq=False)
class NetworkModel(Stage):
    """A pipeline stage that adds the network's prediction as ``predicted``.

    Also adds ``logit`` and ``probability`` for a single-output network, or ``logits`` otherwise.
    """

    network: Network
    weights: np.ndarray
    threshold: float = 0.5

    def _transform(self, df: DataFrame) -> DataFrame:
        score_fn = partial(self.network.logits, self.weights.astype(np.float64))
        logits = batch_score_column(df, self.network.inputs, score_fn)
        if self.network.outputs > 1:
            return df.withColumn("logits", logits).withColumn(
                "predicted", argmax_class("logits")
            )
        return (
            df.withColumn("logit", get(logits, 0))
            .withColumn("probability", sigmoid("logit"))
            .withColumn("predicted", apply_threshold("probability", self.threshold))
        )
