"""Distributed scoring without a shuffle, using a NumPy model or several models in one scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, lit, struct

from tabloom.features.vectors import FEATURES
from tabloom.shipping import ship_package


def batch_score_column(
    df: DataFrame, num_features: int, score_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Build an array column with `score_fn`, which maps a ``features`` matrix to an output matrix.

    Only the feature vectors are sent to Python, in Arrow batches. Null elements become NaN.
    """

    @arrow_udf("array<double>")
    def model_scores(vectors: pa.Array) -> pa.Array:
        flat_features = vectors.flatten().to_numpy(zero_copy_only=False)
        outputs = score_fn(flat_features.reshape(len(vectors), num_features))
        offsets = np.arange(0, outputs.size + 1, outputs.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, outputs.ravel())

    ship_package(df.sparkSession)
    return model_scores(FEATURES)


def score_with_models(
    df: DataFrame, models: Mapping[str, Transformer], output_columns: Sequence[str]
) -> DataFrame:
    """Score `df` with every model, returning one row per input row and ``model_name``.

    Any of the `output_columns` that a model does not produce are null. The input is scanned and
    its features are computed once, regardless of the number of models.
    """
    input_columns, result_columns = df.columns, []
    for name, model in models.items():
        scored_df = model.transform(df)
        fields = [
            column if column in scored_df.columns else lit(None).alias(column)
            for column in output_columns
        ]
        result = struct(lit(name).alias("model_name"), *fields).alias(
            f"_result_{len(result_columns)}"
        )
        df = scored_df.select(*input_columns, *result_columns, result)
        result_columns.append(df.columns[-1])
    return df.select(*input_columns, inline(array(*result_columns)))
