"""Distributed batch inference with a caller-supplied model."""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from reelmood.runtime.session import register_pickle_by_value
from reelmood.schemas import DOUBLE, STRING, schema_of
from reelmood.settings import MAX_TOKENS

# Takes non-empty texts and a token limit, and returns one row of results per text.
Model = Callable[[list[str], int], pd.DataFrame]

BATCH_SIZE = 4_096


class BatchModelScorer:
    """Applies any Python model to Arrow batches of comments.

    ``load_model`` runs once per Python worker, so weights are never serialized with a task. The
    model returns ``sentiment_label``, ``sentiment_score`` and any ``extra_columns``, which must be
    numeric or string. Each row is scored once, and empty text is never passed to the model.

    Adaptive query execution sizes partitions by bytes, a poor proxy for inference cost. For a
    slow model, set ``partitions`` to repartition the rows evenly before scoring.
    """

    def __init__(
        self,
        load_model: Callable[[], Model],
        max_tokens: int = MAX_TOKENS,
        extra_columns: Mapping[str, DataType] | None = None,
        partitions: int | None = None,
    ) -> None:
        register_pickle_by_value()
        schema = schema_of(
            sentiment_label=STRING, sentiment_score=DOUBLE, **(extra_columns or {})
        )
        output_cols = schema.names
        predict_udf = predict_batch_udf(
            lambda: _make_predict_fn(load_model(), max_tokens, output_cols),
            return_type=schema,
            batch_size=BATCH_SIZE,
        )
        # Prevent Spark from evaluating the UDF a second time for a filter on its output.
        self._predict = predict_udf.asNondeterministic()
        self._names = output_cols
        self._partitions = partitions

    def score(self, comments: DataFrame) -> DataFrame:
        """Add the model's output columns, which are null for empty text."""
        if self._partitions:
            comments = comments.repartition(self._partitions)
        predictions_df = comments.withColumn(
            "_prediction", self._predict("comment_text")
        )
        prediction_cols = {name: col("_prediction")[name] for name in self._names}
        return predictions_df.withColumns(prediction_cols).drop("_prediction")


def _make_predict_fn(
    model: Model, max_tokens: int, output_cols: list[str]
) -> Callable[[np.ndarray], dict[str, np.ndarray]]:
    def predict(texts: np.ndarray) -> dict[str, np.ndarray]:
        has_text = texts != ""
        results = {name: np.full(len(texts), None) for name in output_cols}
        if has_text.any():
            predictions = model(texts[has_text].tolist(), max_tokens)
            for name in output_cols:
                results[name][has_text] = predictions[name].to_numpy()
        return results

    return predict
