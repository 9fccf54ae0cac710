"""Calibration of model confidence against human labels."""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, element_at, greatest, lit

from reelmood.analytics.scorer_checks import with_verdicts
from reelmood.functions.sentiment import (
    has_confidence,
    is_positive,
    positive_probability,
)
from reelmood.runtime.scratch import materialize

# The steps are inlined in the query plan. A fit to n noisy labels has about n^(1/3) steps.
MAX_STEPS = 100_000


def calibrate_confidence(comments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each comment's raw and calibrated probability of POSITIVE.

    Calibration is an isotonic regression on the human labels, applied as a step function. Equal
    probabilities are aggregated before fitting. The fit has few steps regardless of the number of
    labels, so each comment's step is looked up inline, without a join.
    """
    raw = comments.filter(has_confidence()).select(
        "comment_id", positive_probability().alias("raw_probability")
    )
    training = materialize(
        with_verdicts(raw, verdicts)
        .groupBy("raw_probability")
        .agg(
            avg(is_positive("human_label").cast("double")).alias("label"),
            count("*").alias("weight"),
        )
    )
    if training.isEmpty():
        return raw.withColumn("calibrated_probability", lit(None).cast("double"))

    model = IsotonicRegression(featuresCol="raw_probability", weightCol="weight").fit(
        training
    )
    predictions = model.predictions.toArray()
    step_indices = np.flatnonzero(np.diff(predictions, prepend=-1.0))
    if len(step_indices) > MAX_STEPS:
        raise ValueError(
            f"the fit has {len(step_indices)} steps; give the scores fewer digits"
        )
    splits = [-np.inf, *model.boundaries.toArray()[step_indices].tolist(), np.inf]
    binned = Bucketizer(
        splits=splits, inputCol="raw_probability", outputCol="step"
    ).transform(raw)
    # Step 0 is below every training point, so it uses the prediction for step 1.
    step = greatest(col("step").cast("int"), lit(1))
    calibrated = element_at(lit(predictions[step_indices].tolist()), step)
    return binned.select(*raw.columns, calibrated.alias("calibrated_probability"))
