"""Estimation of each channel's positive share, accounting for label uncertainty.

With a true positive share ``s``, a POSITIVE label with error probability ``q = 1 - confidence`` has
likelihood ``s + q(1 - 2s)``; for a NEGATIVE label, ``1 - s`` replaces ``s``. The estimate is the
root of the log-likelihood's gradient.

Root finding directly on the comments would scan them once per iteration. Instead, one pass groups
them into narrow geometric bands of ``q = center * (1 + offset)`` and sums the powers of their
offsets. A band's gradient is a power series in those sums, whose terms shrink at least tenfold
each, so a few hundred small rows summarize a channel of any size to about twelve digits.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    log2,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelmood.functions.sentiment import has_confidence, is_positive, safe_ratio
from reelmood.operators.summaries import with_channel
from reelmood.runtime.session import register_pickle_by_value

BANDS_PER_HALVING = 4
SERIES_TERMS = 12
BISECTION_ITERATIONS = 48


def channel_prevalence(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each channel's share of POSITIVE labels and estimated true share, ``prevalence``."""
    error_prob = 1 - col("sentiment_score")
    center = col("center")
    nearest_center = F.pow(
        2.0, rint(log2(error_prob) * BANDS_PER_HALVING) / BANDS_PER_HALVING
    )
    offset = zeroifnull(try_divide(error_prob, center) - 1)
    power_sums = (
        F.sum((1 - 2 * error_prob) * F.pow(offset, power))
        for power in range(SERIES_TERMS)
    )
    bands = (
        with_channel(comments.filter(has_confidence()), videos)
        .withColumn("center", zeroifnull(nearest_center))
        .groupBy("channel_id", is_positive().alias("positive"), center)
        .agg(count("*").alias("comments"), array(*power_sums).alias("sums"))
    )
    per_channel = bands.groupBy("channel_id").agg(
        F.sum("comments").alias("total_comments"),
        F.sum(when(col("positive"), col("comments")).otherwise(0)).alias("pos_count"),
        collect_list(struct("positive", "center", "sums")).alias("bands"),
    )
    register_pickle_by_value()
    return per_channel.select(
        "channel_id",
        "total_comments",
        safe_ratio("pos_count").alias("pos_pct"),
        arrow_udf(_estimate_max_likelihood_shares, "double")("bands").alias(
            "prevalence"
        ),
    )


def _estimate_max_likelihood_shares(channels: pa.Array) -> pa.Array:
    """Find each channel's gradient root by vectorized bisection; a channel is a list of bands."""
    channel_idx = np.repeat(np.arange(len(channels)), channels.value_lengths())
    positive, center, power_sums = channels.flatten().flatten()
    positive = np.asarray(positive)
    center = np.asarray(center)
    power_sums = np.asarray(power_sums.flatten()).reshape(-1, SERIES_TERMS).T

    estimate, step = np.full(len(channels), 0.5), 0.25
    for _ in range(BISECTION_ITERATIONS):
        label_share = np.where(
            positive, estimate[channel_idx], 1 - estimate[channel_idx]
        )
        shift = center * (1 - 2 * label_share)
        likelihood = label_share + shift
        band_grad = (
            np.polynomial.polynomial.polyval(
                -shift / likelihood, power_sums, tensor=False
            )
            / likelihood
        )
        grad = np.bincount(
            channel_idx, np.where(positive, band_grad, -band_grad), len(channels)
        )
        # The prior adds one pseudocount per class, which keeps the root away from 0 and 1.
        estimate += step * np.sign(grad + 1 / estimate - 1 / (1 - estimate))
        step /= 2
    return pa.array(estimate)
