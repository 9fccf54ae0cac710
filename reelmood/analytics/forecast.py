"""Forecasting of a video's later comment sentiment from its first-day comments."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from reelmood.functions.sentiment import is_positive, safe_ratio
from reelmood.functions.times import DAY, micros_between
from reelmood.operators.summaries import filter_countable_comments
from reelmood.runtime.scratch import materialize
from reelmood.skew.keyed import join_skewed

MIN_LATE_COMMENTS = 5
# Number of early comments, and of past videos, at which each feature is shrunk by half.
EARLY_HALF_WEIGHT = 5
HISTORY_HALF_WEIGHT = 2
RIDGE = 0.001


def forecast_sentiment(
    comments: DataFrame, videos: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the positive share of late comments for videos published at or after ``cutoff``.

    A linear model is trained on pre-cutoff videos with two features: a video's first-day sentiment
    and the sentiment of its channel's other pre-cutoff videos. Both shrink toward the global mean
    when data is sparse. Without training data, falls back to the smoothed first-day share.
    """
    is_past = col("is_past")
    counts = materialize(
        _early_and_late_counts(comments, videos)
        .withColumn("is_past", col("uploaded_at") < lit(cutoff))
        .withColumn(
            "label", when(is_past, safe_ratio("late_pos_count", "late_comments"))
        )
    )
    is_training = is_past & (col("late_comments") >= MIN_LATE_COMMENTS)
    means = counts.filter(is_training).agg(
        _laplace_smoothed_share(F.sum("early_pos_count"), F.sum("early_comments")),
        avg("label"),
    )
    early_mean, late_mean = means.first()
    if late_mean is None:
        early_share = _laplace_smoothed_share(
            col("early_pos_count"), col("early_comments")
        )
        predictions = counts.withColumn("prediction", early_share)
    else:
        featurized = _with_features(counts, early_mean, late_mean)
        model = LinearRegression(regParam=RIDGE, solver="normal").fit(
            featurized.filter(is_training)
        )
        predictions = model.transform(featurized)
    clipped = least(greatest("prediction", lit(0.0)), lit(1.0))
    return predictions.filter(~is_past).select(
        "video_id",
        "early_comments",
        "early_pos_count",
        clipped.alias("predicted_pos_pct"),
    )


def _early_and_late_counts(comments: DataFrame, videos: DataFrame) -> DataFrame:
    uploads = videos.select(
        "video_id", "channel_id", col("published_at").alias("uploaded_at")
    )
    uploads = uploads.dropna(subset=["uploaded_at"])
    is_early = micros_between("uploaded_at", "published_at") < DAY
    counts = (
        join_skewed(filter_countable_comments(comments), uploads, ["video_id"])
        .groupBy("video_id")
        .agg(
            count_if(is_early).alias("early_comments"),
            count_if(is_early & is_positive()).alias("early_pos_count"),
            count_if(~is_early).alias("late_comments"),
            count_if(~is_early & is_positive()).alias("late_pos_count"),
        )
    )
    return uploads.join(counts, "video_id", "left").fillna(0)


def _with_features(counts: DataFrame, early_mean: float, late_mean: float) -> DataFrame:
    """Add mean-centered features for first-day sentiment and leave-one-out channel history."""
    early = col("early_comments")
    late = col("late_comments")
    label = col("label")
    weight = when(label.isNotNull(), late / (late + MIN_LATE_COMMENTS)).otherwise(0.0)
    residual = zeroifnull(weight * (label - late_mean))
    history = counts.groupBy("channel_id").agg(
        F.sum(weight).alias("channel_weight"), F.sum(residual).alias("channel_surplus")
    )
    early_feature = (col("early_pos_count") - early_mean * early) / (
        early + EARLY_HALF_WEIGHT
    )
    history_weight = col("channel_weight") - weight
    history_feature = (col("channel_surplus") - residual) / (
        history_weight + HISTORY_HALF_WEIGHT
    )
    features = array_to_vector(array(early_feature, zeroifnull(history_feature)))
    return join_skewed(counts, history, ["channel_id"], "left").withColumn(
        "features", features
    )


def _laplace_smoothed_share(positive: Column, total: Column) -> Column:
    return (positive + 1) / (total + 2)
