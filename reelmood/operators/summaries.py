"""Aggregate sentiment per video and per channel, and format the channel report.

Comments are pre-aggregated per video before any join to avoid skew: even a video with a third of
all comments enters the joins as a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    format_number,
    format_string,
    lit,
    when,
)

from reelmood.functions.sentiment import (
    COUNT_COLUMNS,
    count_labels,
    is_valid,
    safe_ratio,
    share_columns,
    sum_counts,
)
from reelmood.skew.keyed import join_skewed


def filter_countable_comments(comments: DataFrame) -> DataFrame:
    """Return the stored comments that summaries count: scored, with a non-null ``video_id``."""
    return comments.filter(is_valid() & col("video_id").isNotNull())


def video_counts(comments: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Count sentiment labels per video, optionally also grouped by ``group_columns``."""
    return (
        filter_countable_comments(comments)
        .groupBy("video_id", *group_columns)
        .agg(*count_labels())
    )


def with_channel(
    df: DataFrame, videos: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Add the ``channel_id`` of each row's video, dropping rows with no channel."""
    video_channels = videos.filter(col("channel_id").isNotNull()).select(
        "video_id", "channel_id", *extra_columns
    )
    return join_skewed(df, video_channels, ["video_id"])


def channel_counts(
    comments: DataFrame, videos: DataFrame, *group_columns: str
) -> DataFrame:
    """Count sentiment labels per channel, optionally also grouped by comment columns."""
    per_video_counts = with_channel(video_counts(comments, *group_columns), videos)
    return per_video_counts.groupBy("channel_id", *group_columns).agg(
        *sum_counts(*COUNT_COLUMNS)
    )


def video_totals(comments: DataFrame) -> DataFrame:
    """Return the label counts, mean score and number of non-null scores per video."""
    return (
        filter_countable_comments(comments)
        .groupBy("video_id")
        .agg(
            *count_labels(),
            avg("sentiment_score").alias("avg_sentiment_score"),
            count("sentiment_score").alias("score_count"),
        )
    )


def adjust_totals(
    totals: DataFrame, added_comments: DataFrame, removed_comments: DataFrame
) -> DataFrame:
    """Incrementally update ``video_totals`` for added and removed comments."""
    added_totals = video_totals(added_comments)
    removed_totals = video_totals(removed_comments)
    signed_totals = (
        totals.select(*added_totals.columns)
        .union(added_totals)
        .withColumn("sign", lit(1))
    )

    def signed_sum(value: Column) -> Column:
        return F.sum(col("sign") * value)

    score_count = col("score_count")
    return (
        signed_totals.union(removed_totals.withColumn("sign", lit(-1)))
        .groupBy("video_id")
        .agg(
            *(signed_sum(col(name)).alias(name) for name in COUNT_COLUMNS),
            safe_ratio(
                signed_sum(score_count * col("avg_sentiment_score")),
                signed_sum(score_count),
            ),
            signed_sum(score_count),
        )
        .toDF(*added_totals.columns)
        .filter(col("total_comments") > 0)
    )


def to_summary_rows(totals: DataFrame, videos: DataFrame) -> DataFrame:
    """Build summary table rows by adding label shares, channel and title to ``video_totals``."""
    video_metadata = videos.select("video_id", "channel_id", "video_title")
    return totals.withColumns(share_columns("pos", "neg", "neu")).join(
        video_metadata, "video_id", "left"
    )


def summarize_videos(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the user-facing summary. The mean score is a mean confidence, not signed by label."""
    return to_summary_rows(video_totals(comments), videos).drop("score_count")


def summarize_channels(video_summary: DataFrame) -> DataFrame:
    """Return counts and shares per channel, weighting all comments equally.

    Rows with a null ``channel_id`` form their own group.
    """
    counts = video_summary.groupBy("channel_id").agg(*sum_counts(*COUNT_COLUMNS))
    return counts.withColumns(share_columns("pos", "neg", "neu"))


def report_channels(channels: DataFrame, channel_summary: DataFrame) -> DataFrame:
    """Return each channel with its counts and a one-line ``report`` summarizing them."""
    percentages = [
        format_number(safe_ratio(name) * 100, 1) for name in COUNT_COLUMNS[1:]
    ]
    stats_text = format_string(
        "Total comments: %d, Positive: %s%%, Negative: %s%%, Neutral: %s%%.",
        "total_comments",
        *percentages,
    )
    report = format_string(
        "Analyzed channel '%s' (%s). %s",
        coalesce("channel_title", lit("None")),
        "channel_id",
        when(col("total_comments") > 0, stats_text).otherwise(
            "No comments found for the latest videos."
        ),
    )
    channels_with_counts = channels.join(channel_summary, "channel_id", "left").fillna(
        0, list(COUNT_COLUMNS)
    )
    return channels_with_counts.select(
        "channel_id", *COUNT_COLUMNS, report.alias("report")
    )
