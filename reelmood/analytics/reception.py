"""Sentiment rollups, rankings and comparisons for videos and channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    greatest,
    grouping,
    lit,
    when,
)

from reelmood.functions.sentiment import (
    COUNT_COLUMNS,
    has_author,
    is_binary,
    is_negative,
    is_positive,
    safe_ratio,
    sum_counts,
    two_proportion_z_score,
    wilson_lower_bound,
)
from reelmood.operators.summaries import (
    channel_counts,
    filter_countable_comments,
    video_counts,
    with_channel,
)
from reelmood.skew.keyed import top_n_per_group, join_skewed
from reelmood.skew.ordered import order_globally

Z_95 = 1.96
EXAMPLES_PER_LABEL = 3


def sentiment_rollup(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Roll up label counts and exact distinct commenters per video, per channel and overall."""
    video_channels = videos.select("video_id", "channel_id")
    grain = (
        when(grouping("channel_id") == 1, "all")
        .when(grouping("video_id") == 1, "channel")
        .otherwise("video")
    )
    commenters = count_distinct(when(has_author(), col("author_name")))
    return (
        join_skewed(
            video_counts(comments, "author_name"), video_channels, ["video_id"], "left"
        )
        .rollup("channel_id", "video_id")
        .agg(
            grain.alias("grain"),
            *sum_counts(*COUNT_COLUMNS),
            commenters.alias("commenters")
        )
        .withColumn("pos_pct", safe_ratio("pos_count"))
        .select(
            "grain", "channel_id", "video_id", *COUNT_COLUMNS, "pos_pct", "commenters"
        )
    )


def channel_leaderboard(
    comments: DataFrame, videos: DataFrame, channels: DataFrame, z: float = Z_95
) -> DataFrame:
    """Rank all channels by the Wilson lower bound of their positive share."""
    lower_bound = wilson_lower_bound(col("pos_pct"), col("total_comments"), z)
    channel_scores = (
        channel_counts(comments, videos)
        .withColumn("pos_pct", safe_ratio("pos_count"))
        .join(channels, "channel_id", "left")
        .select("channel_id", "channel_title", "total_comments", "pos_pct")
        .withColumn("pos_lower_bound", lower_bound)
    )
    order = [col("pos_lower_bound").desc(), "channel_id"]
    return order_globally(channel_scores, order).numbered("place").rows


def video_vs_channel(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Compare each video's positive share to the rest of its channel (two-proportion z-score)."""
    per_video = with_channel(video_counts(comments), videos)
    per_channel = per_video.groupBy("channel_id").agg(
        F.sum("total_comments").alias("channel_total"),
        F.sum("pos_count").alias("channel_pos"),
    )
    positive = col("pos_count")
    total = col("total_comments")
    rest_counts = col("channel_pos") - positive, col("channel_total") - total
    return join_skewed(per_video, per_channel, ["channel_id"]).select(
        "video_id",
        "channel_id",
        "total_comments",
        safe_ratio(positive, total).alias("pos_pct"),
        safe_ratio(*rest_counts).alias("rest_pos_pct"),
        two_proportion_z_score(positive, total, *rest_counts).alias("z_score"),
    )


def like_weighted_sentiment(comments: DataFrame) -> DataFrame:
    """Return sentiment shares per video, weighting each comment by its like count plus one."""
    likes = greatest("like_count", lit(0))

    def weighted_share(condition: Column) -> Column:
        return F.sum(when(condition, likes + 1).otherwise(0)) / F.sum(likes + 1)

    return (
        filter_countable_comments(comments)
        .groupBy("video_id")
        .agg(
            count("*").alias("total_comments"),
            F.sum(likes).alias("total_likes"),
            (count_if(is_positive()) / count("*")).alias("pos_pct"),
            weighted_share(is_positive()).alias("weighted_pos_pct"),
            weighted_share(is_negative()).alias("weighted_neg_pct"),
        )
    )


def top_comments(comments: DataFrame, limit: int = EXAMPLES_PER_LABEL) -> DataFrame:
    """Return the most liked positive and most liked negative comments for each video."""
    group_cols = ["video_id", "sentiment_label"]
    output_cols = [
        "comment_id",
        "author_name",
        "comment_text",
        "like_count",
        "sentiment_score",
    ]
    order = [
        desc_nulls_last("like_count"),
        desc_nulls_last("sentiment_score"),
        "comment_id",
    ]
    candidates = filter_countable_comments(comments).filter(is_binary())
    return top_n_per_group(candidates, group_cols, order, limit).select(
        *group_cols, "place", *output_cols
    )
