"""Analytical queries on videos, channels and their audiences."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelmood.analytics import (
    audience,
    author_effects,
    forecast,
    prevalence,
    reception,
    selection,
    sketches,
    topics,
    trends,
    vocabulary,
)
from reelmood.plans.common import load_lexicon, open_store
from reelmood.sources.inputs import read_input, read_inputs

# Videos before this timestamp are used for training; predictions cover those at or after it.
FORECAST_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)


def latest_uploads_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comment sentiment for each channel's latest videos from flat records."""
    inputs = read_inputs(spark, data_dir, "raw_videos", "raw_comments")
    return selection.latest_uploads_sentiment(*inputs, load_lexicon(spark, data_dir))


def cap_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the comment limit biases each video's positive share."""
    records = read_input(spark, data_dir, "raw_comments")
    return selection.cap_bias(records, load_lexicon(spark, data_dir))


def sampled_sentiment_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's positive share by scoring a random sample of 500 comments."""
    records = read_input(spark, data_dir, "raw_comments")
    return selection.sampled_sentiment(records, load_lexicon(spark, data_dir))


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sentiment and audience size per video, per channel and overall."""
    return reception.sentiment_rollup(*_read_comments_and_videos(spark, data_dir))


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by positive share without favoring those with few comments."""
    channels = read_input(spark, data_dir, "stored_channels")
    return reception.channel_leaderboard(
        *_read_comments_and_videos(spark, data_dir), channels
    )


def video_vs_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify videos with much better or worse sentiment than the rest of their channel."""
    return reception.video_vs_channel(*_read_comments_and_videos(spark, data_dir))


def like_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight comments by like count to measure the sentiment that viewers endorse."""
    return reception.like_weighted_sentiment(
        read_input(spark, data_dir, "stored_comments")
    )


def top_comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most liked positive and negative comments for each video."""
    return reception.top_comments(read_input(spark, data_dir, "stored_comments"))


def upload_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each channel's sentiment across consecutive uploads."""
    return trends.upload_trend(*_read_comments_and_videos(spark, data_dir))


def daily_channel_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series per channel, with a rolling seven-day share."""
    return trends.daily_sentiment(*_read_comments_and_videos(spark, data_dir))


def channel_sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each channel's daily sentiment."""
    return trends.sentiment_shifts(*_read_comments_and_videos(spark, data_dir))


def sentiment_by_video_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment volume and sentiment by time since upload."""
    return trends.sentiment_by_age(*_read_comments_and_videos(spark, data_dir))


def forecast_video_sentiment(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Predict the positive share of a video's later comments from its first day."""
    return forecast.forecast_sentiment(
        *_read_comments_and_videos(spark, data_dir), cutoff
    )


def sentiment_telling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that best discriminate each channel's negative and positive comments."""
    return vocabulary.top_discriminative_words(
        *_read_comments_and_videos(spark, data_dir)
    )


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from negative comments and compute each channel's topic distribution."""
    return topics.complaint_topics(*_read_comments_and_videos(spark, data_dir))


def approx_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bigrams in negative comments, with approximate counts."""
    return sketches.complaint_phrases(read_input(spark, data_dir, "stored_comments"))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of model confidence per channel and label."""
    return sketches.confidence_quantiles(*_read_comments_and_videos(spark, data_dir))


def approx_distinct_commenters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store commenter sketches per channel and month, and roll up approximate distinct counts."""
    table = open_store(spark, data_dir, output_dir).table(sketches.COMMENTER_SKETCHES)
    table.replace(
        sketches.commenter_sketches(*_read_comments_and_videos(spark, data_dir))
    )
    return sketches.distinct_commenters(table.read())


def one_vote_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure channel sentiment, weighting all commenters equally."""
    return audience.one_vote_per_author(*_read_comments_and_videos(spark, data_dir))


def returning_commenter_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure commenter retention and sentiment transitions by previous comment sentiment."""
    return audience.sentiment_transitions(*_read_comments_and_videos(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel pairs that share commenters, and compare those commenters' sentiment on each."""
    return audience.audience_overlap(*_read_comments_and_videos(spark, data_dir))


def audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels connected by shared audiences to compare each with its peers."""
    return audience.audience_clusters(*_read_comments_and_videos(spark, data_dir))


def author_adjusted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's sentiment, controlling for commenter bias."""
    return author_effects.author_adjusted_sentiment(
        read_input(spark, data_dir, "stored_comments")
    )


def channel_prevalence_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's true positive share from the model's confidence scores."""
    return prevalence.channel_prevalence(*_read_comments_and_videos(spark, data_dir))


def _read_comments_and_videos(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "stored_comments", "stored_videos")
