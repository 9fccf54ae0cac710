"""Streaming jobs that run until all available files in a data directory are processed.

When rerun with the same ``output_dir``, a query processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmood.plans.common import load_lexicon, open_store
from reelmood.sources.inputs import read_input, stream_input
from reelmood.streaming.activity import CommentBursts, IngestMonitor
from reelmood.streaming.ingest import PAGE_COMMENTS, CommentUpsert, PageIngest
from reelmood.streaming.sentiment import (
    ChannelSummary,
    EarlyReactions,
    HourlySentiment,
    NegativeAlerts,
)


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten, clean and score incoming comment pages, and quarantine invalid ones."""
    job = PageIngest(
        open_store(spark, data_dir, output_dir), load_lexicon(spark, data_dir)
    )
    return job.catch_up(stream_input(spark, data_dir, "api_pages")).select(
        *PAGE_COMMENTS.key,
        "comment_id",
        "comment_text",
        "sentiment_label",
        "sentiment_score"
    )


def stream_comment_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Upsert the comment stream into the comment table, reading from ``feed_dir`` if given."""
    store = open_store(spark, data_dir, output_dir, "comments")
    job = CommentUpsert(store, load_lexicon(spark, data_dir))
    return job.catch_up(stream_input(spark, feed_dir or data_dir, "raw_comments"))


def stream_channel_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts per channel, retracting an edited comment's earlier contribution."""
    store = open_store(spark, data_dir, output_dir)
    scorer = load_lexicon(spark, data_dir)
    job = ChannelSummary(store, scorer, read_input(spark, data_dir, "stored_videos"))
    return job.catch_up(stream_input(spark, data_dir, "raw_comments"))


def stream_hourly_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each video's positive and negative comments in hourly event-time windows."""
    job = HourlySentiment(
        open_store(spark, data_dir, output_dir), load_lexicon(spark, data_dir)
    )
    return job.catch_up(stream_input(spark, data_dir, "raw_comments"))


def stream_negative_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a video's comments are mostly negative within a six-hour window."""
    job = NegativeAlerts(
        open_store(spark, data_dir, output_dir), load_lexicon(spark, data_dir)
    )
    return job.catch_up(stream_input(spark, data_dir, "raw_comments"))


def stream_early_reactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the video and comment streams to get each upload's sentiment in its first 24 hours."""
    job = EarlyReactions(
        open_store(spark, data_dir, output_dir), load_lexicon(spark, data_dir)
    )
    videos = stream_input(spark, data_dir, "raw_videos")
    return job.catch_up(videos, stream_input(spark, data_dir, "raw_comments"))


def stream_ingest_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the comment stream's volume, invalid records and lag in ten-minute windows."""
    job = IngestMonitor(open_store(spark, data_dir, output_dir))
    return job.catch_up(stream_input(spark, data_dir, "raw_comments"))


def stream_comment_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each video's comments into bursts separated by inactivity gaps."""
    job = CommentBursts(open_store(spark, data_dir, output_dir))
    return job.catch_up(stream_input(spark, data_dir, "raw_comments"))
