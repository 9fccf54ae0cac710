"""Pipeline run metrics and data quality checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelmood.analytics import quality
from reelmood.jobs.channel_run import ChannelRun
from reelmood.sources.inputs import read_input, read_inputs


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of requests that completed every stage, per run."""
    requests, pages = read_inputs(spark, data_dir, "channel_requests", "api_pages")
    return quality.completion_rates(
        ChannelRun(requests, pages, status_only=True).status()
    )


def fetch_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API request counts and failures by cause, per run and resource."""
    return quality.error_rates(read_input(spark, data_dir, "api_pages"))


def capture_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored row counts and sentiment label coverage per channel."""
    inputs = read_inputs(
        spark, data_dir, "stored_channels", "stored_videos", "stored_comments"
    )
    return quality.capture_quality(*inputs)


def sentiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of all stored comments that have both a label and a score."""
    return quality.sentiment_coverage(read_input(spark, data_dir, "stored_comments"))


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and foreign key violations in stored and raw tables."""
    channels, videos, comments = read_inputs(
        spark, data_dir, "stored_channels", "stored_videos", "stored_comments"
    )
    video_records, comment_records = read_inputs(
        spark, data_dir, "raw_videos", "raw_comments"
    )
    channel_ids = channels.select("channel_id")
    video_ids = videos.select("video_id")
    all_video_ids = video_ids.union(video_records.select("video_id"))
    checks = [
        quality.check_keys("stored_channels", channels, "channel_id"),
        quality.check_keys("stored_videos", videos, "video_id", channel_ids),
        quality.check_keys("stored_comments", comments, "comment_id", video_ids),
        quality.check_keys("raw_videos", video_records, "video_id", channel_ids),
        quality.check_keys(
            "raw_comments", comment_records, "comment_id", all_video_ids
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def stored_comment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored comments that fail a validation rule, along with the rule violated."""
    return quality.audit_comments(
        *read_inputs(spark, data_dir, "stored_comments", "stored_videos")
    )
