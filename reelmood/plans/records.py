"""Cleaning, capping, upserts and change history for flat records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmood.functions.text import clean_text
from reelmood.jobs import maintenance
from reelmood.operators import history
from reelmood.operators.records import (
    cap_records,
    deduplicate_records,
    iter_run_ids,
    partition_by_run,
)
from reelmood.plans.common import load_lexicon, open_store
from reelmood.runtime.scratch import scratch_scope
from reelmood.sources.inputs import read_input, read_inputs


def clean_comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text of each raw comment record, and mark empty results as invalid."""
    records = deduplicate_records(read_input(spark, data_dir, "raw_comments"))
    text = clean_text("comment_text").alias("comment_text")
    cleaned = records.select("record_id", "comment_id", text)
    return cleaned.withColumn("is_valid", (col("comment_text") != "").cast("int"))


def cap_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first 500 records per video and run, before validation or scoring."""
    keys = read_input(spark, data_dir, "raw_comments").select(
        "run_id", "video_id", "record_id", "comment_id"
    )
    capped = cap_records(keys.distinct())
    return capped.select("run_id", "video_id", "item_no", "record_id", "comment_id")


def video_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert raw video records, and return the updated video table."""
    store = open_store(spark, data_dir, output_dir, "videos")
    maintenance.load_video_records(store, read_input(spark, data_dir, "raw_videos"))
    return store.videos.read()


def comment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and upsert raw comment records, and return the updated comment table."""
    store = open_store(spark, data_dir, output_dir, "comments")
    records = read_input(spark, data_dir, "raw_comments")
    maintenance.load_comment_records(store, records, load_lexicon(spark, data_dir))
    return store.comments.read()


def incremental_summary_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert comment records one run at a time, recomputing summaries for affected videos only."""
    store = open_store(spark, data_dir, output_dir, "comments")
    store.refresh_summary()
    records = read_input(spark, data_dir, "raw_comments")
    scorer = load_lexicon(spark, data_dir)
    with scratch_scope():
        records = partition_by_run(records, "comment_id")
        for run_id in iter_run_ids(records):
            maintenance.load_and_summarize(
                store, records.filter(col("run_id") == run_id), scorer
            )
    return store.summary.read().drop("channel_id", "video_title")


def channel_sentiment_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct a snapshot of each channel's summary as of the end of every run."""
    inputs = read_inputs(
        spark,
        data_dir,
        "stored_comments",
        "stored_videos",
        "raw_comments",
        "raw_videos",
    )
    return history.channel_history(*inputs, load_lexicon(spark, data_dir))


def comment_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's version history across fetches, with the sentiment of each version."""
    records = read_input(spark, data_dir, "raw_comments")
    return history.edit_history(records, load_lexicon(spark, data_dir))
