"""The main pipeline and its stages, from channel requests to stored tables and reports."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmood import schemas
from reelmood.analytics.quality import capture_quality
from reelmood.functions.sentiment import COUNT_COLUMNS
from reelmood.jobs.channel_run import ChannelRun, run_channels
from reelmood.operators.records import iter_run_ids
from reelmood.operators.summaries import summarize_channels
from reelmood.plans.common import load_lexicon, open_store
from reelmood.settings import NO_LIMITS
from reelmood.sources.inputs import read_inputs
from reelmood.sources.store import Store

_RUN_INPUTS = ("channel_requests", "api_pages")


def channel_sentiment_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline against the stored tables, and return a report for each request."""
    store = open_store(spark, data_dir, output_dir, "channels", "videos", "comments")
    requests, pages = read_inputs(spark, data_dir, *_RUN_INPUTS)
    return run_channels(
        requests, pages, store.path, load_lexicon(spark, data_dir)
    ).reports


def backfill_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a new store without video or comment limits, and return its video summary."""
    store = open_store(spark, data_dir, output_dir)
    requests, pages = read_inputs(spark, data_dir, *_RUN_INPUTS)
    scorer = load_lexicon(spark, data_dir)
    return run_channels(requests, pages, store.path, scorer, NO_LIMITS).video_summary


def run_restart_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery, and return per-channel counts from the resulting store.

    Runs are applied sequentially. The last one fails between the video and comment stages, is
    restarted, and is then rerun to exercise idempotency. The final state of the store must match
    that of an uninterrupted run.
    """
    store = open_store(spark, data_dir, output_dir, "channels", "videos", "comments")
    all_requests, pages = read_inputs(spark, data_dir, *_RUN_INPUTS)
    scorer = load_lexicon(spark, data_dir)
    last_run_id = all_requests.agg(F.max("run_id")).first()[0]
    for run_id in iter_run_ids(all_requests):
        requests = all_requests.filter(col("run_id") == run_id)
        if run_id == last_run_id:
            with suppress(_SimulatedFailure):
                run_channels(requests, pages, store.path, _FailingScorer())
            run_channels(requests, pages, store.path, scorer)
        run_channels(requests, pages, store.path, scorer)
    return _build_channel_inventory(Store(spark, store.path))


def ingest_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the requested channels, and return the channel table."""
    store = open_store(spark, data_dir, output_dir, "channels")
    ChannelRun(*read_inputs(spark, data_dir, *_RUN_INPUTS)).store_channels(
        store
    ).confirm()
    return store.channels.read()


def ingest_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest uploads of the requested channels, and return the video table."""
    store = open_store(spark, data_dir, output_dir, "videos")
    ChannelRun(*read_inputs(spark, data_dir, *_RUN_INPUTS)).store_videos(
        store
    ).confirm()
    return store.videos.read()


def ingest_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and upsert the comments on the latest uploads, and return the comment table."""
    store = open_store(spark, data_dir, output_dir, "comments")
    run = ChannelRun(*read_inputs(spark, data_dir, *_RUN_INPUTS))
    run.read_pages()
    run.store_comments(store, load_lexicon(spark, data_dir)).confirm()
    return store.comments.read()


def run_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each request's status with its video and comment counts, and return the table."""
    status_table = open_store(spark, data_dir, output_dir).table(schemas.REQUEST_STATUS)
    run = ChannelRun(*read_inputs(spark, data_dir, *_RUN_INPUTS), status_only=True)
    status_table.upsert(run.status())
    return status_table.read()


class _SimulatedFailure(Exception):
    """Failure injected to test recovery."""


class _FailingScorer:
    """Scorer that fails a run at the comment stage, after its videos have been stored."""

    def score(self, comments: DataFrame) -> DataFrame:
        raise _SimulatedFailure


def _build_channel_inventory(store: Store) -> DataFrame:
    channels = store.channels.read()
    stored_counts = capture_quality(
        channels, store.videos.read(), store.comments.read()
    )
    sentiment_counts = summarize_channels(store.summary.read()).select(
        "channel_id", *COUNT_COLUMNS
    )
    return (
        channels.drop("channel_url")
        .join(
            stored_counts.select("channel_id", "videos_stored", "comments_stored"),
            "channel_id",
        )
        .join(sentiment_counts, "channel_id", "left")
        .fillna(0)
    )
