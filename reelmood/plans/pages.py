"""Collection, validation and flattening of API response pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from reelmood import schemas
from reelmood.jobs.collector import Collector
from reelmood.jobs.retry import CommentRetries
from reelmood.operators import channels, history
from reelmood.operators.fetches import Fetches, fetches_to_retry, summarize_fetches
from reelmood.operators.pages import (
    CHANNEL_DETAILS,
    COMMENT_THREADS,
    PLAYLIST_ITEMS,
    flatten_pages,
    is_error_or_malformed,
    classify_pages,
    filter_by_resource,
)
from reelmood.operators.records import iter_run_ids
from reelmood.plans.common import load_lexicon, open_store
from reelmood.runtime.scratch import resolve_output_path, materialize
from reelmood.runtime.session import run_concurrently
from reelmood.schemas import PAGE_KEY
from reelmood.settings import MAX_COMMENTS, MAX_VIDEOS
from reelmood.sources.inputs import read_input, read_inputs
from reelmood.sources.landing import LandingTable
from reelmood.sources.service import NOT_RECORDED_ERROR, RecordedService


def parse_channel_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's channel reference into a channel id or a search term."""
    has_id = col("direct_id").isNotNull()
    has_term = col("search_term").isNotNull()
    kind = when(has_id, "id").when(has_term, "search")
    return channels.parse_requests(
        read_input(spark, data_dir, "channel_requests")
    ).select(
        "request_id",
        kind.alias("kind"),
        coalesce("direct_id", "search_term").alias("ref_value"),
    )


def resolve_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a channel with its title and uploads playlist, or a failure reason."""
    requests, pages = read_inputs(spark, data_dir, "channel_requests", "api_pages")
    return channels.resolve_requests(requests, pages).select(
        *schemas.RESOLUTIONS.schema.names
    )


def collect_channel_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch each request's pages into the landing table by replaying recorded API responses."""
    requests, recorded = read_inputs(spark, data_dir, "channel_requests", "api_pages")
    landing = LandingTable(spark, resolve_output_path(spark, output_dir))
    Collector(RecordedService(recorded), landing).collect_channels(requests)
    outcome = when(col("error") == NOT_RECORDED_ERROR, "absent").when(
        is_error_or_malformed(), "broken"
    )
    return classify_pages(landing.read()).select(
        *PAGE_KEY, outcome.otherwise("landed").alias("outcome"), "item_count"
    )


def paged_fetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Paginate each recorded playlist and comment list up to its limit, and report the outcome."""
    recorded = read_input(spark, data_dir, "api_pages")
    landing = LandingTable(spark, resolve_output_path(spark, output_dir))
    collector = Collector(RecordedService(recorded), landing, stop_at_incomplete=False)
    run_concurrently(
        spark,
        lambda: collector.fetch(
            filter_by_resource(recorded, PLAYLIST_ITEMS), PLAYLIST_ITEMS, MAX_VIDEOS
        ),
        lambda: collector.fetch(
            filter_by_resource(recorded, COMMENT_THREADS), COMMENT_THREADS, MAX_COMMENTS
        ),
    )
    pages = landing.read()
    playlist_fetches = summarize_fetches(pages, PLAYLIST_ITEMS, MAX_VIDEOS)
    return playlist_fetches.unionByName(
        summarize_fetches(pages, COMMENT_THREADS, MAX_COMMENTS)
    )


def validate_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every landed page, and quarantine invalid pages with their response bodies."""
    classified = materialize(classify_pages(read_input(spark, data_dir, "api_pages")))
    quarantine = open_store(spark, data_dir, output_dir).table(
        schemas.QUARANTINED_PAGES
    )
    quarantine.upsert(classified.filter(col("verdict") != "ok"))
    return classified.select(
        *PAGE_KEY, "copies", "verdict", "item_count", "incomplete_items"
    )


def flatten_channel_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and uploads playlist from every landed channel response."""
    return flatten_pages(
        read_input(spark, data_dir, "api_pages"), CHANNEL_DETAILS, "channel_id"
    )


def flatten_playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed playlist pages to one row per video, with its source position."""
    return flatten_pages(
        read_input(spark, data_dir, "api_pages"), PLAYLIST_ITEMS, "playlist_id"
    )


def flatten_comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed comment pages to one row per top-level comment, with its source position."""
    return flatten_pages(
        read_input(spark, data_dir, "api_pages"), COMMENT_THREADS, "video_id"
    )


def latest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten uploads of each resolved channel, in API response order."""
    pages = read_input(spark, data_dir, "api_pages")
    resolved = channels.found_channels(channels.channel_details(pages))
    return channels.list_uploads(
        resolved, Fetches(pages, PLAYLIST_ITEMS, MAX_VIDEOS)
    ).withColumn("item_no", col("item_no").cast("int"))


def capped_video_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first 500 comments of each successful fetch, and log every fetch outcome."""
    fetches = Fetches(
        read_input(spark, data_dir, "api_pages"), COMMENT_THREADS, MAX_COMMENTS
    )
    fetch_log = open_store(spark, data_dir, output_dir).table(schemas.COMMENT_FETCHES)
    fetch_log.upsert(fetches.outcomes().withColumnRenamed("request_key", "video_id"))
    comments = fetches.items().withColumnRenamed("request_key", "video_id")
    return comments.withColumn("item_no", col("item_no").cast("int"))


def failed_fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the videos to retry because their most recent comment fetch failed."""
    failed_fetches = fetches_to_retry(_get_comment_fetch_outcomes(spark, data_dir))
    return failed_fetches.withColumnRenamed("request_key", "video_id")


def retry_failed_fetches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retry failed comment fetches for each recorded retry run, and report results per video."""
    store = open_store(spark, data_dir, output_dir, "videos", "comments")
    retry_pages = read_input(spark, data_dir, "retry_pages")
    scorer = load_lexicon(spark, data_dir)
    retries, _ = run_concurrently(
        spark,
        lambda: CommentRetries(store, _get_comment_fetch_outcomes(spark, data_dir)),
        store.refresh_summary,
    )
    landing = LandingTable(spark, f"{store.path}/pages")
    for run_id in iter_run_ids(retry_pages):
        service = RecordedService(retry_pages.filter(col("run_id") == run_id))
        retries.run(run_id, Collector(service, landing), scorer)
    return retries.report()


def removed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the comments that were deleted or hidden between runs, with their sentiment."""
    fetches = Fetches(
        read_input(spark, data_dir, "api_pages"), COMMENT_THREADS, limit=None
    )
    return history.removed_comments(fetches, load_lexicon(spark, data_dir))


def _get_comment_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_input(spark, data_dir, "api_pages")
    return Fetches(pages, COMMENT_THREADS, MAX_COMMENTS, keep_items=False).outcomes()
