"""Resolve user input to channels, list their uploads and compute each request's status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, when

from reelmood.functions.links import extract_channel_id, search_term
from reelmood.operators.fetches import Fetches
from reelmood.operators.pages import CHANNEL_DETAILS, SEARCH, Resource, parse_pages
from reelmood.schemas import FETCH_KEY, REQUEST_STATUS
from reelmood.settings import HOST
from reelmood.skew.keyed import join_skewed

OK = "ok"
NOT_FOUND = "not_found"
NO_CHANNEL_DATA = "no_channel_data"
FETCH_FAILED = "fetch_failed"
STATUSES = (OK, NOT_FOUND, NO_CHANNEL_DATA, FETCH_FAILED)

_RUN_CHANNEL_KEY = ("run_id", "channel_id")


def parse_requests(requests: DataFrame, host: str = HOST) -> DataFrame:
    """Add ``direct_id`` if the input contains a channel id, and ``search_term`` otherwise."""
    term = when(col("direct_id").isNull(), search_term("channel_input", host))
    with_ids = requests.withColumn(
        "direct_id", extract_channel_id("channel_input", host)
    )
    return with_ids.withColumn("search_term", term)


def identify_channels(
    requests: DataFrame, pages: DataFrame, host: str = HOST
) -> DataFrame:
    """Resolve each request to a ``channel_id`` or a ``failure`` reason.

    A search term resolves to its first result in the same run, even if it is not an exact match.
    """
    hits = _first_items(pages, SEARCH, "search_term")
    joined = join_skewed(
        parse_requests(requests, host), hits, ["run_id", "search_term"], "left"
    )
    channel_id = coalesce("direct_id", "channel_id")
    is_not_found = col("channel_input").isNull() | col("is_empty")
    failure = when(is_not_found, NOT_FOUND).when(channel_id.isNull(), FETCH_FAILED)
    return joined.select(
        "request_id",
        "run_id",
        "channel_input",
        channel_id.alias("channel_id"),
        failure.alias("failure"),
    )


def channel_details(pages: DataFrame) -> DataFrame:
    """Return the title and uploads playlist per run and channel, or nulls if the lookup failed."""
    details = _first_items(pages, CHANNEL_DETAILS, "channel_id")
    return details.withColumnRenamed("fetched_at", "retrieved_at")


def resolve_requests(
    requests: DataFrame, pages: DataFrame, host: str = HOST
) -> DataFrame:
    """Return each request with its ``status`` and any available channel details."""
    identified = identify_channels(requests, pages, host)
    lookup_status = (
        when(col("channel_title").isNotNull(), OK)
        .when(col("is_empty"), NO_CHANNEL_DATA)
        .otherwise(FETCH_FAILED)
    )
    return (
        join_skewed(identified, channel_details(pages), _RUN_CHANNEL_KEY, "left")
        .withColumn("status", coalesce("failure", lookup_status))
        .drop("failure", "is_empty")
    )


def found_channels(details: DataFrame) -> DataFrame:
    """Return channels with an uploads playlist, deduplicated across requests within each run."""
    with_playlist = details.filter(col("uploads_playlist_id").isNotNull())
    columns = [
        *_RUN_CHANNEL_KEY,
        "channel_title",
        "uploads_playlist_id",
        "retrieved_at",
    ]
    return with_playlist.select(*columns).distinct()


def list_uploads(channels: DataFrame, playlists: Fetches) -> DataFrame:
    """Return each resolved channel's videos, with ``item_no`` giving the API's listing order."""
    owners = _playlist_owners(channels)
    return join_skewed(playlists.items(), owners, FETCH_KEY).select(
        *_RUN_CHANNEL_KEY, "item_no", "video_id", "video_title", "published_at"
    )


def request_status(
    resolved: DataFrame, playlists: Fetches, uploads: DataFrame, threads: Fetches
) -> DataFrame:
    """Return each request's final status with its channel's video and comment counts.

    A failed playlist fetch fails the request. A failed comment fetch only adds to
    ``failed_videos``.
    """
    playlist_stats = playlists.outcomes(
        _playlist_owners(found_channels(resolved))
    ).select(
        *_RUN_CHANNEL_KEY,
        col("cause").isNotNull().alias("listing_failed"),
        col("items_taken").alias("videos_found"),
    )
    videos = uploads.select(
        *_RUN_CHANNEL_KEY, col("video_id").alias("request_key")
    ).distinct()
    comment_stats = (
        threads.outcomes(videos)
        .groupBy(*_RUN_CHANNEL_KEY)
        .agg(
            count("cause").alias("failed_videos"),
            F.sum("items_taken").alias("comments_fetched"),
        )
    )
    channel_stats = playlist_stats.join(comment_stats, list(_RUN_CHANNEL_KEY), "left")
    status = when(col("listing_failed"), FETCH_FAILED).otherwise(col("status"))
    return (
        join_skewed(resolved, channel_stats, _RUN_CHANNEL_KEY, "left")
        .withColumn("status", status)
        .fillna(0, ["videos_found", "failed_videos", "comments_fetched"])
        .select(*REQUEST_STATUS.schema.names)
    )


def _playlist_owners(channels: DataFrame) -> DataFrame:
    return channels.select(
        *_RUN_CHANNEL_KEY, col("uploads_playlist_id").alias("request_key")
    )


def _first_items(pages: DataFrame, resource: Resource, key_name: str) -> DataFrame:
    """Return the first item's columns for each lookup, flagging empty responses as ``is_empty``."""
    first_item = get("items", 0)
    return (
        parse_pages(pages.filter(col("page_no") == 1), resource)
        .select(
            "run_id",
            col("request_key").alias(key_name),
            "fetched_at",
            (col("item_count") == 0).alias("is_empty"),
            *(first_item[name].alias(name) for name in resource.columns),
        )
        .distinct()
    )
