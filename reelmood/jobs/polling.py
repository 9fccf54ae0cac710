"""Poll channels for uploads that are not yet in the store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelmood.jobs.collector import Collector
from reelmood.operators.channels import list_uploads
from reelmood.operators.fetches import Fetches, PaginationPolicy, summarize_fetches
from reelmood.operators.pages import PLAYLIST_ITEMS
from reelmood.schemas import BIGINT, FETCH_KEY
from reelmood.settings import MAX_VIDEOS
from reelmood.skew.keyed import join_skewed


def poll_uploads(
    collector: Collector,
    run_id: int,
    channels: DataFrame,
    stored_videos: DataFrame,
    video_limit: int | None = MAX_VIDEOS,
) -> DataFrame:
    """Fetch the latest ``video_limit`` uploads per channel, using pages no larger than needed.

    ``channels`` must have ``channel_id`` and ``uploads_playlist_id``. Returns one row per channel
    with page, item and video counts, plus ``new_video_ids``: the videos not yet stored, in playlist
    order. A failed poll reports no videos.
    """
    channels_df = channels.select(
        lit(run_id).cast(BIGINT).alias("run_id"), "channel_id", "uploads_playlist_id"
    )
    fetch_keys_df = channels_df.withColumnRenamed("uploads_playlist_id", "request_key")
    pages_df = collector.fetch(fetch_keys_df, PLAYLIST_ITEMS, video_limit)
    uploads_df = list_uploads(
        channels_df, Fetches(pages_df, PLAYLIST_ITEMS, video_limit)
    )

    known_videos_df = stored_videos.select("video_id", lit(True).alias("is_known"))
    new_upload = when(col("is_known").isNull(), struct("item_no", "video_id"))
    upload_stats_df = (
        join_skewed(uploads_df, known_videos_df, ["video_id"], "left")
        .groupBy("channel_id")
        .agg(
            count("*").alias("videos_found"),
            sort_array(collect_list(new_upload)).alias("new"),
        )
    )
    fetch_stats_df = join_skewed(
        fetch_keys_df,
        summarize_fetches(pages_df, PLAYLIST_ITEMS, video_limit),
        FETCH_KEY,
        "left",
    )
    count_cols = ["pages_asked", "items_received", "videos_found"]
    return fetch_stats_df.join(upload_stats_df, "channel_id", "left").select(
        lit(video_limit).cast("int").alias("video_limit"),
        "channel_id",
        lit(PaginationPolicy(PLAYLIST_ITEMS, video_limit).page_size).alias("page_size"),
        *(zeroifnull(name).alias(name) for name in count_cols),
        coalesce("new.video_id", array()).alias("new_video_ids"),
    )
