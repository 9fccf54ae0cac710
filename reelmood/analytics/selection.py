"""Sentiment for a subset of each video's fetched comments: the first, the latest or a sample.

Comments are selected by key and timestamp only. Text is joined back and scored afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, xxhash64, zeroifnull

from reelmood.functions.sentiment import (
    BINARY_COUNT_COLUMNS,
    is_positive,
    safe_ratio,
    sum_counts,
)
from reelmood.functions.text import is_blank
from reelmood.operators.records import cap_records, get_latest_records, with_text
from reelmood.operators.summaries import video_counts
from reelmood.runtime.scratch import materialize
from reelmood.scoring.scorer import Scorer, with_sentiment
from reelmood.settings import MAX_COMMENTS, MAX_VIDEOS
from reelmood.skew.keyed import top_n_per_group, join_skewed


def latest_uploads_sentiment(
    video_records: DataFrame,
    comment_records: DataFrame,
    scorer: Scorer,
    max_videos: int = MAX_VIDEOS,
    max_comments: int = MAX_COMMENTS,
) -> DataFrame:
    """Return the sentiment of the latest comments on each channel's latest videos."""
    newest_first = col("published_at").desc_nulls_last()
    videos = get_latest_records(video_records, "video_id", "channel_id", "published_at")
    uploads = top_n_per_group(
        videos.dropna(subset=["channel_id"]),
        ["channel_id"],
        [newest_first, "video_id"],
        max_videos,
    ).select("video_id", "channel_id")
    comments = get_latest_records(
        comment_records, "comment_id", "video_id", "published_at"
    )
    candidates = join_skewed(comments, uploads, ["video_id"], "left_semi")
    selected = top_n_per_group(
        candidates, ["video_id"], [newest_first, "comment_id"], max_comments
    )
    return (
        uploads.join(
            _score_and_count(selected, comment_records, scorer), "video_id", "left"
        )
        .groupBy("channel_id")
        .agg(count("*").alias("videos_found"), *sum_counts(*BINARY_COUNT_COLUMNS))
        .withColumn("pos_pct", safe_ratio("pos_count"))
    )


def sampled_sentiment(
    records: DataFrame, scorer: Scorer, size: int = MAX_COMMENTS, seed: int = 0
) -> DataFrame:
    """Estimate each video's positive share from a simple random sample of its non-blank comments.

    Sampling takes the smallest seeded hashes of the comment ids, so it is deterministic across
    task retries and does not depend on row order.
    """
    flagged = records.withColumn("is_blank", is_blank("comment_text"))
    comments = get_latest_records(flagged, "comment_id", "video_id", "is_blank")
    population = materialize(
        comments.filter(col("video_id").isNotNull() & ~col("is_blank"))
    )
    hash_order = [xxhash64(lit(seed), "comment_id"), "comment_id"]
    sample = top_n_per_group(population, ["video_id"], hash_order, size)
    estimates = _score_and_count(sample, records, scorer).select(
        "video_id",
        col("total_comments").alias("sample_size"),
        safe_ratio("pos_count").alias("pos_pct_estimate"),
    )
    totals = population.groupBy("video_id").agg(count("*").alias("total_comments"))
    return totals.join(estimates, "video_id")


def cap_bias(
    records: DataFrame, scorer: Scorer, limit: int = MAX_COMMENTS
) -> DataFrame:
    """Compare the positive share of the first ``limit`` records with all, per run and video."""
    group_cols = ["run_id", "video_id"]
    scored = with_sentiment(records.dropna(subset=["video_id"]), scorer)
    labels = materialize(
        scored.select(*group_cols, "record_id", "sentiment_label").distinct()
    )

    def summarize(df: DataFrame, count_col: str, share_col: str) -> DataFrame:
        pos_share = safe_ratio(count_if(is_positive()), count("sentiment_label"))
        return df.groupBy(*group_cols).agg(
            count("*").alias(count_col), pos_share.alias(share_col)
        )

    full_stats = summarize(labels, "record_count", "pos_pct_all")
    capped_stats = summarize(cap_records(labels, limit), "kept_count", "pos_pct_capped")
    return full_stats.join(capped_stats, group_cols, "left").select(
        *group_cols,
        "record_count",
        (col("record_count") - zeroifnull("kept_count")).alias("dropped_count"),
        "pos_pct_all",
        "pos_pct_capped",
        (col("pos_pct_capped") - col("pos_pct_all")).alias("bias"),
    )


def _score_and_count(
    selected: DataFrame, records: DataFrame, scorer: Scorer
) -> DataFrame:
    texts = with_text(selected.select("record_id", "video_id"), records)
    return video_counts(with_sentiment(texts, scorer))
