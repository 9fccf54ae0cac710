"""Run completion metrics and data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from reelmood.functions.sentiment import is_binary, is_valid, safe_ratio, sum_counts
from reelmood.functions.text import clean_text
from reelmood.operators.channels import OK, STATUSES
from reelmood.operators.pages import page_outcomes
from reelmood.runtime.scratch import materialize
from reelmood.skew.keyed import join_skewed


def completion_rates(status: DataFrame) -> DataFrame:
    """Return each run's request counts by status and overall and failure-free completion rates."""
    is_completed = col("status") == OK
    is_failure_free = is_completed & (col("failed_videos") == 0)
    return status.groupBy("run_id").agg(
        count("*").alias("request_count"),
        *(count_if(col("status") == name).alias(f"{name}_count") for name in STATUSES),
        safe_ratio(count_if(is_completed), count("*")).alias("completion_rate"),
        safe_ratio(count_if(is_failure_free), count("*")).alias("flawless_rate"),
    )


def error_rates(pages: DataFrame) -> DataFrame:
    """Return page counts and shares by outcome and error for each run and resource."""
    counts = materialize(
        page_outcomes(pages)
        .groupBy("run_id", "resource", "outcome", col("error").alias("error_text"))
        .agg(
            count("*").alias("page_count"),
            count_distinct("request_key").alias("key_count"),
        )
    )
    totals = counts.groupBy("run_id", "resource").agg(
        F.sum("page_count").alias("all_pages")
    )
    return join_skewed(counts, totals, ["run_id", "resource"]).select(
        *counts.columns, safe_ratio("page_count", "all_pages").alias("page_share")
    )


def capture_quality(
    channels: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return each stored channel's video and comment counts and label coverage of non-empty text."""
    has_text = col("comment_text") != ""
    per_video = comments.groupBy("video_id").agg(
        count("*").alias("comments_stored"),
        count_if(has_text).alias("non_empty_comments"),
        count_if(has_text & col("sentiment_label").isNotNull()).alias(
            "labeled_comments"
        ),
    )
    per_channel = (
        videos.join(per_video, "video_id", "left")
        .groupBy("channel_id")
        .agg(
            count("*").alias("videos_stored"),
            count_if(col("comments_stored").isNull()).alias("videos_without_comments"),
            *sum_counts("comments_stored", "non_empty_comments", "labeled_comments"),
        )
    )
    return (
        channels.select("channel_id")
        .join(per_channel, "channel_id", "left")
        .fillna(0)
        .withColumn(
            "labeled_share", safe_ratio("labeled_comments", "non_empty_comments")
        )
    )


def sentiment_coverage(comments: DataFrame) -> DataFrame:
    """Return one row with the shares of comments scored with any label and with a binary label."""
    is_scored = col("sentiment_label").isNotNull() & col("sentiment_score").isNotNull()
    total = count("*")
    scored_count = count_if(is_scored)
    binary_count = count_if(is_scored & is_binary())
    return comments.agg(
        total.alias("comments_stored"),
        scored_count.alias("scored_comments"),
        safe_ratio(scored_count, total).alias("coverage"),
        binary_count.alias("binary_comments"),
        safe_ratio(binary_count, total).alias("binary_coverage"),
    )


def check_keys(
    table_name: str, df: DataFrame, key: str, parents: DataFrame | None = None
) -> DataFrame:
    """Return one row counting null and duplicate keys and null and orphaned foreign keys.

    ``parents`` has a single column with the same name as the foreign key in ``df``. Rows are
    pre-aggregated by key, so a hot key is looked up only once.
    """
    row_count = col("count")
    metrics = (
        df.groupBy(key)
        .count()
        .select(
            row_count.alias("row_count"),
            when(col(key).isNull(), row_count).alias("null_keys"),
            when(col(key).isNotNull() & (row_count > 1), 1).alias("repeated_keys"),
            lit(0).alias("null_references"),
            lit(0).alias("orphan_rows"),
        )
    )
    if parents is not None:
        (foreign_key,) = parents.columns
        unmatched = join_skewed(
            df.groupBy(foreign_key).count(),
            parents.distinct(),
            [foreign_key],
            "left_anti",
        )
        violations = unmatched.select(
            when(col(foreign_key).isNull(), row_count).alias("null_references"),
            when(col(foreign_key).isNotNull(), row_count).alias("orphan_rows"),
        )
        metrics = metrics.unionByName(violations, allowMissingColumns=True)
    return metrics.agg(
        lit(table_name).alias("table_name"), *sum_counts(*metrics.columns)
    )


def audit_comments(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Validate stored comments and return one row per comment and violated rule."""
    text, label, score = map(
        col, ("comment_text", "sentiment_label", "sentiment_score")
    )
    rules = {
        "unclean_text": text != clean_text(text),
        "valid_but_empty": is_valid() & (text == ""),
        "unscored_text": (text != "") & label.isNull(),
        "odd_label": label.isNotNull() & ~is_binary(),
        "bad_score": (label.isNull() != score.isNull()) | ~score.between(0.5, 1.0),
        "wrong_flag": ~col("is_valid").eqNullSafe(label.isNotNull().cast("int")),
    }
    violations = array_compact(
        array(*(when(failed, name) for name, failed in rules.items()))
    )
    row_violations = comments.select("comment_id", explode(violations).alias("fault"))
    orphans = join_skewed(
        comments, videos.select("video_id"), ["video_id"], "left_anti"
    )
    return row_violations.union(orphans.select("comment_id", lit("unknown_video")))
