"""Sentiment trends by upload, by day and by video age."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from reelmood.functions.sentiment import (
    BINARY_COUNT_COLUMNS,
    count_labels,
    safe_ratio,
    two_proportion_z_score,
)
from reelmood.functions.times import DAY, HOUR, micros_between, utc_date
from reelmood.operators.summaries import (
    channel_counts,
    filter_countable_comments,
    video_counts,
    with_channel,
)
from reelmood.skew.keyed import top_n_per_group
from reelmood.skew.ordered import order_within_groups

RECENT_UPLOADS = 10
WEEK_DAYS = 7
TIE_TOLERANCE = 1e-12


def upload_trend(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Compare each upload's positive share with the previous upload and a rolling window of ten."""
    uploads = videos.select("video_id", "channel_id", "published_at").dropna()
    upload_counts = (
        uploads.join(video_counts(comments), "video_id", "left")
        .fillna(0)
        .withColumn("pos_pct", safe_ratio("pos_count"))
        .drop("neg_count", "neu_count")
    )

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - RECENT_UPLOADS, 0)
        return {
            "pos_pct_change": col("pos_pct") - lag("pos_pct").over(window),
            "pos_pct_last_ten": safe_ratio(
                F.sum("pos_count").over(rolling_window),
                F.sum("total_comments").over(rolling_window),
            ),
        }

    by_channel = order_within_groups(
        upload_counts, ["channel_id"], ["published_at", "video_id"], sized_by=uploads
    )
    trend = by_channel.numbered("upload_no").with_neighbors(
        RECENT_UPLOADS - 1, build_trend_columns
    )
    return trend.rows.select(
        "video_id",
        "channel_id",
        col("upload_no").cast("int"),
        "total_comments",
        "pos_pct",
        "pos_pct_change",
        "pos_pct_last_ten",
    )


def daily_counts(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Count labels per channel and UTC ``comment_day``, omitting days without comments."""
    dated_comments = comments.dropna(subset=["published_at"])
    return channel_counts(
        dated_comments.withColumn("comment_day", utc_date("published_at")),
        videos,
        "comment_day",
    )


def daily_sentiment(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Return daily and rolling 7-day sentiment per channel, filling date gaps with zero counts.

    The windows run over daily rows, so their size is bounded by date range, not comment volume.
    """
    day = col("comment_day")
    day_window = Window.partitionBy("channel_id").orderBy(day)
    week_window = day_window.rowsBetween(1 - WEEK_DAYS, 0)
    days_to_next = coalesce(datediff(lead(day).over(day_window), day), lit(1))
    is_gap_day = col("offset") > 0
    return (
        daily_counts(comments, videos)
        .withColumn("span", days_to_next)
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "channel_id",
            date_add(day, col("offset")).alias("comment_day"),
            *(
                when(is_gap_day, 0).otherwise(col(name)).alias(name)
                for name in BINARY_COUNT_COLUMNS
            ),
        )
        .withColumn("pos_pct", safe_ratio("pos_count"))
        .withColumn("comments_7d", F.sum("total_comments").over(week_window))
        .withColumn(
            "pos_pct_7d",
            safe_ratio(F.sum("pos_count").over(week_window), "comments_7d"),
        )
    )


def sentiment_shifts(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Find the strongest sentiment change point for each channel.

    Every day with comments is a candidate start of the second period. The day with the largest
    absolute z-score is selected, with ties going to the earliest. Because of multiple comparisons,
    the significance threshold is about 3 rather than 2. Channels with only one day of comments or
    no variation in sentiment are omitted.
    """
    channel_window = Window.partitionBy("channel_id")
    preceding_window = channel_window.orderBy("comment_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = daily_counts(comments, videos).select(
        "channel_id",
        col("comment_day").alias("shift_day"),
        F.sum("total_comments").over(preceding_window).alias("comments_before"),
        F.sum("pos_count").over(preceding_window).alias("pos_before"),
        F.sum("total_comments").over(channel_window).alias("total_comments"),
        F.sum("pos_count").over(channel_window).alias("pos_count"),
    )
    total_before = col("comments_before")
    pos_before = col("pos_before")
    total_after = col("total_comments") - total_before
    pos_after = col("pos_count") - pos_before
    scored = splits.select(
        "channel_id",
        "shift_day",
        total_before,
        total_after.alias("comments_after"),
        safe_ratio(pos_before, total_before).alias("pos_pct_before"),
        safe_ratio(pos_after, total_after).alias("pos_pct_after"),
        two_proportion_z_score(pos_after, total_after, pos_before, total_before).alias(
            "z_score"
        ),
    ).dropna()
    # Use a tolerance because floating-point rounding can make equal scores differ slightly.
    is_max_score = F.abs("z_score") >= F.max(F.abs("z_score")).over(channel_window) * (
        1 - TIE_TOLERANCE
    )
    best_splits = scored.withColumn("is_clearest", is_max_score).filter("is_clearest")
    return top_n_per_group(best_splits, ["channel_id"], ["shift_day"], 1).select(
        *scored.columns
    )


def sentiment_by_age(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Return comment volume and sentiment per channel, bucketed by time since upload."""
    age = micros_between("uploaded_at", "published_at")
    age_band = (
        when(age.isNull(), "unknown")
        .when(age < 0, "before")
        .when(age < HOUR, "first_hour")
        .when(age < DAY, "first_day")
        .when(age < WEEK_DAYS * DAY, "first_week")
        .otherwise("later")
    )
    channel_total = F.sum("total_comments").over(Window.partitionBy("channel_id"))
    return (
        with_channel(
            filter_countable_comments(comments),
            videos,
            col("published_at").alias("uploaded_at"),
        )
        .groupBy("channel_id", age_band.alias("age_band"))
        .agg(*count_labels())
        .drop("neg_count", "neu_count")
        .withColumn("pos_pct", safe_ratio("pos_count"))
        .withColumn("volume_share", safe_ratio("total_comments", channel_total))
    )
