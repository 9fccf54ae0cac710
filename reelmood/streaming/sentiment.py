"""Streaming sentiment counts that use only the latest record of each comment."""

from abc import abstractmethod
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack, window

from reelmood.functions.sentiment import (
    NEGATIVE,
    POSITIVE,
    safe_ratio,
    share_columns,
    sum_counts,
)
from reelmood.functions.times import DAY, HOUR, floor_timestamp, micros_between
from reelmood.runtime.session import run_concurrently
from reelmood.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, TableSpec, schema_of
from reelmood.scoring.scorer import Scorer, with_sentiment
from reelmood.skew.keyed import join_skewed
from reelmood.sources.store import Store
from reelmood.streaming.job import StreamJob
from reelmood.streaming.ledger import LatestRecordState, apply_count_deltas, counts_spec

ALERT_HOURS = 6
ALERT_MIN_COMMENTS = 5
ALERT_MIN_NEGATIVE_RATIO = 0.6

CHANNEL_COUNTS = counts_spec("live_channel_counts", channel_id=STRING)
EARLY_COUNTS = counts_spec("early_counts", video_id=STRING, channel_id=STRING)
# Comment counts by video and publish time, used to recount when a video's own record changes.
COMMENT_TIMES = counts_spec(
    "early_comment_times", video_id=STRING, published_at=TIMESTAMP
)
ALERTS = TableSpec(
    "negative_alerts",
    ("video_id", "window_start"),
    schema_of(
        video_id=STRING,
        window_start=TIMESTAMP,
        total_comments=BIGINT,
        neg_count=BIGINT,
        neg_pct=DOUBLE,
    ),
)


class SentimentDeltaJob(StreamJob):
    """Base job that scores the comment stream and turns it into insertions and retractions."""

    def __init__(self, store: Store, scorer: Scorer) -> None:
        super().__init__(store)
        self._scorer = scorer
        self._opinions = LatestRecordState(
            store,
            f"{self.name}_opinions",
            "comment_id",
            video_id=STRING,
            published_at=TIMESTAMP,
            sentiment_label=STRING,
        )

    def apply(self, batch_df: DataFrame, step: int) -> None:
        with self._admit_comments(batch_df, step) as comment_updates:
            self.count(self._opinions.signed(comment_updates), step)

    @abstractmethod
    def count(self, deltas: DataFrame, step: int) -> None:
        """Update the job's tables from one step's signed sentiment deltas."""

    def _admit_comments(
        self, batch_df: DataFrame, step: int
    ) -> AbstractContextManager[DataFrame]:
        records = batch_df.select(
            "comment_id", "record_id", "video_id", "published_at", "comment_text"
        )
        return self._opinions.admit(
            records,
            step,
            lambda df: with_sentiment(df, self._scorer).drop("comment_text"),
        )


class ChannelSummary(SentimentDeltaJob):
    """Sentiment counts and ratios per channel. ``videos`` is a static video-to-channel lookup."""

    name = "channel_summary"

    def __init__(self, store: Store, scorer: Scorer, videos: DataFrame) -> None:
        super().__init__(store, scorer)
        self._owners = videos.select("video_id", "channel_id")

    def count(self, deltas: DataFrame, step: int) -> None:
        joined = join_skewed(
            deltas.dropna(subset=["video_id"]), self._owners, ["video_id"], "left"
        )
        apply_count_deltas(self.store.table(CHANNEL_COUNTS, step), joined)

    def read(self) -> DataFrame:
        return (
            self.store.table(CHANNEL_COUNTS)
            .read()
            .withColumns(share_columns("pos", "neg"))
        )


class HourlySentiment(SentimentDeltaJob):
    """Counts per video and UTC publish hour. Late and edited comments update past hours."""

    name = "hourly_sentiment"

    def __init__(self, store: Store, scorer: Scorer) -> None:
        super().__init__(store, scorer)
        self._hours = counts_spec(
            f"{self.name}_counts", video_id=STRING, hour_start=TIMESTAMP
        )

    def count(self, deltas: DataFrame, step: int) -> None:
        valid_deltas = deltas.dropna(subset=["video_id", "published_at"])
        hourly_deltas = valid_deltas.withColumn(
            "hour_start", floor_timestamp("published_at", HOUR)
        )
        apply_count_deltas(self.store.table(self._hours, step), hourly_deltas)

    def read(self) -> DataFrame:
        return self.store.table(self._hours).read()


class NegativeAlerts(HourlySentiment):
    """Alerts for sliding windows (one-hour slide) in which a video's comments are mostly negative.

    Alerts are recomputed from the hourly counts for the videos in each batch, so an alert is
    retracted if later records invalidate it.
    """

    name = "negative_alerts"

    def __init__(
        self,
        store: Store,
        scorer: Scorer,
        hours: int = ALERT_HOURS,
        min_comments: int = ALERT_MIN_COMMENTS,
        min_negative_ratio: float = ALERT_MIN_NEGATIVE_RATIO,
    ) -> None:
        super().__init__(store, scorer)
        self._window = window("hour_start", f"{hours} hours", "1 hour")
        self._is_alarming = (col("total_comments") >= min_comments) & (
            col("neg_pct") >= min_negative_ratio
        )

    def count(self, deltas: DataFrame, step: int) -> None:
        super().count(deltas, step)
        affected_videos = deltas.select("video_id")
        alerts = (
            self.store.table(self._hours)
            .read(only=affected_videos)
            .groupBy("video_id", self._window.start.alias("window_start"))
            .agg(*sum_counts("total_comments", "neg_count"))
            .withColumn("neg_pct", safe_ratio("neg_count"))
            .filter(self._is_alarming)
        )
        self.store.table(ALERTS, step).replace_part(affected_videos, alerts)

    def read(self) -> DataFrame:
        return self.store.table(ALERTS).read()


class EarlyReactions(SentimentDeltaJob):
    """Counts per video for its first 24 hours. Takes two streams, in order: videos and comments.

    The stream-stream join is maintained incrementally. Video deltas are joined with the comment
    state before the step, and comment deltas with the video state after it, so each pair is
    counted exactly once, whichever side arrives first or is updated later.
    """

    name = "early_reactions"

    def __init__(self, store: Store, scorer: Scorer) -> None:
        super().__init__(store, scorer)
        self._uploads = LatestRecordState(
            store,
            f"{self.name}_uploads",
            "video_id",
            channel_id=STRING,
            uploaded_at=TIMESTAMP,
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        videos, comments = streams
        uploads = videos.select(
            "record_id",
            "video_id",
            "channel_id",
            col("published_at").alias("uploaded_at"),
        ).withColumn("is_upload", lit(True))
        return comments.unionByName(uploads, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, step: int) -> None:
        video_records = batch_df.filter(col("is_upload"))
        with (
            self._uploads.admit(video_records, step) as videos,
            self._admit_comments(batch_df, step) as comments,
        ):
            video_deltas = self._uploads.signed(videos)
            comment_deltas = self._opinions.signed(comments)
            current_videos = self._uploads.before(
                step + 1, only=comment_deltas.select("video_id")
            )
            comment_times = self.store.table(COMMENT_TIMES, step)
            previous_counts = comment_times.read(only=video_deltas.select("video_id"))
            by_label = stack(
                lit(2), lit(POSITIVE), "pos_count", lit(NEGATIVE), "neg_count"
            )
            comment_delta_pairs = join_skewed(
                comment_deltas, current_videos, ["video_id"]
            ).drop("comment_id", "record_id")
            video_delta_pairs = (
                join_skewed(previous_counts, video_deltas, ["video_id"])
                .select("*", by_label.alias("sentiment_label", "comments"))
                .withColumn("sign", col("sign") * col("comments"))
                .select(*comment_delta_pairs.columns)
            )
            run_concurrently(
                self.spark,
                lambda: self.count(comment_delta_pairs.union(video_delta_pairs), step),
                lambda: apply_count_deltas(
                    comment_times,
                    comment_deltas.dropna(subset=["video_id", "published_at"]),
                ),
            )

    def count(self, deltas: DataFrame, step: int) -> None:
        age = micros_between("uploaded_at", "published_at")
        apply_count_deltas(
            self.store.table(EARLY_COUNTS, step),
            deltas.filter((age >= 0) & (age < DAY)),
        )

    def read(self) -> DataFrame:
        return self.store.table(EARLY_COUNTS).read().withColumns(share_columns("pos"))
