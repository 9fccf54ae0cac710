"""Streaming jobs that track comment volume and timing.

Counted records are never retracted, so Spark's built-in stateful operators are sufficient.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, window

from reelmood.functions.text import is_blank
from reelmood.functions.times import MINUTE, SECOND, micros_between
from reelmood.runtime.scratch import staged
from reelmood.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, TableSpec, schema_of
from reelmood.sources.store import Store
from reelmood.streaming.job import StreamJob

MONITOR_WINDOW = "10 minutes"
BURST_GAP_MINUTES = 30

FEED_WINDOWS = TableSpec(
    "feed_windows",
    ("window_start",),
    schema_of(
        window_start=TIMESTAMP,
        record_count=BIGINT,
        keyless_count=BIGINT,
        blank_count=BIGINT,
        max_age_seconds=DOUBLE,
    ),
)
BURSTS = TableSpec(
    "comment_bursts",
    ("video_id", "burst_start"),
    schema_of(
        video_id=STRING,
        burst_start=TIMESTAMP,
        burst_end=TIMESTAMP,
        comment_count=BIGINT,
    ),
)
BURST_SLOTS = TableSpec(
    "burst_slots", ("video_id", "slot"), schema_of(BURSTS.schema, slot=TIMESTAMP)
)


class IngestMonitor(StreamJob):
    """Track total and invalid record counts and max comment age per 10-minute fetch window."""

    name = "ingest_monitor"

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        (records_df,) = feeds
        return (
            records_df.select(
                "record_id",
                "fetched_at",
                (col("comment_id").isNull() | col("video_id").isNull()).alias(
                    "keyless"
                ),
                is_blank("comment_text").alias("blank"),
                micros_between("published_at", "fetched_at").alias("age"),
            )
            .transform(_deduplicate_stream)
            .groupBy(window("fetched_at", MONITOR_WINDOW))
            .agg(
                count("*").alias("record_count"),
                count_if("keyless").alias("keyless_count"),
                count_if("blank").alias("blank_count"),
                (F.max("age") / SECOND).alias("max_age_seconds"),
            )
            .withColumn("window_start", col("window.start"))
        )

    def apply(self, batch_df: DataFrame, step: int) -> None:
        # Spark only commits state when a batch is evaluated, so materialize replayed batches too.
        with staged(self.spark, batch_df) as updates_df:
            self.store.table(FEED_WINDOWS, step).upsert(updates_df)

    def read(self) -> DataFrame:
        return self.store.table(FEED_WINDOWS).read()


class CommentBursts(StreamJob):
    """Sessionize each video's comments into bursts separated by more than ``gap_minutes``.

    A session window would send all of a video's comments to one task. Instead, the stream
    pre-aggregates them into tumbling windows (slots) of ``gap_minutes``, so no slot can span two
    bursts. Each micro-batch then merges the slots of the affected videos into bursts.
    """

    name = "comment_bursts"

    def __init__(self, store: Store, gap_minutes: int = BURST_GAP_MINUTES) -> None:
        super().__init__(store)
        self._gap_minutes = gap_minutes

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        (records_df,) = feeds
        return (
            records_df.select("video_id", "comment_id", "published_at")
            .dropna()
            .transform(_deduplicate_stream)
            .groupBy("video_id", window("published_at", f"{self._gap_minutes} minutes"))
            .agg(
                F.min("published_at").alias("burst_start"),
                F.max("published_at").alias("burst_end"),
                count("*").alias("comment_count"),
            )
            .withColumn("slot", col("window.start"))
        )

    def apply(self, batch_df: DataFrame, step: int) -> None:
        with staged(self.spark, batch_df) as updates_df:
            self.store.table(BURST_SLOTS, step).upsert(updates_df)
            affected_videos_df = updates_df.select("video_id")
            slots_df = self.store.table(BURST_SLOTS).read(only=affected_videos_df)
            self.store.table(BURSTS, step).replace_part(
                affected_videos_df, self._join_slots(slots_df)
            )

    def read(self) -> DataFrame:
        return self.store.table(BURSTS).read()

    def _join_slots(self, slots_df: DataFrame) -> DataFrame:
        video_window = Window.partitionBy("video_id").orderBy("slot")
        gap_micros = micros_between(lag("burst_end").over(video_window), "burst_start")
        return (
            slots_df.withColumn("after_break", gap_micros > self._gap_minutes * MINUTE)
            .withColumn("burst_no", count_if("after_break").over(video_window))
            .groupBy("video_id", "burst_no")
            .agg(
                F.min("burst_start").alias("burst_start"),
                F.max("burst_end").alias("burst_end"),
                F.sum("comment_count").alias("comment_count"),
            )
            .drop("burst_no")
        )


def _deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows. There is no watermark, so every distinct row stays in state.

    Streaming deduplication has no partial aggregation before its shuffle, so a heavily duplicated
    row would overload a single task. Deduplicate within each Arrow batch first to limit this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates()
