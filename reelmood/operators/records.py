"""Deduplicate and filter fetched records, and conform them to the stored table schemas."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from reelmood.functions.links import channel_url, video_url
from reelmood.runtime.scratch import materialize_partitioned
from reelmood.scoring.scorer import Scorer, with_sentiment
from reelmood.settings import HOST, MAX_COMMENTS
from reelmood.skew.keyed import top_n_per_group, latest_per_key

_RUN_ID_BATCH_SIZE = 10_000


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return one row per record. Rows with the same ``record_id`` are duplicates."""
    return records.dropDuplicates(["record_id"])


def get_latest_records(records: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the latest record for each non-null key, optionally pruned to ``columns``."""
    projected = records.select(key, "record_id", *columns) if columns else records
    return latest_per_key(projected.filter(col(key).isNotNull()), [key], ["record_id"])


def get_null_key_records(records: DataFrame, key: str) -> DataFrame:
    """Return the deduplicated records that cannot be stored because their key is null."""
    return deduplicate_records(records.filter(col(key).isNull()))


def cap_records(records: DataFrame, limit: int = MAX_COMMENTS) -> DataFrame:
    """Return the first ``limit`` records per run and video, numbered in ``item_no``.

    The input must already be deduplicated.
    """
    records_with_video = records.filter(col("video_id").isNotNull())
    return top_n_per_group(
        records_with_video, ["run_id", "video_id"], ["record_id"], limit, "item_no"
    )


def with_text(selected_records: DataFrame, records: DataFrame) -> DataFrame:
    """Join ``comment_text`` back to the selected records, so selection need not shuffle text."""
    return deduplicate_records(records.select("record_id", "comment_text")).join(
        selected_records, "record_id"
    )


def iter_run_ids(df: DataFrame) -> Iterator[int]:
    """Yield distinct run IDs, oldest first, collecting them to the driver in bounded batches."""
    runs = df.select("run_id").distinct().orderBy("run_id")
    batch = runs.take(_RUN_ID_BATCH_SIZE)
    while batch:
        yield from (row.run_id for row in batch)
        remaining_runs = runs.filter(col("run_id") > batch[-1].run_id)
        batch = (
            remaining_runs.take(_RUN_ID_BATCH_SIZE)
            if len(batch) == _RUN_ID_BATCH_SIZE
            else []
        )


def partition_by_run(records: DataFrame, key: str) -> DataFrame:
    """Materialize the records partitioned by ``run_id`` to enable partition pruning.

    Records with a null ``key`` get their own partitions, so reading them skips all other files.
    """
    flagged = records.withColumn("is_keyless", col(key).isNull())
    return materialize_partitioned(flagged, "run_id", "is_keyless").drop("is_keyless")


def run_range_filter(df: DataFrame) -> Column:
    """Return a predicate covering the ``run_id`` range of ``df``, so scans can skip other files.

    This is only an optimization: other runs in the range also pass, and are left for the joins on
    ``run_id`` to filter out.
    """
    return col("run_id").between(*df.agg(F.min("run_id"), F.max("run_id")).first())


def to_channel_rows(channels: DataFrame, host: str = HOST) -> DataFrame:
    """Conform fetched channels to the channel table by adding ``channel_url``."""
    return channels.withColumn("channel_url", channel_url("channel_id", host))


def to_video_rows(videos: DataFrame, host: str = HOST) -> DataFrame:
    """Conform fetched videos to the video table: add ``video_url`` and fill missing counts with 0."""
    count_columns = {
        name: zeroifnull(name) if name in videos.columns else lit(0).cast("bigint")
        for name in ("like_count", "comment_count")
    }
    return videos.withColumns(
        {**count_columns, "video_url": video_url("video_id", host)}
    )


def to_comment_rows(comments: DataFrame, scorer: Scorer) -> DataFrame:
    """Clean and score fetched comments for the comment table. Stored text is never truncated."""
    return with_sentiment(comments, scorer).withColumns(
        {
            "like_count": zeroifnull("like_count"),
            "raw_language": lit(None).cast("string"),
        }
    )
