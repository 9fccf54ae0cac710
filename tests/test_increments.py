"""Tests that incremental processing cost scales with batch size rather than table size."""

import pytest
from pyspark.sql.functions import lit

from reelmood.jobs.maintenance import load_and_summarize, load_comment_records
from reelmood.operators.records import partition_by_run
from reelmood.operators.summaries import summarize_videos
from reelmood.plans.records import incremental_summary_update
from reelmood.sources.inputs import stream_input
from reelmood.streaming.activity import CommentBursts
from reelmood.streaming.ingest import CommentUpsert
from reelmood.streaming.sentiment import ChannelSummary, EarlyReactions, NegativeAlerts
from tests.compare import assert_same
from tests.effort import measured

STORED_ROW_COUNT = 100_000


@pytest.fixture
def history(spark, table, configure):
    """Return ten comment records per video, published one hour apart."""
    configure({"spark.sql.shuffle.partitions": "2"})
    records = spark.range(STORED_ROW_COUNT, numPartitions=2).selectExpr(
        "id AS record_id",
        "'c' || id AS comment_id",
        "'v' || id div 10 AS video_id",
        "'bad' AS comment_text",
        "timestamp_seconds(3600 * (id % 10)) AS published_at",
    )
    return table("raw_comments", []).unionByName(records, allowMissingColumns=True)


@pytest.fixture
def edit(history):
    changes = {
        "record_id": lit(STORED_ROW_COUNT).cast("long"),
        "comment_text": lit("love"),
    }
    return history.filter("comment_id = 'c77'").withColumns(changes)


def test_summary_update_avoids_full_scan(
    spark, store, lexicon, history, edit, tmp_path
):
    load_comment_records(store, history, lexicon)
    store.refresh_summary()
    batch_df = spark.createDataFrame(edit.toArrow())
    with measured(spark, tmp_path) as metrics:
        load_and_summarize(store, batch_df, lexicon)
    assert 0 < metrics.rows_read < STORED_ROW_COUNT / 10
    assert store.summary.read().filter("pos_count = 1").first().video_id == "v7"
    assert_same(
        store.summary.read(),
        summarize_videos(store.comments.read(), store.videos.read()),
    )


def test_applying_multiple_runs_scans_records_once(spark, odd_dir, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    with measured(spark, tmp_path) as metrics:
        incremental_summary_update(spark, odd_dir)
    assert sum("raw_comments.parquet" in text for text in metrics.plan_texts) == 1


def test_partition_by_run_preserves_records_and_enables_pruning(spark, table, tmp_path):
    rows = [
        {"record_id": 1, "run_id": run_id, "comment_id": comment_id}
        for run_id in (None, -1, 2**40)
        for comment_id in (None, "", "c1", "c1")
    ]
    records = table("raw_comments", rows).coalesce(1)
    partitioned_df = partition_by_run(records, "comment_id")
    assert_same(partitioned_df, records)
    with measured(spark, tmp_path) as metrics:
        assert (
            len(partitioned_df.filter("run_id = -1 AND comment_id IS NULL").collect())
            == 1
        )
    assert metrics.rows_read == 1
    assert partition_by_run(records.limit(0), "comment_id").isEmpty()


@pytest.mark.parametrize(
    "job_class",
    [CommentUpsert, ChannelSummary, NegativeAlerts, EarlyReactions, CommentBursts],
)
def test_micro_batch_avoids_full_scan(
    spark, store, table, lexicon, history, edit, tmp_path, job_class
):
    extra_args = {
        ChannelSummary: [lexicon, table("stored_videos", [])],
        CommentBursts: [],
    }
    job = job_class(store, *extra_args.get(job_class, [lexicon]))

    def append_to_streams(videos, comments):
        inputs = {"raw_videos": table("raw_videos", videos), "raw_comments": comments}
        for name, df in inputs.items():
            df.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        streams = [stream_input(spark, str(tmp_path), name) for name in inputs]
        return streams if job_class is EarlyReactions else streams[1:]

    job.catch_up(*append_to_streams([], history))
    input_streams = append_to_streams([{"record_id": 1, "video_id": "v9"}], edit)
    with measured(spark, tmp_path) as metrics:
        job.catch_up(*input_streams)
    assert 0 < metrics.rows_read < STORED_ROW_COUNT / 10
