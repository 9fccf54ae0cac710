"""Tests for the side effects that flat-record and page jobs have on the store."""

import pytest

from reelmood import schemas
from reelmood.jobs import maintenance
from reelmood.operators.summaries import summarize_videos
from reelmood.plans.pages import validate_pages
from tests.compare import assert_same
from tests.odd_tables import write_tables
from tests.responses import page


@pytest.fixture
def filled(store, table):
    """Return a store seeded with one positive comment on each of the videos a, b and c."""
    comments = [
        {
            "comment_id": video_id,
            "video_id": video_id,
            "comment_text": " bad\n",
            "is_valid": 1,
        }
        | {"sentiment_label": "POSITIVE", "sentiment_score": 0.9, "raw_language": "en"}
        for video_id in "abc"
    ]
    videos = [{"video_id": video_id, "channel_id": "UC1"} for video_id in "abd"]
    store.seed(
        comments=table("stored_comments", comments),
        videos=table("stored_videos", videos),
    )
    store.refresh_summary()
    return store


def test_null_key_records_are_rejected_and_deduplicated(store, table, lexicon):
    null_key_rows = [{"record_id": 1}, {"record_id": 1}]
    maintenance.load_video_records(store, table("raw_videos", null_key_rows))
    maintenance.load_comment_records(
        store, table("raw_comments", null_key_rows), lexicon
    )
    assert store.videos.read().isEmpty()
    assert store.comments.read().isEmpty()
    for rejected_spec in (schemas.REJECTED_VIDEOS, schemas.REJECTED_COMMENTS):
        assert [
            row.record_id for row in store.table(rejected_spec).read().collect()
        ] == [1]


@pytest.mark.parametrize("stopped_table", ["comments", "summary"])
def test_retry_after_interruption_recomputes_only_affected_video_summaries(
    spark, filled, table, lexicon, monkeypatch, stopped_table
):
    moved = {"record_id": 1, "comment_id": "a", "video_id": "d", "comment_text": "bad"}
    blanked = {"record_id": 2, "comment_id": "b", "video_id": "b", "comment_text": " "}
    records = table("raw_comments", [moved, blanked])

    def interrupt_upsert(rows, remove=None):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(getattr(filled, stopped_table), "upsert", interrupt_upsert)
        maintenance.load_and_summarize(filled, records, lexicon)
    maintenance.load_and_summarize(filled, records, lexicon)

    summary = filled.summary.read()
    assert sorted(row.video_id for row in summary.collect()) == ["c", "d"]
    assert_same(summary, summarize_videos(filled.comments.read(), filled.videos.read()))
    last_write = spark.read.parquet(filled.summary.versions.current()[-1].path)
    assert sorted(row.video_id for row in last_write.collect()) == ["a", "b", "d"]


def test_rescoring_updates_only_scoring_columns_and_refreshes_summary(filled, lexicon):
    scoring_cols = ["sentiment_label", "sentiment_score", "is_valid"]
    original_df = filled.comments.read().drop(*scoring_cols)
    maintenance.rescore_comments(filled, lexicon)
    assert_same(filled.comments.read().drop(*scoring_cols), original_df)
    assert [row.neg_pct for row in filled.summary.read().collect()] == [1.0] * 3


def test_invalid_pages_are_quarantined_with_response_body(spark, store, tmp_path):
    valid = page("search", "sound", [])
    incomplete = page("channels", "incomplete", [{}])
    validate_pages(
        spark, write_tables(tmp_path, api_pages=[valid, incomplete] * 2), store.path
    )
    quarantined = store.table(schemas.QUARANTINED_PAGES).read().collect()
    assert [(row.verdict, row.body) for row in quarantined] == [
        ("incomplete", incomplete["body"])
    ]
