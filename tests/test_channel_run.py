"""End-to-end tests for the main job, using hand-built API responses."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from reelmood import BatchModelScorer, Collector, Limits, run_channels, schemas
from reelmood.jobs.retry import CommentRetries
from reelmood.operators.summaries import (
    report_channels,
    summarize_channels,
    summarize_videos,
)
from reelmood.sources.landing import LandingTable
from reelmood.sources.service import LiveService
from tests.compare import assert_same
from tests.effort import measured
from tests.responses import make_channel_pages, make_comment_page, page, make_requests

COOKS, QUIET = "UCcooks-0001", "UCquiet-0002"
COOKS_REPORT = (
    f"Analyzed channel 'Cooks' ({COOKS}). "
    "Total comments: 4, Positive: 25.0%, Negative: 75.0%, Neutral: 0.0%."
)
FIRST_RUN_PAGES = [
    page("search", "cooks", [{"snippet": {"channelId": COOKS}}]),
    page("search", "nobody", []),
    page("channels", "UCunknown-03", []),
    *make_channel_pages(COOKS, "Cooks", ["soup", "stew", "pie"]),
    *make_channel_pages(QUIET, "Quiet", []),
    make_comment_page("soup", {"s1": " love\nit ", "s2": " "}),
    make_comment_page("stew", {"t1": "bad", "t2": "awful", "t3": "slow"}),
    make_comment_page("pie", {"p1": "good"}, more=True),
    make_comment_page("pie", {}, page_no=2, error="503"),
]


@pytest.fixture
def run(table, store, lexicon):
    def run_job(requests, pages, **options):
        inputs = table("channel_requests", requests), table("api_pages", pages)
        return run_channels(*inputs, store.path, lexicon, **options)

    return run_job


def read_stored_texts(store):
    comments = store.comments.read().collect()
    return {row.comment_id: (row.comment_text, row.is_valid) for row in comments}


def test_run_writes_tables_reports_and_exports_idempotently(run, store):
    requests = make_requests(
        COOKS, "@cooks", QUIET, "nobody", None, "UCunknown-03", "never landed"
    )
    result = run(requests, FIRST_RUN_PAGES)

    assert [
        (row.status, row.report) for row in result.reports.sort("request_id").collect()
    ] == [
        ("ok", COOKS_REPORT),
        ("ok", COOKS_REPORT),
        (
            "ok",
            f"Analyzed channel 'Quiet' ({QUIET}). No comments found for the latest videos.",
        ),
        ("not_found", None),
        ("not_found", None),
        ("no_channel_data", None),
        ("fetch_failed", None),
    ]
    assert tuple(result.status.sort("request_id").first())[-3:] == (3, 1, 5)
    assert (
        read_stored_texts(store).items()
        >= {"s1": ("love it", 1), "s2": ("", 0)}.items()
    )
    failures = (
        store.table(schemas.COMMENT_FETCHES).read().dropna(subset=["cause"]).collect()
    )
    assert list(map(tuple, failures)) == [(1, "pie", 0, "broken", 2, "503")]

    tables = (store.channels, store.videos, store.comments, store.summary)
    assert [store.export(table.spec).read().count() for table in tables] == [2, 3, 5, 2]
    snapshots = [table.read() for table in tables]
    assert_same(run(requests, FIRST_RUN_PAGES).reports, result.reports)
    for table, expected_df in zip(tables, snapshots, strict=True):
        assert_same(table.read(), expected_df)


def test_limits_apply_per_run_and_summaries_cover_all_stored_comments(run, store):
    limits = Limits(videos=1, comments=2)
    run(make_requests(COOKS), FIRST_RUN_PAGES, limits=limits)
    assert set(read_stored_texts(store)) == {"s1", "s2"}

    second_run_pages = [
        *make_channel_pages(COOKS, "Renamed", ["soup", "stew"], run_id=2),
        make_comment_page("soup", {"s2": "bad", "s3": "bad", "s4": "bad"}, run_id=2),
    ]
    result = run(
        make_requests(COOKS, run_id=2),
        FIRST_RUN_PAGES + second_run_pages,
        limits=limits,
    )
    (report,) = result.reports.collect()
    assert (report.total_comments, report.pos_count, report.neg_count) == (3, 1, 2)
    assert report.report.startswith("Analyzed channel 'Renamed'")


def test_replaying_older_run_preserves_tables_and_cleans_up_checkpoints(
    spark, run, store
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    pages = [
        *FIRST_RUN_PAGES,
        *make_channel_pages(COOKS, "Renamed", ["soup"], run_id=2),
        *make_channel_pages(QUIET, "Quiet", ["stew"], run_id=2),
        make_comment_page("soup", {"s1": "bad"}, run_id=2),
    ]
    run(make_requests(COOKS), pages)
    run(make_requests(COOKS, QUIET, run_id=2), pages)
    tables = (store.channels, store.videos, store.comments, store.summary)
    snapshots = [table.read() for table in tables]
    assert read_stored_texts(store)["s1"] == ("bad", 1)

    result = run(make_requests(COOKS), pages)
    for table, expected_df in zip(tables, snapshots, strict=True):
        assert_same(table.read(), expected_df)
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
    names = [table.spec.name for table in tables]
    assert result.exports == {
        name: f"{store.path}/exports/{name}/CURRENT" for name in names
    }


def test_incremental_run_explodes_comments_once_and_records_run_id(
    spark, run, store, tmp_path
):
    run(make_requests(COOKS), FIRST_RUN_PAGES)
    second_run_pages = [
        *make_channel_pages(COOKS, "Cooks", ["soup", "soup"], run_id=2),
        make_comment_page("soup", {"s1": None, "s3": "bad"}, run_id=2),
    ]
    with measured(spark, tmp_path) as metrics:
        run(make_requests(COOKS, None, run_id=2), second_run_pages * 2)
    assert (
        sum(
            "posexplode(" in plan and "comment_id" in plan
            for plan in metrics.plan_texts
        )
        == 1
    )
    schema = schemas.schema_of(comment_id=schemas.STRING, written_by=schemas.BIGINT)
    writers = store.table(
        schemas.TableSpec("comments_writers", ("comment_id",), schema)
    )
    expected = [("s1", 2), ("s2", 1), ("s3", 2), ("t1", 1), ("t2", 1), ("t3", 1)]
    assert sorted(map(tuple, writers.read().collect())) == expected


def test_summary_is_refreshed_only_when_stale(store, table):
    comment = {"comment_id": None, "video_id": "soup", "is_valid": 1}
    store.seed(comments=table("stored_comments", [comment, comment]))
    store.publish()
    initial_revision = store.summary.revision()
    store.comments.upsert(table("stored_comments", []))
    store.publish()
    assert store.summary.revision() == initial_revision

    def publish_and_read_summary():
        store.publish()
        return [
            (row.total_comments, row.channel_id)
            for row in store.summary.read().collect()
        ]

    store.comments.upsert(table("stored_comments", [comment]))
    assert publish_and_read_summary() == [(1, None)]
    store.videos.upsert(
        table("stored_videos", [{"video_id": "soup", "channel_id": COOKS}])
    )
    assert publish_and_read_summary() == [(1, COOKS)]
    store.summary.replace(store.summary.read_for_upkeep().limit(0))
    assert publish_and_read_summary() == [(1, COOKS)]


def test_retry_recovers_failed_video_without_refetching_channel(
    spark, run, store, lexicon
):
    run(make_requests(COOKS), FIRST_RUN_PAGES)
    landing = LandingTable(spark, f"{store.path}/pages")
    retries = CommentRetries(store)

    def retry(run_id, body):
        service = LiveService(lambda: lambda *request: body, connections=1)
        retries.run(run_id, Collector(service, landing), lexicon)
        return [tuple(row)[:7] for row in retries.report().collect()]

    assert retry(2, "<h1>Still down</h1>") == [("pie", 1, None, 0, 0, 0, 0)]
    recovered = [("pie", 2, 3, 3, 2, 1, 1)]
    assert (
        retry(
            3, make_comment_page("pie", {"p1": "good", "p2": "bad", "p3": ""})["body"]
        )
        == recovered
    )
    assert retry(3, "{}") == retry(4, "{}") == recovered

    fetched = sorted(
        (row.run_id, row.resource, row.request_key) for row in landing.read().collect()
    )
    assert fetched == [(2, "commentThreads", "pie"), (3, "commentThreads", "pie")]
    assert read_stored_texts(store).items() >= {"p2": ("bad", 1), "p3": ("", 0)}.items()
    assert_same(
        store.summary.read(),
        summarize_videos(store.comments.read(), store.videos.read()),
    )
    assert CommentRetries(store).report().isEmpty()


def test_model_failure_does_not_corrupt_tables(table, store):
    def fail_to_load_model():
        raise MemoryError("weights do not fit")

    store.seed(
        comments=table("stored_comments", [{"comment_id": "s1", "comment_text": "old"}])
    )
    inputs = table("channel_requests", make_requests(COOKS)), table(
        "api_pages", FIRST_RUN_PAGES
    )
    with pytest.raises(PythonException, match="weights do not fit"):
        run_channels(*inputs, store.path, BatchModelScorer(fail_to_load_model))
    other_tables = store.channels, store.videos, store.summary
    assert [other_table.read().count() for other_table in other_tables] == [1, 3, 0]
    assert read_stored_texts(store) == {"s1": ("old", None)}


def test_negative_limits_are_rejected():
    with pytest.raises(ValueError, match="negative"):
        Limits(comments=-1)


@pytest.mark.parametrize(
    ("positives", "per_video", "figures"),
    [
        (
            [302, 275, 227, 279, 238, 250, 194, 179, 254, 217],
            500,
            "5000, Positive: 48.3%, Negative: 51.7%",
        ),
        ([1], 16, "16, Positive: 6.2%, Negative: 93.8%"),
        ([1], 2000, "2000, Positive: 0.1%, Negative: 100.0%"),
    ],
)
def test_report_formats_totals_and_percentages(table, positives, per_video, figures):
    videos = [
        {"video_id": str(video), "channel_id": "UC1"} for video in range(len(positives))
    ]
    comments = [
        {"video_id": str(video), "sentiment_label": label, "is_valid": 1}
        for video, pos_count in enumerate(positives)
        for label in ["POSITIVE"] * pos_count + ["NEGATIVE"] * (per_video - pos_count)
    ]
    summary = summarize_videos(
        table("stored_comments", comments), table("stored_videos", videos)
    )
    channels = table("stored_channels", [{"channel_id": "UC1"}])
    assert report_channels(channels, summarize_channels(summary)).first().report == (
        f"Analyzed channel 'None' (UC1). Total comments: {figures}, Neutral: 0.0%."
    )
