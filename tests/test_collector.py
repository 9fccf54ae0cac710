"""Tests for live API collection, using an in-memory stub client that logs each request."""

import io
import json
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from reelmood import Collector, Limits
from reelmood.jobs.polling import poll_uploads
from reelmood.operators.pages import COMMENT_THREADS
from reelmood.sources import service
from reelmood.sources.landing import LandingTable
from tests.effort import measured
from tests.responses import (
    make_channel_pages,
    make_comment_page,
    page,
    make_requests,
    make_comment_thread,
)

CHANNEL = "UCcooks-0001"
API_PAGES = [
    page("search", "cooks", [{"snippet": {"channelId": CHANNEL}}], more=True),
    *make_channel_pages(CHANNEL, "Cooks", ["long", "missing", "beyond the limit"]),
    make_comment_page("long", {"a": "x", "b": "x"}, more=True),
    make_comment_page("long", {}, page_no=2, more=True),
    make_comment_page("long", {"c": "x"}, page_no=3, more=True),
    make_comment_page("long", {"d": "x"}, page_no=4),
    make_comment_page("beyond the limit", {"e": "x"}),
]
EXPECTED_REQUESTS = [
    f"channels {CHANNEL} page1",
    "commentThreads long page1",
    "commentThreads long page2",
    "commentThreads long page3",
    "commentThreads missing page1",
    "playlistItems Cooks page1",
    "search cooks page1",
]


class SimulatedOutage(Exception):
    pass


@pytest.fixture
def log(tmp_path):
    return tmp_path / "requests.log"


@pytest.fixture
def live(log):
    bodies = {
        f"{p['resource']} {p['request_key']} page{p['page_no']}": p["body"]
        for p in API_PAGES
    }

    def stub_client(resource, key, token, page_size):
        request = f"{resource} {key} {token or 'page1'}"
        with Path(log).open("a") as log_file:
            log_file.write(f"{request}\n")
        return bodies[request]

    return service.LiveService(lambda: stub_client, connections=2, pages_per_wave=2)


def test_collection_resumes_after_outage_without_duplicate_requests(
    spark, table, live, log, tmp_path
):
    class FailOnThirdPageService:
        def ask(self, paging, cursors):
            if not cursors.filter("page_no = 3").isEmpty():
                raise SimulatedOutage
            return live.ask(paging, cursors)

    requests = table(
        "channel_requests", make_requests("@cooks", "cooks", CHANNEL, None)
    )
    landing = LandingTable(spark, str(tmp_path / "pages"))
    limits = Limits(videos=2, comments=3)
    with pytest.raises(SimulatedOutage):
        Collector(FailOnThirdPageService(), landing).collect_channels(requests, limits)
    Collector(live, landing).collect_channels(requests, limits)

    assert sorted(log.read_text().splitlines()) == EXPECTED_REQUESTS
    landed = landing.read().collect()
    assert (
        sorted(f"{row.resource} {row.request_key} page{row.page_no}" for row in landed)
        == EXPECTED_REQUESTS
    )
    assert [
        (row.request_key, row.body, row.error[:8]) for row in landed if row.error
    ] == [("missing", None, "KeyError")]


def test_long_fetch_uses_few_spark_jobs_and_skips_landed_pages(
    spark, configure, log, tmp_path
):
    configure({"spark.reelmood.maxGroupRows": "100000"})
    pages = {
        f"page{n}": make_comment_page("long", {str(n): "x"}, page_no=n, more=n < 200)[
            "body"
        ]
        for n in range(1, 201)
    }

    def stub_client(resource, key, token, page_size):
        with Path(log).open("a") as log_file:
            log_file.write(f"{token or 'page1'}\n")
        return pages[token or "page1"]

    landing = LandingTable(spark, str(tmp_path / "pages"))
    collector = Collector(
        service.LiveService(lambda: stub_client, connections=1), landing
    )
    keys = spark.createDataFrame([(1, "long")], "run_id BIGINT, request_key STRING")
    with measured(spark, tmp_path) as metrics:
        collector.fetch(keys, COMMENT_THREADS)
    assert metrics.jobs < 50
    assert collector.fetch(keys, COMMENT_THREADS).count() == 200
    assert log.read_text().split() == list(pages)


def test_pagination_stops_at_invalid_page(spark, tmp_path):
    # Synthetic corrupted response bodies.
    bodies = {
        "incomplete": json.dumps(
            {
                "items": [make_comment_thread("a"), {"snippet": None}],
                "nextPageToken": "t",
            }
        ),
        "cut off": '{"nextPageToken": "t", "items": [',
        "no object": "[]",
    }
    live = service.LiveService(
        lambda: lambda resource, key, *_: bodies[key], connections=1
    )
    keys = spark.createDataFrame(
        [(1, key) for key in bodies], "run_id BIGINT, request_key STRING"
    )
    landed = Collector(live, LandingTable(spark, str(tmp_path))).fetch(
        keys, COMMENT_THREADS
    )
    assert [row.page_no for row in landed.collect()] == [1, 1, 1]


def test_poll_caps_page_size_at_limit(spark, table, tmp_path):
    def stub_client(resource, key, token, page_size):
        ids = [f"v{n}" for n in range({"busy": page_size, "quiet": 0}[key])]
        items = [
            {"snippet": {"title": ""}, "contentDetails": {"videoId": video_id}}
            for video_id in ids
        ]
        return json.dumps({"items": items, "nextPageToken": "more" if ids else None})

    landing = LandingTable(spark, str(tmp_path))
    collector = Collector(
        service.LiveService(lambda: stub_client, connections=1), landing
    )
    channel_rows = [(name, name) for name in ("busy", "failing", "quiet")]
    channels = spark.createDataFrame(
        channel_rows, ["channel_id", "uploads_playlist_id"]
    )
    polled = poll_uploads(
        collector, 1, channels, table("stored_videos", [{"video_id": "v1"}]), 3
    )
    assert sorted(map(tuple, polled.collect())) == [
        (3, "busy", 3, 1, 3, 3, ["v0", "v2"]),
        (3, "failing", 3, 1, 0, 0, []),
        (3, "quiet", 3, 1, 0, 0, []),
    ]


def test_http_client_sends_api_key_and_page_token(monkeypatch):
    urls = []

    def stub_urlopen(url, timeout):
        urls.append(urlsplit(url))
        return io.BytesIO('{"é": 1}'.encode())

    monkeypatch.setattr(service, "urlopen", stub_urlopen)
    # Dummy API key for this test.
    client = service.HttpClient("https://api.video.example/v3/", "not-a-real-key")
    assert client("search", "a&b", None, 1) == '{"é": 1}'
    client("commentThreads", "soup", "page2", 7)

    search_params, thread_params = (parse_qs(url.query) for url in urls)
    assert [url.path for url in urls] == ["/v3/search", "/v3/commentThreads"]
    assert (search_params["q"], search_params["key"]) == (["a&b"], ["not-a-real-key"])
    assert "pageToken" not in search_params
    assert (thread_params["videoId"], thread_params["pageToken"]) == (
        ["soup"],
        ["page2"],
    )
    assert thread_params["maxResults"] == ["7"]


def test_api_key_is_redacted_from_error_messages():
    # Dummy API key for this test.
    client = service.HttpClient("no-scheme", "not a real key")
    with pytest.raises(ValueError, match="key=<key>'"):
        client("search", "cooks", None, 1)
