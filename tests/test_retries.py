"""Tests for failed fetch retries against a page-by-page Python reference implementation."""

import json
from itertools import count
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from reelmood import with_sentiment
from reelmood.plans.common import load_lexicon
from reelmood.plans.pages import retry_failed_fetches
from reelmood.plans.statements import statement
from tests.compare import run_sql


def read_fetch(pages, run_id, video_id):
    """Return the first 500 comments as (id, text) pairs, or None if the fetch fails."""
    comments = []
    try:
        for page_no in count(1):
            page = pages[run_id, video_id, page_no]
            body = json.loads(page["body"] if page["error"] is None else None)
            for item in (body.get("items") or [])[: 500 - len(comments)]:
                comment = item["snippet"]["topLevelComment"]
                if comment["id"] is None:
                    return None
                comments.append((comment["id"], comment["snippet"].get("textDisplay")))
            if len(comments) == 500 or body.get("nextPageToken") is None:
                return comments
    except (AttributeError, KeyError, TypeError, ValueError):
        return None


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_retries_match_reference_implementation(request, spark, table, tables):
    data_dir = request.getfixturevalue(tables)
    retry_pages, stored = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("retry_pages", "stored_comments")
    )
    pages = {
        (page["run_id"], page["request_key"], page["page_no"]): page
        for page in retry_pages
    }
    failed_ids = run_sql(statement("failed_fetch_retry_list"), data_dir)[
        "video_id"
    ].to_pylist()

    retry_state, writes = dict.fromkeys(failed_ids, (0, None, 0)), []
    for run_id in sorted({page["run_id"] for page in retry_pages}):
        for video_id, (attempts, recovered_run_id, _) in retry_state.items():
            if recovered_run_id is None:
                items = read_fetch(pages, run_id, video_id)
                retry_state[video_id] = (
                    attempts + 1,
                    None if items is None else run_id,
                    len(items or []),
                )
                writes += [
                    (run_id, i, video_id, *item) for i, item in enumerate(items or [])
                ]
    latest_comments = {
        comment_id: {
            "comment_id": comment_id,
            "video_id": video_id,
            "comment_text": text,
        }
        for *_, video_id, comment_id, text in sorted(writes)
    }
    fetched_df = table("stored_comments", list(latest_comments.values()))
    scored = (
        with_sentiment(fetched_df, load_lexicon(spark, data_dir)).toArrow().to_pylist()
    )
    merged = {comment["comment_id"]: comment for comment in stored + scored}.values()

    def summarize_video(video_id):
        rows = [
            row
            for row in merged
            if row["video_id"] == video_id and row["is_valid"] == 1
        ]
        labels = [row["sentiment_label"] for row in rows]
        scores = [
            row["sentiment_score"] for row in rows if row["sentiment_score"] is not None
        ]
        pos = labels.count("POSITIVE")
        neg = labels.count("NEGATIVE")
        mean = pytest.approx(fmean(scores)) if scores else None
        return len(rows), pos, neg, len(rows) - pos - neg, mean

    expected = [
        (video_id, *retry_state[video_id], *summarize_video(video_id))
        for video_id in sorted(failed_ids)
    ]
    assert (
        sorted(map(tuple, retry_failed_fetches(spark, data_dir).collect())) == expected
    )
