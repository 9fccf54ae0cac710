"""Tests for classifying API pages and reading paginated fetches up to an item limit."""

import pytest

from reelmood.operators.fetches import Fetches, fetches_to_retry
from reelmood.operators.pages import COMMENT_THREADS, classify_pages
from tests.odd_tables import CORRUPTED_BODIES
from tests.responses import page, make_comment_thread

GOOD = make_comment_thread("c")
INCOMPLETE = {"snippet": {"topLevelComment": {"id": "c"}}}


def make_threads_page(key, items, page_no=1, more=False, **overrides):
    return page("commentThreads", key, items, page_no, more, **overrides)


@pytest.fixture(scope="module")
def pages(table):
    """Build pagination edge cases for a three-item limit. Each request key names its scenario."""
    return table(
        "api_pages",
        [
            make_threads_page("empty page between", [GOOD], 1, more=True),
            make_threads_page("empty page between", [], 2, more=True),
            make_threads_page("empty page between", [GOOD] * 3, 3),
            *[make_threads_page("copies", [GOOD] * 2)] * 3,
            make_threads_page("stray page", [GOOD]),
            make_threads_page("stray page", [GOOD], 2, error="500"),
            make_threads_page("no first page", [GOOD], 2),
            make_threads_page("gap", [GOOD], 1, more=True),
            make_threads_page("gap", [GOOD], 3),
            make_threads_page("error with body", [GOOD], 1, more=True),
            make_threads_page("error with body", [GOOD], 2, error="503"),
            make_threads_page("bad last item", [GOOD, GOOD, INCOMPLETE]),
            make_threads_page("bad item behind", [GOOD] * 3 + [INCOMPLETE]),
            make_threads_page("bad page behind", [GOOD] * 3, 1, more=True),
        ],
    )


def test_body_must_be_single_json_object(table):
    # Synthetic corrupted response bodies.
    malformed = [
        *CORRUPTED_BODIES,
        "{}}",
        "{},{}",
        '{"a":1,}',
        '{"a":NaN}',
        '"text"',
        "1",
    ]
    malformed += [
        '{"items":[]}],"x":[1',
        '{}],"parts":[{"seal":1},{}',
        '{},{"seal":1}]}',
        "{},",
    ]
    valid = [
        "{}",
        ' {"items": null}\n',
        '{"unparsed": "x", "seal": [false], "parts": 1}',
    ]
    rows = [
        make_threads_page(str(i), [], body=body)
        for i, body in enumerate(malformed + valid)
    ]
    classified = {
        int(row.request_key): row
        for row in classify_pages(table("api_pages", rows)).collect()
    }
    actual = [
        (classified[i].verdict, classified[i].item_count) for i in sorted(classified)
    ]
    assert actual == [("malformed", None)] * len(malformed) + [("ok", 0)] * len(valid)
    assert [classified[i].body for i in range(len(malformed))] == malformed


def test_fetch_fails_only_on_errors_within_limit(pages):
    fetches = Fetches(pages, COMMENT_THREADS, limit=3)
    outcomes = {row.request_key: tuple(row)[2:] for row in fetches.outcomes().collect()}
    assert outcomes == {
        "empty page between": (3, None, None, None),
        "copies": (2, None, None, None),
        "stray page": (1, None, None, None),
        "no first page": (0, "absent", 1, None),
        "gap": (0, "absent", 2, None),
        "error with body": (0, "broken", 2, "503"),
        "bad last item": (0, "incomplete", 1, None),
        "bad item behind": (3, None, None, None),
        "bad page behind": (3, None, None, None),
    }
    items = sorted((row.request_key, row.item_no) for row in fetches.items().collect())
    expected = [
        (key, n + 1) for key, (count, *_) in outcomes.items() for n in range(count)
    ]
    assert items == sorted(expected)


def test_unlimited_fetch_fails_on_any_error_during_pagination(pages):
    items = Fetches(pages, COMMENT_THREADS, limit=None).items()
    counts = dict(items.groupBy("request_key").count().collect())
    assert counts == {"empty page between": 4, "copies": 2, "stray page": 1}


def test_zero_limit_returns_no_items_and_no_failures(pages):
    fetches = Fetches(pages, COMMENT_THREADS, limit=0)
    assert fetches.items().isEmpty()
    assert {(row.items_taken, row.cause) for row in fetches.outcomes().collect()} == {
        (0, None)
    }


def test_retries_only_keys_whose_latest_fetch_failed(table):
    errors = {
        "recovered": ["500", None],
        "relapsed": ["500", None, "500", "503"],
        "never": ["403"],
    }
    rows = [
        make_threads_page(key, [], run_id=run_id, error=error)
        for key, history in errors.items()
        for run_id, error in enumerate(history, 1)
    ]
    retries = fetches_to_retry(
        Fetches(table("api_pages", rows), COMMENT_THREADS, 3).outcomes()
    )
    assert sorted(map(tuple, retries.collect())) == [
        ("never", 1, "broken", 1, "403", None, 1),
        ("relapsed", 4, "broken", 1, "503", 2, 2),
    ]
