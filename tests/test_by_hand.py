"""Test queries on small tables against hand-computed results. All names and comments are synthetic."""

from datetime import date, timedelta

import pytest

from reelmood.plans.catalog import all_queries
from tests.odd_tables import LEXICON, START, write_tables
from tests.responses import make_channel_pages, make_comment_page, page, make_requests

POS, NEG = "POSITIVE", "NEGATIVE"


def at(**offset):
    return START + timedelta(**offset)


def day(offset):
    return START.date() + timedelta(days=offset)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def comments(columns, *values):
    """Build comment rows with ascending ids, defaulting to valid comments on video a1."""
    defaults = {
        "video_id": "a1",
        "is_valid": 1,
        "sentiment_label": POS,
        "published_at": START,
    }
    return [
        defaults | {"comment_id": f"{n:03}"} | row
        for n, row in enumerate(rows(columns, *values))
    ]


TABLES = {
    "sentiment_lexicon": rows("token weight", *LEXICON.items()),
    "stored_channels": rows(
        "channel_id channel_title", ("A", "Cooks"), ("B", None), ("Z", "Idle")
    ),
    "stored_videos": rows(
        "video_id channel_id published_at",
        ("a1", "A", START),
        ("a2", "A", START),
        ("a3", "A", at(days=1)),
        ("b1", "B", None),
        ("c1", "C", START),
        ("n1", None, START),
    ),
    "stored_comments": rows(
        """comment_id video_id author_name comment_text like_count published_at
           sentiment_label sentiment_score is_valid""",
        ("k1", "a1", "ann", "good", 3, at(microseconds=-1), POS, 1.0, 1),
        ("k2", "a1", "ann", "bad", None, START, NEG, 0.5, 1),
        ("k3", "a1", "bob", "love", 3, at(hours=1), POS, 0.95, 1),
        ("k4", "a1", "", "meh", -4, at(hours=24), "MIXED", 0.6, 1),
        ("k5", "a2", "bob", "😞", 0, at(hours=168), NEG, 0.55, 1),
        ("k6", "a2", "cy", "", 9, START, None, None, 0),
        ("k7", "b1", "ann", "ok", 0, START, POS, 0.4, 1),
        ("k8", "b1", "bob", " awful", 1, None, POS, 0.9, 1),
        ("k9", "c1", None, "", 0, START, NEG, 0.7, 1),
        ("k10", "ghost", "dee", "slow", 0, START, None, None, 1),
        ("k11", None, "dee", "good", 0, START, POS, None, 1),
    ),
    "comment_labels": rows(
        "comment_id human_label",
        *[("k1", POS), ("k2", POS), ("k3", NEG), ("k4", NEG), ("k5", NEG)],
        *[("k6", POS), ("k7", None), ("k8", NEG), ("not stored", POS)],
    ),
    "raw_videos": rows(
        "record_id run_id video_id channel_id",
        *[(1, 2, "a2", "B")] * 2,
        (2, 5, None, None),
        (3, 5, "new", "Q"),
    ),
    "raw_comments": rows(
        "record_id run_id comment_id video_id comment_text fetched_at",
        *[(10, 1, "k2", "a1", "good", at(days=1))] * 2,
        (11, 1, "k2", "a1", " good\n", at(days=2)),
        (12, 2, "k2", "a1", " ", at(days=3)),
        (13, 3, "k2", "a1", "good", at(days=4)),
        (14, 3, None, "new", "bad", START),
        (15, 3, "x", "nowhere", "bad", START),
        (16, 3, "y", None, None, START),
    ),
}

EXPECTED = {
    "capture_quality": [
        ("A", 3, 1, 6, 5, 5, 1),
        ("B", 1, 0, 2, 2, 2, 1),
        ("Z", 0, 0, 0, 0, 0, None),
    ],
    "sentiment_coverage": [(11, 8, 8 / 11, 7, 7 / 11)],
    "key_integrity": [
        ("stored_channels", 3, 0, 0, 0, 0),
        ("stored_videos", 6, 0, 0, 1, 1),
        ("stored_comments", 11, 0, 0, 1, 1),
        ("raw_videos", 4, 1, 1, 1, 1),
        ("raw_comments", 8, 1, 1, 1, 1),
    ],
    "stored_comment_audit": [
        *[("k4", "odd_label"), ("k7", "bad_score"), ("k8", "unclean_text")],
        *[("k9", "valid_but_empty"), ("k11", "unknown_video"), ("k11", "bad_score")],
        *[("k10", "unknown_video"), ("k10", "unscored_text"), ("k10", "wrong_flag")],
    ],
    "sentiment_rollup": [
        ("video", "A", "a1", 4, 2, 1, 1, 0.5, 2),
        ("video", "A", "a2", 1, 0, 1, 0, 0, 1),
        ("video", "B", "b1", 2, 2, 0, 0, 1, 2),
        ("video", "C", "c1", 1, 0, 1, 0, 0, 0),
        ("video", None, "ghost", 1, 0, 0, 1, 0, 1),
        ("channel", "A", None, 5, 2, 2, 1, 0.4, 2),
        ("channel", "B", None, 2, 2, 0, 0, 1, 2),
        ("channel", "C", None, 1, 0, 1, 0, 0, 0),
        ("channel", None, None, 1, 0, 0, 1, 0, 1),
        ("all", None, None, 9, 4, 3, 2, 4 / 9, 3),
    ],
    "channel_leaderboard": [
        ("B", None, 2, 1, 0.342372, 1),
        ("A", "Cooks", 5, 0.4, 0.117618, 2),
        ("C", None, 1, 0, 0, 3),
    ],
    "video_vs_channel": [
        ("a1", "A", 4, 0.5, 0, 0.912871),
        ("a2", "A", 1, 0, 0.5, -0.912871),
        ("b1", "B", 2, 1, None, None),
        ("c1", "C", 1, 0, None, None),
    ],
    "like_weighted_sentiment": [
        ("a1", 4, 6, 0.5, 0.8, 0.1),
        ("a2", 1, 0, 0, 0, 1),
        ("b1", 2, 1, 1, 1, 0),
        ("c1", 1, 0, 0, 0, 1),
        ("ghost", 1, 0, 0, 0, 0),
    ],
    "upload_sentiment_trend": [
        ("a1", "A", 1, 4, 0.5, None, 0.5),
        ("a2", "A", 2, 1, 0, -0.5, 0.4),
        ("a3", "A", 3, 0, None, None, 0.4),
        ("c1", "C", 1, 1, 0, None, 0),
    ],
    "daily_channel_sentiment": [
        ("A", day(-1), 1, 1, 0, 1, 1, 1),
        ("A", day(0), 2, 1, 1, 0.5, 3, 2 / 3),
        ("A", day(1), 1, 0, 0, 0, 4, 0.5),
        *[("A", day(offset), 0, 0, 0, None, 4, 0.5) for offset in (2, 3, 4, 5)],
        ("A", day(6), 0, 0, 0, None, 3, 1 / 3),
        ("A", day(7), 1, 0, 1, 0, 2, 0),
        ("B", day(0), 1, 1, 0, 1, 1, 1),
        ("C", day(0), 1, 0, 1, 0, 1, 0),
    ],
    "sentiment_by_video_age": [
        ("A", "before", 1, 1, 1, 0.2),
        ("A", "first_hour", 1, 0, 0, 0.2),
        ("A", "first_day", 1, 1, 1, 0.2),
        ("A", "first_week", 1, 0, 0, 0.2),
        ("A", "later", 1, 0, 0, 0.2),
        ("B", "unknown", 2, 2, 1, 1),
        ("C", "first_hour", 1, 0, 0, 1),
    ],
    "audience_overlap": [("A", "B", 2, 1, 0.5, 1)],
    "audience_clusters": [
        ("A", "A", 2, 0.4, 4 / 7),
        ("B", "A", 2, 1, 4 / 7),
        ("C", "C", 1, 0, 0),
    ],
    "scorer_evaluation": [
        ("stored", 2, 1, 2, 1, 1, 2 / 5, 2 / 5),
        ("lexicon", 1, 1, 3, 1, 1, 2 / 6, 2 / 6),
    ],
    "confidence_reliability": [
        (POS, 19, 2, 0.975, 1, 0.5),
        (POS, 18, 1, 0.9, 0, 0),
        (NEG, 10, 1, 0.5, 0, 0),
        (NEG, 11, 1, 0.55, 1, 1),
    ],
    "scorer_blind_spots": [("A", 5, 1, 1, 0.4), ("B", 2, 0, 0, 0), ("C", 1, 1, 0, 1)],
    "comment_edit_history": [
        ("k2", 1, "good", POS, 2, at(days=1), at(days=3)),
        ("k2", 2, "", None, 1, at(days=3), at(days=4)),
        ("k2", 3, "good", POS, 1, at(days=4), None),
        ("x", 1, "bad", NEG, 1, START, None),
        ("y", 1, "", None, 1, START, None),
    ],
    "channel_sentiment_by_run": [
        (1, "A", 5, 3, 1, 0.6),
        (2, "A", 3, 2, 0, 2 / 3),
        *[(run_id, "A", 4, 3, 0, 0.75) for run_id in (3, 5)],
        (1, "B", 2, 2, 0, 1),
        *[(run_id, "B", 3, 2, 1, 2 / 3) for run_id in (2, 3, 5)],
        *[(run_id, "C", 1, 0, 1, 0) for run_id in (1, 2, 3, 5)],
    ],
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on ``TABLES`` plus overrides and checks its leading columns."""

    def assert_query_result(name, expected, **overrides):
        result = all_queries()[name](
            spark, write_tables(tmp_path, **TABLES | overrides)
        ).toArrow()
        actual = [tuple(row.values())[: len(expected[0])] for row in result.to_pylist()]
        assert len(actual) == len(expected)
        for row in expected:
            approx_row = (
                pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row
            )
            assert tuple(approx_row) in actual

    return assert_query_result


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows_on_shared_tables(check, name):
    check(name, EXPECTED[name])


def test_top_comments_break_ties_by_score_and_id_with_nulls_last(check):
    stored_comments = comments(
        "like_count sentiment_score sentiment_label",
        *[(None, 1.0, POS), (0, None, POS), (0, 0.6, POS), (0, 0.6, POS)],
        *[(None, None, NEG), (9, 0.9, "positive")],
    )
    expected = [(POS, 1, "002"), (POS, 2, "003"), (POS, 3, "001"), (NEG, 1, "004")]
    check(
        "top_comments_per_video",
        [("a1", *row) for row in expected],
        stored_comments=stored_comments,
    )


def test_sentiment_shifts_break_ties_by_earliest_date(check):
    daily_labels = [[NEG, NEG], [POS], [NEG], [POS, NEG], [POS], [POS]]
    dated_labels = [
        (at(days=offset), label)
        for offset, labels in enumerate(daily_labels)
        for label in labels
    ]
    stored_comments = comments("published_at sentiment_label", *dated_labels)
    expected_shift = ("A", date(2025, 2, 25), 2, 6, 0, 2 / 3, 1.632993)
    check("channel_sentiment_shifts", [expected_shift], stored_comments=stored_comments)


def test_distinctive_words_require_three_comments_and_label_majority(check):
    negative_texts = [
        "Loud loud hum, echo",
        "loud hum echo rare",
        "loud2hum echo rare",
        "hum",
    ]
    labeled_texts = [
        *((text, NEG) for text in negative_texts),
        ("echo hum", POS),
        *[("echo", POS)] * 2,
    ]
    stored_comments = comments("comment_text sentiment_label", *labeled_texts)
    expected = [("A", NEG, 1, "loud", 3, 0, 4), ("A", NEG, 2, "hum", 4, 1, 2.5)]
    check("sentiment_telling_words", expected, stored_comments=stored_comments)


def test_authors_are_weighted_equally_and_timestamp_ties_break_by_id(check):
    author_labels = [
        ("ann", POS),
        ("ann", POS),
        ("ann", None),
        ("bob", NEG),
        ("", POS),
        (None, POS),
    ]
    stored_comments = comments("author_name sentiment_label", *author_labels)
    check(
        "one_vote_per_author",
        [("A", 4, 2, 0.5, 1 / 3, 0.75)],
        stored_comments=stored_comments,
    )
    transitions = [
        ("pos", "pos", 0.5),
        ("pos", "neu", 0.5),
        ("neu", "none", 1),
        ("neg", "none", 1),
    ]
    expected = [
        ("A", from_state, to_state, 1, share)
        for from_state, to_state, share in transitions
    ]
    check("returning_commenter_sentiment", expected, stored_comments=stored_comments)


def test_comment_cap_counts_blanks_but_not_duplicates(check):
    texts = [" ", *["good"] * 499, "bad", "bad"]
    records = rows(
        "record_id run_id video_id comment_text",
        *[(record_id, 1, "v", text) for record_id, text in enumerate(texts)] * 2,
        (600, 2, "v", None),
        (601, 2, None, "bad"),
    )
    expected_capped = [(1, "v", i + 1, i, None) for i in range(500)] + [
        (2, "v", 1, 600, None)
    ]
    check("cap_comments", expected_capped, raw_comments=records)
    expected_bias = [
        (1, "v", 502, 2, 499 / 501, 1, 2 / 501),
        (2, "v", 1, 0, None, None, None),
    ]
    check("cap_bias", expected_bias, raw_comments=records)


def test_truncation_starts_with_the_513th_token(check):
    records = rows(
        "record_id comment_id comment_text",
        (1, "at the limit", "a " * 511 + "bad"),
        (2, "flipped", "a " * 511 + "bad love"),
        (3, "unmoved", "a " * 513),
        (4, "shortened", "a " * 600),
        (5, "shortened", "a"),
    )
    expected = [
        ("flipped", 513, -2, 1, NEG, POS, True),
        ("unmoved", 513, 0, 0, POS, POS, False),
    ]
    check("truncation_effect", expected, raw_comments=records)


def test_failed_comment_fetches_only_lower_error_free_completion_rate(check):
    pages = [
        *make_channel_pages("UCflawless", "Flawless", ["v"]),
        make_comment_page("v", {}),
        *make_channel_pages("UCflawed--", "Flawed", ["never landed"]),
        page("channels", "UCunknown-", []),
    ]
    channel_inputs = ["UCflawless", "UCflawless", "UCflawed--", "UCunknown-", None]
    requests = make_requests(*channel_inputs) + make_requests("UCflawless", run_id=2)
    expected = [(1, 5, 3, 1, 1, 0, 0.6, 0.4), (2, 1, 0, 0, 0, 1, 0, 0)]
    check("completion_rate", expected, channel_requests=requests, api_pages=pages)


def test_error_rates_deduplicate_pages_and_skip_item_validation(check):
    pages = [
        *[page("search", "a", [{}])] * 2,
        page("search", "b", [], body='{"items": 7}'),
        page("search", "c", [], body='{"items":[]}],"x":[1'),
        page("search", "d", [], error=""),
        page("search", "d", [], page_no=2, error=""),
    ]
    expected = [
        ("ok", None, 2, 2, 0.4),
        ("malformed", None, 1, 1, 0.2),
        ("error", "", 2, 1, 0.4),
    ]
    check(
        "fetch_error_rates", [(1, "search", *row) for row in expected], api_pages=pages
    )


def test_pagination_stops_at_item_limit_last_page_or_failure(check):
    def make_playlist_pages(key, *page_sizes, more=False):
        return [
            page(
                "playlistItems",
                key,
                [{}] * size,
                page_no,
                more or page_no < len(page_sizes),
            )
            for page_no, size in enumerate(page_sizes, 1)
        ]

    pages = [
        *make_playlist_pages("exactly", 10, 5),
        *make_playlist_pages("beyond", 9, 0, 9, 9),
        *make_playlist_pages("short", 4, 5) * 2,
        *make_playlist_pages("gap", 4, more=True),
        *make_playlist_pages("headless", 1, 1)[1:],
    ]
    expected = [
        ("exactly", "budget", 1, 10),
        ("beyond", "budget", 3, 18),
        ("short", "complete", 2, 9),
    ]
    expected += [("gap", "failed", 2, 4), ("headless", "failed", 1, 0)]
    check(
        "paged_fetch", [(1, "playlistItems", *row) for row in expected], api_pages=pages
    )


def test_removed_comments_are_detected_only_from_complete_fetches(check):
    pages = [
        make_comment_page("v", {"gone": "good", "back": "good"}, run_id=1),
        make_comment_page("v", {"gone": " bad\n"}, run_id=2),
        make_comment_page("v", {"gone": "good"}, run_id=3, more=True),
        make_comment_page("v", {}, run_id=4),
        make_comment_page("v", {"back": "good"}, run_id=5),
        make_comment_page("v", {}, run_id=6, error="503"),
    ]
    check("removed_comments", [("v", "gone", 2, 4, "bad", 0, NEG)], api_pages=pages)


def test_retries_stop_after_first_successful_fetch_per_video(check):
    failed_pages = [
        make_comment_page(video_id, {}, error="503")
        for video_id in ("a1", "a2", "a3", "b1")
    ]
    retry_pages = [
        make_comment_page("a1", {"k2": "love", "k5": "bad", "blank": " "}, run_id=8),
        make_comment_page("a1", {"k2": "never asked for"}, run_id=9),
        make_comment_page("a2", {"lost": "good"}, run_id=8, more=True),
        make_comment_page("a2", {}, run_id=9),
        make_comment_page("b1", {}, run_id=9, error="404"),
        make_comment_page("c1", {"not on the list": "good"}, run_id=8),
    ]
    expected = [
        ("a1", 1, 8, 3, 5, 3, 1, 1, (1.0 + 0.8 + 0.95 + 0.6 + 0.75) / 5),
        ("a2", 2, 9, 0, 0, 0, 0, 0, None),
        ("a3", 2, None, 0, 0, 0, 0, 0, None),
        ("b1", 2, None, 0, 2, 2, 0, 0, 0.65),
    ]
    check(
        "retry_failed_fetches",
        expected,
        api_pages=failed_pages,
        retry_pages=retry_pages,
    )
