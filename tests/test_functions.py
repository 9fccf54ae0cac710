"""Tests for column expressions against Python reference results and hand-computed cases."""

import re
import sys
from datetime import date, datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmood.functions.sentiment import sentiment_bucket, wilson_lower_bound
from reelmood.functions.text import WHITE_SPACE, clean_text, is_blank, bigrams, words
from reelmood.functions.times import (
    HOUR,
    floor_timestamp,
    iso_micros,
    iso_seconds,
    parse_instant,
    utc_date,
)
from reelmood.operators.channels import parse_requests
from tests.odd_tables import TEXTS


def evaluate(spark, data_type, values, *expressions):
    """Evaluate the expressions on a ``value`` column and return one tuple per input value."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [tuple(row) for row in df.select(*expressions).collect()]


def test_whitespace_matches_python_isspace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(WHITE_SPACE + "aZ9é😀") | st.text(), min_size=30))
def test_text_functions_match_python(spark, texts):
    texts = TEXTS + texts
    cleaned = clean_text("value")
    expressions = cleaned, clean_text(cleaned), is_blank("value"), words(cleaned)
    results = evaluate(spark, "STRING", texts, *expressions)
    for text, (cleaned_once, cleaned_twice, blank, tokens) in zip(
        texts, results, strict=True
    ):
        assert (
            cleaned_once == cleaned_twice == " ".join((text or "").split("\n")).strip()
        )
        assert blank == (cleaned_once == "")
        assert tokens == [
            word.lower() for word in re.findall("[A-Za-z]+", cleaned_once)
        ]


def test_bigrams_and_word_limit(spark):
    results = evaluate(
        spark,
        "STRING",
        ["", "one", "A, b-c"],
        bigrams(words("value")),
        words("value", limit=2),
    )
    assert results == [([], []), ([], ["one"]), (["a b", "b c"], ["a", "b"])]


def test_channel_inputs_parse_to_ids_or_search_terms(table):
    base_url = "https://www.clips.test"
    expected = {
        " UC12345678 ": ("UC12345678", None),
        "UC1234567": (None, "UC1234567"),
        "UCLA Athletics": ("UCLA Athletics", None),
        f"{base_url}/channel/UCabc/videos": ("UCabc", None),
        f"{base_url}/channel/UCabc?x=1": ("UCabc", None),
        f"{base_url}/channel/UCabc#top": ("UCabc#top", None),
        f"{base_url}/channel//channel/second": ("second", None),
        f"{base_url}/channel/": (None, ""),
        f"{base_url}/@demo/videos": (None, "demo/videos"),
        f"{base_url}/c/demo": (None, "demo"),
        "https://other.test/channel/UCabc": (None, "https://other.test/channel/UCabc"),
        "@clips.test": (None, "@clips.test"),
        "@@demo": (None, "@demo"),
        None: (None, None),
    }
    requests = table("channel_requests", [{"channel_input": text} for text in expected])
    parsed = parse_requests(requests, host="clips.test").collect()
    assert {
        row.channel_input: (row.direct_id, row.search_term) for row in parsed
    } == expected


def test_only_iso_timestamps_with_time_zone_are_parsed(spark):
    expected = {
        "2025-03-01T09:05:00Z": "2025-03-01T09:05:00",
        "2025-03-01T09:05:00.12Z": "2025-03-01T09:05:00.120000",
        "2025-03-01T09:05:00.123456789Z": "2025-03-01T09:05:00.123456",
        "2025-03-01T00:30:00+02:00": "2025-02-28T22:30:00",
        "2025-02-30T09:05:00Z": None,
        "2025-03-01T09:05:00": None,
        "2025-03-01": None,
        "2025-03-01T09:05:00Z\n": None,
    }
    parsed = parse_instant(col("value"))
    results = evaluate(spark, "STRING", expected, "value", iso_micros(parsed))
    assert dict(results) == expected


def test_time_functions_use_utc_across_session_dst_transitions(spark):
    timestamps = [
        datetime(2025, month, day, hour, 45, 59, 999999, tzinfo=timezone.utc)
        for month, day in [(3, 9), (11, 2)]
        for hour in range(8)
    ]
    hour_start = iso_seconds(floor_timestamp("value", HOUR))
    expressions = iso_seconds("value"), hour_start, utc_date("value")
    results = evaluate(spark, "TIMESTAMP", timestamps, *expressions)
    assert results == [
        (
            f"{ts:%Y-%m-%dT%H}:45:59Z",
            f"{ts:%Y-%m-%dT%H}:00:00Z",
            date(2025, ts.month, ts.day),
        )
        for ts in timestamps
    ]


def test_sentiment_bucket_is_neutral_unless_label_matches_exactly(table):
    labels = ["POSITIVE", "NEGATIVE", "positive", " NEGATIVE", "", None]
    comments = table(
        "stored_comments", [{"sentiment_label": label} for label in labels]
    )
    assert [row[0] for row in comments.select(sentiment_bucket()).collect()] == [
        "pos",
        "neg",
    ] + ["neu"] * 4


def test_wilson_lower_bound_tightens_with_sample_size(spark):
    trials = col("value")
    bounds = [
        F.round(wilson_lower_bound(lit(rate), trials, 1.96), 4) for rate in (0.0, 0.9)
    ]
    results = evaluate(spark, "BIGINT", [10, 100, 10**10], *bounds)
    assert results == [(0.0, 0.5958), (0.0, 0.8256), (0.0, 0.9)]
