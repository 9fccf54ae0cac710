"""Test estimates and fitted values against brute-force results or documented error bounds."""

import bisect
import math
import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from reelmood.analytics.forecast import forecast_sentiment
from reelmood.analytics.prevalence import channel_prevalence
from reelmood.analytics.selection import sampled_sentiment
from reelmood.plans import insights, models
from reelmood.plans.statements import statement
from tests.compare import assert_same, run_sql
from tests.odd_tables import START, make_edge_case_tables, write_tables


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic data with more authors, scores and phrases than a sketch can hold exactly."""
    rng = random.Random(5)

    def generate_word():
        return "".join(rng.choices("abcdefghij", k=rng.choice([1, 1, 4])))

    comments = [
        {
            "video_id": rng.choice("aab"),
            "author_name": f"@{rng.randrange(40_000)}",
            "comment_text": " ".join(generate_word() for _ in range(5)),
            "published_at": START + timedelta(days=rng.randrange(20)),
            "sentiment_label": "NEGATIVE",
            "sentiment_score": rng.uniform(0.5, 1),
            "is_valid": 1,
        }
        for _ in range(60_000)
    ]
    videos = [{"video_id": name, "channel_id": name.upper()} for name in "ab"]
    output_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(output_dir, stored_comments=comments, stored_videos=videos)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir", "crowded_dir"])
def sketched_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, statement_name, sql):
    """Run ``sql`` with the named statement as its ``source`` CTE and return the rows as tuples."""
    result = run_sql(f"WITH source AS ({statement(statement_name)}) {sql}", data_dir)
    return [tuple(row.values()) for row in result.to_pylist()]


def keyed(rows, num_key_cols=1):
    rows_by_key = {tuple(row[:num_key_cols]): tuple(row[num_key_cols:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_approx_distinct_commenters_is_within_five_percent(spark, sketched_dir):
    sql = """
        SELECT channel_id, date_trunc('month', published_at)::DATE AS month,
               count(*) AS comments, count(DISTINCT author_name) AS authors
        FROM source WHERE author_name <> '' AND published_at IS NOT NULL
        GROUP BY CUBE (channel_id, month) HAVING count(*) > 0"""
    exact = keyed(query_exact_rows(sketched_dir, "channel_comments", sql), 2)
    estimates = keyed(
        insights.approx_distinct_commenters(spark, sketched_dir).collect(), 2
    )
    assert estimates.keys() == exact.keys()
    for key, (comment_count, author_count) in exact.items():
        assert estimates[key] == (
            comment_count,
            pytest.approx(author_count, rel=0.05, abs=2),
        )


def test_quantile_rank_error_is_within_one_percent(spark, sketched_dir):
    sql = """
        SELECT channel_id, sentiment_label, list_sort(list(sentiment_score))
        FROM source WHERE (pos OR neg) AND sentiment_score IS NOT NULL GROUP BY ALL"""
    exact = keyed(query_exact_rows(sketched_dir, "channel_comments", sql), 2)
    estimates = keyed(
        insights.approx_confidence_quantiles(spark, sketched_dir).collect(), 2
    )
    assert estimates.keys() == exact.keys()
    for key, (scores,) in exact.items():
        count, *quantiles = estimates[key]
        assert count == len(scores)
        for level, quantile in zip([0.1, 0.5, 0.9], quantiles, strict=True):
            min_rank = max(math.floor((level - 0.01) * count), 1)
            assert quantile in scores[min_rank - 1 : math.ceil((level + 0.01) * count)]


def test_all_frequent_phrases_are_reported_within_error_bounds(spark, sketched_dir):
    sql = """
        WITH texts AS (
            SELECT regexp_extract_all(comment_text, '[A-Za-z]+') AS words FROM stored_comments
            WHERE is_valid = 1 AND sentiment_label = 'NEGATIVE')
        SELECT phrase, count(*) AS occurrences
        FROM (SELECT lower(unnest(words[:-2]) || ' ' || unnest(words[2:])) AS phrase FROM texts)
        GROUP BY phrase"""
    exact = {
        row["phrase"]: row["occurrences"]
        for row in run_sql(sql, sketched_dir).to_pylist()
    }
    total = sum(exact.values())
    estimates = dict(insights.approx_complaint_phrases(spark, sketched_dir).collect())
    assert estimates.keys() >= {
        phrase for phrase in exact if exact[phrase] >= 0.001 * total
    }
    for phrase, occurrences in estimates.items():
        assert exact[phrase] >= 0.0008 * total
        assert abs(occurrences - exact[phrase]) <= 0.0002 * total


def test_sampled_sentiment_is_exact_for_small_videos_and_approximate_for_large(
    spark, data_dir
):
    sql = """
        SELECT video_id, count(*) AS size, avg((sentiment_label = 'POSITIVE')::INT) AS share
        FROM source WHERE is_valid = 1 AND video_id IS NOT NULL GROUP BY ALL"""
    exact = keyed(query_exact_rows(data_dir, "newest_comment_records", sql))
    estimates = keyed(insights.sampled_sentiment_estimate(spark, data_dir).collect())
    assert estimates.keys() == exact.keys()
    for key, (count, share) in exact.items():
        expected_share = pytest.approx(share, abs=0.12 if count > 500 else 1e-12)
        assert estimates[key] == (count, min(count, 500), expected_share)


def test_sample_depends_on_seed_but_not_row_order(table, lexicon):
    rows = [
        {
            "record_id": n,
            "comment_id": f"{n:04d}",
            "video_id": "v",
            "comment_text": text,
        }
        for n, text in enumerate(["good"] * 1000 + ["bad"] * 1000)
    ]

    def estimate(records, seed):
        return sampled_sentiment(
            table("raw_comments", records), lexicon, seed=seed
        ).first()[-1]

    baseline = estimate(rows, seed=1)
    assert baseline == pytest.approx(0.5, abs=0.08)
    assert baseline == estimate(rows[::-1], seed=1) != estimate(rows, seed=2)


def test_video_effects_solve_normal_equations(spark, data_dir):
    sql = """
        SELECT video_id, author_name, pos::INT
        FROM source WHERE (pos OR neg) AND author_name <> ''"""
    comments = query_exact_rows(data_dir, "valid_comments", sql)
    mean = sum(positive for *_, positive in comments) / max(len(comments), 1)
    indices = defaultdict(lambda: len(indices))
    pairs = [
        [indices["video", video], indices["author", author]]
        for video, author, _ in comments
    ]
    matrix = 5 * np.eye(len(indices))
    target = np.zeros(len(indices))
    labels_by_video = defaultdict(list)
    for pair, (video, _, positive) in zip(pairs, comments, strict=True):
        matrix[np.ix_(pair, pair)] += 1
        target[pair] += positive - mean
        labels_by_video[video].append(positive)
    effects = np.linalg.solve(matrix, target)

    assert keyed(insights.author_adjusted_sentiment(spark, data_dir).collect()) == {
        (video,): pytest.approx(
            (len(labels), np.mean(labels), mean + effects[indices["video", video]]),
            abs=1e-11,
        )
        for video, labels in labels_by_video.items()
    }


def test_prevalence_maximizes_likelihood(spark, data_dir):
    sql = """
        SELECT channel_id, avg(pos::INT), list(if(pos, sentiment_score, 1 - sentiment_score))
        FROM source WHERE (pos OR neg) AND sentiment_score BETWEEN 0.5 AND 1 GROUP BY ALL"""
    exact = keyed(query_exact_rows(data_dir, "channel_comments", sql))
    estimates = keyed(insights.channel_prevalence_estimate(spark, data_dir).collect())

    def gradient(share, probs):
        return sum(
            (2 * p - 1) / (share * p + (1 - share) * (1 - p)) for p in [0, 1, *probs]
        )

    assert estimates.keys() == exact.keys()
    for key, (labeled_share, probs) in exact.items():
        count, pos_pct, prevalence = estimates[key]
        assert (count, pos_pct) == (len(probs), pytest.approx(labeled_share))
        assert (
            gradient(prevalence - 1e-10, probs)
            > 0
            > gradient(prevalence + 1e-10, probs)
        )


def test_prevalence_with_fully_confident_and_uninformative_scores(table):
    comments = [
        {
            "video_id": video,
            "sentiment_label": label,
            "sentiment_score": score,
            "is_valid": 1,
        }
        for video, score in [("certain", 1.0), ("clueless", 0.5)]
        for label in ["POSITIVE"] * 7 + ["NEGATIVE"]
    ]
    videos = [
        {"video_id": name, "channel_id": name} for name in ("certain", "clueless")
    ]
    inputs = table("stored_comments", comments), table("stored_videos", videos)
    estimates = channel_prevalence(*inputs)
    shares = {row.channel_id: row.prevalence for row in estimates.collect()}
    assert shares == {"certain": pytest.approx(0.8, abs=1e-12), "clueless": 0.5}


def test_calibration_pools_adjacent_violators(spark, data_dir):
    sql = """
        SELECT comment_id,
               if(sentiment_label = 'POSITIVE', sentiment_score, 1 - sentiment_score) AS raw,
               CASE human_label WHEN 'POSITIVE' THEN 1 WHEN 'NEGATIVE' THEN 0 END AS verdict
        FROM stored_comments LEFT JOIN comment_labels USING (comment_id)
        WHERE is_valid = 1 AND sentiment_label IN ('POSITIVE', 'NEGATIVE')
          AND sentiment_score BETWEEN 0.5 AND 1"""
    comments = run_sql(sql, data_dir).to_pylist()
    labels_by_score = defaultdict(list)
    for comment in comments:
        if comment["verdict"] is not None:
            labels_by_score[comment["raw"]].append(comment["verdict"])
    boundaries, pools = [], []
    for score in sorted(labels_by_score):
        boundary, pool = score, labels_by_score[score]
        while pools and np.mean(pools[-1]) >= np.mean(pool):
            boundary, pool = boundaries.pop(), pools.pop() + pool
        boundaries.append(boundary)
        pools.append(pool)
    means = [np.mean(pool) for pool in pools]

    def calibrate(score):
        return pytest.approx(
            means[max(bisect.bisect_right(boundaries, score) - 1, 0)], abs=1e-12
        )

    expected = {
        (row["comment_id"],): (row["raw"], calibrate(row["raw"])) for row in comments
    }
    assert keyed(models.calibrate_confidence(spark, data_dir).collect()) == expected


@pytest.mark.parametrize(("verdict", "expected"), [(None, None), ("NEGATIVE", 0.0)])
def test_calibration_with_zero_or_one_human_label(spark, tmp_path, verdict, expected):
    comments = [
        dict(
            comment_id=str(n),
            sentiment_label="POSITIVE",
            sentiment_score=n / 10,
            is_valid=1,
        )
        for n in (6, 7, 8)
    ]
    labels = [{"comment_id": "7", "human_label": verdict}]
    data_dir = write_tables(tmp_path, stored_comments=comments, comment_labels=labels)
    calibrated = models.calibrate_confidence(spark, data_dir).collect()
    assert [row.calibrated_probability for row in calibrated] == [expected] * 3


EARLY_COUNTS_SQL = """
    SELECT video_id, v.published_at >= '2025-03-01' AS is_new,
           count(*) FILTER (early) AS early_size, count(*) FILTER (early AND pos) AS early_pos,
           count(*) FILTER (NOT early) AS late_size, avg(pos::INT) FILTER (NOT early) AS late_share
    FROM stored_videos v
    LEFT JOIN (SELECT *, published_at < uploaded_at + INTERVAL 24 HOURS AS early FROM source)
        USING (video_id)
    WHERE v.published_at IS NOT NULL GROUP BY ALL"""


def test_forecast_covers_all_new_videos(spark, data_dir):
    videos = query_exact_rows(data_dir, "valid_comments", EARLY_COUNTS_SQL)
    assert keyed(insights.forecast_video_sentiment(spark, data_dir).collect()) == {
        (video,): (early_count, early_pos, pytest.approx(0.5, abs=0.5))
        for video, is_new, early_count, early_pos, *_ in videos
        if is_new
    }


def test_forecast_outperforms_historical_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labeled = [
        row
        for row in query_exact_rows(data_dir, "valid_comments", EARLY_COUNTS_SQL)
        if row[4] >= 5
    ]
    historical_mean = np.mean([share for _, is_new, *_, share in labeled if not is_new])
    actuals = {video: share for video, is_new, *_, share in labeled if is_new}
    forecasts = keyed(insights.forecast_video_sentiment(spark, data_dir).collect())
    mae = np.mean(
        [abs(forecasts[video,][-1] - share) for video, share in actuals.items()]
    )
    assert mae < 0.95 * np.mean(
        [abs(historical_mean - share) for share in actuals.values()]
    )


def test_forecast_uses_first_day_comments_and_falls_back_to_channel_history(table):
    rng = random.Random(6)
    cutoff = START + timedelta(days=5)
    videos, comments = [], []

    def add_video(video_id, channel, uploaded_at, pos_rate, early_count, late_count):
        videos.append(
            dict(video_id=video_id, channel_id=channel, published_at=uploaded_at)
        )
        for hours in [1] * early_count + [24] * late_count:
            label = (
                "POSITIVE"
                if rng.random() < pos_rate
                else rng.choice(["NEGATIVE", None])
            )
            posted_at = uploaded_at + timedelta(hours=hours)
            comments.append(
                dict(video_id=video_id, published_at=posted_at, sentiment_label=label)
            )

    for index, (channel, pos_rate) in enumerate(
        [("loved", 0.7), ("loathed", 0.3)] * 40
    ):
        add_video(
            str(index), channel, START, pos_rate + rng.uniform(-0.25, 0.25), 15, 30
        )
    add_video("hit", None, cutoff, 1.0, 15, 0)
    add_video("flop", None, cutoff, 0.0, 15, 0)
    add_video("quiet hit", "loved", cutoff, 0.5, 0, 0)
    add_video("quiet flop", "loathed", cutoff, 0.5, 0, 0)

    scored = table(
        "stored_comments", [dict(comment, is_valid=1) for comment in comments]
    )
    forecasts = forecast_sentiment(
        scored, table("stored_videos", videos), cutoff
    ).collect()
    shares = {row.video_id: row.predicted_pos_pct for row in forecasts}
    assert shares["hit"] > 0.7 > shares["quiet hit"] > 0.5 > shares["quiet flop"] > 0.3
    assert shares["flop"] < 0.3


@pytest.mark.parametrize(("late_comments", "expected"), [(4, 0.5), (5, 1.0)])
def test_forecast_with_zero_or_one_training_video(table, late_comments, expected):
    cutoff = START + timedelta(days=5)
    videos = [
        dict(video_id="past", published_at=START),
        dict(video_id="new", published_at=cutoff),
    ]
    comment = dict(
        video_id="past", published_at=cutoff, sentiment_label="POSITIVE", is_valid=1
    )
    inputs = table("stored_comments", [comment] * late_comments), table(
        "stored_videos", videos
    )
    assert list(map(tuple, forecast_sentiment(*inputs, cutoff).collect())) == [
        ("new", 0, 0, expected)
    ]


def test_late_comments_on_new_videos_do_not_leak_into_forecast(
    spark, odd_dir, tmp_path
):
    tables = make_edge_case_tables()
    first_day_ends = {
        video["video_id"]: video["published_at"] + timedelta(days=1)
        for video in tables["stored_videos"]
        if (video["published_at"] or START) >= insights.FORECAST_CUTOFF
    }
    tables["stored_comments"] = [
        comment
        for comment in tables["stored_comments"]
        if comment["video_id"] not in first_day_ends
        or (comment["published_at"] or START) < first_day_ends[comment["video_id"]]
    ]
    early_only_forecast = insights.forecast_video_sentiment(
        spark, write_tables(tmp_path, **tables)
    )
    assert_same(early_only_forecast, insights.forecast_video_sentiment(spark, odd_dir))


def test_topics_cover_all_complaints_and_shares_sum_to_one(spark, data_dir):
    counts = defaultdict(int)
    shares = defaultdict(float)
    for row in insights.complaint_topics(spark, data_dir).collect():
        counts[row.channel_id] += row.complaints
        shares[row.channel_id] += row.topic_share
    sql = "SELECT channel_id, count(*) FROM source WHERE neg GROUP BY ALL"
    assert counts == dict(query_exact_rows(data_dir, "channel_comments", sql))
    assert shares == pytest.approx(dict.fromkeys(shares, 1.0))


def test_sentiment_shift_days_match_exact_arithmetic(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sql = """SELECT channel_id, list(comment_day ORDER BY comment_day),
                    list(total_comments ORDER BY comment_day), list(pos_count ORDER BY comment_day)
             FROM source WHERE total_comments > 0 GROUP BY ALL"""
    expected = {}
    for channel, days, totals, positives in query_exact_rows(
        data_dir, "daily_channel_sentiment", sql
    ):
        n, p = sum(totals), sum(positives)
        if len(days) > 1 and 0 < p < n:
            splits = zip(
                days[1:], accumulate(totals), accumulate(positives), strict=False
            )
            # Within a channel, the squared z-score is proportional to this fraction.
            scores = {
                day: Fraction((q * n - p * m) ** 2, m * (n - m)) for day, m, q in splits
            }
            expected[channel] = max(scores, key=scores.get)
    shifts = insights.channel_sentiment_shifts(spark, data_dir).collect()
    assert {row.channel_id: row.shift_day for row in shifts} == expected
