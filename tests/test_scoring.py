"""Tests for sentiment scorers and for limiting model inference to comments that need it."""

import math
import random
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from reelmood import (
    BatchModelScorer,
    Lexicon,
    TrainedScorer,
    transformer_scorer,
    with_sentiment,
)
from reelmood.analytics.selection import latest_uploads_sentiment, sampled_sentiment
from reelmood.operators.history import score_changes
from reelmood.plans import models
from reelmood.runtime.session import register_pickle_by_value
from reelmood.scoring.word_pieces import WordPieceModel
from reelmood.sources.inputs import read_inputs
from tests.compare import assert_same
from tests.odd_tables import PIECES, START, TEXTS, make_edge_case_tables, write_tables


@pytest.fixture
def records(table):
    """Return a factory for comment records on one video, with sequential IDs starting at 0."""

    def make_records(texts):
        rows = [
            {
                "record_id": index,
                "comment_id": str(index),
                "video_id": "v",
                "comment_text": text,
            }
            for index, text in enumerate(texts)
        ]
        return table("raw_comments", rows)

    return make_records


@pytest.fixture
def spy(tmp_path):
    """Return a scorer and a function that lists every text passed to its model."""
    log_path = tmp_path / "texts.log"
    log_path.touch()

    def predict(texts, max_tokens):
        with Path(log_path).open("a") as log_file:
            log_file.write("".join(f"{text}\n" for text in texts))
        return pd.DataFrame(
            {"sentiment_label": ["POSITIVE"] * len(texts), "sentiment_score": 1.0}
        )

    return BatchModelScorer(lambda: predict), lambda: sorted(
        log_path.read_text().splitlines()
    )


def collect_predictions(scored):
    rows = sorted(scored.collect(), key=lambda row: row.record_id)
    return [(row.sentiment_label, row.sentiment_score) for row in rows]


def accuracy(rows, prediction_col, label_col):
    return sum(row[prediction_col] == row[label_col] for row in rows) / len(rows)


def test_lexicon_sums_weights_up_to_token_limit(records, lexicon):
    texts = [None, " \n", "😞", "GOOD, good", "good but awful", "x " * 511 + "bad love"]
    assert collect_predictions(with_sentiment(records(texts), lexicon)) == [
        (None, None),
        (None, None),
        ("POSITIVE", 1 / 2),
        ("POSITIVE", 5 / 6),
        ("NEGATIVE", 2 / 3),
        ("NEGATIVE", 3 / 4),
    ]


def test_joined_lexicon_matches_inlined_lexicon(spark, odd_dir):
    comments, entries = read_inputs(spark, odd_dir, "raw_comments", "sentiment_lexicon")
    joined = with_sentiment(comments, Lexicon(entries, max_inline_words=2))
    assert_same(joined, with_sentiment(comments, Lexicon(entries)))


def test_word_pieces_are_matched_greedily_and_truncated_mid_word():
    scored = WordPieceModel(PIECES)(
        ["Goods", "gooda", "bad goods", "123"], max_tokens=2
    )
    logits = [0.895 / math.sqrt(2), 0, 0.1 / math.sqrt(2), 0]
    confidences = [1 / (1 + math.exp(-logit)) for logit in logits]
    assert scored.sentiment_score.tolist() == pytest.approx(confidences)
    assert (scored.pieces.tolist(), scored.cut_pieces.tolist()) == (
        [2, 1, 2, 0],
        [0, 0, 1, 0],
    )


def test_pickled_model_runs_on_workers_without_package_installed():
    register_pickle_by_value()
    script = """
import pickle, sys
sys.modules["reelmood"] = None
print(pickle.load(sys.stdin.buffer)({"bad": -1})(["bad"], 512).sentiment_label[0])
"""
    payload = cloudpickle.dumps(WordPieceModel)
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=payload)
        == b"NEGATIVE\n"
    )


def test_model_scores_each_text_once_and_skips_blanks(records, spy):
    scorer, get_model_inputs = spy
    valid_df = with_sentiment(records([" a ", None, "\n", "b"]), scorer).where(
        "is_valid = 1"
    )
    assert collect_predictions(valid_df) == [("POSITIVE", 1.0)] * 2
    assert get_model_inputs() == ["a", "b"]


def test_unchanged_comments_are_not_rescored(records, table, spy):
    scorer, get_model_inputs = spy
    stored = [
        dict(
            comment_id="0",
            comment_text="same",
            sentiment_label="OLD",
            sentiment_score=0.7,
        ),
        dict(
            comment_id="1",
            comment_text="was",
            sentiment_label="OLD",
            sentiment_score=0.7,
        ),
        dict(comment_id="2", comment_text="unscored", sentiment_label="OLD"),
    ]
    fetched = records([" same\n", "edited", "unscored", "new", ""])
    changes_df = score_changes(fetched, table("stored_comments", stored), scorer)
    changes = sorted(map(tuple, changes_df.collect()))
    assert changes[0] == ("0", "unchanged", "OLD", 0.7)
    assert changes[4] == ("4", "new", None, None)
    assert get_model_inputs() == ["edited", "new", "unscored"]


def test_only_sampled_comments_are_scored(records, spy):
    scorer, get_model_inputs = spy
    estimate = sampled_sentiment(
        records([f"text {n}" for n in range(300)] + [""]), scorer, size=70
    )
    assert list(map(tuple, estimate.collect())) == [("v", 300, 70, 1.0)]
    assert len(get_model_inputs()) == len(set(get_model_inputs())) == 70


def test_comments_beyond_limit_are_not_scored(records, table, spy):
    scorer, get_model_inputs = spy
    videos = table("raw_videos", [{"record_id": 1, "video_id": "v", "channel_id": "c"}])
    latest_uploads_sentiment(
        videos, records(["a", "", "b", "c"]), scorer, max_comments=3
    ).collect()
    assert get_model_inputs() == ["a", "b"]


def test_transformer_inputs_are_padded_masked_and_truncated(spark, records, tmp_path):
    pytest.importorskip("onnxruntime")
    tiny_onnx = pytest.importorskip("tests.tiny_onnx")
    model_dir = tiny_onnx.write_classifier(tmp_path, {"good": (0, 1), "bad": (2, 0)})
    texts = ["Good", " ", "good bad", "good x good bad bad"] * 20
    confidences = [1 / (1 + math.exp(-margin)) for margin in (1, 2)]
    scorer = transformer_scorer(model_dir, max_tokens=3, partitions=1)
    assert collect_predictions(with_sentiment(records(texts), scorer)) == 20 * [
        ("POSITIVE", pytest.approx(confidences[0])),
        (None, None),
        ("NEGATIVE", pytest.approx(confidences[0])),
        ("POSITIVE", pytest.approx(confidences[1])),
    ]

    duplicates = [{"record_id": 1, "comment_text": "x " * 511 + "good bad"}] * 2
    data_dir = write_tables(tmp_path / "data", raw_comments=duplicates)
    scored = models.score_comments_pretrained(spark, data_dir, model_dir)
    assert collect_predictions(scored) == [("POSITIVE", pytest.approx(confidences[0]))]


def test_trained_model_learns_negation_and_emoji(spark, records):
    examples = [
        ("good", 1.0),
        ("not good", 0.0),
        ("bad", 0.1),
        ("not bad", 0.9),
        ("😞", 0.0),
    ] * 50
    train_df = spark.createDataFrame(examples, "comment_text STRING, target DOUBLE")
    scorer = TrainedScorer.fit(train_df, col("target"))
    scored = with_sentiment(records(["GOOD", "not good!", "not bad", "😞", ""]), scorer)
    labels = [label for label, _ in collect_predictions(scored)]
    assert labels == ["POSITIVE", "NEGATIVE", "POSITIVE", "NEGATIVE", None]


@pytest.mark.parametrize(("scale", "floor"), [("sf0.01", 0.62), ("sf0.1", 0.72)])
def test_classifier_meets_minimum_holdout_accuracy(spark, data_root, scale, floor):
    rows = models.train_sentiment_classifier(spark, str(data_root / scale)).collect()
    assert accuracy(rows, "sentiment_label", "human_label") >= floor
    assert all(0.5 <= row.sentiment_score <= 1 for row in rows)


def test_distilled_model_is_accurate_and_reloads_with_same_scores(
    spark, sample_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    predicted = models.distill_stored_model(spark, sample_dir, model_dir)
    assert accuracy(predicted.collect(), "predicted_label", "stored_label") >= 0.77

    (comments,) = read_inputs(spark, sample_dir, "stored_comments")
    rescored = with_sentiment(
        comments.join(predicted, "comment_id"), TrainedScorer.load(model_dir)
    )
    assert all(row.sentiment_score == row.predicted_score for row in rescored.collect())


def test_training_queries_learn_synthetic_signal_despite_edge_case_rows(
    spark, tmp_path
):
    rng = random.Random(4)
    label_tokens = {
        "POSITIVE": ["crisp", "warm", "👍"],
        "NEGATIVE": ["soggy", "плохо", "👎"],
    }
    examples = [
        (f"so {rng.choice(label_tokens[label])} {n}", label)
        for n, label in enumerate([*label_tokens] * 100)
    ]
    true_labels = {str(n): label for n, (_, label) in enumerate(examples)}
    train_ts = START
    holdout_ts = START + timedelta(days=90)
    rows = [
        dict(record_id=n, comment_id=str(n), comment_text=text or "", is_valid=1)
        | dict(
            sentiment_label=label,
            sentiment_score=rng.choice([None, 0.9]),
            human_label=label,
        )
        | (
            dict(published_at=train_ts, labeled_at=train_ts)
            if n < 150
            else dict(labeled_at=holdout_ts)
        )
        for n, (text, label) in enumerate(
            examples + [(text, "NEGATIVE") for text in TEXTS]
        )
    ]
    data_dir = write_tables(
        tmp_path, stored_comments=rows, comment_labels=rows, raw_comments=rows * 2
    )

    expected_holdouts = {
        models.train_sentiment_classifier: [
            row for row in rows[150:] if row["comment_text"]
        ],
        models.distill_stored_model: rows[150:],
    }
    for query, expected in expected_holdouts.items():
        predictions = query(spark, data_dir).collect()
        assert len(predictions) == len(expected)
        for comment_id, _, label, score in predictions:
            assert (
                label == true_labels[comment_id]
                if comment_id in true_labels
                else label in label_tokens
            )
            assert 0.5 <= score <= 1

    scored = models.score_comments_trained(spark, data_dir).sort("record_id").collect()
    assert [row.is_valid for row in scored] == [
        bool(row["comment_text"].strip()) for row in rows
    ]
    assert {
        row.comment_id: row.sentiment_label for row in scored
    }.items() >= true_labels.items()


def test_holdout_and_stored_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    flipped_labels = {"POSITIVE": "NEGATIVE", "NEGATIVE": "POSITIVE"}
    for annotation in tables["comment_labels"]:
        if annotation["labeled_at"] >= models.VERDICT_CUTOFF:
            annotation["human_label"] = flipped_labels.get(annotation["human_label"])
    for comment in tables["stored_comments"]:
        comment["sentiment_label"] = flipped_labels.get(comment["sentiment_label"])

    baseline_df, perturbed_df = (
        models.train_sentiment_classifier(spark, data_dir).drop("human_label")
        for data_dir in (odd_dir, write_tables(tmp_path, **tables))
    )
    assert_same(baseline_df.dropna(), perturbed_df)


def test_holdout_labels_and_scores_do_not_leak_into_distillation(
    spark, odd_dir, tmp_path
):
    tables = make_edge_case_tables()
    flipped_labels = {"POSITIVE": "NEGATIVE", "NEGATIVE": "POSITIVE"}
    for comment in tables["stored_comments"]:
        if (
            comment["published_at"] or models.DISTILLATION_CUTOFF
        ) >= models.DISTILLATION_CUTOFF:
            comment["sentiment_label"] = flipped_labels.get(comment["sentiment_label"])
            comment["sentiment_score"] = 0.99

    baseline_df, perturbed_df = (
        models.distill_stored_model(spark, data_dir).drop("stored_label")
        for data_dir in (odd_dir, write_tables(tmp_path, **tables))
    )
    assert not baseline_df.isEmpty()
    assert_same(baseline_df, perturbed_df)
