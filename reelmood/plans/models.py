"""Sentiment model inference, training and evaluation."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from reelmood.analytics import calibration, scorer_checks
from reelmood.functions.sentiment import (
    POSITIVE,
    has_confidence,
    is_binary,
    is_positive,
    is_valid,
    positive_probability,
)
from reelmood.jobs.maintenance import rescore_comments
from reelmood.operators.history import score_changes
from reelmood.operators.records import deduplicate_records
from reelmood.plans.common import load_lexicon, open_store
from reelmood.runtime.scratch import resolve_output_path, materialize
from reelmood.runtime.session import get_shuffle_parallelism
from reelmood.scoring.scorer import with_sentiment
from reelmood.scoring.trained import TrainedScorer
from reelmood.scoring.transformer import transformer_scorer
from reelmood.scoring.word_pieces import word_piece_scorer
from reelmood.sources.inputs import read_input, read_inputs

# Train/test split: rows before the cutoff are used for training; the rest are held out.
VERDICT_CUTOFF = datetime(2025, 4, 23, tzinfo=timezone.utc)
DISTILLATION_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)

_SCORED_RECORD_COLUMNS = (
    "record_id",
    "comment_id",
    "sentiment_label",
    "sentiment_score",
    "is_valid",
)
# Scorers make no prediction for blank text, but evaluation needs one for every held-out comment.
_DEFAULT_SENTIMENT = {"sentiment_label": POSITIVE, "sentiment_score": 0.5}


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw comment records with the lexicon model."""
    records = read_input(spark, data_dir, "raw_comments")
    # Deduplicate after scoring, because this model is cheaper than shuffling the text.
    return (
        with_sentiment(records, load_lexicon(spark, data_dir))
        .select(*_SCORED_RECORD_COLUMNS)
        .distinct()
    )


def score_comments_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw comment records using batch inference with the word-piece model."""
    records, word_pieces = read_inputs(spark, data_dir, "raw_comments", "model_pieces")
    return with_sentiment(
        deduplicate_records(records), word_piece_scorer(word_pieces)
    ).select(
        "record_id",
        "sentiment_label",
        "sentiment_score",
        zeroifnull("pieces").alias("pieces"),
        (zeroifnull("cut_pieces") > 0).alias("truncated"),
    )


def score_comments_pretrained(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score raw comment records with the pretrained transformer in ``model_dir``."""
    records = deduplicate_records(read_input(spark, data_dir, "raw_comments"))
    scorer = transformer_scorer(model_dir, partitions=get_shuffle_parallelism(spark))
    return with_sentiment(records, scorer).select(*_SCORED_RECORD_COLUMNS)


def score_comments_trained(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score raw comment records with a saved model, by default training one on all human labels."""
    if model_dir is None:
        model_dir = resolve_output_path(spark, None)
        scorer = TrainedScorer.fit(
            _read_labelled_texts(spark, data_dir), is_positive("human_label")
        )
        scorer.save(model_dir)
    records = deduplicate_records(read_input(spark, data_dir, "raw_comments"))
    return with_sentiment(records, TrainedScorer.load(model_dir)).select(
        *_SCORED_RECORD_COLUMNS
    )


def score_changed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only new, edited and unscored comments, reusing stored results for the rest."""
    records, comments = read_inputs(spark, data_dir, "raw_comments", "stored_comments")
    return score_changes(records, comments, load_lexicon(spark, data_dir))


def rescore_stored_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore all stored comments, update the store, and flag the labels that changed."""
    store = open_store(spark, data_dir, output_dir, "videos", "comments")
    old_labels = store.comments.read().select(
        "comment_id", col("sentiment_label").alias("old_label")
    )
    rescore_comments(store, load_lexicon(spark, data_dir))
    label_changed = ~col("old_label").eqNullSafe(col("sentiment_label"))
    return old_labels.join(store.comments.read(), "comment_id").select(
        *old_labels.columns,
        "sentiment_label",
        "sentiment_score",
        "is_valid",
        label_changed.alias("label_changed"),
    )


def train_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = VERDICT_CUTOFF,
) -> DataFrame:
    """Train and save a model on human labels before ``cutoff``, then score the holdout set."""
    labeled = _read_labelled_texts(spark, data_dir)
    is_train = col("labeled_at") < lit(cutoff)
    scorer = TrainedScorer.fit(labeled.filter(is_train), is_positive("human_label"))
    scorer.save(resolve_output_path(spark, output_dir))
    predictions = with_sentiment(labeled.filter(~is_train), scorer).fillna(
        _DEFAULT_SENTIMENT
    )
    return predictions.select(
        "comment_id", "human_label", "sentiment_label", "sentiment_score"
    )


def distill_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DISTILLATION_CUTOFF,
) -> DataFrame:
    """Distill stored predictions into a lightweight model, save it, and score the holdout set."""
    labeled = read_input(spark, data_dir, "stored_comments").filter(
        is_valid() & is_binary()
    )
    is_train = (col("published_at") < lit(cutoff)).eqNullSafe(True)
    hard_label = is_positive().cast("double")
    target = when(has_confidence(), positive_probability()).otherwise(hard_label)
    scorer = TrainedScorer.fit(labeled.filter(is_train), target)
    scorer.save(resolve_output_path(spark, output_dir))
    holdout = labeled.filter(~is_train).withColumnRenamed(
        "sentiment_label", "stored_label"
    )
    return (
        with_sentiment(holdout, scorer)
        .fillna(_DEFAULT_SENTIMENT)
        .select(
            "comment_id",
            "stored_label",
            col("sentiment_label").alias("predicted_label"),
            col("sentiment_score").alias("predicted_score"),
        )
    )


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate stored labels and confidence scores to the probability of a positive human label."""
    inputs = read_inputs(spark, data_dir, "stored_comments", "comment_labels")
    return calibration.calibrate_confidence(*inputs)


def scorer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored labels and the lexicon model against human labels."""
    inputs = read_inputs(spark, data_dir, "stored_comments", "comment_labels")
    return scorer_checks.evaluate_scorers(
        *inputs, lexicon=load_lexicon(spark, data_dir)
    )


def confidence_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of stored labels against human labels, by confidence level."""
    inputs = read_inputs(spark, data_dir, "stored_comments", "comment_labels")
    return scorer_checks.confidence_reliability(*inputs)


def scorer_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels whose comments are poorly covered by the English lexicon."""
    inputs = read_inputs(spark, data_dir, "stored_comments", "stored_videos")
    return scorer_checks.lexicon_coverage_gaps(*inputs, load_lexicon(spark, data_dir))


def truncation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether truncation changes the label of comments over the model's token limit."""
    records = read_input(spark, data_dir, "raw_comments")
    return scorer_checks.truncation_effect(records, load_lexicon(spark, data_dir))


def _read_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty comment texts with their human labels, without earlier model predictions."""
    comments, human_labels = read_inputs(
        spark, data_dir, "stored_comments", "comment_labels"
    )
    texts = comments.select("comment_id", "comment_text").filter(
        col("comment_text") != ""
    )
    return materialize(scorer_checks.with_verdicts(texts, human_labels))
