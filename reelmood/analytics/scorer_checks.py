"""Sentiment model evaluation: accuracy, calibration, lexicon coverage and truncation effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    octet_length,
    size,
    struct,
    when,
    zeroifnull,
)

from reelmood.functions.sentiment import (
    has_confidence,
    is_binary,
    is_negative,
    is_positive,
    label_from_margin,
    safe_ratio,
    sum_counts,
)
from reelmood.functions.text import words
from reelmood.operators.records import get_latest_records
from reelmood.operators.summaries import filter_countable_comments, with_channel
from reelmood.scoring.lexicon import Lexicon
from reelmood.scoring.scorer import Scorer, with_sentiment

CONFIDENCE_BANDS = 20


def with_verdicts(comments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join comments to their human labels, keeping only those labelled positive or negative."""
    return comments.join(verdicts.filter(is_binary("human_label")), "comment_id")


def evaluate_scorers(
    comments: DataFrame, verdicts: DataFrame, **scorers: Scorer
) -> DataFrame:
    """Return a confusion matrix against human labels for the stored labels and each scorer."""
    labeled = with_verdicts(comments, verdicts).withColumnRenamed(
        "sentiment_label", "by_stored"
    )
    for name, scorer in scorers.items():
        labeled = with_sentiment(labeled, scorer).withColumnRenamed(
            "sentiment_label", f"by_{name}"
        )
    matrices = array(*(_confusion_matrix(name) for name in ("stored", *scorers)))
    true_pos = col("true_pos")
    errors = col("false_pos") + col("false_neg")
    correct = true_pos + col("true_neg")
    return (
        labeled.agg(matrices.alias("matrices"))
        .select(inline("matrices"))
        .withColumn("accuracy", safe_ratio(correct, correct + errors))
        .withColumn("f1", safe_ratio(2 * true_pos, 2 * true_pos + errors))
    )


def confidence_reliability(comments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return accuracy against human labels for each predicted label and confidence band."""
    top_band = lit(CONFIDENCE_BANDS - 1)
    band = least(floor(col("sentiment_score") * CONFIDENCE_BANDS), top_band)
    return (
        with_verdicts(comments.filter(has_confidence()), verdicts)
        .groupBy("sentiment_label", band.cast("int").alias("band"))
        .agg(
            count("*").alias("total_comments"),
            avg("sentiment_score").alias("mean_confidence"),
            count_if(col("human_label") == col("sentiment_label")).alias("agreeing"),
        )
        .withColumn("accuracy", safe_ratio("agreeing"))
    )


def lexicon_coverage_gaps(
    comments: DataFrame, videos: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Count each channel's comments that have no tokens or only out-of-vocabulary tokens."""
    tokens = col("tokens")
    truncated_tokens = words("comment_text", lexicon.max_tokens)
    tokenized = filter_countable_comments(comments).withColumn(
        "tokens", truncated_tokens
    )
    per_video = (
        lexicon.weigh(tokenized, tokens, "weight")
        .groupBy("video_id")
        .agg(
            count("*").alias("total_comments"),
            count_if(size(tokens) == 0).alias("no_tokens"),
            count_if((size(tokens) > 0) & col("weight").isNull()).alias(
                "no_known_tokens"
            ),
        )
    )
    return (
        with_channel(per_video, videos)
        .groupBy("channel_id")
        .agg(*sum_counts("total_comments", "no_tokens", "no_known_tokens"))
        .withColumn(
            "blind_share", safe_ratio(col("no_tokens") + col("no_known_tokens"))
        )
    )


def truncation_effect(records: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compare labels with and without truncation for each comment over the token limit."""
    # Each token but the last takes two bytes or more, so shorter texts need not be shuffled.
    may_exceed_limit = octet_length("comment_text") > 2 * lexicon.max_tokens
    candidates = records.withColumn(
        "comment_text", when(may_exceed_limit, col("comment_text"))
    )
    tokens = col("tokens")
    long_comments = (
        get_latest_records(candidates, "comment_id", "comment_text")
        .withColumn("tokens", words("comment_text"))
        .filter(size(tokens) > lexicon.max_tokens)
    )
    scored = lexicon.weigh(long_comments, F.slice(tokens, 1, lexicon.max_tokens), "cut")
    truncated_margin = zeroifnull("cut")
    full_margin = zeroifnull("whole")
    return lexicon.weigh(scored, tokens, "whole").select(
        "comment_id",
        size(tokens).alias("token_count"),
        truncated_margin.alias("margin_cut"),
        full_margin.alias("margin_whole"),
        label_from_margin(truncated_margin).alias("label_cut"),
        label_from_margin(full_margin).alias("label_whole"),
        (label_from_margin(truncated_margin) != label_from_margin(full_margin)).alias(
            "flipped"
        ),
    )


def _confusion_matrix(scorer_name: str) -> Column:
    prediction_col = f"by_{scorer_name}"
    return struct(
        lit(scorer_name).alias("scorer"),
        count_if(~is_binary(prediction_col)).alias("abstained"),
        count_if(is_positive(prediction_col) & is_positive("human_label")).alias(
            "true_pos"
        ),
        count_if(is_positive(prediction_col) & is_negative("human_label")).alias(
            "false_pos"
        ),
        count_if(is_negative(prediction_col) & is_negative("human_label")).alias(
            "true_neg"
        ),
        count_if(is_negative(prediction_col) & is_positive("human_label")).alias(
            "false_neg"
        ),
    )
