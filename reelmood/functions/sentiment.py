"""Column expressions for sentiment label predicates, counts and proportions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"

COUNT_COLUMNS = ("total_comments", "pos_count", "neg_count", "neu_count")
BINARY_COUNT_COLUMNS = ("total_comments", "pos_count", "neg_count")


def is_valid() -> Column:
    """Check whether a stored comment was scored and is therefore included in summaries."""
    return col("is_valid") == 1


def has_author() -> Column:
    """Check whether a comment has a non-empty author name."""
    return col("author_name") != ""


def is_positive(label: str = "sentiment_label") -> Column:
    """Check whether the label is exactly POSITIVE; never null."""
    return col(label).eqNullSafe(POSITIVE)


def is_negative(label: str = "sentiment_label") -> Column:
    """Check whether the label is exactly NEGATIVE; never null."""
    return col(label).eqNullSafe(NEGATIVE)


def is_binary(label: str = "sentiment_label") -> Column:
    """Check whether the label is exactly POSITIVE or NEGATIVE; never null."""
    return is_positive(label) | is_negative(label)


def has_confidence() -> Column:
    """Check whether a comment is valid, with a binary label and a confidence score in [0.5, 1]."""
    return is_valid() & is_binary() & col("sentiment_score").between(0.5, 1.0)


def positive_probability() -> Column:
    """Derive the model's probability of POSITIVE from the label and its confidence score."""
    score = col("sentiment_score")
    return when(is_positive(), score).otherwise(1 - score)


def label_from_margin(margin: Column) -> Column:
    """Return POSITIVE for a margin of zero or more and NEGATIVE for a margin below zero."""
    return when(margin >= 0, POSITIVE).when(margin < 0, NEGATIVE)


def sentiment_bucket() -> Column:
    """Map POSITIVE to ``pos``, NEGATIVE to ``neg`` and anything else, even null, to ``neu``."""
    return when(is_positive(), "pos").when(is_negative(), "neg").otherwise("neu")


def count_labels() -> list[Column]:
    """Build aggregates for total and per-bucket comment counts, named as in ``COUNT_COLUMNS``."""
    return [
        count("*").alias("total_comments"),
        count_if(is_positive()).alias("pos_count"),
        count_if(is_negative()).alias("neg_count"),
        count_if(~is_binary()).alias("neu_count"),
    ]


def signed_counts() -> list[Column]:
    """Build the ``BINARY_COUNT_COLUMNS`` aggregates, weighting each comment by its ``sign``."""
    sign = col("sign")
    return [
        F.sum(sign).alias("total_comments"),
        F.sum(when(is_positive(), sign).otherwise(0)).alias("pos_count"),
        F.sum(when(is_negative(), sign).otherwise(0)).alias("neg_count"),
    ]


def sum_counts(*count_columns: str) -> list[Column]:
    """Build aggregates that sum each count column, keeping its name and defaulting to 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]


def safe_ratio(
    numerator: Column | str, denominator: Column | str = "total_comments"
) -> Column:
    """Return the unrounded ratio, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def share_columns(*buckets: str) -> dict[str, Column]:
    """Build ``<bucket>_pct`` columns by dividing each bucket's count by ``total_comments``."""
    return {f"{name}_pct": safe_ratio(f"{name}_count") for name in buckets}


def wilson_lower_bound(proportion: Column, trials: Column, z: float) -> Column:
    """Return the lower bound of the Wilson score interval; small samples shrink it toward 0."""
    margin = z * sqrt(
        proportion * (1 - proportion) / trials + z * z / (4.0 * trials * trials)
    )
    bound = (proportion + z * z / (2.0 * trials) - margin) / (1 + z * z / trials)
    return when(proportion == 0, 0.0).otherwise(bound)


def two_proportion_z_score(
    count_a: Column, total_a: Column, count_b: Column, total_b: Column
) -> Column:
    """Return the pooled z-score for proportion A minus proportion B, or null if undefined."""
    pooled = safe_ratio(count_a + count_b, total_a + total_b)
    variance = (
        pooled
        * (1 - pooled)
        * (safe_ratio(lit(1), total_a) + safe_ratio(lit(1), total_b))
    )
    return try_divide(
        safe_ratio(count_a, total_a) - safe_ratio(count_b, total_b), sqrt(variance)
    )
