"""The sentiment scorer interface and shared scoring helpers."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer

from reelmood.functions.text import clean_text


class Scorer(Protocol):
    """A binary sentiment model that can be applied to a DataFrame."""

    def score(self, comments: DataFrame) -> DataFrame:
        """Compute ``sentiment_label`` and ``sentiment_score`` from the cleaned ``comment_text``.

        The score is the confidence in the label, from 0.5 to 1. Both are null for empty text.
        """


def with_sentiment(comments: DataFrame, scorer: Scorer) -> DataFrame:
    """Clean and score ``comment_text``, flagging rows that received a label in ``is_valid``."""
    scored_df = scorer.score(
        comments.withColumn("comment_text", clean_text("comment_text"))
    )
    return scored_df.withColumn(
        "is_valid", col("sentiment_label").isNotNull().cast("int")
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator. Use the result only as a top-level column.

    Predicate pushdown copies a projected expression into the filter, which would evaluate a
    model twice. Spark does not push a filter below a generator whose output it references.
    """
    return explode_outer(array(expr))
