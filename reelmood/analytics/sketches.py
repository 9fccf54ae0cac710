"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)
from pyspark.sql.types import BinaryType, DateType

from reelmood.functions.sentiment import (
    has_author,
    is_binary,
    is_negative,
    is_valid,
    sum_counts,
)
from reelmood.functions.text import bigrams, words
from reelmood.functions.times import utc_date
from reelmood.operators.summaries import filter_countable_comments, with_channel
from reelmood.schemas import BIGINT, STRING, TableSpec, schema_of

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14
# Bounds the rank error at 0.1% of the group size.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
PHRASE_SUPPORT = 0.001
PHRASE_TOLERANCE = 0.0002
# A frequent-items sketch tracking k items overcounts by less than this factor * total / k.
FREQUENT_ITEMS_ERROR = 3.5
MERGE_GROUPS = 1_024

COMMENTER_SKETCHES = TableSpec(
    "commenter_sketches",
    ("channel_id", "comment_month"),
    schema_of(
        channel_id=STRING,
        comment_month=DateType(),
        total_comments=BIGINT,
        sketch=BinaryType(),
    ),
)


def commenter_sketches(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the comment count and a HyperLogLog sketch of authors per channel and month."""
    dated_comments = filter_countable_comments(comments).filter(
        has_author() & col("published_at").isNotNull()
    )
    return (
        with_channel(dated_comments, videos)
        .groupBy(
            "channel_id",
            trunc(utc_date("published_at"), "month").alias("comment_month"),
        )
        .agg(
            count("*").alias("total_comments"),
            hll_sketch_agg("author_name", HLL_PRECISION).alias("sketch"),
        )
    )


def distinct_commenters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct commenters over a cube of channel and month; null keys mark totals."""
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    cube = sketches.cube("channel_id", "comment_month")
    return cube.agg(
        *sum_counts("total_comments"), distinct_estimate.alias("commenters")
    )


def confidence_quantiles(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 confidence scores per channel and label."""
    scored = filter_countable_comments(comments).filter(
        is_binary() & col("sentiment_score").isNotNull()
    )
    quantiles = percentile_approx(
        "sentiment_score", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_channel(scored, videos)
        .groupBy("channel_id", "sentiment_label")
        .agg(
            count("*").alias("total_comments"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def complaint_phrases(
    comments: DataFrame,
    support: float = PHRASE_SUPPORT,
    tolerance: float = PHRASE_TOLERANCE,
) -> DataFrame:
    """Return bigrams that make up at least ``support`` of all bigrams in negative comments.

    A single pass builds a frequent-items sketch per task. Only the sketches are shuffled, and they
    are merged in two stages. Counts are never underestimated, so no frequent phrase is missed.
    Any overestimate is less than ``tolerance`` times the total number of occurrences.
    """
    max_items_tracked = lit(math.ceil(FREQUENT_ITEMS_ERROR / tolerance))
    top_k = lit(math.ceil(1 / (support - tolerance)))
    sketch = call_function("approx_top_k_accumulate", col("phrase"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        comments.filter(is_valid() & is_negative())
        .select(words("comment_text").alias("tokens"))
        .select(explode(bigrams(col("tokens"))).alias("phrase"))
        .groupBy((spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        .rollup()
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select("total", inline(frequent_items).alias("phrase", "occurrences"))
        .filter(col("occurrences") / col("total") >= support)
        .drop("total")
    )
