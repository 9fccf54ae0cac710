"""Words that distinguish a channel's positive comments from its negative ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
)

from reelmood.functions.sentiment import is_binary, is_positive, label_from_margin
from reelmood.functions.text import words
from reelmood.operators.summaries import filter_countable_comments, with_channel
from reelmood.skew.keyed import top_n_per_group

WORDS_PER_LABEL = 10
MIN_COMMENTS = 3


def top_discriminative_words(
    comments: DataFrame,
    videos: DataFrame,
    limit: int = WORDS_PER_LABEL,
    min_comments: int = MIN_COMMENTS,
) -> DataFrame:
    """Return the top words per channel and label by smoothed document frequency ratio."""
    labeled = with_channel(
        filter_countable_comments(comments).filter(is_binary()), videos
    )
    word = explode(array_distinct(words("comment_text")))
    pos_count = count_if("positive")
    neg_count = count_if(~col("positive"))
    word_stats = (
        labeled.select(
            "channel_id", is_positive().alias("positive"), word.alias("word")
        )
        .groupBy("channel_id", "word")
        .agg(
            label_from_margin(pos_count - neg_count).alias("sentiment_label"),
            greatest(pos_count, neg_count).alias("with_label"),
            least(pos_count, neg_count).alias("with_other"),
        )
        .filter(
            (col("with_label") >= min_comments)
            & (col("with_label") > col("with_other"))
        )
        .withColumn("ratio", (col("with_label") + 1) / (col("with_other") + 1))
    )
    group_keys = ["channel_id", "sentiment_label"]
    order_by = [desc("ratio"), desc("with_label"), "word"]
    ranked = top_n_per_group(word_stats, group_keys, order_by, limit)
    return ranked.select(
        *group_keys, "place", "word", "with_label", "with_other", "ratio"
    )
