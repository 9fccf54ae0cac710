"""A lexicon-based sentiment model that runs entirely inside the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, expr, sha2, when, zeroifnull

from reelmood.functions.sentiment import label_from_margin
from reelmood.functions.text import words
from reelmood.scoring.scorer import with_pushdown_barrier
from reelmood.settings import MAX_TOKENS
from reelmood.skew.keyed import join_skewed

MAX_INLINE_WORDS = 2_000


class Lexicon:
    """Scores a text by the summed weights of its first ``max_tokens`` words.

    ``entries`` has one ``weight`` per lowercase ``token``. A lexicon of up to ``max_inline_words``
    is inlined in the query plan to avoid a shuffle; a larger one is joined.
    """

    def __init__(
        self,
        entries: DataFrame,
        max_tokens: int = MAX_TOKENS,
        max_inline_words: int = MAX_INLINE_WORDS,
    ) -> None:
        self.max_tokens = max_tokens
        self._entries = entries.select("token", "weight").filter(
            "token RLIKE '^[a-z]+$'"
        )
        head = self._entries.take(max_inline_words + 1)
        self._inline = (
            _inline_weight_sum(dict(head))
            if 0 < len(head) <= max_inline_words
            else None
        )

    def score(self, comments: DataFrame) -> DataFrame:
        """Label by the sign of the weight sum ``m``, with confidence ``(|m| + 1) / (|m| + 2)``."""
        has_text = col("comment_text") != ""
        tokens = when(has_text, words("comment_text", self.max_tokens))
        margin = when(has_text, zeroifnull("_weight"))
        prediction_cols = {
            "sentiment_label": label_from_margin(margin),
            "sentiment_score": (F.abs(margin) + 1) / (F.abs(margin) + 2),
        }
        return (
            self.weigh(comments, tokens, "_weight")
            .withColumns(prediction_cols)
            .drop("_weight")
        )

    def weigh(self, df: DataFrame, tokens: Column, output_col: str) -> DataFrame:
        """Add the total weight of ``tokens`` as ``output_col``; null if none is in the lexicon."""
        if self._inline is None:
            return self._weigh_by_join(df, tokens, output_col)
        total_weight = with_pushdown_barrier(self._inline)
        return (
            df.withColumn("_tokens", tokens)
            .withColumn(output_col, total_weight)
            .drop("_tokens")
        )

    def _weigh_by_join(
        self, df: DataFrame, tokens: Column, output_col: str
    ) -> DataFrame:
        hashed_df = df.withColumn("_digest", sha2(array_join(tokens, " "), 256))
        deduped_df = hashed_df.select("_digest", tokens.alias("tokens")).dropDuplicates(
            ["_digest"]
        )
        tokens_df = deduped_df.select("_digest", explode("tokens").alias("token"))
        totals_df = (
            join_skewed(tokens_df, self._entries, ["token"])
            .groupBy("_digest")
            .agg(F.sum("weight").alias(output_col))
        )
        return join_skewed(hashed_df, totals_df, ["_digest"], "left").drop("_digest")


def _inline_weight_sum(weights: dict[str, int]) -> Column:
    """Sum the weights of ``_tokens``. Words must be letters only, as they are not SQL-escaped."""
    in_list = ", ".join(f"'{word}'" for word in weights)
    map_entries = ", ".join(f"'{word}', {weight}" for word, weight in weights.items())
    # A map lookup is a linear scan, so filter with the hash-based IN check first.
    return expr(f"""aggregate(
            filter(_tokens, token -> token IN ({in_list})),
            CAST(NULL AS BIGINT),
            (total, token) -> coalesce(total, 0) + map({map_entries})[token])""")
