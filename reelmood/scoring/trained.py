"""A sentiment model trained on labeled comments: logistic regression on hashed n-grams."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    when,
)

from reelmood.functions.sentiment import label_from_margin
from reelmood.functions.text import bigrams
from reelmood.runtime.scratch import staged
from reelmood.scoring.scorer import with_pushdown_barrier

NUM_FEATURES = 2**18
# L2 regularization strength, in units of training examples, so its effect shrinks with more data.
PRIOR_STRENGTH = 2.0
TOLERANCE = 1e-3
MAX_ITERATIONS = 10_000

# Matches a word in any script, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{So}"


class TrainedScorer:
    """Scores comments from unigram, bigram and emoji features, entirely inside the JVM."""

    def __init__(self, model: LogisticRegressionModel) -> None:
        self._model = model

    @classmethod
    def fit(
        cls,
        comments: DataFrame,
        target: Column,
        num_features: int = NUM_FEATURES,
        tolerance: float = TOLERANCE,
    ) -> "TrainedScorer":
        """Train on ``comment_text`` only. ``target`` is each text's probability of POSITIVE.

        Terms are hashed into ``num_features`` features. Training runs until the loss converges to
        within the relative ``tolerance``.
        """
        row_count = comments.count()
        targets_df = comments.select(
            "comment_text", target.cast("double").alias("target")
        )
        # One empty example with target 0.5 keeps the intercept finite if a class never occurs.
        prior_df = comments.sparkSession.range(1, numPartitions=1).select(
            lit(""), lit(0.5)
        )
        train_df = _with_features(targets_df.union(prior_df), num_features).drop(
            "comment_text"
        )
        soft_labels = posexplode(array(1 - col("target"), "target")).alias(
            "label", "weight"
        )
        estimator = LogisticRegression(
            featuresCol="_features",
            weightCol="weight",
            probabilityCol="_probability",
            rawPredictionCol="",
            predictionCol="",
            regParam=PRIOR_STRENGTH / (row_count + 1),
            standardization=False,
            tol=tolerance,
            maxIter=MAX_ITERATIONS,
        )
        with staged(comments.sparkSession, train_df) as staged_df:
            model = estimator.fit(
                staged_df.select("_features", soft_labels).filter("weight > 0")
            )
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"the loss did not settle in {MAX_ITERATIONS} iterations"
            )
        return cls(model)

    @classmethod
    def load(cls, path: str) -> "TrainedScorer":
        """Load a scorer written by ``save``."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self._model.save(path)

    def score(self, comments: DataFrame) -> DataFrame:
        """Add the predicted label and its probability; both are null for empty text."""
        predictions_df = self._model.transform(
            _with_features(comments, self._model.numFeatures)
        )
        prob_expr = when(
            col("comment_text") != "", vector_to_array(col("_probability"))[1]
        )
        positive_prob = col("_positive")
        prediction_cols = {
            "sentiment_label": label_from_margin(positive_prob - 0.5),
            "sentiment_score": greatest(positive_prob, 1 - positive_prob),
        }
        scored_df = predictions_df.withColumn(
            "_positive", with_pushdown_barrier(prob_expr)
        ).withColumns(prediction_cols)
        return scored_df.drop("_features", "_probability", "_positive")


def _with_features(comments: DataFrame, num_features: int) -> DataFrame:
    tokens = col("_tokens")
    terms_df = comments.withColumn(
        "_tokens", regexp_extract_all(lower("comment_text"), lit(_TOKEN_PATTERN), 0)
    ).withColumn("_terms", concat(tokens, bigrams(tokens)))
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(terms_df).drop("_tokens", "_terms")
