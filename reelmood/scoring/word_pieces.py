"""A lightweight sentiment model with a built-in WordPiece tokenizer."""

import re
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reelmood.functions.sentiment import NEGATIVE, POSITIVE
from reelmood.schemas import INT
from reelmood.scoring.batch_model import BatchModelScorer
from reelmood.settings import MAX_TOKENS

MAX_VOCABULARY = 1_000_000
CONTINUATION_PREFIX = "##"
WEIGHT_PER_LOGIT = 1000

_WORD_PATTERN = re.compile("[A-Za-z]+")


class WordPieceModel:
    """Tokenizes words by greedy longest match and converts the summed token weights to a logit."""

    def __init__(self, weights: dict[str, int]) -> None:
        self._weights = weights
        self._longest = max(map(len, weights), default=0)
        self._split = lru_cache(maxsize=2**16)(self._piece_weights)

    def __call__(self, texts: list[str], max_tokens: int) -> pd.DataFrame:
        totals = np.zeros(len(texts))
        lengths = np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            weights = [
                weight
                for word in _WORD_PATTERN.findall(text)
                for weight in self._split(word)
            ]
            totals[i], lengths[i] = sum(weights[:max_tokens]), len(weights)
        piece_counts = np.minimum(lengths, max_tokens)
        logits = totals / WEIGHT_PER_LOGIT / np.sqrt(np.maximum(piece_counts, 1))
        return pd.DataFrame(
            {
                "sentiment_label": np.where(logits >= 0, POSITIVE, NEGATIVE),
                "sentiment_score": 1 / (1 + np.exp(-np.abs(logits))),
                "pieces": piece_counts,
                "cut_pieces": lengths - piece_counts,
            }
        )

    def _piece_weights(self, word: str) -> tuple[int, ...]:
        """Return the weights of a word's pieces, or ``(0,)`` if it cannot be tokenized."""
        remaining, weights = word.lower(), []
        while remaining:
            prefix = CONTINUATION_PREFIX if weights else ""
            sizes = range(min(len(remaining), self._longest), 0, -1)
            size = next(
                (size for size in sizes if prefix + remaining[:size] in self._weights),
                0,
            )
            if not size:
                return (0,)
            weights.append(self._weights[prefix + remaining[:size]])
            remaining = remaining[size:]
        return tuple(weights)


def word_piece_scorer(
    vocab_df: DataFrame, max_tokens: int = MAX_TOKENS
) -> BatchModelScorer:
    """Create a scorer from a vocabulary with ``piece`` and ``weight`` columns.

    It also outputs the number of tokens scored (``pieces``) and truncated (``cut_pieces``).
    """
    vocabulary = vocab_df.select("piece", "weight").take(MAX_VOCABULARY + 1)
    if len(vocabulary) > MAX_VOCABULARY:
        raise ValueError(
            f"a tokenizer's vocabulary is limited to {MAX_VOCABULARY} pieces"
        )
    return BatchModelScorer(
        partial(WordPieceModel, dict(vocabulary)),
        max_tokens,
        extra_columns={"pieces": INT, "cut_pieces": INT},
    )
