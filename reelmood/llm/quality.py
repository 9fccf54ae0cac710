"""Document quality filtering using two base rules and line-level boilerplate classification."""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    element_at,
    floor,
    posexplode,
    xxhash64,
)

from reelmood.llm.batches import map_text_column
from reelmood.llm.corpus import unique_column_name, utf8_bytes
from reelmood.llm.line_crf import SYMBOLS, LineCrf, line_features

REPEAT_WINDOW = 3

_LINES_PER_RUN = 6
_LINES_PER_SEQUENCE = 24
_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "content_share:double,boilerplate_lines:array<int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Keep documents that pass the base rules and are mostly content. Requires no shuffle.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent
    of them in repeated trigrams. ``model`` then classifies the non-blank lines, and content lines
    must account for at least ``min_content_share`` of their bytes.

    Words are split on ASCII whitespace, and texts are never truncated. A null, empty or blank text
    scores zero on every metric and is rejected. Each row is evaluated on its text alone, so null
    ids and duplicate rows need no special handling. Empty input produces empty output.
    """

    model: LineCrf = LineCrf()
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the quality metrics, ``base_failed`` and ``kept`` for each row.

        ``boilerplate_lines`` holds zero-based line numbers, counting blank lines. Other input
        columns are dropped.
        """
        doc_metrics = docs.select("doc_id", self._measures().alias("measures"))
        return doc_metrics.select(
            "doc_id",
            "measures.*",
            self._base_failed(col("measures")).alias("base_failed"),
            self._kept(col("measures")).alias("kept"),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality checks, with all columns unchanged."""
        metrics_col = unique_column_name(docs, "measures")
        return (
            docs.withColumn(metrics_col, self._measures())
            .filter(self._kept(col(metrics_col)))
            .drop(metrics_col)
        )

    def _measures(self) -> Column:
        return map_text_column(
            partial(_compute_quality_metrics, model=self.model),
            _METRICS_SCHEMA,
            utf8_bytes(),
        )

    def _base_failed(self, metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > self.max_repeat_percent * metrics.n_words
        )
        return (metrics.n_words < self.min_words) | is_repetitive

    def _kept(self, metrics: Column) -> Column:
        return ~self._base_failed(metrics) & (
            metrics.content_share >= self.min_content_share
        )


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 20_000,
) -> LineCrf:
    """Train the line model on document-level labels: ``doc_id`` and ``quality`` (0 or 1).

    All lines of a low-quality document are labelled boilerplate, as are duplicate lines of a
    high-quality one. Short runs of lines from different documents are concatenated into sequences
    so that the model sees transitions between the labels. Training uses a deterministic sample of
    at most ``max_documents`` documents and ``max_lines`` lines. Null labels are ignored; if no
    labels remain, the prior model is returned.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    sample = valid_labels.orderBy(xxhash64("doc_id"), "quality").limit(max_documents)
    feature_vectors = map_text_column(
        _extract_line_features, "array<array<double>>", col("text")
    )
    run_key = xxhash64("doc_id", floor(col("line") / _LINES_PER_RUN))
    is_duplicate = element_at("features", -1) > 0
    lines = (
        docs.select("doc_id", utf8_bytes().alias("text"))
        .join(broadcast(sample), "doc_id")
        .select(
            "doc_id", "quality", posexplode(feature_vectors).alias("line", "features")
        )
        .orderBy(run_key, "line", "quality")
        .limit(max_lines)
        .select(
            "features", ((col("quality") == 0) | is_duplicate).alias("is_boilerplate")
        )
        .collect()
    )
    features = np.array([line.features for line in lines])
    is_boilerplate = np.array([line.is_boilerplate for line in lines])
    split_indices = range(_LINES_PER_SEQUENCE, len(lines), _LINES_PER_SEQUENCE)
    sequences = zip(
        np.split(features, split_indices),
        np.split(is_boilerplate, split_indices),
        strict=True,
    )
    return LineCrf.fit(list(sequences))


def _non_blank_lines(text: bytes) -> dict[int, bytes]:
    return {
        line_no: line for line_no, line in enumerate(text.split(b"\n")) if line.strip()
    }


def _extract_line_features(text: bytes) -> list[list[float]]:
    return line_features(list(_non_blank_lines(text).values()))


def _compute_quality_metrics(text: bytes, model: LineCrf) -> tuple:
    words = text.split()
    lines = _non_blank_lines(text)
    labels = model.decode(line_features(list(lines.values())))
    boilerplate_lines = [
        line_no for line_no, label in zip(lines, labels, strict=True) if label
    ]
    total_bytes = sum(map(len, lines.values()))
    content_bytes = total_bytes - sum(
        len(lines[line_no]) for line_no in boilerplate_lines
    )
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines.values())),
        _count_repeated_words(words),
        content_bytes / max(total_bytes, 1),
        boilerplate_lines,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[i:] for i in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return int(
        np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, np.int8)))
    )
