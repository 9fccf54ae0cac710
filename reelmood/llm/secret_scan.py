"""Secret detection: regex rules extract candidates and a random forest classifies them."""

import math
import re
import string
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    when,
    xxhash64,
)

from reelmood.llm.batches import map_text_column
from reelmood.llm.corpus import (
    document_key,
    settle,
    utf8_bytes,
    join_document_annotations,
    replace_text,
)
from reelmood.llm.spans import replace_spans, merge_spans, span

CONTEXT_BYTES = 64
NEIGHBORS_BEFORE, NEIGHBORS_AFTER = 3, 1
BAG_WORDS = 64

# Group 1 of each pattern captures the candidate. Earlier rules take precedence on overlap.
CANDIDATE_RULES = {
    "private_key": re.compile(rb"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{16,}+)-----END"),
    "url_password": re.compile(rb"://[^\s:/@]{1,64}:([^\s:/@]{4,}+)@"),
    "assignment": re.compile(
        rb"""[=:][ \t]{0,4}["']?([^\x00-\x20"',;\x7f-\xff]{8,}+)"""
    ),
    "long_token": re.compile(rb"(?<![\w+/-])([\w+/-]{20,}+(?:\.[\w-]{20,}+)*={0,2})"),
}
# The assignment rule only applies if this pattern directly precedes the "=" or ":".
_CREDENTIAL_NAME = re.compile(
    rb"""(?i)(key|token|secret|passw|pwd|credential|auth)[\w.-]*["']?[ \t]*\Z"""
)
# Words common in placeholder values. Always in the dictionary, regardless of the training data.
PLACEHOLDER_WORDS = frozenset(
    b"change default dummy example fake here insert key none null password placeholder redacted"
    b" replace sample secret test todo token value xxx your".split()
)

_SHAPE_FEATURES = (
    "length",
    "entropy",
    "class_changes",
    "orderly_steps",
    "digit_share",
    "capital_share",
    "sign_share",
    "dictionary_coverage",
)
_CANDIDATES_SCHEMA = "array<struct<start:int,end:int,rule:string,value:string,before:string,after:string>>"
_WORD_LENGTHS = range(3, 13)
_BYTE_CLASS_TABLE = bytes.maketrans(
    (
        string.ascii_lowercase
        + string.ascii_uppercase
        + string.digits
        + string.punctuation
    ).encode(),
    b"a" * 26 + b"A" * 26 + b"9" * 10 + b"-" * len(string.punctuation),
)


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return all matches of the candidate rules, for labeling or classification.

    Columns: ``doc_id``, ``path``, the byte offsets ``start`` and ``end``, ``rule``, the ``value``,
    and the context ``before`` and ``after`` it. The ``path`` argument names the input column that
    holds each document's source path.
    """
    return _extract_candidates(docs, path).drop("document")


@dataclass(frozen=True)
class SecretScanner:
    """Flags candidates whose predicted probability of being a secret is at least ``threshold``.

    The random forest's features include a candidate's length, character transitions, dictionary
    coverage, path tokens and neighboring words. Scanning requires no shuffle.

    Texts are never truncated. A null or empty text yields no findings, and a null path yields no
    tokens. Each row is classified from its text and path alone, so duplicate rows produce duplicate
    findings and ids may be null. Empty input yields no findings. Without a trained model, every
    candidate is flagged as a secret with a null probability.
    """

    forest: PipelineModel | None = None
    dictionary: frozenset[bytes] = PLACEHOLDER_WORDS
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        max_findings: int = 20_000,
        dictionary_size: int = 20_000,
        trees: int = 40,
    ) -> "SecretScanner":
        """Train on candidates labeled with a boolean ``is_secret``, ignoring null labels.

        The model and a dictionary of the ``dictionary_size`` most frequent context words are built
        from a deterministic sample of at most ``max_findings`` rows. If the sample does not contain
        both classes, the returned scanner has no model.
        """
        columns = ["value", "before", "after", "path", "is_secret"]
        labeled = findings.select(*columns).dropna(subset=["value", "is_secret"])
        sample = settle(labeled.orderBy(xxhash64(*columns)).limit(max_findings))
        if sample.select("is_secret").distinct().count() < 2:
            return cls()
        context_words = F.filter(
            _words(concat_ws(" ", "before", "after")),
            lambda word: length(word).between(_WORD_LENGTHS[0], _WORD_LENGTHS[-1]),
        )
        common_words = _most_common_words(sample, context_words, dictionary_size)
        dictionary = PLACEHOLDER_WORDS | {word.encode() for word in common_words}
        label = col("is_secret").cast("int")
        train_df = settle(_with_features(sample, dictionary).withColumn("label", label))
        bag_cols = {"path_words": "path_bag", "neighbors": "neighbor_bag"}
        stages = [
            *(
                CountVectorizerModel.from_vocabulary(
                    _most_common_words(train_df, col(input_col), BAG_WORDS) or [""],
                    input_col,
                    output_col,
                    binary=True,
                )
                for input_col, output_col in bag_cols.items()
            ),
            VectorAssembler(
                inputCols=[*_SHAPE_FEATURES, *bag_cols.values()], outputCol="features"
            ),
            RandomForestClassifier(
                numTrees=trees, maxDepth=10, featureSubsetStrategy="onethird", seed=0
            ),
        ]
        return cls(Pipeline(stages=stages).fit(train_df), dictionary)

    def scan(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Return one classified row per candidate, omitting its value and any extra input columns.

        Columns: ``doc_id``, ``path``, the byte offsets ``start`` and ``end``, ``rule``,
        ``probability`` and ``is_secret``.
        """
        scored = self._judged(docs, path)
        return scored.select(
            "doc_id", "path", "start", "end", "rule", "probability", "is_secret"
        )

    def redact(
        self, docs: DataFrame, path: str = "source", mask: str = "[SECRET]"
    ) -> DataFrame:
        """Replace each detected secret with ``mask``, preserving all rows and columns."""
        spans = collect_set(span(col("start"), col("end"))).alias("spans")
        secrets = (
            self._judged(docs, path).filter("is_secret").groupBy("document").agg(spans)
        )
        annotated, annotation_col = join_document_annotations(docs, settle(secrets))
        masked = replace_spans(
            utf8_bytes(), merge_spans(col(annotation_col).spans), mask
        ).cast("string")
        text = when(col(annotation_col).isNull(), col("text")).otherwise(masked)
        return replace_text(annotated, text).drop(annotation_col)

    def _judged(self, docs: DataFrame, path: str) -> DataFrame:
        candidates = _extract_candidates(docs, path)
        if self.forest is None:
            defaults = {"probability": lit(None).cast("double"), "is_secret": lit(True)}
            return candidates.withColumns(defaults)
        return (
            self.forest.transform(_with_features(candidates, self.dictionary))
            .withColumn("probability", vector_to_array("probability")[1])
            .withColumn("is_secret", col("probability") >= self.threshold)
        )


def _extract_candidates(docs: DataFrame, path: str) -> DataFrame:
    matched = docs.select(
        document_key().alias("document"),
        col(path).cast("string").alias("path"),
        map_text_column(_match_candidate_rules, _CANDIDATES_SCHEMA, utf8_bytes()).alias(
            "matches"
        ),
    )
    return matched.select("document", "document.doc_id", "path", inline("matches"))


def _with_features(candidates: DataFrame, dictionary: frozenset[bytes]) -> DataFrame:
    """Add the feature columns used by the classifier."""
    shape = map_text_column(
        partial(_compute_shape_features, dictionary=dictionary),
        "array<double>",
        utf8_bytes("value"),
    )
    neighbors = concat(
        F.slice(reverse(_words(col("before"))), 1, NEIGHBORS_BEFORE),
        F.slice(_words(col("after")), 1, NEIGHBORS_AFTER),
    )
    shape_cols = {name: col("shape")[i] for i, name in enumerate(_SHAPE_FEATURES)}
    word_cols = {"neighbors": neighbors, "path_words": _words(col("path"))}
    return candidates.withColumn("shape", shape).withColumns(
        {**shape_cols, **word_cols}
    )


def _most_common_words(df: DataFrame, words: Column, limit: int) -> list[str]:
    counts = df.select(explode(words).alias("word")).groupBy("word").count()
    return [row.word for row in counts.orderBy(desc("count"), "word").take(limit)]


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def _match_candidate_rules(text: bytes) -> list[tuple]:
    matches, covered = [], bytearray(len(text))
    for rule, pattern in CANDIDATE_RULES.items():
        for start, end in _find_match_spans(
            text, pattern, needs_name=rule == "assignment"
        ):
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                before = text[max(0, start - CONTEXT_BYTES) : start]
                parts = (text[start:end], before, text[end : end + CONTEXT_BYTES])
                matches.append(
                    (
                        start,
                        end,
                        rule,
                        *(part.decode(errors="ignore") for part in parts),
                    )
                )
    return sorted(matches)


def _find_match_spans(
    text: bytes, pattern: re.Pattern, needs_name: bool
) -> list[tuple[int, int]]:
    if not needs_name:
        return [match.span(1) for match in pattern.finditer(text)]
    spans = [(0, 0)]
    for separator in re.finditer(rb"[=:]", text):
        pos = separator.start()
        if pos >= spans[-1][1] and _CREDENTIAL_NAME.search(
            text[max(0, pos - CONTEXT_BYTES) : pos]
        ):
            if match := pattern.match(text, pos):
                spans.append(match.span(1))
    return spans[1:]


def _compute_shape_features(value: bytes, dictionary: frozenset[bytes]) -> list[float]:
    """Compute the features listed in ``_SHAPE_FEATURES``, in that order."""
    size = max(len(value), 1)
    classes = value.translate(_BYTE_CLASS_TABLE)
    lowered = value.lower()
    covered_bytes = covered_end = 0
    for pos in range(len(value)):
        word_ends = (
            pos + n for n in _WORD_LENGTHS if lowered[pos : pos + n] in dictionary
        )
        covered_end = max(covered_end, max(word_ends, default=0))
        covered_bytes += pos < covered_end
    return [
        float(len(value)),
        -sum(n / size * math.log2(n / size) for n in Counter(value).values()),
        sum(a != b for a, b in pairwise(classes)) / size,
        sum(b - a in (0, 1) for a, b in pairwise(value)) / size,
        classes.count(b"9") / size,
        classes.count(b"A") / size,
        classes.count(b"-") / size,
        covered_bytes / size,
    ]
