"""Test the line-level CRF model and the quality rules."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from reelmood.llm.corpus import read_table
from reelmood.llm.line_crf import PRIOR_WEIGHTS, LineCrf
from reelmood.llm.quality import QualityRules, train_line_model
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    assert_rows,
    make_prose,
)


def make_menu_text(seed, num_words):
    return make_prose(seed, num_words).replace(" ", " | ")


# The low-quality text in these rows is synthetic.
ROWS = [
    (1, make_prose(1, 50)),
    (2, make_prose(2, 49)),
    (3, f"{make_prose(3, 15)} {make_prose(4, 30)} {make_prose(3, 15)}"),
    (4, f"{make_prose(3, 15)} {make_prose(4, 29)} {make_prose(3, 15)}"),
    (
        5,
        "\n".join(
            [
                make_menu_text(5, 6),
                "",
                make_prose(6, 40),
                make_prose(7, 40),
                make_menu_text(8, 6),
                make_menu_text(5, 6),
            ]
        ),
    ),
    (6, "\n".join([make_menu_text(9, 40), make_prose(10, 20), make_menu_text(11, 40)])),
    (7, "a a a a\n \n \nb\nb\r\nb"),
    *EDGE_CASE_DOCUMENTS,
]


def expected_base_metrics(doc_id, text):
    word_pattern = "[^\x20\x09-\x0d]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def score_all_labelings(model, features):
    """Return the score of every possible label sequence."""
    emissions = features @ np.array(model.weights)
    return {
        labels: emissions @ labels
        + sum(model.transitions[a][b] for a, b in pairwise(labels))
        for labels in product([False, True], repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_labels(seed):
    normal = np.random.default_rng(seed).normal
    model = LineCrf(
        normal(size=len(PRIOR_WEIGHTS)).tolist(), normal(size=(2, 2)).tolist()
    )
    features = normal(size=(1 + seed % 8, len(PRIOR_WEIGHTS))) / 3
    scores = score_all_labelings(model, features)
    assert tuple(model.decode(features)) == max(scores, key=scores.get)


def test_training_recovers_true_model_parameters():
    rng = np.random.default_rng(0)
    true_model = LineCrf(
        rng.normal(size=len(PRIOR_WEIGHTS)).tolist(), [[1, -1], [-1, 1]]
    )
    sequences = []
    for length in [1, 3, 5] * 1000:
        features = rng.normal(size=(length, len(PRIOR_WEIGHTS)))
        scores = score_all_labelings(true_model, features)
        sequences.append(
            (features, max(scores, key=lambda y: scores[y] + rng.gumbel()))
        )
    fitted = LineCrf.fit(sequences)
    assert fitted.weights == pytest.approx(true_model.weights, abs=0.2)
    assert np.array(fitted.transitions) == pytest.approx(
        np.array(true_model.transitions), abs=0.2
    )


def test_base_metrics_match_brute_force(documents):
    report = QualityRules().report(documents(ROWS))
    metrics = report.drop("content_share", "boilerplate_lines", "kept")
    assert_rows(metrics, [expected_base_metrics(*row) for row in ROWS])


def test_content_share_filters_documents_that_pass_base_rules(documents):
    docs = documents(ROWS)
    assert QualityRules().report(docs).filter(
        "doc_id = 5"
    ).first().boilerplate_lines == [0, 4, 5]
    result = QualityRules().keep(docs)
    expected = [
        row for row in ROWS if not expected_base_metrics(*row)[-1] and row[0] != 6
    ]
    assert {1, 3, 5, 906, None} <= {doc_id for doc_id, _ in expected}
    assert_rows(result.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(result, docs)


def test_trained_model_matches_held_out_labels(spark, data_root, documents):
    docs, labels = (
        read_table(spark, f"{data_root}/sf0.1", n) for n in ("documents", "labels")
    )
    rules = QualityRules(train_line_model(docs, labels.filter("doc_id % 2 = 0")))
    held_out = (
        rules.report(docs)
        .filter("NOT base_failed AND doc_id % 2 = 1")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.05
    assert rules.report(documents([ROWS[4]])).first().boilerplate_lines == [0, 4, 5]


def test_training_without_valid_labels_returns_prior_model(spark, documents):
    labels = spark.createDataFrame([(1, None), (None, 0)], "doc_id long, quality int")
    assert train_line_model(documents(ROWS), labels) == LineCrf()
    assert QualityRules().report(documents([])).collect() == []
