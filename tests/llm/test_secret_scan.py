"""Test the secret candidate rules and random forest classifier. All credentials here are fake."""

import random
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from reelmood.llm.secret_scan import SecretScanner, find_candidates
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    assert_rows,
    make_prose,
)

TOKEN = "7f3a9c1e5b8d2f6a0c4e7b9d1f3a5c8e0b2d4f69"


def make_examples(seed, count):
    """Yield texts with one candidate each. Negatives differ only in context, path or wording."""
    rng = random.Random(seed)
    for doc_id in range(count):
        hex_token = "".join(rng.choices("0123456789abcdef", k=40))
        api_key = "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        placeholder = "_".join(
            rng.sample(["your", "example", "value", "here", "dummy"], 4)
        )
        snippet, path, is_secret = [
            (f'token = "{hex_token}"', "app/settings", True),
            (f"commit {hex_token}", "app/settings", False),
            (f"api_key: {api_key}", "app/settings", True),
            (f"api_key: {api_key}", "tests/fixtures", False),
            (f'token = "{hex_token}"', None, True),
            (f"api_key: {placeholder}", "app/settings", False),
        ][doc_id % 6]
        context = [make_prose(rng.getrandbits(30), 8) for _ in range(2)]
        yield doc_id, f" {snippet} ".join(context), path, is_secret


@pytest.fixture(scope="module")
def labelled(spark):
    schema = "doc_id long, text string, source string, is_secret boolean"
    return lambda seed, count: spark.createDataFrame(
        list(make_examples(seed, count)), schema
    )


@pytest.fixture(scope="module")
def scanner(labelled):
    docs = labelled(0, 600)
    return SecretScanner.fit(find_candidates(docs).join(docs, "doc_id"), trees=15)


def test_each_rule_captures_only_the_value(documents):
    expected = {
        "é PASSWORD = 'hunter2!x';": ("assignment", "hunter2!x"),
        "https://host.example/?page=1&api_key=abcd1234": ("assignment", "abcd1234"),
        "mysql://root:s3cr3t@db.example": ("url_password", "s3cr3t"),
        f"(see {TOKEN})": ("long_token", TOKEN),
        f"-----BEGIN PRIVATE KEY-----\n{TOKEN}\nAB==-----END": (
            "private_key",
            f"{TOKEN}\nAB==",
        ),
    }
    texts = [*expected, "color = turquoise, token = short"]
    candidates = (
        find_candidates(documents(list(enumerate(texts)))).sort("doc_id").collect()
    )
    assert [(row.rule, row.value) for row in candidates] == list(expected.values())
    assert all(
        texts[r.doc_id].encode()[r.start : r.end].decode() == r.value
        for r in candidates
    )


def test_classifier_separates_held_out_secrets_from_hard_negatives(scanner, labelled):
    docs = labelled(1, 300)
    scored = scanner.scan(docs).join(
        docs.select("doc_id", docs.is_secret.alias("truth")), "doc_id"
    )
    accuracy_expr = avg((col("is_secret") == col("truth")).cast("int"))
    template_metrics = (
        scored.groupBy(col("doc_id") % 6).agg(F.count("*"), accuracy_expr).collect()
    )
    assert len(template_metrics) == 6
    assert all(
        count == 50 and accuracy >= 0.95 for _, count, accuracy in template_metrics
    )


def test_redaction_masks_only_secrets(scanner, documents):
    text = f'{make_prose(1, 20_000)} token = "{TOKEN}" {make_prose(2, 20)} commit {TOKEN} é'
    docs = documents([(1, text), (1, text), (None, text), *EDGE_CASE_DOCUMENTS])
    redacted = scanner.redact(docs)
    masked_text = text.replace(TOKEN, "[SECRET]", 1)
    expected = [
        (1, masked_text),
        (1, masked_text),
        (None, masked_text),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert_rows(redacted.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(redacted, docs)


def test_reports_all_candidates_when_training_data_has_one_class(documents):
    docs = documents([(1, f"commit {TOKEN}")])
    untrained = SecretScanner.fit(
        find_candidates(docs).withColumn("is_secret", lit(False))
    )
    assert_rows(untrained.scan(docs), [(1, None, 7, 47, "long_token", None, True)])


def test_empty_input_returns_no_findings(scanner, documents):
    assert scanner.scan(documents([])).collect() == []
