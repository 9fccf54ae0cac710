"""Test the FM-index and benchmark decontamination against brute-force implementations."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join

from reelmood.llm.decontamination import Decontamination
from reelmood.llm.fm_index import FmIndex
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    assert_rows,
    make_prose,
)

QUESTION = make_prose(1, 40).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[:20])),
    (10, " ".join(QUESTION[:20])),
    (2, "Who wrote 1984?"),
    (3, "wrote 1984"),
    (None, "nameless item"),
    (4, "?!"),
    (5, None),
    (6, "日本語"),
]
WINDOW = " ".join(QUESTION[25:38])
ROWS = [
    (1, f"Before. {' '.join(QUESTION)} After."),
    (2, "--".join(QUESTION[3:16]).replace("an", "AN")),
    (3, " ".join(QUESTION[3:15])),
    (4, f"{WINDOW} {make_prose(4, 247)}"),
    (5, f"{WINDOW} {make_prose(5, 248)}"),
    (6, "So WHO wrote_1984, who wrote 1984"),
    (7, "a nameless item, who"),
    (6, "So WHO wrote_1984, who wrote 1984"),
    (8, "wrote"),
    (9, "1984"),
    *EDGE_CASE_DOCUMENTS,
]


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in ROWS:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions |= set(range(start, start + size))
                    matched_ids |= item_ids
        joined_ids = ",".join(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(hit_positions), joined_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.fixture
def items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id long, text string")


@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
    st.sampled_from([5, 2**20]),
)
@settings(deadline=None)
def test_fm_index_locates_all_occurrences(text, pattern, alphabet_size):
    index = FmIndex(np.array(text, np.int32), alphabet_size, sample_every=7)
    (row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize(
    ("operator", "benchmark"),
    [
        (Decontamination(), BENCHMARK_ITEMS),
        (Decontamination(shard_bytes=300, block_bytes=130), BENCHMARK_ITEMS),
        (Decontamination(), []),
    ],
    ids=["default", "small shards and blocks", "empty benchmark"],
)
def test_report_matches_brute_force(documents, items, operator, benchmark):
    report = operator.report(documents(ROWS), items(benchmark))
    actual = report.withColumn("item_ids", array_join("item_ids", ",")).drop("spans")
    assert_rows(actual, brute_force(benchmark))


def test_only_contaminated_documents_are_dropped(documents, items):
    docs = documents(ROWS)
    result = Decontamination().drop_contaminated(docs, items(BENCHMARK_ITEMS))
    expected = [row for row in ROWS if row[0] not in (1, 2, 4, 6, 7, 905)]
    assert_rows(result.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(result, docs)


def test_spans_are_removed_with_their_punctuation(documents, items):
    docs = documents([ROWS[0], ROWS[5], ROWS[2], (0, None)])
    cleaned = Decontamination().remove_spans(docs, items(BENCHMARK_ITEMS))
    expected = [
        (1, "Before. After.", 14),
        (6, "So ", 3),
        (*ROWS[2], len(ROWS[2][1])),
        (0, None, None),
    ]
    assert_rows(cleaned.select("doc_id", "text", "n_chars"), expected)


def test_matches_from_multiple_blocks_are_removed_from_all_duplicate_rows(
    documents, items
):
    docs = documents([(1, "first hit stays second hit")] * 3)
    benchmark = items([(1, "first hit"), (2, "second hit")])
    cleaned = Decontamination(block_bytes=10).remove_spans(docs, benchmark)
    assert_rows(cleaned.select("doc_id", "text"), [(1, "stays ")] * 3)


def test_empty_input_returns_empty_report(documents, items):
    assert (
        Decontamination().report(documents([]), items(BENCHMARK_ITEMS)).collect() == []
    )
