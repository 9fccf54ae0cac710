"""Test suffix sorting and substring deduplication against brute-force reference implementations."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.lyndon_sort import suffix_arrays
from reelmood.llm.substrings import SubstringDedup
from tests.llm.texts import EDGE_CASE_DOCUMENTS, make_prose

SHARED = make_prose(1, 120)
ASCII = make_prose(2, 400).encode("ascii", "ignore").decode()
ROWS = [
    *(
        (seed, f"{make_prose(seed, 70)} {SHARED} {make_prose(100 + seed, 70)}")
        for seed in range(10, 16)
    ),
    (20, f"A{ASCII[:400]}B"),
    (21, f"C{ASCII[:400]}D"),
    (22, f"A{ASCII[500:899]}B"),
    (23, f"C{ASCII[500:899]}D"),
    # The first two would duplicate the third only if matches could span document boundaries.
    (24, ASCII[1000:1300]),
    (25, ASCII[1300:1600]),
    (26, ASCII[1000:1600]),
    (27, "z" * 401),
    (28, "y" * 400),
    (29, "start " + "abc" * 500 + " end"),
    (30, f"{make_prose(3, 90)} between {make_prose(3, 90)}"),
    # The match ends inside a multi-byte UTF-8 character.
    (31, f"{make_prose(4, 90)}é"),
    (32, f"{make_prose(4, 90)}è"),
    # These bytes span a chunk boundary in the very long document.
    (33, EDGE_CASE_DOCUMENTS[5][1].encode()[65_300:66_200].decode(errors="ignore")),
    *EDGE_CASE_DOCUMENTS,
]


def brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + window] for _, t in texts for i in range(len(t) - window + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(text)), duplicate_mask.item)
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


@given(
    st.lists(st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes), min_size=1)
)
@settings(deadline=None)
def test_suffix_arrays_match_naive_sort(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + i for i in sorted(range(len(text)), key=lambda i: text[i:])
        ]
        offset += len(text)
    data = np.frombuffer(b"".join(texts), np.uint8)
    assert (
        suffix_arrays(data, np.array([len(text) for text in texts])).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("operator", "rows"),
    [
        (SubstringDedup(), ROWS),
        (SubstringDedup(max_rivals=2), ROWS),
        (SubstringDedup(window=7), ROWS[:8]),
        (SubstringDedup(), []),
    ],
    ids=["default", "crowded anchors", "short window", "empty"],
)
def test_removal_matches_brute_force(documents, operator, rows):
    result = operator.apply(documents(rows)).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert Counter(actual) == Counter(brute_force(rows, operator.window))
    assert all(row.text == row.kept.decode(errors="replace") for row in result)
