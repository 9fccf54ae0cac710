"""Test SimHash grouping against a brute-force reference implementation."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelmood.llm.simhash import PivotTable, SimHash
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    assert_rows,
    make_prose,
)

ORIGINAL = make_prose(1, 900)
ROWS = [
    (5, ORIGINAL),
    (3, ORIGINAL.replace(" ", "\n\t", 7).replace("an", "AN")),
    (8, ORIGINAL + " postscript"),
    (None, ORIGINAL),
    (9, "two words"),
    *EDGE_CASE_DOCUMENTS,
]


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def brute_force_components(values):
    roots = {value: value for value in values}
    for a, b in combinations(roots, 2):
        if ((a ^ b) % 2**64).bit_count() <= 4:
            low, high = sorted((roots[a], roots[b]))
            roots = {
                value: low if root == high else root for value, root in roots.items()
            }
    return roots


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    roots = brute_force_components(value for _, value in fingerprints)

    def get_component_id(target):
        ids = [
            i
            for i, value in fingerprints
            if roots[value] == roots[target] and i is not None
        ]
        return min(ids, default=None)

    return [
        (doc_id, value, get_component_id(value), roots[value])
        for doc_id, value in fingerprints
    ]


def test_groups_match_brute_force(documents, expected):
    assert [row[2] for row in expected[:4]] == [3] * 4
    assert_rows(SimHash().groups(documents(ROWS)), [row[:3] for row in expected])


def test_deduplicate_keeps_one_unmodified_row_per_group(documents, expected):
    docs_df = documents(ROWS)
    deduplicated_df = SimHash().deduplicate(docs_df)
    representative_ids = {root: component for _, _, component, root in expected}
    assert_rows(deduplicated_df.select("doc_id"), zip(representative_ids.values()))
    assert set(map(tuple, deduplicated_df.select("doc_id", "text").collect())) <= set(
        ROWS
    )
    assert_extra_columns_preserved(deduplicated_df, docs_df)


def test_splitting_oversized_cells_preserves_connected_components(spark):
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(250):
        flipped_bits = rng.sample(range(64), rng.choice([3, 4, 5]))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    roots = brute_force_components(map(signed, values))
    assert 20 < len(set(roots.values())) < 150
    fingerprints_df = spark.createDataFrame(list(zip(roots)), "fingerprint long")
    assert_rows(SimHash(max_cell=16).components(fingerprints_df), roots.items())


def test_pivot_table_returns_exactly_the_pairs_within_coordinate_bound():
    rng = np.random.default_rng(0)
    values, pivots = (rng.integers(0, 2**64, size, np.uint64) for size in (150, 6))
    distances = np.bitwise_count(values[:, None] ^ pivots).astype(int)
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(150), 2)
        if abs(distances[a] - distances[b]).max() <= 4
    }
    assert 0 < len(expected_pairs) < 1500
    assert set(zip(*PivotTable(values, pivots, 4).survivors(0, 150))) == expected_pairs


def test_empty_input_returns_no_groups(documents):
    assert SimHash().groups(documents([])).collect() == []
