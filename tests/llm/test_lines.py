"""Test the line-level edit-distance join against brute-force implementations."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    banded_distance,
    pair_sketch,
)
from reelmood.llm.lines import LineDedup, _extract_line_signatures, _ProbeTable
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    assert_rows,
    make_prose,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


@pytest.fixture(scope="module")
def mutated():
    """Generate 30 five-line documents by repeatedly applying random edits to a few seed lines."""
    rng = random.Random(0)
    lines = [make_prose(seed, 9)[:size] for seed, size in enumerate([23, 25, 30, 41])]
    while len(lines) < 150:
        chars = list(rng.choice(lines))
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "é", "🙂"])
        lines.append("".join(chars))
    rng.shuffle(lines)
    return {(i // 5, i % 5): line for i, line in enumerate(lines)}


def lines_to_rows(lines):
    return [
        (n, "\n".join(line for (i, _), line in lines.items() if i == n))
        for n in range(30)
    ]


@given(st.text("abé", max_size=10), st.text("abé", max_size=10), st.integers(0, 5))
@settings(max_examples=2000, deadline=None)
def test_banded_distance_and_sketch_are_consistent_with_levenshtein(
    left, right, max_edits
):
    distance = levenshtein(left, right)
    assert banded_distance(left, right, max_edits) == (
        distance if distance <= max_edits else None
    )
    differing_bits = (pair_sketch(left.encode()) ^ pair_sketch(right.encode())) % 2**64
    assert differing_bits.bit_count() <= SKETCH_BITS_PER_EDIT * distance


@pytest.mark.parametrize("max_edits", [1, 2, 4])
def test_probe_matches_a_segment_at_every_line_length(max_edits):
    rng = random.Random(max_edits)
    probe_table = _ProbeTable(max_edits, max_edits + 1)
    for length in list(range(2 * max_edits + 1, 300)) * 30:
        line = "".join(map(chr, range(0x100, 0x100 + length)))
        chars = list(line)
        for _ in range(max_edits):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x"])
        text = "\n".join(sorted([line, "".join(chars)], key=len))
        (*_, shorter_keys), (*_, longer_keys) = _extract_line_signatures(
            text.encode(), probe_table
        )
        assert set(shorter_keys[: max_edits + 1]) & set(longer_keys)


@pytest.mark.parametrize(
    "operator", [LineDedup(), LineDedup(max_edits=3, tile_lines=3)]
)
def test_similarity_join_finds_all_pairs(documents, mutated, operator):
    first_seen = {
        line: pos for pos, line in reversed(mutated.items()) if len(line) >= 24
    }
    pairs = combinations(sorted(first_seen, key=first_seen.get), 2)
    scored_pairs = [
        (*first_seen[b], *first_seen[a], levenshtein(a, b)) for a, b in pairs
    ]
    expected = [pair for pair in scored_pairs if pair[-1] <= operator.max_edits]
    assert len(expected) > 50
    assert_rows(operator.similar_lines(documents(lines_to_rows(mutated))), expected)


def test_removes_near_duplicates_of_earlier_lines(documents, mutated):
    def is_duplicate(line, other):
        return (
            line == other
            or min(len(line), len(other)) >= 24
            and levenshtein(line, other) <= 2
        )

    expected_lines = {
        pos: line
        for pos, line in mutated.items()
        if not any(
            is_duplicate(line, other)
            for other_pos, other in mutated.items()
            if other_pos < pos
        )
    }
    report = LineDedup(tile_lines=4).report(documents(lines_to_rows(mutated)))
    assert_rows(report.select("doc_id", "text"), lines_to_rows(expected_lines))


def test_distinguishes_lines_sharing_a_template(documents):
    rng = random.Random(1)
    codes = [f"{rng.getrandbits(64):016x}" for _ in range(5_000)]
    codes += [
        codes[0][1:],
        f"x{codes[1][1:-1]}y",
        f"{codes[2]}xy",
        f"xyz{codes[3][3:]}",
    ]
    lines = [
        f"This page was served to you from the cache, request {code}" for code in codes
    ]
    report = LineDedup().report(documents(list(enumerate(lines)))).filter("text = ''")
    sources = report.selectExpr(
        "doc_id", "removed[0].source_doc_id", "removed[0].distance"
    )
    assert_rows(sources, [(5_000, 0, 1), (5_001, 1, 2), (5_002, 2, 2)])


def test_hot_keys_are_split_until_each_fits_one_tile(documents, monkeypatch):
    def record_max_key_count(operator, entries):
        counts = entries.filter("indexed").groupBy("key").count()
        max_key_counts.append(counts.agg({"count": "max"}).first()[0])
        return original_tiles(operator, entries)

    max_key_counts = []
    original_tiles = LineDedup._tiles
    monkeypatch.setattr(LineDedup, "_tiles", record_max_key_count)
    # A single split still leaves about 19 of these lines per key.
    codes = [f"{number:012b}" for number in random.Random(2).sample(range(2**12), 300)]
    docs = documents(
        [(i, f"Served from the cache of node {c}") for i, c in enumerate(codes)]
    )
    pairs = combinations(enumerate(codes), 2)
    scored_pairs = [(j, 0, i, 0, levenshtein(a, b)) for (i, a), (j, b) in pairs]
    assert_rows(
        LineDedup(tile_lines=12).similar_lines(docs),
        [p for p in scored_pairs if p[-1] <= 2],
    )
    assert max_key_counts[0] <= 12


def test_preserves_edge_case_rows_and_drops_emptied_documents(documents):
    long_line = make_prose(1, 30_000)
    footer = "Subscribe to our newsletter today"
    rows = [
        (None, footer),
        (1, f"{long_line}\n\n{footer}!\n\nok\nok"),
        (2, f"{footer}\n \nok"),
        (3, f"own\n{long_line[:500]}#{long_line[500:-1]}"),
    ]
    docs = documents(rows + EDGE_CASE_DOCUMENTS)
    result = LineDedup().deduplicate(docs)
    remaining = [rows[0], (1, f"{long_line}\n\n\nok"), (3, "own"), *EDGE_CASE_DOCUMENTS]
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in remaining
    ]
    assert_rows(result.select("doc_id", "text", "n_chars"), expected)
    assert_extra_columns_preserved(result, docs)


def test_empty_input_returns_empty_report(documents):
    assert LineDedup().report(documents([])).collect() == []
