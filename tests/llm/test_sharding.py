"""Test balanced label propagation: even shard sizes, a small edge cut, and one slot per row."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from reelmood.llm.sharding import BalancedSharding, link_exact_duplicates
from tests.llm.texts import EDGE_CASE_DOCUMENTS, assert_rows, make_prose


@pytest.fixture
def links(spark):
    return lambda pairs: spark.createDataFrame(pairs, "doc_id long, other_id long")


def get_shard_sizes(manifest):
    """Return each shard's size in bytes, after asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in manifest:
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return {shard: sum(row.size for row in rows) for shard, rows in shards.items()}


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(documents):
    seeds = [0] * 300 + list(range(1, 40)) * 3 + list(range(100, 580))
    docs = documents(
        [(doc_id, make_prose(seed, 10 + seed % 9)) for doc_id, seed in enumerate(seeds)]
    )
    manifest = BalancedSharding().assign(docs, link_exact_duplicates(docs)).collect()

    sizes = get_shard_sizes(manifest)
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    shard_counts = Counter(
        seed for seed, _ in {(seeds[row.doc_id], row.shard) for row in manifest}
    )
    assert shard_counts[0] > 1
    assert sum(shard_counts[seed] > 1 for seed in range(1, 40)) <= 2


def test_full_shards_swap_documents_to_reduce_edge_cut(documents, links):
    rng = random.Random(0)
    edges = [
        (a, a // 10 * 10 + rng.randrange(10)) for a in range(200) for _ in range(4)
    ]
    docs = documents([(doc_id, "same size") for doc_id in range(200)])
    sharding = BalancedSharding(shards=4, slack=0.1, max_steps=8)
    manifest = sharding.assign(docs, links(edges)).collect()
    shard_by_doc = {row.doc_id: row.shard for row in manifest}
    assert max(get_shard_sizes(manifest).values()) <= 1.1 * 500
    # Random partitioning would cut about two thirds of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.25 * len(edges)


def test_assigns_one_slot_per_row_for_edge_case_inputs(documents, links):
    edges = links(
        [(901, 902), (902, 901), (907, 908), (904, 904), (None, 903), (905, 12345)]
    )
    manifest = BalancedSharding(shards=3).assign(documents(EDGE_CASE_DOCUMENTS), edges)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert_rows(manifest.select("doc_id", "size", "text_crc32"), expected)
    assert set(get_shard_sizes(manifest.collect())) <= {0, 1, 2}


def test_written_shards_contain_all_rows(spark, documents, links, tmp_path):
    BalancedSharding(shards=2).write(
        documents(EDGE_CASE_DOCUMENTS), links([]), f"{tmp_path}/shards"
    )
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert_rows(
        written.select("doc_id", "text", "size"),
        [(*r, "size") for r in EDGE_CASE_DOCUMENTS],
    )
    assert written.select("shard", "slot").distinct().count() == len(
        EDGE_CASE_DOCUMENTS
    )


def test_rows_with_duplicate_id_and_text_preserve_extra_columns(spark, links, tmp_path):
    rows = [
        (1, "same", {"from": origin}, "old") for origin in ("books", "web", "web", None)
    ]
    schema = "doc_id long, text string, `a.b` map<string,string>, slot string"
    docs = spark.createDataFrame(rows, schema)
    BalancedSharding(shards=2).write(docs, links([]), f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert_rows(written.selectExpr("`a.b`.from"), zip(["books", "web", "web", None]))
    assert_rows(written.select("shard", "slot"), [(0, 0), (0, 1), (1, 0), (1, 1)])


def test_empty_input_returns_no_shards(documents, links):
    assert BalancedSharding().assign(documents([]), links([(1, 2)])).collect() == []
