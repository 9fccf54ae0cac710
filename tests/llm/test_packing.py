"""Test best-fit packing: placement decisions, and that every token is packed exactly once."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from reelmood.llm.packing import BestFitPacking, best_fit, token_ids, training_costs
from tests.llm.texts import EDGE_CASE_DOCUMENTS, assert_rows, make_prose

# A sequence length of 10 has the lowest cost per token.
COSTS = {4: 6.0, 10: 11.0, 20: 30.0}


def test_best_fit_picks_tightest_fit_across_capacities():
    assert best_fit([14, 7, 3, 3], COSTS) == [
        (0, 0, 20),
        (1, 0, 10),
        (1, 7, 10),
        (0, 14, 20),
    ]


def test_new_sequence_uses_cheapest_capacity_and_shrinks_to_fit():
    assert best_fit([4, 4, 4], COSTS) == [(0, 0, 10), (0, 4, 10), (1, 0, 4)]
    assert best_fit([6, 6, 6], {6: 8.0, 10: 10.0}) == [(0, 0, 6), (1, 0, 6), (2, 0, 6)]


def test_mixed_capacities_cost_less_than_max_capacity_only():
    rng, costs = random.Random(0), training_costs()
    lengths = sorted(
        (min(int(rng.lognormvariate(6, 1)) + 1, 8192) for _ in range(3000))
    )[::-1]

    def capacities(cost_table):
        return {
            sequence: size for sequence, _, size in best_fit(lengths, cost_table)
        }.values()

    assert sum(lengths) / sum(capacities(costs)) > 0.995
    assert sum(map(costs.get, capacities(costs))) < 0.95 * costs[8192] * len(
        capacities({8192: 1})
    )


def test_every_token_is_packed_exactly_once(documents):
    rows = [
        (seed, make_prose(seed, 20 + seed % 7 * 30)) for seed in range(120)
    ] + EDGE_CASE_DOCUMENTS
    packing = BestFitPacking(training_costs([64, 128, 256]), pool_pieces=50)
    chunks = packing.apply(documents(rows)).collect()

    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text in rows]
    expected = [
        (i, pos, min(n - pos, 256))
        for i, n in sizes
        for pos in range(0, max(n, 1), 256)
    ]
    assert Counter(chunk[:3] for chunk in chunks) == Counter(expected)

    sequences = defaultdict(list)
    for chunk in chunks:
        assert (chunk.sequence_id is None) == (chunk.n_tokens == 0)
        sequences[chunk.sequence_id].append(chunk)
    del sequences[None]
    for sequence in sequences.values():
        positions = sorted(
            chunk.offset + i for chunk in sequence for i in range(chunk.n_tokens)
        )
        assert positions == list(range(len(positions)))
        min_capacity = min(size for size in packing.costs if size >= len(positions))
        assert {chunk.capacity for chunk in sequence} == {min_capacity}
    assert_rows(packing.apply(documents(rows[::-1]).repartition(5)), map(tuple, chunks))


def test_duplicate_rows_are_distributed_across_pools(documents):
    packing = BestFitPacking({1000: 1.0}, pool_pieces=20)
    chunks = packing.apply(documents([(None, "one")] * 201)).collect()
    assert (
        len({(chunk.sequence_id, chunk.offset) for chunk in chunks})
        == len(chunks)
        == 201
    )
    assert max(Counter(chunk.sequence_id for chunk in chunks).values()) < 40


def test_sequences_contain_token_ids_from_tokenizer_file(documents, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "a": 1, "b": 2, "c": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    docs = documents([(1, "a a a a b,"), (2, "c"), (2, "c"), (3, None), (None, "b")])
    packing = BestFitPacking({2: 3.0, 4: 4.0})
    packed = packing.sequences(docs, token_ids(str(tmp_path / "tokenizer.json")))
    assert sorted(packed.collect()) == [
        (0, 4, [1, 1, 1, 1], [1], [0]),
        (1, 4, [2, 0, 3, 3], [1, 2, 2], [0, 2, 3]),
        (2, 2, [2], [None], [0]),
    ]


def test_empty_input_returns_no_sequences(documents):
    assert BestFitPacking().apply(documents([]), col("n_chars")).collect() == []
