"""Best-fit packing of documents into training sequences of several allowed lengths.

Only documents that exceed the maximum length are split. The resulting chunks are hash-partitioned
into pools of bounded size, and each pool is packed independently, longest chunk first.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from reelmood.llm.batches import map_text_column
from reelmood.llm.corpus import document_key, settle, utf8_bytes
from reelmood.runtime.session import register_pickle_by_value
from reelmood.skew.keyed import join_skewed

_PIECE_COLUMNS = ["doc_id", "hash", "token_start", "n_tokens"]
_PLACEMENT_COLUMNS = [*_PIECE_COLUMNS, "sequence_id", "offset", "capacity"]


def training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 32768,
) -> dict[int, float]:
    """Return the cost of one sequence of each length, in tokens.

    The cost is the sum of a fixed ``overhead``, a linear term, and a quadratic attention term that
    equals the linear term at ``attention_parity`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def count_words() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return map_text_column(lambda text: len(text.split()), "long", utf8_bytes())


def token_ids(tokenizer_file: str) -> Column:
    """All tokens of ``text`` under a ``tokenizer.json`` that every executor can read."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            encodings = (
                tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            yield pa.array(
                [np.array(encoding.ids, np.int32) for encoding in encodings],
                pa.list_(pa.int32()),
            )

    return arrow_udf(encode, "array<int>")(utf8_bytes().cast("string"))


@dataclass(frozen=True)
class BestFitPacking:
    """Pack documents into sequences at low total cost. ``costs`` maps allowed lengths to costs.

    Each chunk is assigned to the open sequence, of any length, that it fits most tightly. If none
    has space, a new sequence is opened at the length with the lowest cost per usable token.
    Finally, each sequence is shrunk to the cheapest length that holds its contents. Each pool has
    about ``pool_pieces`` chunks.
    """

    costs: Mapping[int, float] = field(default_factory=training_costs)
    pool_pieces: int = 4096

    def __post_init__(self) -> None:
        if not self.costs or min(self.costs) < 1 or self.pool_pieces < 1:
            raise ValueError(
                "pool_pieces and at least one sequence length must be positive"
            )

    def apply(self, docs: DataFrame, length: Column | None = None) -> DataFrame:
        """Assign document chunks to sequences and return one row per chunk.

        ``length`` is each document's token count and defaults to its word count. Each output row
        maps ``n_tokens`` tokens of ``doc_id``, starting at ``token_start``, to ``offset`` in
        sequence ``sequence_id`` of length ``capacity``. A document with no tokens, such as a null
        or empty one, gets one row with 0 tokens and a null sequence. Duplicate rows and null ids
        are packed normally, and length ties are broken by id. Extra columns are ignored. Empty
        input produces empty output.
        """
        token_count = count_words() if length is None else length
        lengths = docs.select(document_key().alias("document"), token_count.alias("n"))
        return self._place(lengths).drop("hash")

    def sequences(self, docs: DataFrame, tokens: Column) -> DataFrame:
        """Build the packed sequences from an array column of each document's ``tokens``.

        Returns ``sequence_id``, ``capacity``, the unpadded ``tokens``, and the ``doc_ids`` and
        ``offsets`` of the chunks. Each text is tokenized once and packed as in ``apply``.
        """
        tokenized = docs.select(
            document_key().alias("document"), tokens.alias("tokens")
        )
        tokenized = settle(tokenized.withColumn("n", array_size("tokens")))
        placements = self._place(tokenized).dropna(subset=["sequence_id"])
        token_slice = F.slice("tokens", col("token_start") + 1, max(self.costs)).alias(
            "tokens"
        )
        chunk_tokens = (
            tokenized.dropDuplicates(["document"])
            .withColumn("token_start", explode(self._piece_starts()))
            .select(struct("document.*", "token_start").alias("piece"), token_slice)
        )
        keyed_placements = placements.withColumn(
            "piece", struct("doc_id", "hash", "token_start")
        )
        chunks = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
        return (
            join_skewed(keyed_placements, chunk_tokens, ["piece"])
            .groupBy("sequence_id", "capacity")
            .agg(
                flatten(chunks.tokens).alias("tokens"),
                chunks.doc_id.alias("doc_ids"),
                chunks.offset.alias("offsets"),
            )
        )

    def _place(self, lengths: DataFrame) -> DataFrame:
        """Compute ``_PLACEMENT_COLUMNS`` from rows of ``document`` key and token count ``n``."""
        chunks = settle(self._pieces(lengths))
        num_pools = max(1, math.ceil(chunks.count() / self.pool_pieces))
        costs = dict(self.costs)
        schema = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
        register_pickle_by_value()
        placements = (
            chunks.filter(col("n_tokens") > 0)
            .withColumn("pool", pmod(xxhash64(*chunks.columns), lit(num_pools)))
            .groupBy("pool")
            .applyInArrow(lambda pool: _pack_pool(pool, costs), schema)
        )
        empty_chunks = chunks.filter(col("n_tokens") == 0).drop("copy")
        return placements.unionByName(empty_chunks, allowMissingColumns=True)

    def _pieces(self, lengths: DataFrame) -> DataFrame:
        """Split documents into chunks of at most the maximum sequence length.

        Duplicate rows are salted with a copy number to spread them across pools. The numbers are
        generated in batches distributed across tasks, so no task explodes all copies of a row.
        """
        batch_end = least(col("lot") + self.pool_pieces - 1, "count")
        n_tokens = least(col("n") - col("token_start"), lit(max(self.costs)))
        return (
            lengths.groupBy("document", zeroifnull("n").cast("long").alias("n"))
            .count()
            .withColumn(
                "lot", explode(F.sequence(lit(1), "count", lit(self.pool_pieces)))
            )
            .repartition("document", "lot")
            .withColumn("copy", explode(F.sequence("lot", batch_end)))
            .withColumn("token_start", explode(self._piece_starts()))
            .select("document.*", "token_start", n_tokens.alias("n_tokens"), "copy")
        )

    def _piece_starts(self) -> Column:
        last_token = greatest(col("n").cast("long") - 1, lit(0))
        return F.sequence(lit(0), last_token, lit(max(self.costs)))


def best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack chunks in order and return each one's sequence number, offset and final capacity."""
    used_tokens: list[int] = []
    open_sequences: list[tuple[int, int]] = []
    placements = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_index = bisect_left(open_sequences, (length, 0))
        if best_index < len(open_sequences):
            free_space, sequence = open_sequences.pop(best_index)
        else:
            free_space, sequence = _cheapest_capacity(
                costs, length, remaining_tokens
            ), len(used_tokens)
            used_tokens.append(0)
        placements.append((sequence, used_tokens[sequence]))
        used_tokens[sequence] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_sequences, (free_space - length, sequence))
    capacities = [
        _cheapest_capacity(costs, n_tokens, n_tokens) for n_tokens in used_tokens
    ]
    return [(sequence, offset, capacities[sequence]) for sequence, offset in placements]


def _cheapest_capacity(
    costs: Mapping[int, float], min_capacity: int, available_tokens: int
) -> int:
    """Return the length of at least ``min_capacity`` with the lowest cost per usable token."""
    candidates = (length for length in costs if length >= min_capacity)
    return min(
        candidates, key=lambda size: (costs[size] / min(size, available_tokens), size)
    )


def _pack_pool(pool: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in _PIECE_COLUMNS),
    ]
    chunks = pool.sort_by(sort_keys).select(_PIECE_COLUMNS)
    local_ids, offsets, capacities = np.array(
        best_fit(chunks["n_tokens"].to_pylist(), costs)
    ).T
    sequence_ids = (pool["pool"][0].as_py() << 32) + local_ids
    return pa.table(
        [*chunks.columns, sequence_ids, offsets, capacities], _PLACEMENT_COLUMNS
    )
