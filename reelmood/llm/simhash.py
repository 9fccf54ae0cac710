"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

By the triangle inequality, two fingerprints within Hamming distance ``d`` differ by at most ``d``
in their distance to any pivot. Each task computes the distances from its fingerprints to many
pivots, prunes pairs whose distances differ by more than ``d`` for any pivot, and computes the exact
Hamming distance for the few remaining candidates.

Spark groups the fingerprints into buckets called cells. When split into ``d + 1`` blocks,
near-duplicate fingerprints match on at least one block, so they share a cell. Oversized cells are
split again on the bits that vary within them, which bounds each table without missing any pairs.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelmood.llm.batches import map_groups, map_text_column
from reelmood.llm.corpus import (
    document_key,
    settle,
    settled,
    utf8_bytes,
    join_document_annotations,
)
from reelmood.skew.components import find_connected_components
from reelmood.skew.keyed import join_skewed

BITS = 64
SEED = 42

_SHINGLES_PER_STEP = 1 << 16
_ROWS_PER_STEP = 512


@dataclass(frozen=True)
class SimHash:
    """Links documents whose fingerprints differ in at most ``max_distance`` bits.

    Text is tokenized on ASCII whitespace, with A-Z lowercased, and is never truncated. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Repeated rows count as duplicates. Empty input
    yields an empty result. ``pivots`` and ``max_cell`` only affect performance.
    """

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 32
    max_cell: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.pivots < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words and pivots must be positive, max_distance not negative"
            )
        if self.max_cell < 2**self.max_distance:
            raise ValueError("cells cannot be cut below 2 ** max_distance fingerprints")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, ignoring other columns.

        ``component_id`` is the smallest id in the component, or null if all of its ids are null.
        """
        return self._with_leaders(docs).select(
            "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one unmodified row per component, choosing the smallest id (nulls last)."""
        members = self._with_leaders(docs)
        is_leader = col("document") == col("leader")
        counts = members.groupBy("document", "leader").count()
        duplicates = settle(counts.filter(~is_leader | (col("count") > 1)))
        unique_docs, _ = join_document_annotations(
            docs, duplicates.select("document"), "left_anti"
        )
        # Copies of a component's leader share its key, so only they need dropDuplicates.
        if (duplicated_leaders := duplicates.filter(is_leader)).isEmpty():
            return unique_docs
        leader_copies, annotation_col = join_document_annotations(
            docs, duplicated_leaders.select("document"), "inner"
        )
        return unique_docs.union(
            leader_copies.dropDuplicates([annotation_col]).drop(annotation_col)
        )

    def components(self, fingerprints: DataFrame) -> DataFrame:
        """Add ``root``, the smallest fingerprint in each row's connected component.

        The input's ``fingerprint`` values must be distinct.
        """
        cells = self._cells(fingerprints.select("fingerprint"))
        pivots = np.random.default_rng(SEED).integers(
            0, 2**BITS, self.pivots, np.uint64
        )
        build_edges = partial(
            _build_spanning_forest, pivots=pivots, max_distance=self.max_distance
        )
        edges = map_groups(
            cells, "cell", build_edges, "low long, high long", _ROWS_PER_STEP
        )
        roots = find_connected_components(edges.distinct()).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = fingerprints.join(roots, "fingerprint", "left")
        return with_roots.withColumn("root", coalesce("root", "fingerprint"))

    @settled
    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        def select_leader(key_col: str) -> Column:
            return min_by(key_col, struct(col(key_col).doc_id.isNull(), key_col)).alias(
                "leader"
            )

        compute_fingerprint = partial(fingerprint_of, shingle_words=self.shingle_words)
        fingerprint = map_text_column(compute_fingerprint, "long", utf8_bytes()).alias(
            "fingerprint"
        )
        doc_fingerprints = settle(
            docs.select(document_key().alias("document"), fingerprint)
        )
        distinct = settle(
            doc_fingerprints.groupBy("fingerprint").agg(select_leader("document"))
        )
        with_roots = self.components(distinct)
        leaders = with_roots.groupBy("root").agg(select_leader("leader"))
        fingerprint_leaders = join_skewed(with_roots.drop("leader"), leaders, ["root"])
        return join_skewed(doc_fingerprints, fingerprint_leaders, ["fingerprint"])

    def _cells(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``cell`` and ``fingerprint`` rows; any two near-duplicates share a small cell."""
        blocks = self._blocks(lit(-1).cast("long"))
        initial_blocks = fingerprints.sparkSession.range(1).select(blocks).first()[0]
        pending = fingerprints.withColumns(
            {"cell": lit(0), "blocks": lit(initial_blocks)}
        )
        small_cells = []
        while True:
            block_value = col("fingerprint").bitwiseAND(col("block"))
            members = pending.withColumn("block", explode("blocks")).select(
                xxhash64("cell", "block", block_value).alias("cell"), "fingerprint"
            )
            varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
            oversized_cells = settle(
                members.groupBy("cell")
                .agg(count("*").alias("size"), varying_bits.alias("varying"))
                .filter(col("size") > self.max_cell)
                .select("cell", self._blocks(col("varying")).alias("blocks"))
            )
            if oversized_cells.isEmpty():
                return reduce(DataFrame.unionByName, small_cells, members)
            small_cells.append(
                join_skewed(members, oversized_cells, ["cell"], "left_anti")
            )
            pending = settle(join_skewed(members, oversized_cells, ["cell"]))

    def _blocks(self, mask: Column) -> Column:
        """Distribute the set bits of ``mask`` round-robin across ``max_distance + 1`` masks."""
        num_blocks = self.max_distance + 1
        bit_masks = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(BITS)))
        set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(mask) != 0)

        def build_block_mask(block_index: Column) -> Column:
            block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block_index)
            return aggregate(
                block_bits, lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(x)
            )

        return transform(sequence(lit(0), lit(num_blocks - 1)), build_block_mask)


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half the XXH64 shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


class PivotTable:
    """Hamming distances from fingerprints to pivots, indexed by one bitmap per pivot and distance.

    Each bitmap marks the rows within ``tolerance`` of that distance. Intersecting a row's bitmaps
    applies the pivot filter to 64 rows per operation, without enumerating pairs.
    """

    def __init__(
        self, fingerprints: np.ndarray, pivots: np.ndarray, tolerance: int
    ) -> None:
        self._distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(
            np.int8
        )
        padded = np.pad(self._distances, ((0, 0), (0, -len(fingerprints) % 64)))
        possible_distances = np.arange(BITS + 1, dtype=np.int8)[:, None]
        within_tolerance = np.abs(padded[:, None, :] - possible_distances) <= tolerance
        within_tolerance[:, :, len(fingerprints) :] = False
        self._bitmaps = np.packbits(within_tolerance, axis=2).view(np.uint64)

    def survivors(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row in ``[start, stop)`` with the later rows that pass every pivot filter."""
        per_pivot = zip(self._bitmaps, self._distances[:, start:stop], strict=True)
        candidates = reduce(
            np.bitwise_and, (bitmaps[distances] for bitmaps, distances in per_pivot)
        )
        rows, words = candidates.nonzero()
        hits, bits = np.divmod(
            np.unpackbits(candidates[rows, words].view(np.uint8)).nonzero()[0], 64
        )
        left = start + rows[hits]
        right = 64 * words[hits] + bits
        return left[left < right], right[left < right]


def _build_spanning_forest(
    cells: pa.Table, pivots: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate graph, with fewer edges than input rows."""
    fingerprints = np.unique(cells["fingerprint"].to_numpy())
    bits = fingerprints.view(np.uint64)
    table = PivotTable(bits, pivots, max_distance)
    roots = np.arange(len(fingerprints))
    for start in range(0, len(fingerprints), _ROWS_PER_STEP):
        left, right = table.survivors(start, start + _ROWS_PER_STEP)
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        _union_sets(roots, left[is_match], right[is_match])
    is_child = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"low": fingerprints[roots[is_child]], "high": fingerprints[is_child]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing all paths to each set's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
