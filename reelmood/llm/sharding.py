"""Partition a corpus into equally sized shards that co-locate linked documents.

The method follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive
Graphs" (WSDM 2013). Each iteration proposes moving documents to the shard that holds most of their
neighbors, then accepts the highest-gain moves that keep every shard within capacity. Unlinked
documents do not affect the edge cut, so they are assigned last to balance the shard sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    pmod,
    sha2,
    size,
    stack,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from reelmood.llm.corpus import document_key, settle, settled, utf8_bytes
from reelmood.runtime.scratch import RollingMaterializer
from reelmood.runtime.session import get_shuffle_parallelism
from reelmood.skew.keyed import join_skewed
from reelmood.skew.ordered import order_within_groups, order_globally

MAX_SHARDS = 256

# Maximum number of move buckets (``lot``). Moves in a bucket have the same source and target shard
# and a similar gain, and are accepted or rejected together.
_MAX_MOVE_BUCKETS = 1 << 18
_GAIN_CLASSES = 4


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each duplicate (``doc_id``) to the smallest id with the same text (``other_id``)."""
    digests = settle(
        docs.select("doc_id", unhex(sha2(utf8_bytes(), 256)).alias("digest"))
    )
    canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("other_id"))
    linked = join_skewed(digests, canonical_ids, ["digest"])
    return linked.filter(col("doc_id") != col("other_id")).select("doc_id", "other_id")


@dataclass(frozen=True)
class BalancedSharding:
    """Partitions documents into ``shards`` of nearly equal byte size with a small edge cut.

    A document's size is its UTF-8 length plus one, so null and empty texts have size 1. Documents
    are never split. No move grows a shard beyond ``1 + slack`` times the mean shard size, so larger
    linked groups span shards. Propagation stops when no beneficial move fits, or after
    ``max_steps`` iterations.

    Links are undirected and deduplicated. Self-links and links to null or unknown ids are ignored.
    Linked rows with the same id move together, and each duplicate row gets its own slot. Ties are
    broken by a hash of the id. Empty input yields an empty result.
    """

    shards: int = 8
    slack: float = 0.01
    max_steps: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= MAX_SHARDS or self.slack < 0:
            raise ValueError(
                f"shards must be 1 to {MAX_SHARDS}, and slack not negative"
            )

    def assign(self, docs: DataFrame, links: DataFrame) -> DataFrame:
        """Return a per-row manifest: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

        ``slot`` is the zero-based position within a shard, ordered by id. ``links`` must have
        ``doc_id`` and ``other_id``. Extra columns are ignored.
        """
        manifest = self._assign(docs, links, document_key())
        return manifest.select("doc_id", "size", "text_crc32", "shard", "slot")

    def write(self, docs: DataFrame, links: DataFrame, path: str) -> None:
        """Write all columns to a new Parquet dataset, partitioned by ``shard``, sorted by ``slot``.

        Input columns named ``shard`` or ``slot`` are overwritten. All other values are preserved,
        even for rows that share the same id and text.
        """
        key = document_key().withField("hash", xxhash64(to_json(struct("*"))))
        keyed_docs = docs.select(key.alias("document"), struct("*").alias("row"))
        manifest = self._assign(docs, links, key)
        row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
        joined = join_skewed(
            manifest, keyed_docs.dropDuplicates(["document"]), ["document"]
        )
        assigned = joined.select(row.alias("row")).select("row.*")
        partitioned = assigned.repartitionByRange(
            get_shuffle_parallelism(docs.sparkSession), "shard", "slot"
        )
        partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)

    @settled
    def _assign(self, docs: DataFrame, links: DataFrame, key: Column) -> DataFrame:
        doc_stats = settle(
            docs.select(
                key.alias("document"),
                col("doc_id").cast("long"),
                (length(utf8_bytes()).cast("long") + 1).alias("size"),
                crc32(utf8_bytes()).alias("text_crc32"),
            )
        )
        nodes = doc_stats.groupBy("doc_id").agg(F.sum("size").alias("size"))
        edges = settle(_build_symmetric_edges(links, nodes.select("doc_id")))
        linked = settle(
            nodes.join(edges.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        capacity = (1 + self.slack) * _total_size(doc_stats) / self.shards
        state = self._propagate(self._level(linked, [0] * self.shards), edges, capacity)

        assignments = state.select("doc_id", "shard")
        parts = [settle(join_skewed(doc_stats, assignments, ["doc_id"]))]
        unlinked = settle(join_skewed(doc_stats, assignments, ["doc_id"], "left_anti"))
        # Assign small documents last to correct the imbalance left by the large ones.
        is_large = col("size") > unlinked.agg(zeroifnull(avg("size"))).first()[0]
        for subset in (unlinked.filter(is_large), unlinked.filter(~is_large)):
            parts.append(
                self._level(subset, self._loads(reduce(DataFrame.unionByName, parts)))
            )
        ordered = order_within_groups(
            reduce(DataFrame.unionByName, parts), ["shard"], ["document"]
        )
        return ordered.with_totals_before(slot=lit(1)).rows

    def _level(self, df: DataFrame, loads: Sequence[int]) -> DataFrame:
        """Add ``shard`` by assigning rows in hash order to the least-loaded shards."""
        cumulative_sizes = accumulate(sorted(loads), initial=_total_size(df))
        target_load = min(
            total / count for count, total in enumerate(cumulative_sizes) if count
        )
        bounds = list(accumulate(max(0.0, target_load - load) for load in loads))
        ordered = order_globally(df, [xxhash64("doc_id"), *df.columns])
        midpoint = col("before") + col("size") / 2
        shard = size(F.filter(lit(bounds), lambda bound: bound <= midpoint))
        with_offsets = ordered.with_totals_before(before=col("size")).rows
        return settle(with_offsets.select(*df.columns, shard.alias("shard")))

    def _loads(self, assignments: DataFrame) -> list[int]:
        loads = dict(assignments.groupBy("shard").sum("size").collect())
        return [loads.get(shard, 0) for shard in range(self.shards)]

    def _propagate(
        self, state: DataFrame, edges: DataFrame, capacity: float
    ) -> DataFrame:
        materialize_state = RollingMaterializer()
        materialize_moves = RollingMaterializer()
        loads, full_shards = self._loads(state), set()
        for step in range(self.max_steps):
            moves = materialize_moves(
                self._moves(state, edges, sorted(full_shards), step)
            )
            grouped_moves = moves.groupBy("shard", "target", "lot")
            buckets = grouped_moves.agg(F.sum("size").alias("size")).collect()
            cutoffs, loads = _admit_moves(buckets, loads, capacity)
            capped_shards = {shard for shard, cutoff in enumerate(cutoffs) if cutoff}
            if (
                all(bucket.lot < cutoffs[bucket.target] for bucket in buckets)
                and capped_shards <= full_shards
            ):
                break
            full_shards |= capped_shards
            accepted = moves.filter(col("lot") >= lit(cutoffs)[col("target")])
            with_targets = state.join(
                accepted.select("doc_id", "target"), "doc_id", "left"
            )
            shard = coalesce("target", "shard").alias("shard")
            state = materialize_state(with_targets.select("doc_id", "size", shard))
        return state

    def _moves(
        self, state: DataFrame, edges: DataFrame, full_shards: list[int], step: int
    ) -> DataFrame:
        """Propose moves to a ``target`` that reduce the edge cut or leave a full shard at no cost.

        Adjacent nodes never move in the same step, so the computed gains stay valid. Move buckets
        (``lot``) are numbered by increasing gain, and each has a single source shard.
        """
        neighbor_shards = state.select(
            col("doc_id").alias("other_id"), col("shard").alias("target")
        )
        neighbor_counts = (
            join_skewed(edges, neighbor_shards, ["other_id"])
            .groupBy("doc_id", "target")
            .count()
        )
        local_count = when(col("target") == col("shard"), col("count")).otherwise(0)
        tiebreaker = xxhash64("doc_id", "target", lit(step)).alias("luck")
        target_rank = struct(
            "count",
            (~col("target").isin(full_shards)).alias("has_room"),
            tiebreaker,
            "target",
        )
        proposals = (
            neighbor_counts.join(state, "doc_id")
            .groupBy("doc_id", "size", "shard")
            .agg(
                F.max(target_rank).alias("best"),
                (F.max("count") - F.max(local_count)).alias("gain"),
            )
            .filter(
                (col("gain") > 0)
                | (col("shard").isin(full_shards) & col("best.has_room"))
            )
            .withColumn("urge", struct("best.has_room", "gain", "best.luck", "doc_id"))
        )
        neighbor_priorities = proposals.select(col("doc_id").alias("other_id"), "urge")
        max_neighbor_priority = (
            join_skewed(edges, neighbor_priorities, ["other_id"])
            .groupBy("doc_id")
            .agg(F.max("urge").alias("rival"))
        )
        num_salts = max(1, _MAX_MOVE_BUCKETS // (_GAIN_CLASSES * self.shards**2))
        gain_class = least(floor(log2(col("gain") + 1)), lit(_GAIN_CLASSES - 1))
        salt = pmod("best.luck", lit(num_salts))
        bucket_id = (gain_class * num_salts + salt) * self.shards + col("shard")
        return (
            proposals.join(max_neighbor_priority, "doc_id", "left")
            .filter(col("rival").isNull() | (col("urge") > col("rival")))
            .select("doc_id", "size", "shard", "best.target", bucket_id.alias("lot"))
        )


def _total_size(df: DataFrame) -> int:
    return df.agg(zeroifnull(F.sum("size"))).first()[0]


def _build_symmetric_edges(links: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return one edge in each direction for every distinct link between two known documents."""
    endpoints = [col(name).cast("long") for name in ("doc_id", "other_id")]
    pairs = links.filter(endpoints[0] != endpoints[1]).select(
        least(*endpoints).alias("doc_id"), greatest(*endpoints).alias("other_id")
    )
    valid_pairs = join_skewed(pairs.distinct(), doc_ids, ["doc_id"], "left_semi")
    valid_pairs = join_skewed(
        valid_pairs, doc_ids.toDF("other_id"), ["other_id"], "left_semi"
    )
    both_directions = stack(lit(2), "doc_id", "other_id", "other_id", "doc_id")
    return valid_pairs.select(both_directions.alias("doc_id", "other_id"))


def _admit_moves(
    buckets: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[int], list[int]]:
    """Return the lowest bucket id each shard accepts, and the resulting shard loads.

    All buckets are accepted initially so that full shards can swap documents. A shard over capacity
    then rolls back its lowest-gain incoming buckets, which may in turn overload their sources.
    """
    incoming: list[list[Row]] = [[] for _ in loads]
    new_loads, cutoffs = list(loads), [0] * len(loads)
    for bucket in sorted(buckets, key=lambda bucket: -bucket.lot):
        incoming[bucket.target].append(bucket)
        new_loads[bucket.shard] -= bucket.size
        new_loads[bucket.target] += bucket.size
    shards_to_check = list(range(len(loads)))
    while shards_to_check:
        shard = shards_to_check.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            bucket = incoming[shard].pop()
            new_loads[shard] -= bucket.size
            new_loads[bucket.shard] += bucket.size
            cutoffs[shard] = bucket.lot + 1
            shards_to_check.append(bucket.shard)
    return cutoffs, new_loads
