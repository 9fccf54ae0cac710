"""Exact substring deduplication with suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the suffixes are partitioned first. A
window's *anchor* is its minimizer (the smallest hash among its n-grams), and consecutive windows
with the same anchor form a *passage*. Identical windows have the same anchor, so each anchor's
passages can be sorted independently; identical windows are then adjacent in the suffix array.

Passages are shuffled as offsets, without their bytes, until their anchor is known to be shared.
Identical passages, detected by a 128-bit digest, are duplicates in full and are added to the suffix
array only once. An anchor with only such passages needs no suffix array. An anchor with too many
distinct passages is repartitioned using longer n-grams.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    make_valid_utf8,
    struct,
    transform,
)
from xxhash import xxh3_128_digest

from reelmood.llm.batches import map_groups, map_text_column, concat_ranges, find_runs
from reelmood.llm.corpus import document_key, settle, settled, utf8_bytes
from reelmood.llm.lyndon_sort import suffix_arrays
from reelmood.llm.spans import replace_spans, merge_spans, span
from reelmood.skew.keyed import join_skewed

# N-gram length at each partitioning level, as a fraction of the window size.
_ANCHOR_SHARES = (0.5, 0.96, 1.0)
_PASSAGES_SCHEMA = (
    "array<struct<start:int,windows:int,anchor:long,periodic:boolean,digest:binary>>"
)
_PASSAGES_PER_SORT = 1500
_WINDOWS_PER_STEP = 1 << 16
_BYTE_HASHES = np.random.default_rng(0).integers(-(2**63), 2**63, 256) | 1


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every substring of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Texts are never truncated, and null text is treated as
    empty. Repeated rows count as duplicates, null ids are treated like any other id, and extra
    columns are ignored. Empty input yields an empty result. ``max_rivals``, the maximum number of
    passages per suffix array, only affects performance.
    """

    window: int = 400
    max_rivals: int = 16

    def __post_init__(self) -> None:
        if self.window < 1 or self.max_rivals < 1:
            raise ValueError("window and max_rivals must be positive")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes``, ``removed`` byte spans and ``kept`` bytes.

        ``text`` is ``kept`` decoded as UTF-8, with U+FFFD where a span boundary splits a character.
        """
        texts = docs.select(document_key().alias("owner"), utf8_bytes().alias("data"))
        # The removals grow with the corpus. A shuffle hash join avoids sorting the corpus text.
        annotated = texts.join(
            self._removals(texts).hint("shuffle_hash"), "owner", "left"
        )
        annotated = annotated.withColumn("removed", coalesce("removed", array()))
        return annotated.select(
            "owner.doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            "removed",
            replace_spans(col("data"), col("removed")).alias("kept"),
        ).withColumn("text", make_valid_utf8(col("kept").cast("string")))

    @settled
    def _removals(self, texts: DataFrame) -> DataFrame:
        gram_sizes = sorted(
            {max(1, int(fraction * self.window)) for fraction in _ANCHOR_SHARES}
        )
        byte_spans = transform(
            "starts", lambda run: span(run.start, run.end + self.window - 1)
        )
        duplicates = self._repeated_windows(texts, gram_sizes)
        return duplicates.select("owner", merge_spans(byte_spans).alias("removed"))

    def _repeated_windows(
        self, texts: DataFrame, gram_sizes: Sequence[int]
    ) -> DataFrame:
        """Return the start offsets of duplicate windows per ``owner``, as spans in ``starts``."""
        passages = self._shared_passages(texts, gram_sizes[0])
        distinct_passages = settle(
            passages.groupBy("anchor", "digest", "windows", "periodic").agg(
                count("*").alias("copies"),
                F.min(struct("owner", "start")).alias("first"),
            )
        )
        candidates = self._contested(distinct_passages, texts)
        exact_duplicates = join_skewed(
            passages, distinct_passages.filter("copies > 1"), ["digest"], "left_semi"
        )
        unique = candidates.filter("copies = 1").select("digest", "owner", "start")
        overlapping = unique.join(self._overlaps(candidates, gram_sizes[1:]), "digest")
        starts = collect_set(span(col("start"), col("start") + col("windows")))
        return (
            exact_duplicates.select("owner", "start", "windows")
            .union(overlapping.select("owner", col("start") + col("offset"), "windows"))
            .groupBy("owner")
            .agg(starts.alias("starts"))
            .withColumn("starts", merge_spans(col("starts")))
        )

    def _overlaps(
        self, candidates: DataFrame, remaining_gram_sizes: Sequence[int]
    ) -> DataFrame:
        """Find runs of duplicate windows among passages: ``digest``, ``offset`` and ``windows``."""

        def find_duplicates(passages: DataFrame) -> DataFrame:
            # Order by passage count so that texts batched together need similar numbers of steps.
            return map_groups(
                passages.select("anchor", "rivals", "digest", "data"),
                "anchor",
                partial(_find_duplicate_windows, window=self.window),
                "digest binary, offset long, windows long",
                _PASSAGES_PER_SORT,
                order=["rivals", "anchor"],
            )

        is_oversized = col("rivals") > self.max_rivals
        oversized = candidates.filter(is_oversized).select(
            col("digest").alias("owner"), "data"
        )
        if not remaining_gram_sizes or oversized.isEmpty():
            return find_duplicates(candidates)
        recursive_runs = self._repeated_windows(oversized, remaining_gram_sizes).select(
            "owner", inline("starts")
        )
        direct_runs = find_duplicates(candidates.filter(~is_oversized))
        return direct_runs.union(
            recursive_runs.select("owner", "start", col("end") - col("start"))
        )

    @settled
    def _shared_passages(self, texts: DataFrame, gram: int) -> DataFrame:
        """Return the passages whose anchor occurs more than once."""
        passage_array = map_text_column(
            partial(_split_passages, gram=gram, window=self.window),
            _PASSAGES_SCHEMA,
            col("data"),
        )
        passages = settle(texts.select("owner", inline(passage_array)))
        shared_anchors = (
            passages.groupBy("anchor")
            .agg(_has_repeated_anchor().alias("recurs"))
            .filter("recurs")
        )
        return join_skewed(passages, shared_anchors, ["anchor"], "left_semi")

    def _contested(self, distinct_passages: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the passages of anchors that digest matching alone cannot resolve.

        Each row includes the passage bytes and ``rivals``, its anchor's distinct passage count.
        """
        unresolved_anchors = (
            distinct_passages.groupBy("anchor")
            .agg(
                count("*").alias("rivals"),
                (_has_repeated_anchor() & (F.min("copies") == 1)).alias("open"),
            )
            .filter("open")
        )
        passage_ref = struct(
            "anchor", "rivals", "digest", "copies", "first.start", "windows"
        )
        by_owner = join_skewed(
            distinct_passages, unresolved_anchors, ["anchor"]
        ).groupBy("first.owner")
        length = col("windows") + self.window - 1
        return settle(
            texts.join(by_owner.agg(collect_list(passage_ref).alias("wanted")), "owner")
            .dropDuplicates(["owner"])
            .select("owner", "data", inline("wanted"))
            .withColumn("data", col("data").substr(col("start") + 1, length))
        )


def _has_repeated_anchor() -> Column:
    """Return an aggregate that checks whether a passage group's anchor occurs more than once."""
    return (count("*") > 1) | bool_or("periodic")


def _split_passages(data: bytes, gram: int, window: int) -> list[tuple]:
    """Split a text into passages matching ``_PASSAGES_SCHEMA``."""
    passages = []
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        chunk = data[offset : offset + _WINDOWS_PER_STEP + window - 1]
        for start, end, anchor, periodic in _find_anchor_runs(chunk, gram, window):
            digest = xxh3_128_digest(chunk[start : end + window - 1])
            passages.append((offset + start, end - start, anchor, periodic, digest))
    return passages


def _find_anchor_runs(data: bytes, gram: int, window: int) -> list[list]:
    """Return each window run's start, end and anchor, and whether the anchor repeats within it.

    The n-gram hashes and sliding minima both double the width they cover on each pass. The low
    bits of each compared value hold its position, so ties resolve to the leftmost n-gram.
    """
    hashes = _BYTE_HASHES[np.frombuffer(data, np.uint8)]
    width = 1
    while step := min(width, gram - width):
        hashes = hashes[:-step] * _BYTE_HASHES[width.bit_length()] + hashes[step:]
        width += step
    position_mask = (1 << (_WINDOWS_PER_STEP + window).bit_length()) - 1
    minimizers = hashes & ~position_mask | np.arange(len(hashes))
    width = 1
    while step := min(width, window - gram + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    starts, _ = find_runs(minimizers)
    anchors = hashes[minimizers[starts] & position_mask].tolist()
    runs: list[list] = []
    for anchor, (start, end) in zip(
        anchors, pairwise([*starts.tolist(), len(minimizers)])
    ):
        if runs and runs[-1][2] == anchor and end - runs[-1][0] <= window:
            runs[-1][1:] = end, anchor, True
        else:
            runs.append([start, end, anchor, False])
    return runs


def _find_duplicate_windows(passages: pa.Table, window: int) -> pa.RecordBatch:
    """Build a suffix array for each anchor's passages and return the runs of duplicate windows."""
    texts = passages["data"].to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64)
    starts = lengths.cumsum() - lengths
    group_starts, _ = find_runs(passages["anchor"].to_numpy())
    suffix_order = suffix_arrays(data, np.add.reduceat(lengths, group_starts))

    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(starts, lengths - window + 1)] = True
    suffix_order = suffix_order[is_window_start[suffix_order]]
    windows = sliding_window_view(data, window)
    is_duplicate = np.zeros(len(data), bool)
    for i in range(0, len(suffix_order), _PASSAGES_PER_SORT):
        positions = suffix_order[i : i + _PASSAGES_PER_SORT + 1]
        contents = windows[positions]
        equals_next = (contents[1:] == contents[:-1]).all(axis=1)
        is_duplicate[positions[1:][equals_next]] = is_duplicate[
            positions[:-1][equals_next]
        ] = True

    passage_ids = np.where(is_duplicate, np.arange(len(texts)).repeat(lengths), -1)
    run_starts, run_lengths = find_runs(passage_ids)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    digests = passages["digest"].take(passage_ids[run_starts]).combine_chunks()
    offsets = run_starts - starts[passage_ids[run_starts]]
    return pa.record_batch(
        {"digest": digests, "offset": offsets, "windows": run_lengths}
    )
