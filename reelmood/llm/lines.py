"""Corpus-wide line deduplication by exact match or bounded edit distance.

The similarity join follows Li et al., "Pass-Join: A Partition-based Method for Similarity Joins"
(VLDB 2011). At least one of any ``k + 1`` disjoint segments of a line is unchanged by ``k`` edits.
Segments are indexed by line length and segment number, and each line probes the indexes for its own
and slightly shorter lengths with the few substrings that could match a segment. Similar lengths
share segment boundaries, so a single probe usually covers all of those indexes.

Only hashes are shuffled until a probe matches a different line, and the candidate lines are then
deduplicated. Hot keys, such as a segment shared by templated lines, are split by repeatedly
re-segmenting their lines where they differ. Once splitting no longer halves a hot key, its lines
are verified in tiles of bounded size.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest

from reelmood.llm.batches import map_groups, map_text_column, find_runs
from reelmood.llm.corpus import (
    document_key,
    settle,
    settled,
    utf8_bytes,
    join_document_annotations,
    replace_text,
)
from reelmood.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    banded_distance,
    pair_sketch,
)
from reelmood.skew.keyed import join_skewed

_LINES_SCHEMA = (
    "array<struct<line_no:int,hash:long,check:long,length:int,keys:array<long>>>"
)
_LOCATION_SCHEMA = "struct<document:struct<doc_id:long,hash:long>,line_no:int>"
# Lengths that match in this many leading bits share segment boundaries. The rounding leaves at most
# one ninth of a line uncovered.
_LENGTH_BITS = 4
_TILE_CHARACTERS = 16 << 20
_ROWS_PER_CALL = 4096
_ROWS_PER_STEP = 128


@dataclass(frozen=True)
class LineDedup:
    """Remove lines that are within ``max_edits`` character edits of an earlier line.

    Text is split on line feeds, and lines are ordered by ``doc_id`` (nulls first), then by
    position. Different texts with the same id are ordered by hash. Lines shorter than
    ``min_length`` must match exactly, and blank lines are always kept. Lines are compared against
    the original input, without truncation. Null and empty texts are unchanged. Duplicate rows are
    treated as one document and get identical results. Empty input produces empty output.
    ``tile_lines`` only affects performance.
    """

    max_edits: int = 2
    min_length: int = 24
    tile_lines: int = 2048

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_length or self.tile_lines < 1:
            raise ValueError(
                "0 <= max_edits < min_length and a positive tile_lines are required"
            )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the deduplicated ``text`` and the ``removed`` lines for each row.

        Each removed line has a zero-based ``line_no``, plus the ``source_doc_id``,
        ``source_line_no`` and ``distance`` of its first exact match or, failing that, of an earlier
        near duplicate. Other input columns are dropped.
        """
        annotated, annotation_col = join_document_annotations(
            docs.select("doc_id", "text"), _with_shuffle_hash_hint(self._removals(docs))
        )
        removed = coalesce(col(annotation_col).removed, array())
        return annotated.select(
            "doc_id",
            _remaining_text(col(annotation_col)).alias("text"),
            removed.alias("removed"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines, preserving all columns and dropping rows that become blank."""
        annotated, annotation_col = join_document_annotations(
            docs, _with_shuffle_hash_hint(self._removals(docs))
        )
        deduplicated = replace_text(annotated, _remaining_text(col(annotation_col)))
        return deduplicated.filter(
            col(annotation_col).isNull() | col("text").rlike(r"\S")
        ).drop(annotation_col)

    def similar_lines(self, docs: DataFrame) -> DataFrame:
        """Return all pairs of distinct near-duplicate lines, identified by first occurrence."""
        matches = self._links(docs, self._lines(docs), one_suffices=False)
        return matches.select("place.document.doc_id", *_link_columns())

    @settled
    def _removals(self, docs: DataFrame) -> DataFrame:
        lines = self._lines(docs)
        earliest = F.min(struct("source", "distance")).alias("earliest")
        near_duplicates = (
            self._links(docs, lines, one_suffices=True).groupBy("place").agg(earliest)
        )
        return (
            _find_exact_duplicates(lines)
            .unionByName(near_duplicates.select("place", "earliest.*"))
            .groupBy("place.document")
            .agg(sort_array(collect_set(struct(*_link_columns()))).alias("removed"))
        )

    @settled
    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return the ``place``, digest, ``length`` and probe ``keys`` of each non-blank line."""
        extract_signatures = partial(
            _extract_line_signatures,
            substrings=_ProbeTable(self.max_edits, self.min_length),
        )
        signatures = inline(
            map_text_column(extract_signatures, _LINES_SCHEMA, utf8_bytes())
        )
        location = struct("document", "line_no").alias("place")
        lines = docs.select(document_key().alias("document"), "text").select(
            "document", signatures
        )
        return lines.select(location, "hash", "check", "length", "keys")

    @settled
    def _links(
        self, docs: DataFrame, lines: DataFrame, one_suffices: bool
    ) -> DataFrame:
        """Return near-duplicate pairs as ``place``, earlier ``source`` and edit ``distance``."""
        entries = self._meetings(lines)
        candidates = _fetch_line_text(lines, entries.select("hash").distinct(), docs)
        tasks = self._tiles(self._relieve_crowds(entries, candidates))
        tiled = join_skewed(tasks, candidates, ["hash"]).drop("hash")
        verify = partial(
            _verify_candidates, max_edits=self.max_edits, one_suffices=one_suffices
        )
        schema = f"place {_LOCATION_SCHEMA}, source {_LOCATION_SCHEMA}, distance int"
        matches = map_groups(
            tiled, "task", verify, schema, _ROWS_PER_CALL, order=["task", "place"]
        )
        return matches.distinct()

    @settled
    def _meetings(self, lines: DataFrame) -> DataFrame:
        """Return candidate line hashes per blocking ``key``, flagging those ``indexed`` by it."""
        num_segments = self.max_edits + 1
        index = (
            lines.select(
                "hash", "length", explode(F.slice("keys", 1, num_segments)).alias("key")
            )
            .groupBy("key", "length")
            .agg(when(F.min("hash") == F.max("hash"), F.min("hash")).alias("only"))
        )
        probes = lines.select(
            "hash", "length", posexplode("keys").alias("at", "key")
        ).select(
            "key",
            "hash",
            col("length").alias("probing"),
            (col("at") < num_segments).alias("own"),
        )
        length_diff = col("probing") - col("length")
        matches_other_line = ~col("only").eqNullSafe(col("hash"))
        matches = probes.join(index, "key").filter(
            length_diff.between(0, self.max_edits) & matches_other_line
        )
        # Lines that share a segment match each other's probes. A segment's only line has no such
        # match, so emit it explicitly.
        sides = array(
            struct("hash", (col("own") & (length_diff == 0)).alias("indexed")),
            struct(col("only").alias("hash"), lit(True).alias("indexed")),
        )
        key = xxhash64("key", "length").alias("key")
        return matches.select(key, "length", inline(sides)).dropna().distinct()

    def _relieve_crowds(self, entries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Split hot keys indexing over ``tile_lines`` lines, as long as each split halves them."""
        texts = candidates.select("hash", col("line").cast("string"))
        entries = entries.withColumn("parent_size", lit(None).cast("long"))
        size, finalized = col("size"), []
        was_halved = col("parent_size").isNull() | (2 * size <= col("parent_size"))
        while True:
            sizes = entries.groupBy("key", "parent_size").agg(
                count_if("indexed").alias("size")
            )
            hot_keys = settle(
                sizes.filter((size > self.tile_lines) & was_halved).drop("parent_size")
            )
            if hot_keys.isEmpty():
                return reduce(DataFrame.unionByName, finalized, entries).drop(
                    "parent_size"
                )
            finalized.append(
                settle(join_skewed(entries, hot_keys, ["key"], "left_anti"))
            )
            hot_entries = join_skewed(
                join_skewed(entries, hot_keys, ["key"]), texts, ["hash"]
            )
            entries = self._cut_again(hot_entries)

    @settled
    def _cut_again(self, hot_entries: DataFrame) -> DataFrame:
        """Re-key the lines of each hot key using segments of roughly equal entropy."""
        hot_entries = settle(hot_entries)
        length_diff, segment, shift = (col("probe")[i] for i in range(3))
        start = col("cuts")[segment]
        end = col("cuts")[segment + 1]
        key = xxhash64(
            "key", segment, substring("line", start + shift + 1, end - start)
        )
        return (
            join_skewed(
                hot_entries,
                _equal_entropy_cuts(hot_entries.filter("indexed"), self.max_edits + 1),
                ["key"],
            )
            .withColumn("probe", explode(lit(_build_probes(self.max_edits))))
            .filter(length_diff == F.length("line") - col("length"))
            .groupBy(
                key.alias("key"), "length", "hash", col("size").alias("parent_size")
            )
            .agg(bool_or(col("indexed") & (shift == 0)).alias("indexed"))
        )

    def _tiles(self, entries: DataFrame) -> DataFrame:
        """Pair each tile of a key's lines with each tile of its indexed lines as one ``task``."""
        line_weight = greatest(
            lit(1 / self.tile_lines), col("length") / _TILE_CHARACTERS
        )
        grids = entries.groupBy("key").agg(
            count("*").alias("size"),
            ceil(count("*") * F.max(line_weight)).alias("rows"),
            ceil(count_if("indexed") * F.max(line_weight)).alias("columns"),
        )
        row = pmod("hash", "rows") + 1
        column = pmod("hash", "columns") + 1
        row_tasks = transform(
            sequence(lit(1), "columns"), lambda i: xxhash64("key", row, i)
        )
        column_tasks = transform(
            sequence(lit(1), "rows"), lambda i: xxhash64("key", i, column)
        )
        tasks = when(col("indexed"), array_union(row_tasks, column_tasks)).otherwise(
            row_tasks
        )
        grid_entries = join_skewed(
            entries, grids.filter("size > 1 AND columns > 0"), ["key"]
        )
        return grid_entries.select(explode(tasks).alias("task"), "hash", "indexed")


def _with_shuffle_hash_hint(annotations: DataFrame) -> DataFrame:
    """Hint a shuffle hash join: annotations grow with the corpus, and this avoids sorting text."""
    return annotations.hint("shuffle_hash")


@settled
def _fetch_line_text(lines: DataFrame, hashes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the first ``place``, ``line`` bytes and ``sketch`` of each line in ``hashes``."""
    locations_by_doc = (
        join_skewed(lines, hashes, ["hash"], "left_semi")
        .groupBy("hash", "check")
        .agg(F.min("place").alias("place"))
        .groupBy("place.document")
        .agg(collect_list(struct("hash", "place")).alias("wanted"))
    )
    annotated, annotation_col = join_document_annotations(
        docs.select("doc_id", "text"),
        _with_shuffle_hash_hint(locations_by_doc),
        "inner",
    )
    return (
        annotated.select(annotation_col, split("text", "\n").alias("lines"))
        .select("lines", inline(col(annotation_col).wanted))
        .select("hash", "place", expr("binary(lines[place.line_no]) AS line"))
        .distinct()
        .withColumn("sketch", map_text_column(pair_sketch, "long", col("line")))
    )


def _equal_entropy_cuts(lines: DataFrame, num_segments: int) -> DataFrame:
    """Compute the ``cuts`` that split each key's equal-length lines into equal-entropy segments."""
    chars = lines.select("key", posexplode(split("line", "")).alias("at", "letter"))
    entropy = log2(F.sum("count") ** 2 / F.sum(col("count") ** 2))
    key_window = Window.partitionBy("key")
    midpoint = F.sum("weight").over(key_window.orderBy("at")) - col("weight") / 2
    boundaries = array(
        [count_if(col("part") < segment) for segment in range(num_segments + 1)]
    )
    return (
        chars.groupBy("key", "at", "letter")
        .count()
        .groupBy("key", "at")
        .agg((floor(1000 * entropy) + 1).alias("weight"))
        .withColumn("part", num_segments * midpoint / F.sum("weight").over(key_window))
        .groupBy("key")
        .agg(boundaries.alias("cuts"))
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return every occurrence of a line after the first, matching on its 128-bit digest."""
    digest_cols = ["hash", "check"]
    first_occurrences = (
        lines.groupBy(*digest_cols)
        .agg(F.min("place").alias("source"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = join_skewed(lines, first_occurrences, digest_cols).filter(
        col("place") != col("source")
    )
    return duplicates.select("place", "source", lit(0).alias("distance"))


def _link_columns() -> list[Column]:
    return [
        col("place.line_no"),
        col("source.document.doc_id").alias("source_doc_id"),
        col("source.line_no").alias("source_line_no"),
        col("distance"),
    ]


def _remaining_text(annotations: Column) -> Column:
    """Return ``text`` without the lines listed in ``annotations.removed``."""

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), annotations.removed.line_no
        )
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    deduplicated = transform(array(split("text", "\n")), join_remaining_lines)[0]
    return when(annotations.isNull(), col("text")).otherwise(deduplicated)


def _build_probes(max_edits: int) -> list[list[int]]:
    """Return ``[length_diff, segment, shift]`` probes, starting with the line's own segments.

    Each probe looks for ``segment`` of a line that is ``length_diff`` characters shorter, offset by
    ``shift``. It is enough to consider at most ``segment`` edits before an unchanged segment and
    at most ``max_edits - segment`` after it.
    """
    segments = range(max_edits + 1)
    return [[0, segment, 0] for segment in segments] + [
        [length_diff, segment, shift]
        for length_diff in segments
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
        and (length_diff, shift) != (0, 0)
    ]


class _ProbeTable(dict):
    """Cache of ``(start, end, hash seed)`` probes by line length, the line's own segments first.

    The last segment is anchored to the end of the line, so its position does not depend on the
    length difference.
    """

    def __init__(self, max_edits: int, min_length: int) -> None:
        self._max_edits = max_edits
        self._min_length = min_length

    def __missing__(self, length: int) -> list[tuple[int, int, int]]:
        num_segments, probes = self._max_edits + 1, []
        for length_diff, segment, shift in _build_probes(self._max_edits):
            if (indexed_length := length - length_diff) >= self._min_length:
                rounded = indexed_length - indexed_length % 2 ** max(
                    indexed_length.bit_length() - _LENGTH_BITS, 0
                )
                offset = length - rounded if segment == self._max_edits else shift
                start, end = (
                    rounded * i // num_segments + offset for i in (segment, segment + 1)
                )
                probes.append((start, end, rounded * num_segments + segment))
        return self.setdefault(length, list(dict.fromkeys(probes)))


def _extract_line_signatures(text: bytes, substrings: _ProbeTable) -> list[tuple]:
    """Return a ``_LINES_SCHEMA`` row for each non-blank line, with one key per probe."""
    rows = []
    for line_no, line in enumerate(text.split(b"\n")):
        if not line.strip():
            continue
        utf32 = line.decode(errors="replace").encode("utf-32-le")
        length = len(utf32) // 4
        keys = [
            xxh3_64_intdigest(utf32[4 * start : 4 * end], seed) >> 1
            for start, end, seed in substrings[length]
        ]
        high, low = divmod(xxh3_128_intdigest(line), 2**64)
        rows.append((line_no, high - 2**63, low - 2**63, length, keys))
    return rows


def _verify_candidates(
    rows: pa.Table, max_edits: int, one_suffices: bool
) -> pa.RecordBatch:
    """Check each line's edit distance to earlier lines in its task, prefiltering by sketch."""
    starts, sizes = find_runs(rows["task"].to_numpy())
    task_starts = starts.repeat(sizes)
    sketches = rows["sketch"].to_numpy().view(np.uint64)
    indexed = rows["indexed"].to_numpy()
    lines = [line.decode(errors="replace") for line in rows["line"].to_pylist()]
    matches = []
    for start in range(0, len(lines), _ROWS_PER_STEP):
        later = np.arange(start, min(start + _ROWS_PER_STEP, len(lines)))[:, None]
        earlier = np.arange(task_starts[start], later[-1, 0])
        hamming_distances = np.bitwise_count(sketches[later] ^ sketches[earlier])
        is_candidate = (hamming_distances <= SKETCH_BITS_PER_EDIT * max_edits) & (
            indexed[later] | indexed[earlier]
        )
        is_candidate &= (task_starts[later] <= earlier) & (earlier < later)
        for row in is_candidate.any(axis=1).nonzero()[0].tolist():
            candidate_order = hamming_distances[row, is_candidate[row]].argsort(
                kind="stable"
            )
            for source in earlier[is_candidate[row]][candidate_order]:
                distance = banded_distance(lines[start + row], lines[source], max_edits)
                if distance:
                    matches.append((start + row, source, distance))
                    if one_suffices:
                        break
    duplicates, sources, distances = np.array(matches, np.int32).reshape(-1, 3).T
    locations = rows["place"].combine_chunks()
    return pa.record_batch(
        {
            "place": locations.take(duplicates),
            "source": locations.take(sources),
            "distance": distances,
        }
    )
