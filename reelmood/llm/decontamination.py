"""Detect benchmark contamination in training documents using one FM-index per training shard.

Each task indexes its documents one shard at a time and searches the index for every benchmark
window, so training text is never shuffled. The benchmark is broadcast in blocks of bounded size.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    floor,
    length,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelmood.llm.batches import concat_ranges, find_runs
from reelmood.llm.corpus import (
    document_key,
    settle,
    utf8_bytes,
    join_document_annotations,
    replace_text,
)
from reelmood.llm.fm_index import FmIndex
from reelmood.llm.spans import (
    SPANS_SCHEMA,
    total_span_length,
    replace_spans,
    merge_spans,
)
from reelmood.runtime.session import register_pickle_by_value
from reelmood.skew.keyed import join_skewed
from reelmood.skew.ordered import order_globally

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
# Encodes both the end of a document and any word outside the benchmark vocabulary.
_SEPARATOR_SYMBOL = 1
_HITS_SCHEMA = (
    "document struct<doc_id:long,hash:long>, n_words long,"
    f" words {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, item_ids array<string>"
)
_ARROW_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


@dataclass(frozen=True)
class Decontamination:
    """Flags document words covered by a ``window``-word n-gram from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window`` yields one window, and an item with no words yields none. A document is
    contaminated if at least one word, and at least ``min_percent`` percent of its words, match.

    Texts are never truncated, and a null text has no words. Duplicate rows get identical results,
    and a null ``doc_id`` is treated like any other ID. Items with a null ``item_id`` still match
    but are not listed, and duplicate item IDs are listed once. An empty benchmark matches nothing,
    and an empty corpus returns no rows. Each index covers about ``shard_bytes`` of training text,
    and each broadcast holds up to ``block_bytes`` of benchmark text plus one item. Neither setting
    affects the result.
    """

    window: int = 13
    min_percent: int = 5
    shard_bytes: int = 2 << 20
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.window, self.shard_bytes, self.block_bytes) < 1:
            raise ValueError("window, shard_bytes and block_bytes must be positive")

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return a contamination report with one row per input row.

        The columns are ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and
        ``contaminated``. Item IDs are sorted strings. Spans are the byte ranges to remove: each run
        of matched words plus its trailing punctuation. Additional input columns are ignored.
        """
        return self._findings(docs, benchmark).select(
            "document.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated rows and return the rest unchanged."""
        contaminated_df = (
            self._findings(docs, benchmark).filter("contaminated").select("document")
        )
        return join_document_annotations(
            docs, settle(contaminated_df.distinct()), "left_anti"
        )[0]

    def remove_spans(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Remove matched spans from the text, preserving all rows and columns."""
        hits_df = (
            self._findings(docs, benchmark)
            .filter(col("n_hit") > 0)
            .select("document", "spans")
        )
        annotated_df, annotation_col = join_document_annotations(
            docs, settle(hits_df.distinct())
        )
        cleaned_text = replace_spans(utf8_bytes(), col(annotation_col).spans).cast(
            "string"
        )
        text = when(col(annotation_col).isNull(), col("text")).otherwise(cleaned_text)
        return replace_text(annotated_df, text).drop(annotation_col)

    def _findings(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``document`` key and its hits merged across all benchmark blocks."""
        texts_df = docs.select(
            document_key().alias("document"), utf8_bytes().alias("text")
        )
        register_pickle_by_value()
        pass_dfs = []
        for block in self._blocks(benchmark):
            broadcast_block = docs.sparkSession.sparkContext.broadcast(block)
            search = partial(
                _search_batches,
                block=broadcast_block,
                window=self.window,
                shard=self.shard_bytes,
            )
            hits_df = texts_df.mapInArrow(search, _HITS_SCHEMA)
            # The first pass keeps every row, so later passes only need the rows with hits.
            pass_dfs.append(
                settle(hits_df.filter(size("words") > 0) if pass_dfs else hits_df)
            )
            broadcast_block.unpersist()
        n_hit = col("n_hit")
        return (
            _merge_pass_hits(*pass_dfs)
            .withColumns(
                {
                    "n_hit": total_span_length(merge_spans(col("words"))),
                    "spans": merge_spans(col("spans")),
                    "item_ids": sort_array(array_distinct("item_ids")),
                }
            )
            .withColumn(
                "contaminated",
                (n_hit > 0) & (100 * n_hit >= self.min_percent * col("n_words")),
            )
        )

    def _blocks(self, benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
        """Yield blocks of ``(item_id, text)`` pairs. At least one block is always yielded."""
        items_df = benchmark.select(
            col("item_id").cast("string"), utf8_bytes().alias("text")
        )
        ordered_items = order_globally(items_df.distinct(), ["item_id", "text"])
        item_bytes = length("text") + zeroifnull(octet_length("item_id"))
        block_id_col = floor(col("bytes_before") / self.block_bytes)
        items_df = settle(
            ordered_items.with_totals_before(bytes_before=item_bytes).rows
        )
        max_block_id = items_df.agg(zeroifnull(F.max(block_id_col))).first()[0]
        for block_id in range(max_block_id + 1):
            rows = items_df.filter(block_id_col == block_id).collect()
            if rows or block_id == 0:
                yield [(row.item_id, bytes(row.text)) for row in rows]


def _merge_pass_hits(first_pass: DataFrame, *later_passes: DataFrame) -> DataFrame:
    """Append each document's hits from later passes to its array columns from the first pass."""
    if not later_passes:
        return first_pass
    array_cols = ("words", "spans", "item_ids")
    collected_hits = struct(
        *(flatten(collect_set(name)).alias(name) for name in array_cols)
    )
    later_hits_df = (
        reduce(DataFrame.union, later_passes)
        .groupBy("document")
        .agg(collected_hits.alias("more"))
    )
    merged_cols = {
        name: coalesce(concat(name, col("more")[name]), name) for name in array_cols
    }
    return (
        join_skewed(first_pass, later_hits_df, ["document"], "left")
        .withColumns(merged_cols)
        .drop("more")
    )


class _BenchmarkWindows:
    """Sliding windows over a block of benchmark items, stored as slices of one word-symbol array."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        self.item_ids = [item_id for item_id, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        symbols = []
        word_counts = np.zeros(len(items), np.int64)
        for item_idx, (_, text) in enumerate(items):
            words = text.translate(_NORMALIZATION_TABLE).split()
            symbols += (
                self.vocabulary.setdefault(word, self.alphabet) for word in words
            )
            word_counts[item_idx] = len(words)
        window_lengths = np.minimum(word_counts, window)
        window_counts = np.where(word_counts > 0, word_counts - window_lengths + 1, 0)
        self.symbols = np.array(symbols, np.int32)
        self.starts = concat_ranges(word_counts.cumsum() - word_counts, window_counts)
        self.lengths = window_lengths.repeat(window_counts)
        self.items = np.arange(len(items)).repeat(window_counts)

    @property
    def alphabet(self) -> int:
        """The alphabet size, which is also the next unused symbol."""
        return len(self.vocabulary) + _SEPARATOR_SYMBOL + 1

    def encode(self, text: bytes) -> np.ndarray:
        """Encode a document as one symbol per word, followed by a separator."""
        words = [*text.translate(_NORMALIZATION_TABLE).split(), b""]
        return np.fromiter(
            map(self.vocabulary.get, words, repeat(_SEPARATOR_SYMBOL)),
            np.int32,
            len(words),
        )


def _search_batches(
    batches: Iterable[pa.RecordBatch], block: Broadcast, window: int, shard: int
) -> Iterator[pa.RecordBatch]:
    windows = _BenchmarkWindows(block.value, window)
    for batch in batches:
        shard_ids = pc.binary_length(batch["text"]).to_numpy().cumsum() // shard
        for start, count in zip(*find_runs(shard_ids), strict=True):
            yield _search_shard(batch.slice(start, count), windows)


def _search_shard(shard: pa.RecordBatch, windows: _BenchmarkWindows) -> pa.RecordBatch:
    texts = shard["text"].to_pylist()
    encoded_docs = [windows.encode(text) for text in texts]
    doc_lengths = np.fromiter(map(len, encoded_docs), np.int64)
    symbols = np.concatenate(encoded_docs)
    doc_starts = doc_lengths.cumsum() - doc_lengths
    # Windows never contain a separator, so consecutive separators can be collapsed in the index.
    indexed_positions = (
        (symbols != _SEPARATOR_SYMBOL) | (np.roll(symbols, 1) != _SEPARATOR_SYMBOL)
    ).nonzero()[0]
    index = FmIndex(symbols[indexed_positions], windows.alphabet)

    first_rows, counts = index.search(windows.symbols, windows.starts, windows.lengths)
    matched_windows = counts.nonzero()[0]
    # Identical windows match the same index rows. Deduplicate them into phrases to locate each once.
    (first_rows, counts, lengths), phrase_by_window = np.unique(
        np.stack([first_rows, counts, windows.lengths])[:, matched_windows],
        axis=1,
        return_inverse=True,
    )
    hit_starts = indexed_positions[index.locate(concat_ranges(first_rows, counts))]
    phrase_by_hit = np.arange(len(first_rows)).repeat(counts)

    coverage_deltas = np.bincount(hit_starts, minlength=len(symbols))
    coverage_deltas -= np.bincount(
        hit_starts + lengths[phrase_by_hit], minlength=len(symbols)
    )
    hit_mask = coverage_deltas.cumsum() > 0

    item_ids_by_phrase = [set() for _ in first_rows]
    for phrase_idx, item_idx in zip(
        phrase_by_window.tolist(), windows.items[matched_windows].tolist(), strict=True
    ):
        item_ids_by_phrase[phrase_idx].add(windows.item_ids[item_idx])
    item_ids_by_doc = [set() for _ in texts]
    doc_by_hit = np.searchsorted(doc_starts, hit_starts, "right") - 1
    for packed_pair in np.unique(doc_by_hit << 32 | phrase_by_hit).tolist():
        item_ids_by_doc[packed_pair >> 32] |= item_ids_by_phrase[
            packed_pair & 0xFFFFFFFF
        ]

    word_spans = [[] for _ in texts]
    byte_spans = [[] for _ in texts]
    for i in np.unique(doc_by_hit).tolist():
        word_spans[i], byte_spans[i] = _hit_spans(
            texts[i], hit_mask[doc_starts[i] : doc_starts[i] + doc_lengths[i]]
        )
    return pa.record_batch(
        {
            "document": shard["document"],
            "n_words": doc_lengths - 1,
            "words": pa.array(word_spans, _ARROW_SPANS),
            "spans": pa.array(byte_spans, _ARROW_SPANS),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in item_ids_by_doc], pa.list_(pa.utf8())
            ),
        }
    )


def _hit_spans(text: bytes, hit_mask: np.ndarray) -> list[list[tuple[int, int]]]:
    """Return the spans of consecutive matched words as word offsets and as byte offsets."""
    in_word = (
        np.frombuffer(b" " + text.translate(_NORMALIZATION_TABLE), np.uint8) != 0x20
    )
    word_starts = np.append((in_word[1:] > in_word[:-1]).nonzero()[0], len(text))
    word_spans = np.diff(hit_mask, prepend=False).nonzero()[0].reshape(-1, 2)
    return [
        list(map(tuple, spans.tolist()))
        for spans in (word_spans, word_starts[word_spans])
    ]
