"""Helpers for zero-based, half-open text spans, stored as arrays of ``struct<start, end>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    get,
    ifnull,
    length,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct from start and end offsets."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array. Null input yields an empty array.

    Starts and ends are sorted separately. A merged span ends wherever the next start is greater
    than the current end.
    """

    def merge_sorted(pairs: Column) -> Column:
        opening = F.filter(
            pairs, lambda pair, i: (i == 0) | (pair.start > get(pairs, i - 1).end)
        )
        closing = F.filter(
            pairs, lambda pair, i: ifnull(get(pairs, i + 1).start > pair.end, lit(True))
        )
        return zip_with(opening.start, closing.end, span)

    spans = coalesce(spans, array().cast(SPANS_SCHEMA))
    pairs = zip_with(sort_array(spans.start), sort_array(spans.end), span)
    # Passing the pairs through a lambda computes them once rather than once per element.
    return transform(array(pairs), merge_sorted)[0]


def total_span_length(spans: Column) -> Column:
    """Return the total length of already merged spans."""
    return aggregate(spans, lit(0).cast("long"), lambda acc, x: acc + x.end - x.start)


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each byte span in binary ``data`` with ``replacement``. Spans must be merged."""
    gap_starts = concat(array(lit(0)), spans.end)

    def join_gaps(content: Column) -> Column:
        gap_ends = concat(spans.start, array(length(content)))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )
        return array_join(gaps, replacement).cast("binary")

    return transform(array(data), join_gaps)[0]
