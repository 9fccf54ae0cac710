"""Helpers for running Python functions on Arrow batches in Spark tasks, plus shared NumPy utilities."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmood.runtime.session import register_pickle_by_value, get_shuffle_parallelism

# Convert results to Arrow in chunks of this many rows to limit the number of live Python objects.
_ROWS_PER_CONVERSION = 256


def map_text_column(
    func: Callable[[bytes], Any], return_type: str, text_col: Column
) -> Column:
    """Apply ``func`` to each value of a non-null binary column. ``return_type`` is a DDL string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(values: pa.Array) -> pa.Array:
        result_chunks = [pa.array([], arrow_type)]
        for start in range(0, len(values), _ROWS_PER_CONVERSION):
            chunk = values.slice(start, _ROWS_PER_CONVERSION).to_pylist()
            result_chunks.append(pa.array([func(text) for text in chunk], arrow_type))
        return pa.concat_arrays(result_chunks)

    register_pickle_by_value()
    # The UDF is deterministic, but is marked otherwise so Spark does not re-evaluate it for a filter.
    return arrow_udf(map_batch, spark_type).asNondeterministic()(text_col)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    rows_per_call: int,
    order: list[str] | None = None,
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete groups, amortizing call overhead for small groups.

    ``key`` must be a non-null integer column. Each table has about ``rows_per_call`` rows sorted by
    ``order``, which must keep groups contiguous. The caller is responsible for bounding group size.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, _rebatch_by_group(batches, key, rows_per_call))

    register_pickle_by_value()
    partitioned_df = df.repartition(get_shuffle_parallelism(df.sparkSession), key)
    return partitioned_df.sortWithinPartitions(*(order or [key])).mapInArrow(
        map_partition, schema
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return offsets + np.arange(len(offsets))


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        group_starts, _ = find_runs(table[key].to_numpy())
        offset = 0
        while (split_idx := np.searchsorted(group_starts, offset + target_rows)) < len(
            group_starts
        ):
            yield table.slice(offset, group_starts[split_idx] - offset)
            offset = group_starts[split_idx]
        buffered = table.slice(offset).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
