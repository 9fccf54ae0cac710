"""Deduplication, top-N selection, joins and prefiltering for skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    max_by,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

# Above this limit, the combined top-N candidates from all map tasks could overload one task.
MAX_DIRECT_LIMIT = 64
NUM_SALT_BUCKETS = 256

# With 8 keys per 64-bit word, the Bloom filter has a false positive rate of about 3%. Its bit
# array is capped at 16 MiB; beyond that capacity, the false positive rate rises.
KEYS_PER_WORD = 8
MAX_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key, with the key columns first.

    Map-side partial aggregation means each task shuffles only one row per key.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    sort_key = struct(*order_by) if len(order_by) > 1 else order_by[0]
    return (
        df.groupBy(*keys)
        .agg(max_by(values, sort_key).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    ``order_by`` must define a total order. Spark applies a rank limit in each map task, before the
    shuffle. For a large limit, candidates are first ranked within salt buckets, so the final window
    sees at most ``NUM_SALT_BUCKETS * limit`` rows per group. Salting does not affect the result.
    """

    def take_top_n(candidates: DataFrame, *partition_by: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= limit)

    if limit > MAX_DIRECT_LIMIT:
        salted_df = df.withColumn("_heat", spark_partition_id() % NUM_SALT_BUCKETS)
        df = take_top_n(salted_df, *group_by, "_heat").drop("_heat", rank_col)
    return take_top_n(df, *group_by)


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive query execution can always split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning, so an aggregation on the same key just before or
    after the join silently disables the optimization. Adding the key's hash to the join keys gives
    the join its own partitioning. A ``lookup`` that is small at runtime is still broadcast.
    """
    hash_col = {"_key_hash": F.hash(*keys)}
    joined_df = df.withColumns(hash_col).join(
        lookup.withColumns(hash_col), [*hash_col, *keys], how
    )
    return joined_df.drop(*hash_col)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Filter ``df``, without shuffling it, to the rows that may match a row of ``keys_df``.

    Matching is null-safe and uses all columns of ``keys_df``, which must have the same types in
    ``df``. Only a Bloom filter is broadcast, so an exact match must follow to drop false positives.
    ``key_count`` only sizes the filter; an inaccurate value never causes false negatives.
    """
    num_words = min(key_count // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    bits = (
        expr(f"shiftleft(1L, int((_digest >> {6 * n}) & 63))")
        for n in range(_BITS_PER_KEY)
    )
    bloom_cols = {
        "_word": shiftrightunsigned("_digest", 6 * _BITS_PER_KEY) % num_words,
        "_mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    }

    def with_bloom_cols(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_digest", xxhash64(*keys_df.columns)).withColumns(
            bloom_cols
        )

    bloom = (
        with_bloom_cols(keys_df).groupBy("_word").agg(bit_or("_mask").alias("_bits"))
    )
    may_match = col("_bits").bitwiseAND(col("_mask")) == col("_mask")
    return (
        with_bloom_cols(df)
        .join(broadcast(bloom), "_word")
        .filter(may_match)
        .select(df.columns)
    )
