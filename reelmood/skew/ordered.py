"""Exact window functions over groups that may be too large for one task.

A standard window sorts each group in a single task. Here, large groups are range-partitioned into
slices of consecutive rows. Windows run within each slice, and a second, small window over slice
totals or boundary rows propagates the results across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id, zeroifnull

from reelmood.runtime.scratch import materialize
from reelmood.runtime.session import get_shuffle_parallelism
from reelmood.skew.keyed import join_skewed

SLICE_COL = "_slice"

MAX_GROUP_ROWS_SETTING = "spark.reelmood.maxGroupRows"
MAX_GROUP_ROWS = 100_000

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null keys, with a total ``order`` within each group.

    Groups in ``whole`` fit in one task. Groups in ``sliced`` have the extra column ``SLICE_COL``,
    whose values increase with the sort order. At least one of the two must be set.
    """

    group: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame | None = None
    sliced: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        dfs = [df.drop(SLICE_COL) for df in (self.whole, self.sliced) if df is not None]
        return reduce(DataFrame.unionByName, dfs)

    def numbered(self, output_col: str) -> "OrderedGroups":
        """Add the 1-based row number within each group as ``output_col``."""

        def increment(df: DataFrame) -> DataFrame:
            return df.withColumn(output_col, col(output_col) + 1)

        return self.with_totals_before(**{output_col: lit(1)})._change(
            increment, increment
        )

    def with_totals_before(self, **exprs: Column) -> "OrderedGroups":
        """Add each named expression's sum over the preceding rows of the group."""

        def apply_whole(df: DataFrame) -> DataFrame:
            return df.withColumns(_exclusive_prefix_sums(exprs, self._window()))

        def apply_sliced(df: DataFrame) -> DataFrame:
            offset_exprs = {f"_carried_{name}": col(name) for name in exprs}
            offsets_df = (
                df.groupBy(*self.group, SLICE_COL)
                .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
                .withColumns(
                    _exclusive_prefix_sums(
                        offset_exprs, Window.partitionBy(*self.group).orderBy(SLICE_COL)
                    )
                )
                .drop(*exprs)
            )
            local_df = df.withColumns(
                _exclusive_prefix_sums(exprs, self._window(SLICE_COL))
            )
            totals = {name: col(name) + col(f"_carried_{name}") for name in exprs}
            joined_df = local_df.join(offsets_df, [*self.group, SLICE_COL])
            return joined_df.withColumns(totals).select(*local_df.columns)

        return self._change(apply_whole, apply_sliced)

    def with_neighbors(
        self, max_offset: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> "OrderedGroups":
        """Add new window columns that lag or lead by at most ``max_offset`` rows."""

        def apply_whole(df: DataFrame) -> DataFrame:
            return df.withColumns(build_columns(self._window()))

        def apply_sliced(df: DataFrame) -> DataFrame:
            window = self._window(SLICE_COL)
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            row_number = F.row_number().over(window)
            boundary_distance = least(
                row_number, count("*").over(full_window) - row_number + 1
            )
            local_df = df.withColumns(
                {**build_columns(window), "_depth": boundary_distance}
            )
            # Recompute rows near a slice boundary. Their neighbors are within 2 * max_offset of it.
            boundary_df = (
                local_df.filter(col("_depth") <= 2 * max_offset)
                .withColumns(build_columns(self._window()))
                .filter(col("_depth") <= max_offset)
            )
            return materialize(
                local_df.filter(col("_depth") > max_offset)
                .unionByName(boundary_df)
                .drop("_depth")
            )

        return self._change(apply_whole, apply_sliced)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.group, *extra_keys).orderBy(*self.order)

    def _change(self, whole_fn: _Transform, sliced_fn: _Transform) -> "OrderedGroups":
        whole_df = None if self.whole is None else whole_fn(self.whole)
        sliced_df = None if self.sliced is None else sliced_fn(self.sliced)
        return replace(self, whole=whole_df, sliced=sliced_df)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per key in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS)))


def order_within_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sized_by: DataFrame | None = None,
) -> OrderedGroups:
    """Order rows within groups, cutting those above ``spark.reelmood.maxGroupRows`` rows.

    Groups are measured in one pass over their keys. ``sized_by`` may name a frame that is cheaper
    to count and has at least as many rows in every group.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    group_sizes = (df if sized_by is None else sized_by).groupBy(*group_by).count()
    hot_keys = group_sizes.filter(col("count") > max_rows).select(*group_by)
    if hot_keys.isEmpty():
        return OrderedGroups(group_by, order_by, whole=df)
    hot_keys = materialize(hot_keys)
    whole_df = join_skewed(df, hot_keys, group_by, "left_anti").select(*df.columns)
    sliced_df = _range_partition(
        join_skewed(df, hot_keys, group_by, "left_semi"), [*group_by, *order_by]
    )
    return OrderedGroups(group_by, order_by, whole_df, sliced_df)


def order_globally(df: DataFrame, order_by: Sequence[Column | str]) -> OrderedGroups:
    """Order an entire DataFrame as a single group."""
    return OrderedGroups([], order_by, sliced=_range_partition(df, order_by))


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range bounds are sampled, so materialize the slices to keep them stable across evaluations.
    partitioned_df = df.repartitionByRange(
        get_shuffle_parallelism(df.sparkSession), *order_by
    )
    return materialize(partitioned_df.withColumn(SLICE_COL, spark_partition_id()))


def _exclusive_prefix_sums(
    exprs: dict[str, Column], window: WindowSpec
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: zeroifnull(F.sum(expr).over(preceding)) for name, expr in exprs.items()
    }
