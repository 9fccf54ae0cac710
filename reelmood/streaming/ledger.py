"""Incremental counts over mutable records, using per-key state and retractions.

Spark's streaming aggregates do not support retractions. To correct a count, a job must know how an
edited comment was previously counted, so it keeps a few columns per key in a state table and turns
each batch into signed deltas. Their sums are pre-aggregated like any other, so a hot video or
channel causes no skew.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, lit, struct
from pyspark.sql.types import DataType

from reelmood.functions.sentiment import BINARY_COUNT_COLUMNS, signed_counts, sum_counts
from reelmood.operators.records import get_latest_records
from reelmood.runtime.scratch import staged
from reelmood.schemas import BIGINT, STRING, TableSpec, schema_of
from reelmood.sources.keyed_table import KeyedTable
from reelmood.sources.store import Store


class LatestRecordState:
    """Stores the ``record_id`` and ``tracked_cols`` of the latest record seen for each ``key``."""

    def __init__(
        self, store: Store, name: str, key: str, **tracked_cols: DataType
    ) -> None:
        self._store = store
        self._key = key
        self._facts = list(tracked_cols)
        self._spec = TableSpec(
            name, (key,), schema_of(**{key: STRING}, record_id=BIGINT, **tracked_cols)
        )

    def before(self, step: int, only: DataFrame | None = None) -> DataFrame:
        """Return the state before ``step``, optionally filtered to the rows that match ``only``."""
        return self._store.table(self._spec, step).read(only)

    @contextmanager
    def admit(
        self,
        records: DataFrame,
        step: int,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Iterator[DataFrame]:
        """Upsert the latest record per key into the state and yield the updates to a ``with`` block.

        ``transform`` derives the tracked columns after duplicates and stale records are dropped.
        Each record's previous state is in its ``replaced`` column.
        """
        state_struct = struct("record_id", *self._facts).alias("replaced")
        previous_state = self.before(step, only=records.select(self._key)).select(
            self._key, state_struct
        )
        is_newer = col("replaced").isNull() | (
            col("record_id") > col("replaced.record_id")
        )
        new_records = (
            get_latest_records(records, self._key)
            .join(previous_state, self._key, "left")
            .filter(is_newer)
        )
        with staged(self._store.spark, transform(new_records)) as updates:
            self._store.table(self._spec, step).upsert(updates)
            yield updates

    def signed(self, updates: DataFrame) -> DataFrame:
        """Return the key and tracked columns of changed rows, with ``sign`` 1 for new and -1 for old."""
        new = struct(*self._facts)
        old = col("replaced").dropFields("record_id")
        signed_values = explode(create_map(lit(1), new, lit(-1), old)).alias(
            "sign", "facts"
        )
        changes = updates.filter(~new.eqNullSafe(old)).select(self._key, signed_values)
        return changes.filter(col("facts").isNotNull()).select(
            self._key, "facts.*", "sign"
        )


def counts_spec(name: str, **group_cols: DataType) -> TableSpec:
    """Build the spec for a table of comment counts keyed by ``group_cols``."""
    count_cols = dict.fromkeys(BINARY_COUNT_COLUMNS, BIGINT)
    return TableSpec(name, tuple(group_cols), schema_of(**group_cols, **count_cols))


def apply_count_deltas(table: KeyedTable, signed_comments: DataFrame) -> None:
    """Apply signed, labeled comments to a counts table, deleting groups whose total drops to 0."""
    group_cols = table.spec.key
    deltas = (
        signed_comments.dropna(subset=["sentiment_label"])
        .groupBy(*group_cols)
        .agg(*signed_counts())
    )
    current = table.read(only=deltas.select(*group_cols))
    totals = (
        deltas.unionByName(current)
        .groupBy(*group_cols)
        .agg(*sum_counts(*BINARY_COUNT_COLUMNS))
    )
    table.upsert(totals, remove=col("total_comments") == 0)
