"""Upserts on plain Parquet."""

import posixpath
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, lit, zeroifnull
from pyspark.sql.types import StructType

from reelmood.runtime.folders import Folder
from reelmood.runtime.scratch import materialize
from reelmood.schemas import BIGINT, BOOLEAN, INT, TableSpec, schema_of
from reelmood.skew.keyed import latest_per_key, bloom_prefilter
from reelmood.sources.versions import (
    CHANGES,
    FULL,
    SUCCESS_MARKER_OPTIONS,
    Version,
    VersionLog,
)

# Compact deltas into a new full version once they reach both the minimum count and the size ratio
# to the base, or the maximum count. This keeps reads cheap and rewrites of a large table rare.
MIN_CHANGES_TO_COMPACT = 8
MAX_CHANGES = 256
COMPACTION_RATIO = 0.25

# Parquet skips data by page, so pages are kept small. A lookup of more than MAX_PUSHED_KEYS keys
# would touch much of every file, so it falls back to a full scan.
ROWS_PER_PAGE = 512
MAX_PUSHED_KEYS = 256

# Below this size, shuffling the table is faster than prefiltering it for superseded rows.
MIN_BYTES_TO_SIFT = 8 * 2**20

# Superseded rows are tracked in one bitmap per block of 64 rows. If there could be more bitmaps
# than this, omit the broadcast hint and let Spark choose the join strategy.
MAX_BROADCAST_BLOCKS = 1 << 21

_MAX_INSPECTED_ROWS = 16 * MAX_PUSHED_KEYS
_EMPTY_VERSION = 0
_HASH_COL = "_hash"
_VERSION_COL = "_version"
_TOMBSTONE_COL = "_removed"
_BLOCK_COLS = ["_file", "_block"]


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base version plus deltas.

    An upsert writes only its own rows, so its cost scales with the batch, not the table. Every
    write is atomic. Files are sorted by a hash of the first key column, so a lookup of a few keys
    can push their hashes down to the scan and skip most of the table. A full read of a large table
    shuffles only the keys and positions of the delta rows and of the rows they may supersede.

    A table opened at a ``step`` reads the state before that step and writes at most once for it.
    Batch replays are therefore idempotent for a stream that numbers its steps by batch.
    """

    def __init__(
        self, parent: Folder, spec: TableSpec, step: int | None = None
    ) -> None:
        self.spec = spec
        self.versions = VersionLog(parent / spec.name)
        self.spark = parent.spark
        self._step = step
        self._row_schema = StructType([*spec.schema, *spec.upkeep])
        self._marked_schema = schema_of(
            self._row_schema, **{_VERSION_COL: BIGINT, _TOMBSTONE_COL: BOOLEAN}
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return all rows, or just those that match a row of ``only`` on all its columns."""
        return self.read_for_upkeep(only).drop(*self.spec.upkeep.names)

    def read_for_upkeep(self, only: DataFrame | None = None) -> DataFrame:
        """Return the same rows as ``read``, including the internal ``spec.upkeep`` columns."""
        return self._read(self._step, only)

    def read_shared(self) -> DataFrame:
        """Return all rows for repeated use, finding a large table's superseded rows only once.

        Only their positions are materialized. The result is valid until the ``scratch_scope`` exits.
        """
        return self._read(self._step, None, shared=True).drop(*self.spec.upkeep.names)

    def may_hold(self, condition: Column) -> bool:
        """Check, without a shuffle, whether any row meets ``condition``, including superseded rows."""
        return not self._scan(self._paths(self._step)).filter(condition).isEmpty()

    def revision(self) -> str:
        """Return an ID for the data ``read`` sees. Every write except an empty upsert changes it."""
        for version in reversed(self._versions(self._step)):
            if version.kind == FULL or not self._scan([version.path]).isEmpty():
                return posixpath.basename(version.path)
        return "empty"

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table, empty or from ``df``, if it does not exist."""
        if self.versions.current():
            return
        if df is None:
            path = self.versions.new_path(_EMPTY_VERSION, FULL)
            self.read().write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)
        else:
            self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        if version_number := self._next_number():
            self._write(self._conform(df), version_number, FULL)

    def upsert(self, df: DataFrame, remove: Column | None = None) -> str | None:
        """Upsert ``df``, which must have one row per key.

        Where ``remove`` is true, the key is deleted instead. Returns the path of the delta
        containing just these rows, or None if this step has already been written.
        """
        if version_number := self._next_number():
            is_deleted = lit(False) if remove is None else remove
            metadata_cols = [
                lit(version_number).alias(_VERSION_COL),
                is_deleted.alias(_TOMBSTONE_COL),
            ]
            path = self._write(
                self._conform(df, *metadata_cols), version_number, CHANGES
            )
            if version_number > MIN_CHANGES_TO_COMPACT and self._needs_compaction():
                self.compact()
            return path
        return None

    def replace_part(self, filter_df: DataFrame, df: DataFrame) -> None:
        """Replace all stored rows that match a row of ``filter_df`` with ``df``."""
        existing_keys = self.read(only=filter_df).select(
            *self.spec.key, lit(False).alias("_kept")
        )
        combined = df.withColumn("_kept", lit(True)).unionByName(
            existing_keys, allowMissingColumns=True
        )
        self.upsert(
            latest_per_key(combined, self.spec.key, ["_kept"]), remove=~col("_kept")
        )

    def compact(self) -> None:
        """Compact all deltas into a full version, range-partitioned by key hash."""
        df = self._read(None, None).repartitionByRange(self._hash())
        self._write(df, self.versions.last_number(), FULL)

    def _read(
        self, before: int | None, only: DataFrame | None, shared: bool = False
    ) -> DataFrame:
        paths = self._paths(before)
        is_full_merge = only is None and len(paths) > 1
        if is_full_merge and Folder(self.spark, paths[0]).size() >= MIN_BYTES_TO_SIFT:
            df = self._merge_in_place(paths, shared)
        else:
            df = self._merge(paths, only)
        return df.filter(f"{_TOMBSTONE_COL} IS NOT TRUE").drop(
            _VERSION_COL, _TOMBSTONE_COL
        )

    def _merge(self, paths: list[str], only: DataFrame | None) -> DataFrame:
        def apply_filter(df: DataFrame) -> DataFrame:
            return (
                df
                if only is None
                else _null_safe_filter_join(df, only.distinct(), "left_semi")
            )

        hash_predicate = self._near_keys(only) if paths else "true"
        # An update can make a row stop matching the filter, unless it uses only key columns.
        is_key_filter = only is None or set(only.columns) <= set(self.spec.key)
        if is_key_filter and len(paths) > 2:
            # Multiple deltas need deduplicating anyway, so resolve the base rows in the same pass.
            return self._newest(apply_filter(self._scan(paths, hash_predicate)))
        df = apply_filter(self._scan(paths[:1], hash_predicate))
        if len(paths) > 1:
            deltas = self._scan(paths[1:], hash_predicate)
            deltas = apply_filter(deltas) if is_key_filter else deltas
            unchanged = _null_safe_filter_join(
                df, deltas.select(*self.spec.key), "left_anti"
            )
            latest = deltas if len(paths) == 2 else self._newest(deltas)
            df = unchanged.unionByName(
                latest if is_key_filter else apply_filter(latest)
            )
        return df

    def _merge_in_place(self, paths: list[str], shared: bool) -> DataFrame:
        """Identify superseded rows by key alone, then filter them out of a scan by row position."""
        base, deltas, all_rows = (
            _with_row_position(self._scan(subset))
            for subset in (paths[:1], paths[1:], paths)
        )
        delta_row_count = deltas.count()
        candidates = deltas.unionByName(
            bloom_prefilter(base, deltas.select(*self.spec.key), delta_row_count)
        )
        max_version = F.max(_VERSION_COL).over(Window.partitionBy(*self.spec.key))
        superseded = candidates.withColumn("_last", max_version).filter(
            f"zeroifnull({_VERSION_COL}) < _last"
        )
        bitmaps = superseded.groupBy(*_BLOCK_COLS).agg(
            bit_or("_bit").alias("_replaced")
        )
        if shared:
            bitmaps = materialize(bitmaps)
        if (
            delta_row_count <= MAX_BROADCAST_BLOCKS
            or all_rows.count() <= 64 * MAX_BROADCAST_BLOCKS
        ):
            bitmaps = broadcast(bitmaps)
        latest = all_rows.join(bitmaps, _BLOCK_COLS, "left").filter(
            "(zeroifnull(_replaced) & _bit) = 0"
        )
        return latest.select(self._marked_schema.names)

    def _paths(self, before: int | None) -> list[str]:
        return [version.path for version in self._versions(before)]

    def _versions(self, before: int | None) -> list[Version]:
        versions = self.versions.current(before)
        return [version for version in versions if version.number != _EMPTY_VERSION]

    def _newest(self, df: DataFrame) -> DataFrame:
        # A key has at most one row per version, so window partitions stay small. The hash is cheap
        # to sort by, and stops a downstream aggregation on the key from sharing these tasks' memory.
        version = zeroifnull(_VERSION_COL)
        max_version = F.max(version).over(
            Window.partitionBy(self._hash(), *self.spec.key)
        )
        return (
            df.withColumn("_last", max_version)
            .filter(version == col("_last"))
            .drop("_last")
        )

    def _near_keys(self, only: DataFrame | None) -> str:
        """Build a SQL pushdown predicate on the stored hash that keeps all rows matching ``only``."""
        if only is None or self.spec.key[0] not in only.columns:
            return "true"
        rows = only.select(self._hash()).take(_MAX_INSPECTED_ROWS + 1)
        hashes = sorted({value for (value,) in rows})
        if len(rows) > _MAX_INSPECTED_ROWS or len(hashes) > MAX_PUSHED_KEYS:
            return "true"
        return _build_balanced_or(
            [f"{_HASH_COL} IS NULL", *(f"{_HASH_COL} = {value}" for value in hashes)]
        )

    def _hash(self) -> Column:
        key_field = self.spec.schema[self.spec.key[0]]
        return F.hash(col(key_field.name).cast(key_field.dataType))

    def _scan(self, paths: list[str], condition: str = "true") -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self._marked_schema).limit(0)
        reader = self.spark.read.schema(
            schema_of(self._marked_schema, **{_HASH_COL: INT})
        )
        return reader.parquet(*paths).filter(condition).drop(_HASH_COL)

    def _next_number(self) -> int | None:
        last_version = self.versions.last_number()
        if self._step is None:
            return last_version + 1
        if self._step < last_version:
            raise ValueError(
                f"{self.spec.name} is past step {self._step}; was a checkpoint lost?"
            )
        return self._step if self._step > last_version else None

    def _conform(self, df: DataFrame, *metadata_cols: Column) -> DataFrame:
        schema = self._marked_schema if metadata_cols else self._row_schema
        return df.select(*self._row_schema.names, *metadata_cols).to(schema)

    def _write(self, df: DataFrame, version_number: int, kind: str) -> str:
        path = self.versions.new_path(version_number, kind)
        sorted_df = df.withColumn(_HASH_COL, self._hash()).sortWithinPartitions(
            _HASH_COL
        )
        writer = sorted_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(path)
        return path

    def _needs_compaction(self) -> bool:
        paths = self._paths(None)
        delta_count = len(paths) - 1
        if delta_count < MIN_CHANGES_TO_COMPACT:
            return False
        base_bytes, *delta_bytes = (Folder(self.spark, path).size() for path in paths)
        return (
            delta_count >= MAX_CHANGES
            or sum(delta_bytes) >= COMPACTION_RATIO * base_bytes
        )


class Snapshot:
    """Memoizes a table's revision and read. The table must not be written to while this is in use."""

    def __init__(self, table: KeyedTable) -> None:
        self.spec = table.spec
        self.revision = cache(table.revision)
        self.read = cache(table.read_shared)


def _with_row_position(scan_df: DataFrame) -> DataFrame:
    """Add row position columns: ``_file``, the 64-row ``_block``, and the ``_bit`` within it."""
    return scan_df.selectExpr(
        "*",
        "xxhash64(_metadata.file_name) AS _file",
        "_metadata.row_index div 64 AS _block",
        "shiftleft(1L, int(_metadata.row_index % 64)) AS _bit",
    )


def _build_balanced_or(conditions: list[str]) -> str:
    """Build a balanced OR tree. A long IN list would be pushed to Parquet only as a min/max range."""
    if len(conditions) == 1:
        return conditions[0]
    mid = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:mid])} OR {_build_balanced_or(conditions[mid:])})"


def _null_safe_filter_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``."""
    key_cols = keys.columns
    join_conditions = [col(name).eqNullSafe(col(f"_other_{name}")) for name in key_cols]
    return df.join(
        keys.toDF(*(f"_other_{name}" for name in key_cols)), join_conditions, how
    )
