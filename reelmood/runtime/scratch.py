"""Materialization of intermediate results in the cluster's shared checkpoint folder.

A materialized DataFrame is stored as plain Parquet. This survives executor loss, truncates the
lineage, supports column pruning, and gives the optimizer accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelmood.runtime.folders import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_root_lock = threading.Lock()
_current_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_scratch_root(spark: SparkSession) -> Folder:
    """Return the configured checkpoint folder. Only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    with _root_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        )
        if checkpoint_dir:
            return Folder(spark, checkpoint_dir)
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(
            TemporaryFolder(Folder(spark, tempfile.gettempdir())).path
        )
        return Folder(spark, context.getCheckpointDir())


def resolve_output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the scratch root."""
    return output_dir or f"{get_scratch_root(spark).path}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, kept until the ``scratch_scope`` or application ends."""
    return _write_and_read(rows, _create_scoped_folder(rows.sparkSession))


def materialize_partitioned(rows: DataFrame, *columns: str) -> DataFrame:
    """Like ``materialize``, but partition by ``columns`` to enable partition pruning."""
    folder = _create_scoped_folder(rows.sparkSession)
    rows.write.mode("append").partitionBy(*columns).parquet(folder.path)
    return (
        folder.spark.read.schema(rows.schema).parquet(folder.path).select(rows.columns)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized within a ``with`` block or decorated call when it exits."""
    folders: list[TemporaryFolder] = []
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block, yielding a DataFrame bound to ``spark``."""
    folder = TemporaryFolder(get_scratch_root(spark))
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.remove()


class RollingMaterializer:
    """Materializes each iteration's state, deleting the previous one once the write completes."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, _create_scoped_folder(
            rows.sparkSession
        )
        state = _write_and_read(rows, self._folder)
        if previous_folder is not None:
            previous_folder.remove()
        return state


def _create_scoped_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(get_scratch_root(spark))
    _current_scope.get([]).append(folder)
    return folder


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
