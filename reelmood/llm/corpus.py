"""Helpers for transforming document tables while preserving their other columns.

A document table has an integer ``doc_id`` and a ``text`` column. Both are nullable, duplicate rows
are allowed, and additional columns may have any name.
"""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from reelmood.runtime.scratch import scratch_scope, materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to binary, treating null as an empty string."""
    return coalesce(col(col_name), lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same or a null ID."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64(utf8_bytes()).alias("hash")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_cols = {column.lower() for column in rows.columns}
    while name in existing_cols:
        name += "_"
    return name


def join_document_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``annotations``, which must have one row per ``document`` key, as a struct column.

    Returns the joined DataFrame and the name of the struct column.
    """
    annotation_col = unique_column_name(docs, "facts")
    struct_df = annotations.select(struct("*").alias(annotation_col))
    return (
        docs.join(struct_df, document_key() == col(annotation_col)["document"], how),
        annotation_col,
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if it exists as an int or bigint column."""
    updated_df = docs.withColumn("text", text)
    if (dtype := dict(docs.dtypes).get("n_chars")) not in ("int", "bigint"):
        return updated_df
    return updated_df.withColumn("n_chars", length("text").cast(dtype))


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and clean up upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def settled(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``build`` to materialize its result and then clean up its intermediate scratch data."""

    @wraps(build)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(settle, build(*args, **kwargs))

    return wrapper
