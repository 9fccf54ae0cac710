"""Shared setup helpers for queries."""

from pyspark.sql import SparkSession

from reelmood.runtime.scratch import resolve_output_path
from reelmood.scoring.lexicon import Lexicon
from reelmood.sources.inputs import read_input
from reelmood.sources.store import Store


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the lexicon-based scorer from a data directory."""
    return Lexicon(read_input(spark, data_dir, "sentiment_lexicon"))


def open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, *table_names: str
) -> Store:
    """Open the store in ``output_dir``, seeding any missing ``table_names`` from ``data_dir``."""
    store = Store(spark, resolve_output_path(spark, output_dir))
    store.seed(
        **{name: read_input(spark, data_dir, f"stored_{name}") for name in table_names}
    )
    return store
