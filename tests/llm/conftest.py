"""Fixtures for building small document DataFrames."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.texts import CLASHING_NAMES


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[[Sequence[tuple]], DataFrame]:
    """Build DataFrames from (id, text) pairs, adding columns that collide with internal names."""

    def make_documents(rows: Sequence[tuple[int | None, str | None]]) -> DataFrame:
        texts = [text for _, text in rows]
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.nulls(len(rows), pa.string()),
            "n_chars": pa.array(
                [None if t is None else len(t) for t in texts], pa.int64()
            ),
        }
        extra_columns = {
            name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_NAMES
        }
        return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)

    return make_documents
