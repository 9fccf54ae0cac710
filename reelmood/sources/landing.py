"""Append-only landing table for raw API responses."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.runtime.folders import Folder
from reelmood.schemas import PAGES
from reelmood.sources.service import RESPONSES


class LandingTable:
    """Stores responses and errors as Parquet, partitioned by resource."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()

    def read(self) -> DataFrame:
        """Return all pages written so far."""
        return (
            self._spark.read.schema(PAGES)
            .parquet(self._folder.path)
            .select(*PAGES.names)
        )

    def has_pages(self, resource: str) -> bool:
        """Return whether a partition exists for this resource."""
        return self._folder.holds(f"resource={resource}")

    def append(self, resource: str, responses: DataFrame) -> None:
        """Append responses to the resource's partition."""
        path = (self._folder / f"resource={resource}").path
        responses.select(*RESPONSES.names).write.mode("append").parquet(path)
