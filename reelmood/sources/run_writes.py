"""Idempotent upserts in which the highest run ID takes precedence, regardless of arrival order."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmood.schemas import BIGINT, STRING, TableSpec, schema_of
from reelmood.skew.keyed import join_skewed, latest_per_key
from reelmood.sources.store import Store


class RunUpserts:
    """Selects the fetched rows of ``df`` to upsert: the one with the highest ``run_id`` per key.

    The store tracks which ``run_id`` last wrote each key. Rows from that run or an earlier one are
    excluded from ``newest``. ``tiebreak_cols`` break ties within a run. No row may have a
    ``run_id`` lower than ``first_run``.
    """

    def __init__(
        self,
        store: Store,
        spec: TableSpec,
        rows: DataFrame,
        *tiebreak_cols: str,
        first_run: int | None,
    ) -> None:
        self._table = store.table(
            replace(spec, upkeep=schema_of(spec.upkeep, written_by=BIGINT))
        )
        writers_schema = schema_of(**dict.fromkeys(spec.key, STRING), written_by=BIGINT)
        self._writers = store.table(
            TableSpec(f"{spec.name}_writers", spec.key, writers_schema)
        )
        if self._writers.versions.current():
            # For a new run, file statistics let this filter skip the whole table.
            is_recent = col("written_by") >= first_run
            if self._writers.may_hold(is_recent):
                joined = join_skewed(
                    rows, self._writers.read().filter(is_recent), spec.key, "left"
                )
                rows = joined.filter("written_by IS NULL OR written_by < run_id").drop(
                    "written_by"
                )
        self._marks = rows.groupBy(*spec.key).agg(F.max("run_id").alias("written_by"))
        self.newest = latest_per_key(rows, spec.key, ["run_id", *tiebreak_cols])

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` derived from ``newest`` with their run ID, for ``confirm`` to read back."""
        delta_path = self._table.upsert(rows.withColumnRenamed("run_id", "written_by"))
        self._marks = rows.sparkSession.read.schema(self._writers.spec.schema).parquet(
            delta_path
        )

    def confirm(self) -> None:
        """Commit the run ID that wrote each key. Until then, a rerun writes the rows again."""
        self._writers.upsert(self._marks)
