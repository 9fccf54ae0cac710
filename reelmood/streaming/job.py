"""Base class for starting, stopping and resuming streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmood.sources.store import Store

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint are kept in a store, under the job's ``name``.

    Spark replays an uncommitted micro-batch after a restart. A job writes its tables at that
    batch's step, which makes the replay idempotent: see ``KeyedTable``.
    """

    name: str

    def __init__(self, store: Store) -> None:
        self.store = store
        self.spark = store.spark

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the streams before ``foreachBatch``. By default, return the single input as is."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, step: int) -> None:
        """Apply one micro-batch to the job's tables. Steps start at 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last micro-batch."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Run a micro-batch every ``trigger_interval`` or, if unset, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.path}/checkpoints/{self.name}")
            .foreachBatch(lambda batch, batch_id: self.apply(batch, batch_id + 1))
            .trigger(**trigger)
        )
        with _use_state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [name for name in STATE_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
