"""Retry failed comment fetches without re-listing channel uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from reelmood import schemas
from reelmood.functions.sentiment import COUNT_COLUMNS
from reelmood.jobs.collector import Collector
from reelmood.jobs.maintenance import upsert_and_summarize
from reelmood.operators.fetches import Fetches, fetches_to_retry
from reelmood.operators.pages import COMMENT_THREADS
from reelmood.operators.records import to_comment_rows
from reelmood.runtime.scratch import scratch_scope, materialize
from reelmood.scoring.scorer import Scorer
from reelmood.settings import MAX_COMMENTS
from reelmood.sources.run_writes import RunUpserts
from reelmood.sources.store import Store


class CommentRetries:
    """Retries videos whose latest comment fetch failed, once per new run until each succeeds.

    Failures are read from the store's fetch log unless ``outcomes`` is provided.
    The store's summary must be up to date, and each run keeps it up to date.
    """

    def __init__(self, store: Store, outcomes: DataFrame | None = None) -> None:
        self._store = store
        self._log = store.table(schemas.COMMENT_FETCHES)
        if outcomes is None:
            outcomes = self._log.read().withColumnRenamed("video_id", "request_key")
        failed_df = fetches_to_retry(outcomes).withColumnRenamed(
            "request_key", "video_id"
        )
        self._failed = materialize(failed_df.select("video_id", "last_run_id"))

    @scratch_scope()
    def run(
        self,
        run_id: int,
        collector: Collector,
        scorer: Scorer,
        limit: int | None = MAX_COMMENTS,
    ) -> None:
        """Retry videos that have not yet recovered and upsert the comments from successful fetches.

        Outcomes are logged last, so an interrupted run can be rerun and rerunning a completed one
        is a no-op.
        """
        skip_df = self._attempts().filter(
            col("cause").isNull() | (col("run_id") >= run_id)
        )
        pending_df = materialize(
            self._failed.filter(col("last_run_id") < run_id)
            .join(skip_df, "video_id", "left_anti")
            .select(lit(run_id).cast(schemas.BIGINT), "video_id")
            .toDF(*schemas.FETCH_KEY)
        )
        if pending_df.isEmpty():
            return
        thread_fetches = Fetches(
            collector.fetch(pending_df, COMMENT_THREADS, limit), COMMENT_THREADS, limit
        )
        fetched_df = thread_fetches.items(pending_df).withColumnRenamed(
            "request_key", "video_id"
        )
        upserts = RunUpserts(
            self._store,
            schemas.COMMENTS,
            fetched_df,
            "item_no",
            "video_id",
            first_run=run_id,
        )
        upsert_and_summarize(self._store, to_comment_rows(upserts.newest, scorer))
        upserts.confirm()
        self._log.upsert(
            thread_fetches.outcomes(pending_df).withColumnRenamed(
                "request_key", "video_id"
            )
        )

    def report(self) -> DataFrame:
        """Return each video's retry statistics, recovery run ID (if any) and current summary."""
        attempts_by_video = self._attempts().groupBy("video_id")
        retry_stats_df = attempts_by_video.agg(
            count("*").cast("int").alias("attempts"),
            F.min(when(col("cause").isNull(), col("run_id"))).alias("recovered_run_id"),
            F.sum("items_taken").alias("comments_fetched"),
        )
        video_ids_df = self._failed.select("video_id")
        summary_df = self._store.summary.read().select(
            "video_id", *COUNT_COLUMNS, "avg_sentiment_score"
        )
        report_df = video_ids_df.join(retry_stats_df, "video_id", "left").join(
            summary_df, "video_id", "left"
        )
        return report_df.fillna(0, ["attempts", "comments_fetched", *COUNT_COLUMNS])

    def _attempts(self) -> DataFrame:
        return (
            self._log.read()
            .join(self._failed, "video_id")
            .filter("run_id > last_run_id")
        )
