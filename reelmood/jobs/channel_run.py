"""The main job: update the store from channel requests and landed pages, then build a report."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelmood import schemas
from reelmood.functions.sentiment import COUNT_COLUMNS
from reelmood.operators.channels import (
    OK,
    found_channels,
    list_uploads,
    request_status,
    resolve_requests,
)
from reelmood.operators.fetches import Fetches
from reelmood.operators.pages import COMMENT_THREADS, PLAYLIST_ITEMS
from reelmood.operators.records import (
    to_channel_rows,
    to_comment_rows,
    run_range_filter,
    to_video_rows,
)
from reelmood.operators.summaries import report_channels, summarize_channels
from reelmood.runtime.scratch import scratch_scope, materialize
from reelmood.runtime.session import run_concurrently
from reelmood.scoring.scorer import Scorer
from reelmood.settings import DEFAULT_LIMITS, HOST, Limits
from reelmood.skew.keyed import join_skewed
from reelmood.sources.run_writes import RunUpserts
from reelmood.sources.store import Store


class ChannelRun:
    """Resolves channel requests against landed pages and stores the results in steps.

    Intermediate results are computed lazily and cached. Every step is an idempotent upsert of rows
    that depend only on the input, so it can be retried after an interruption. No step overwrites
    data from a later run, provided the caller has confirmed the writes that each step returns.
    """

    def __init__(
        self,
        requests: DataFrame,
        pages: DataFrame,
        limits: Limits = DEFAULT_LIMITS,
        host: str = HOST,
        status_only: bool = False,
    ) -> None:
        """With ``status_only``, comments are only counted and cannot be stored."""
        self._keeps_comments = not status_only
        self._spark = requests.sparkSession
        self._requests = requests
        self._pages = pages.filter(run_range_filter(requests))
        self._limits = limits
        self._host = host

    def store_channels(self, store: Store) -> RunUpserts:
        """Upsert the resolved channels and record each request's resolution."""
        writes = self._writes(store, schemas.CHANNELS, found_channels(self._resolved))
        run_concurrently(
            self._spark,
            lambda: writes.upsert(to_channel_rows(writes.newest, self._host)),
            lambda: store.table(schemas.RESOLUTIONS).upsert(self._resolved),
        )
        return writes

    def store_videos(self, store: Store) -> RunUpserts:
        """Upsert the latest uploads of the resolved channels."""
        writes = self._writes(
            store, schemas.VIDEOS, self._uploads, "item_no", "channel_id"
        )
        writes.upsert(to_video_rows(writes.newest, self._host))
        return writes

    def store_comments(self, store: Store, scorer: Scorer) -> RunUpserts:
        """Score and upsert the uploads' comments, and record each video's fetch outcome.

        Limits and deduplication are applied first, so only comments that will be stored are scored.
        """
        fetch_keys = self._uploads.select(
            "run_id", col("video_id").alias("request_key")
        ).distinct()
        comments = self._threads.items(fetch_keys).withColumnRenamed(
            "request_key", "video_id"
        )
        outcomes = self._threads.outcomes(fetch_keys).withColumnRenamed(
            "request_key", "video_id"
        )
        writes = self._writes(store, schemas.COMMENTS, comments, "item_no", "video_id")
        run_concurrently(
            self._spark,
            lambda: writes.upsert(to_comment_rows(writes.newest, scorer)),
            lambda: store.table(schemas.COMMENT_FETCHES).upsert(outcomes),
        )
        return writes

    def status(self) -> DataFrame:
        """Return one row per request with its outcome."""
        self.read_pages()
        return request_status(
            self._resolved, self._playlists, self._uploads, self._threads
        )

    def read_pages(self) -> None:
        """Precompute the cached intermediate results, running independent ones concurrently."""
        run_concurrently(self._spark, lambda: self._uploads, lambda: self._threads)

    @cached_property
    def first_run(self) -> int | None:
        """The minimum ``run_id`` among the requests, or None if there are no requests."""
        return self._requests.agg(F.min("run_id")).first()[0]

    def _writes(
        self, store: Store, spec: schemas.TableSpec, df: DataFrame, *tiebreakers: str
    ) -> RunUpserts:
        return RunUpserts(store, spec, df, *tiebreakers, first_run=self.first_run)

    @cached_property
    def _resolved(self) -> DataFrame:
        return materialize(resolve_requests(self._requests, self._pages, self._host))

    @cached_property
    def _playlists(self) -> Fetches:
        return Fetches(self._pages, PLAYLIST_ITEMS, self._limits.videos)

    @cached_property
    def _uploads(self) -> DataFrame:
        run_concurrently(self._spark, lambda: self._resolved, lambda: self._playlists)
        return materialize(
            list_uploads(found_channels(self._resolved), self._playlists)
        )

    @cached_property
    def _threads(self) -> Fetches:
        return Fetches(
            self._pages, COMMENT_THREADS, self._limits.comments, self._keeps_comments
        )


@dataclass(frozen=True)
class RunResult:
    """The outputs of a run. The summaries cover the whole store, not only this run.

    ``exports`` maps each table to the stable path of a manifest listing its current CSV files.
    """

    status: DataFrame
    reports: DataFrame
    video_summary: DataFrame
    channel_summary: DataFrame
    exports: dict[str, str]


@scratch_scope()
def run_channels(
    requests: DataFrame,
    pages: DataFrame,
    store_dir: str,
    scorer: Scorer,
    limits: Limits = DEFAULT_LIMITS,
    host: str = HOST,
) -> RunResult:
    """Store the requested channels with their videos and scored comments, then report on them.

    The store is created if needed, and its summary and CSV exports are refreshed at the end. Failed
    channels and videos are recorded without stopping the others. The job is idempotent, even when
    replaying an older run.
    """
    spark = requests.sparkSession
    store = Store(spark, store_dir)
    status_table = store.table(schemas.REQUEST_STATUS)
    run = ChannelRun(requests, pages, limits, host)

    run_concurrently(spark, store.create_tables, run.read_pages, lambda: run.first_run)
    upserts = run_concurrently(
        spark, lambda: run.store_channels(store), lambda: run.store_videos(store)
    )
    upserts.append(run.store_comments(store, scorer))
    metadata_tasks = [
        lambda: status_table.upsert(run.status()),
        *(writes.confirm for writes in upserts),
    ]
    exports, *_ = run_concurrently(spark, store.publish, *metadata_tasks)

    status = status_table.read(only=requests.select("request_id"))
    video_summary = store.summary.read()
    channel_summary = summarize_channels(video_summary)
    reports = _build_request_reports(
        status, report_channels(store.channels.read(), channel_summary)
    )
    return RunResult(status, reports, video_summary, channel_summary, exports)


def _build_request_reports(status: DataFrame, channel_reports: DataFrame) -> DataFrame:
    """Join each request to its channel's counts and report text; both are null on failure."""
    succeeded = col("status") == OK
    return join_skewed(status, channel_reports, ["channel_id"], "left").select(
        "request_id",
        "run_id",
        "status",
        "channel_id",
        *(
            when(succeeded, col(name)).alias(name)
            for name in (*COUNT_COLUMNS, "report")
        ),
    )
