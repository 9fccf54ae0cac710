"""Streaming jobs that ingest comments from raw API pages or from a stream of records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    transform,
    when,
)

from reelmood import schemas
from reelmood.operators.pages import (
    COMMENT_THREADS,
    deduplicate_pages,
    explode_page_items,
    parse_pages,
)
from reelmood.operators.records import to_comment_rows, get_null_key_records
from reelmood.runtime.scratch import staged
from reelmood.runtime.session import run_concurrently
from reelmood.schemas import BIGINT, INT, TableSpec, schema_of
from reelmood.scoring.scorer import Scorer
from reelmood.sources.store import Store
from reelmood.streaming.job import StreamJob
from reelmood.streaming.ledger import LatestRecordState

PAGE_COMMENTS = TableSpec(
    "page_comments",
    ("run_id", "video_id", "page_no", "page_item_no"),
    schema_of(schemas.COMMENTS.schema, run_id=BIGINT, page_no=INT, page_item_no=INT),
)
# A null ``page_item_no`` marks the page-level row, which is the only one that stores the body.
PAGE_ERRORS = TableSpec(
    "page_faults",
    (*schemas.PAGE_KEY, "page_item_no"),
    schema_of(schemas.QUARANTINED_PAGES.schema, page_item_no=INT),
)


class PageIngest(StreamJob):
    """Flattens and scores comment pages, and quarantines invalid pages and incomplete items.

    Both tables are keyed by page and item position, so a late duplicate of a page just rewrites
    the same rows and the job needs no state.
    """

    name = "page_ingest"

    def __init__(self, store: Store, scorer: Scorer) -> None:
        super().__init__(store)
        self._scorer = scorer

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return super().prepare(*streams).filter(col("resource") == COMMENT_THREADS.name)

    def apply(self, batch: DataFrame, step: int) -> None:
        is_invalid = col("verdict") != "ok"
        pages = parse_pages(deduplicate_pages(batch), COMMENT_THREADS)
        pruned = pages.withColumn("body", when(is_invalid, col("body")))
        with staged(self.spark, pruned) as parsed:
            video_id = col("request_key").alias("video_id")
            items = explode_page_items(
                parsed, COMMENT_THREADS, "run_id", video_id, "page_no"
            )
            comments = to_comment_rows(items, self._scorer)
            errors = _extract_page_errors(parsed.filter(is_invalid))
            run_concurrently(
                self.spark,
                lambda: self.store.table(PAGE_COMMENTS, step).upsert(comments),
                lambda: self.store.table(PAGE_ERRORS, step).upsert(errors),
            )

    def read(self) -> DataFrame:
        return self.store.table(PAGE_COMMENTS).read()


class CommentUpsert(StreamJob):
    """Upserts a stream of records into the store's comment table, ignoring stale records."""

    name = "comment_upsert"

    def __init__(self, store: Store, scorer: Scorer) -> None:
        super().__init__(store)
        self._scorer = scorer
        self._ledger = LatestRecordState(store, f"{self.name}_ledger", "comment_id")

    def apply(self, batch: DataFrame, step: int) -> None:
        # These two tables are shared with batch jobs, so they are opened without a step. A replayed
        # batch accepts the same records, and upserting them again is idempotent.
        def upsert_comments() -> None:
            with self._ledger.admit(batch, step, self._as_rows) as updates:
                self.store.comments.upsert(updates)

        def reject_null_keys() -> None:
            self.store.table(schemas.REJECTED_COMMENTS).upsert(
                get_null_key_records(batch, "comment_id")
            )

        run_concurrently(self.spark, upsert_comments, reject_null_keys)

    def read(self) -> DataFrame:
        return self.store.comments.read()

    def _as_rows(self, records: DataFrame) -> DataFrame:
        return to_comment_rows(records, self._scorer)


def _extract_page_errors(pages: DataFrame) -> DataFrame:
    null_positions = transform(
        "items", lambda item, index: when(item.isNull(), index + 1)
    )
    page_sentinel = array(lit(None).cast("int"))
    positions = concat(page_sentinel, coalesce(array_compact(null_positions), array()))
    errors = pages.withColumn("page_item_no", explode(positions))
    return errors.withColumn("body", when(col("page_item_no").isNull(), col("body")))
