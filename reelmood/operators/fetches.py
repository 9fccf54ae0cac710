"""Paginate over landed fetches as an API client would: from page 1, by page token, up to a limit.

Pagination is resolved without looping over fetches. A page is reachable if every preceding page
links to the next and those pages contain fewer items than the limit. Both conditions are
evaluated with running totals over the page metadata.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from reelmood.operators.pages import (
    Resource,
    is_error_or_malformed,
    explode_page_items,
    filter_by_resource,
    parse_pages,
)
from reelmood.runtime.scratch import materialize
from reelmood.schemas import BIGINT, FETCH_KEY, PAGE_KEY, STRING
from reelmood.skew.keyed import join_skewed
from reelmood.skew.ordered import order_within_groups

# Pagination state of a fetch: the next page to request, its token, and the item count so far.
CURSOR_COLUMNS = (*FETCH_KEY, "page_no", "page_token", "received")

_PAGE_METADATA_COLUMNS = (
    *FETCH_KEY,
    "page_no",
    "error",
    "item_count",
    "first_incomplete",
    "next_token",
)


def can_fetch_next_page(stop_at_incomplete: bool = True) -> Column:
    """Return whether a parsed page has a next-page token and, by default, no incomplete items."""
    has_token = col("next_token").isNotNull()
    return (
        has_token & col("first_incomplete").isNull()
        if stop_at_incomplete
        else has_token
    )


def is_below_limit(item_count: Column, limit: int | None) -> Column:
    """Return whether ``item_count`` is below ``limit``. A limit of None means unlimited."""
    return lit(True) if limit is None else item_count < limit


@dataclass(frozen=True)
class PaginationPolicy:
    """Stop conditions for paginating a resource: the last page, a broken page or an item ``budget``.

    By default a fetch also stops at an incomplete item, since a run would discard the fetch there.
    """

    resource: Resource
    budget: int | None = None
    stop_at_incomplete: bool = True

    @property
    def page_size(self) -> int:
        """The number of items requested per page."""
        max_page_size = self.resource.max_page_size
        return max_page_size if self.budget is None else min(self.budget, max_page_size)

    def start(self, fetch_keys: DataFrame) -> DataFrame:
        """Return a page 1 cursor (``CURSOR_COLUMNS``) per distinct fetch, unless the budget is 0."""
        first_page = lit(1), lit(None).cast(STRING), lit(0).cast(BIGINT)
        cursors = (
            fetch_keys.select(*FETCH_KEY)
            .distinct()
            .select("*", *first_page)
            .toDF(*CURSOR_COLUMNS)
        )
        return cursors.filter(is_below_limit(col("received"), self.budget))

    def advance(self, cursors: DataFrame, pages: DataFrame) -> DataFrame:
        """Advance each cursor past the consecutive pages available from its current position.

        Adds ``start``, the cursor's previous page number, and ``ended``, whether the fetch is done.
        """
        cursors = cursors.withColumnRenamed("page_no", "start")
        page_metadata = (
            parse_pages(pages, self.resource).select(*_PAGE_METADATA_COLUMNS).distinct()
        )
        unread_pages = join_skewed(page_metadata, cursors, FETCH_KEY).filter(
            "page_no >= start"
        )
        has_next_page = can_fetch_next_page(self.stop_at_incomplete) & lit(
            self.resource.paged
        )
        ordered_pages = order_within_groups(
            unread_pages,
            FETCH_KEY,
            ["page_no"],
            sized_by=filter_by_resource(pages, self.resource),
        )
        running_totals = ordered_pages.with_totals_before(
            items=col("item_count"), links=has_next_page.cast("int")
        )

        items_before = col("received") + col("items")
        items_after = items_before + zeroifnull("item_count")
        next_cursor = struct(
            (col("page_no") + 1).alias("page_no"),
            col("next_token").alias("page_token"),
            items_after.alias("received"),
            (~(has_next_page & is_below_limit(items_after, self.budget))).alias(
                "ended"
            ),
        )
        advanced_cursors = (
            running_totals.rows.filter(
                expr("links = page_no - start")
                & is_below_limit(items_before, self.budget)
            )
            .groupBy(*FETCH_KEY)
            .agg(max_by(next_cursor, "page_no").alias("moved"))
        )
        current_cursor = expr(
            "struct(start AS page_no, page_token, received, false AS ended)"
        )
        return (
            cursors.join(advanced_cursors, list(FETCH_KEY), "left")
            .withColumn("moved", coalesce("moved", current_cursor))
            .select(*FETCH_KEY, "start", "moved.*")
        )


class Fetches:
    """All landed fetches of one resource, each read up to ``limit`` items.

    A fetch is all or nothing: it fails and returns no items if pagination hits a missing page, a
    broken page or an incomplete item. Errors beyond the limit are ignored.

    Each body is parsed once, without a shuffle, and the result is materialized. Pagination uses
    only the metadata columns. If ``keep_items`` is False, only those columns are materialized and
    only ``outcomes`` can be called.
    """

    def __init__(
        self,
        pages: DataFrame,
        resource: Resource,
        limit: int | None,
        keep_items: bool = True,
    ) -> None:
        self._resource = resource
        self._limit = limit
        columns = (
            [*_PAGE_METADATA_COLUMNS, "items"] if keep_items else _PAGE_METADATA_COLUMNS
        )
        row_id = monotonically_increasing_id().alias("row")
        self._parsed = materialize(
            parse_pages(pages, resource).select(row_id, *columns)
        )
        self._trail = materialize(self._follow_tokens())

    def outcomes(self, requested_fetches: DataFrame | None = None) -> DataFrame:
        """Return one row per fetch with ``items_taken`` or the failure ``cause``, page and error.

        Defaults to all fetches with landed pages. If ``requested_fetches`` is given, returns exactly
        those and preserves their other columns. A requested fetch with no pages fails on page 1.
        """
        fetch_stats = self._trail.groupBy(*FETCH_KEY).agg(
            count_if("passed").alias("_passed"),
            bool_or("finished").alias("_finished"),
            F.sum("taken").alias("_taken"),
            F.max("fault").alias("_fault"),
            F.max("error_text").alias("error_text"),
        )
        if requested_fetches is not None:
            fetch_stats = join_skewed(requested_fetches, fetch_stats, FETCH_KEY, "left")
        has_failed = ~col("_finished").eqNullSafe(True) & is_below_limit(
            lit(0), self._limit
        )
        return fetch_stats.select(
            *(FETCH_KEY if requested_fetches is None else requested_fetches.columns),
            when(has_failed, 0).otherwise(zeroifnull("_taken")).alias("items_taken"),
            when(has_failed, coalesce("_fault", lit("absent"))).alias("cause"),
            when(has_failed, zeroifnull("_passed") + 1).cast("int").alias("page_no"),
            "error_text",
        )

    def items(self, requested_fetches: DataFrame | None = None) -> DataFrame:
        """Return the items of successful fetches, with a 1-based ``item_no``.

        If ``requested_fetches`` is given, only those fetches are included.
        """
        successful_fetches = self._trail.filter("finished").select(*FETCH_KEY)
        if requested_fetches is not None:
            successful_fetches = successful_fetches.join(
                requested_fetches.select(*FETCH_KEY).distinct(),
                list(FETCH_KEY),
                "left_semi",
            )
        consumed_pages = join_skewed(
            self._trail.filter(col("taken") > 0),
            successful_fetches,
            FETCH_KEY,
            "left_semi",
        )
        parsed_pages = self._parsed.select("row", "items").join(consumed_pages, "row")
        item_no = (col("items_before") + col("page_item_no")).alias("item_no")
        return (
            explode_page_items(
                parsed_pages, self._resource, *FETCH_KEY, "items_before", "taken"
            )
            .filter(col("page_item_no") <= col("taken"))
            .select(*FETCH_KEY, item_no, *self._resource.columns)
        )

    def _follow_tokens(self) -> DataFrame:
        """Return one row per page with the number of items consumed and the pagination status."""
        page_metadata = self._parsed.groupBy(*_PAGE_METADATA_COLUMNS).agg(
            F.min("row").alias("row")
        )
        ordered_pages = order_within_groups(
            page_metadata, FETCH_KEY, ["page_no"], sized_by=self._parsed
        )
        running_totals = ordered_pages.with_totals_before(
            items_before=col("item_count"),
            links_before=can_fetch_next_page().cast("int"),
        )

        items_before = col("items_before")
        item_count = col("item_count")
        is_reachable = (col("links_before") == col("page_no") - 1) & is_below_limit(
            items_before, self._limit
        )
        items_taken = (
            item_count
            if self._limit is None
            else least(item_count, self._limit - items_before)
        )
        failure_cause = when(is_error_or_malformed(), "broken").when(
            col("first_incomplete") <= items_taken, "incomplete"
        )
        should_continue = can_fetch_next_page() & is_below_limit(
            items_before + item_count, self._limit
        )
        return running_totals.rows.select(
            *FETCH_KEY,
            "row",
            items_before,
            when(is_reachable & failure_cause.isNull(), items_taken).alias("taken"),
            (is_reachable & should_continue).alias("passed"),
            (is_reachable & ~should_continue & failure_cause.isNull()).alias(
                "finished"
            ),
            when(is_reachable, failure_cause).alias("fault"),
            when(is_reachable, col("error")).alias("error_text"),
        )


def summarize_fetches(
    requested_pages: DataFrame, resource: Resource, budget: int
) -> DataFrame:
    """Return each fetch's outcome, page count and item count, given exactly the pages requested."""
    items_received = zeroifnull(F.sum("item_count"))
    outcome = when(bool_or(is_error_or_malformed()), "failed").when(
        items_received >= budget, "budget"
    )
    return (
        parse_pages(requested_pages, resource)
        .select(*PAGE_KEY, "item_count")
        .distinct()
        .groupBy("run_id", "resource", "request_key")
        .agg(
            outcome.otherwise("complete").alias("outcome"),
            count("*").cast("int").alias("pages_asked"),
            items_received.alias("items_received"),
        )
    )


def fetches_to_retry(outcomes: DataFrame) -> DataFrame:
    """Return the keys whose latest fetch failed, with the cause and consecutive failure count."""
    run_id = col("run_id")
    # A key has one outcome per run, so window partitions stay small regardless of page count.
    last_good_run_id = F.max(when(col("cause").isNull(), run_id)).over(
        Window.partitionBy("request_key")
    )
    failure = struct(run_id.alias("last_run_id"), "cause", "page_no", "error_text")
    return (
        outcomes.withColumn("last_good_run_id", last_good_run_id)
        .filter(col("last_good_run_id").isNull() | (run_id > col("last_good_run_id")))
        .groupBy("request_key", "last_good_run_id")
        .agg(max_by(failure, run_id).alias("latest"), count("*").alias("failed_runs"))
        .select("request_key", "latest.*", "last_good_run_id", "failed_runs")
    )
