"""Collecting pages from the video service without redundant requests.

Pagination is sequential within a fetch but independent across fetches, so all fetches advance
together in batches of many pages. Each batch is written to the landing table and used to plan the
next, so a restarted collector requests only the missing pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmood.operators.channels import (
    found_channels,
    identify_channels,
    list_uploads,
    parse_requests,
    resolve_requests,
)
from reelmood.operators.fetches import CURSOR_COLUMNS, Fetches, PaginationPolicy
from reelmood.operators.pages import (
    CHANNEL_DETAILS,
    COMMENT_THREADS,
    PLAYLIST_ITEMS,
    SEARCH,
    Resource,
)
from reelmood.operators.records import run_range_filter
from reelmood.runtime.scratch import RollingMaterializer, scratch_scope, materialize
from reelmood.settings import DEFAULT_LIMITS, HOST, Limits
from reelmood.sources.landing import LandingTable
from reelmood.sources.service import Service


class Collector:
    """Fetches pages from a service and writes every response or error to the landing table.

    A fetch stops at its last page, a failed page or its item limit. By default it also stops at an
    incomplete item, since a run would discard the fetch at that point.
    """

    def __init__(
        self, service: Service, landing: LandingTable, stop_at_incomplete: bool = True
    ) -> None:
        self._service = service
        self._landing = landing
        self._stop_at_incomplete = stop_at_incomplete

    @scratch_scope()
    def collect_channels(
        self, requests: DataFrame, limits: Limits = DEFAULT_LIMITS, host: str = HOST
    ) -> None:
        """Ingest the search, channel, upload and comment pages needed to process ``requests``."""
        run_filter = run_range_filter(requests)

        def ingest_pages(
            df: DataFrame, key: str, resource: Resource, max_items: int | None
        ) -> DataFrame:
            keys = df.select("run_id", col(key).alias("request_key")).dropna()
            return self._follow(keys, resource, max_items, run_filter)

        pages = ingest_pages(
            parse_requests(requests, host), "search_term", SEARCH, None
        )
        pages = ingest_pages(
            identify_channels(requests, pages, host),
            "channel_id",
            CHANNEL_DETAILS,
            None,
        )
        channels = materialize(found_channels(resolve_requests(requests, pages, host)))
        pages = ingest_pages(
            channels, "uploads_playlist_id", PLAYLIST_ITEMS, limits.videos
        )
        uploads = list_uploads(channels, Fetches(pages, PLAYLIST_ITEMS, limits.videos))
        ingest_pages(uploads, "video_id", COMMENT_THREADS, limits.comments)

    @scratch_scope()
    def fetch(
        self, keys: DataFrame, resource: Resource, max_items: int | None = None
    ) -> DataFrame:
        """Ingest pages per ``run_id`` and ``request_key``; return all pages in that run range."""
        return self._follow(keys, resource, max_items, run_range_filter(keys))

    def _follow(
        self,
        keys: DataFrame,
        resource: Resource,
        max_items: int | None,
        run_filter: Column,
    ) -> DataFrame:
        pagination = PaginationPolicy(resource, max_items, self._stop_at_incomplete)
        materialize_batch = RollingMaterializer()
        cursors, first_page = pagination.start(keys), 1
        while True:
            if self._landing.has_pages(resource.name):
                landed_pages = self._landing.read().filter(
                    run_filter & (col("page_no") >= first_page)
                )
                cursors = (
                    pagination.advance(cursors, landed_pages)
                    .filter("NOT ended")
                    .select(*CURSOR_COLUMNS)
                )
            cursors = materialize_batch(cursors)
            first_page = cursors.agg(F.min("page_no")).first()[0]
            if first_page is not None:
                self._landing.append(
                    resource.name, self._service.ask(pagination, cursors)
                )
            if first_page is None or not resource.paged:
                return self._landing.read().filter(run_filter)
