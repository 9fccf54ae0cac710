"""Access to the video service: live through a client, or replayed from recorded pages."""

import json
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import reduce
from http.client import InvalidURL
from itertools import chain, count, islice
from typing import Any, Protocol
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from reelmood.operators.fetches import CURSOR_COLUMNS, PaginationPolicy
from reelmood.operators.pages import filter_by_resource
from reelmood.runtime.session import register_pickle_by_value
from reelmood.schemas import FETCH_KEY, PAGES, schema_of

NOT_RECORDED_ERROR = "no such page was recorded"
RESPONSES = schema_of(
    **{field.name: field.dataType for field in PAGES if field.name != "resource"}
)
PAGES_PER_ROUND = 100

_RESPONSES_PER_BATCH = 64

# Takes a resource, a request key, a page token (None for page 1) and a page size, and returns the
# JSON body.
Client = Callable[[str, str, str | None, int], str]


class Service(Protocol):
    """Fetches responses for a DataFrame of page requests."""

    def ask(self, pagination: PaginationPolicy, cursors: DataFrame) -> DataFrame:
        """Return ``RESPONSES`` rows for the page at each cursor and any number of subsequent pages."""


class LiveService:
    """Sends requests from ``connections`` parallel tasks, each with a client from ``client_factory``.

    A task paginates each fetch for up to ``pages_per_wave`` pages, which limits the work lost to an
    interruption. A request that raises becomes an error row while the others continue. A retried
    task resends its requests, so the client must be read-only.
    """

    def __init__(
        self,
        client_factory: Callable[[], Client],
        connections: int,
        pages_per_wave: int = PAGES_PER_ROUND,
    ) -> None:
        if pages_per_wave < 1:
            raise ValueError("a wave must fetch at least one page")
        register_pickle_by_value()
        self._connect = client_factory
        self._connections = connections
        self._pages_per_wave = pages_per_wave

    def ask(self, pagination: PaginationPolicy, cursors: DataFrame) -> DataFrame:
        client_factory = self._connect
        resource = pagination.resource.name
        page_size = pagination.page_size
        max_pages = self._pages_per_wave if pagination.resource.paged else 1
        max_items = pagination.budget
        required = pagination.resource.required if pagination.stop_at_incomplete else ()

        def paginate(
            client: Client, cursor: dict[str, Any]
        ) -> Iterator[dict[str, Any]]:
            token = cursor["page_token"]
            received = cursor["received"]
            for page_no in count(cursor["page_no"]):
                try:
                    body, error = (
                        client(resource, cursor["request_key"], token, page_size),
                        None,
                    )
                except Exception as exc:
                    body, error = None, f"{type(exc).__name__}: {exc}"
                now = datetime.now(timezone.utc)
                yield dict(
                    cursor, page_no=page_no, body=body, error=error, fetched_at=now
                )
                token, item_count = _parse_pagination(body, required)
                received += item_count
                if token is None or (max_items is not None and received >= max_items):
                    return

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = client_factory()
            fetches = (
                paginate(client, cursor)
                for batch in batches
                for cursor in batch.to_pylist()
            )
            responses = chain.from_iterable(
                islice(fetch, max_pages) for fetch in fetches
            )
            while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(RESPONSES))

        return (
            cursors.select(*CURSOR_COLUMNS)
            .repartition(self._connections)
            .mapInArrow(fetch_partition, RESPONSES)
        )


class RecordedService:
    """Replays recorded pages, to rerun a collection without using API quota."""

    def __init__(self, pages: DataFrame) -> None:
        self._pages = pages

    def ask(self, pagination: PaginationPolicy, cursors: DataFrame) -> DataFrame:
        # If the recorded pages do not complete a fetch, it also requests the first missing page.
        last_page_no = col("page_no") - col("ended").cast("int")
        requests = pagination.advance(cursors, self._pages).select(
            *FETCH_KEY, explode(sequence("start", last_page_no)).alias("page_no")
        )
        recorded = filter_by_resource(self._pages, pagination.resource).dropDuplicates(
            requests.columns
        )
        error = when(col("fetched_at").isNull(), NOT_RECORDED_ERROR).otherwise(
            col("error")
        )
        fetched_at = coalesce("fetched_at", current_timestamp())
        responses = requests.join(recorded, requests.columns, "left")
        return responses.withColumns({"error": error, "fetched_at": fetched_at})


class HttpClient:
    """A client for the service's REST API at ``base_url``."""

    # Per resource: the query parameter for the request key, and the fixed parameters.
    PARAMETERS = {
        "search": ("q", {"part": "snippet", "type": "channel"}),
        "channels": ("id", {"part": "snippet,contentDetails"}),
        "playlistItems": ("playlistId", {"part": "snippet,contentDetails"}),
        "commentThreads": ("videoId", {"part": "snippet", "textFormat": "plainText"}),
    }

    def __init__(
        self, base_url: str, api_key: str, timeout_seconds: float = 30
    ) -> None:
        self._base_url = base_url.rstrip("/")
        self._api_key = api_key
        self._timeout_seconds = timeout_seconds

    def __call__(
        self, resource: str, request_key: str, page_token: str | None, page_size: int
    ) -> str:
        key_param, fixed_params = self.PARAMETERS[resource]
        query = {
            key_param: request_key,
            **fixed_params,
            "maxResults": page_size,
            "key": self._api_key,
        }
        if page_token is not None:
            query["pageToken"] = page_token
        url = f"{self._base_url}/{resource}?{urlencode(query)}"
        try:
            with urlopen(url, timeout=self._timeout_seconds) as response:
                return response.read().decode("utf-8")
        except (ValueError, InvalidURL) as exc:
            # Redact the API key: these exceptions include the URL, and error messages are persisted.
            raise ValueError(
                str(exc).replace(quote_plus(self._api_key), "<key>")
            ) from None


def _parse_pagination(
    body: str | None, required: tuple[str, ...]
) -> tuple[str | None, int]:
    """Return the next page token (None for a final or invalid page) and the page's item count."""
    try:
        page = json.loads(body)
        items = page.get("items") or []
        values = [
            reduce(dict.get, path.split("."), item)
            for item in items
            for path in required
        ]
        return None if None in values else page.get("nextPageToken"), len(items)
    except (AttributeError, RecursionError, TypeError, ValueError):
        return None, 0
