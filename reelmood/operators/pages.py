"""Parse the video service's paginated JSON responses."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, posexplode, when, zeroifnull

from reelmood.functions.times import parse_instant
from reelmood.schemas import PAGE_KEY


@dataclass(frozen=True)
class Resource:
    """An API resource type: its item schema and the columns extracted from each item.

    ``columns`` and ``required`` hold dotted paths into an item. An item missing a required field is
    incomplete. If ``paged`` is False, only the first page is read. A request may ask for up to
    ``max_page_size`` items.
    """

    name: str
    item_schema: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    conversions: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    paged: bool = False
    max_page_size: int = 1


SEARCH = Resource(
    name="search",
    item_schema="snippet: STRUCT<channelId: STRING>",
    columns={"channel_id": "snippet.channelId"},
    required=("snippet.channelId",),
)
CHANNEL_DETAILS = Resource(
    name="channels",
    item_schema="""
        snippet: STRUCT<title: STRING>,
        contentDetails: STRUCT<relatedPlaylists: STRUCT<uploads: STRING>>""",
    columns={
        "channel_title": "snippet.title",
        "uploads_playlist_id": "contentDetails.relatedPlaylists.uploads",
    },
    required=("snippet.title", "contentDetails.relatedPlaylists.uploads"),
)
PLAYLIST_ITEMS = Resource(
    name="playlistItems",
    item_schema="""
        snippet: STRUCT<title: STRING>,
        contentDetails: STRUCT<videoId: STRING, videoPublishedAt: STRING>""",
    columns={
        "video_id": "contentDetails.videoId",
        "video_title": "snippet.title",
        "published_at": "contentDetails.videoPublishedAt",
    },
    required=("snippet.title", "contentDetails.videoId"),
    conversions={"published_at": parse_instant},
    paged=True,
    max_page_size=50,
)
COMMENT_THREADS = Resource(
    name="commentThreads",
    item_schema="""
        snippet: STRUCT<topLevelComment: STRUCT<
            id: STRING,
            snippet: STRUCT<
                authorDisplayName: STRING,
                textDisplay: STRING,
                likeCount: BIGINT,
                publishedAt: STRING>>>""",
    columns={
        "comment_id": "snippet.topLevelComment.id",
        "author_name": "snippet.topLevelComment.snippet.authorDisplayName",
        "comment_text": "snippet.topLevelComment.snippet.textDisplay",
        "like_count": "snippet.topLevelComment.snippet.likeCount",
        "published_at": "snippet.topLevelComment.snippet.publishedAt",
    },
    required=("snippet.topLevelComment.id", "snippet.topLevelComment.snippet"),
    conversions={"like_count": zeroifnull, "published_at": parse_instant},
    paged=True,
    max_page_size=100,
)
RESOURCES = (SEARCH, CHANNEL_DETAILS, PLAYLIST_ITEMS, COMMENT_THREADS)
_UNKNOWN_RESOURCE = Resource(
    name="", item_schema="id: STRING", columns={"id": "id"}, required=()
)

_PAGE_EXPR = "get(envelope.parts, 1)"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unparsed')"""


def filter_by_resource(pages: DataFrame, resource: Resource) -> DataFrame:
    """Return the pages of one resource."""
    return pages.filter(col("resource") == resource.name)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page. Rows with the same page key are duplicates."""
    return pages.dropDuplicates(list(PAGE_KEY))


def parse_pages(pages: DataFrame, resource: Resource) -> DataFrame:
    """Filter pages to one resource and parse their JSON bodies.

    Adds ``verdict`` (error, malformed, incomplete or ok), ``items`` (flat structs, with a null
    for each incomplete item), ``item_count``, ``incomplete_items``, ``first_incomplete`` (a 1-based
    position) and ``next_token``. All except ``verdict`` are null for a broken page, meaning one
    that has an error or a malformed body.
    """
    # Use a generator so that predicate pushdown cannot duplicate the parse expression.
    content_sql = f"inline_outer(array({_page_content_sql(resource)}))"
    return _with_verdict(
        filter_by_resource(pages, resource).selectExpr("*", content_sql)
    )


def is_error_or_malformed() -> Column:
    """Return whether a parsed page has an error or a malformed body."""
    return col("item_count").isNull()


def explode_page_items(
    parsed_pages: DataFrame, resource: Resource, *keep_columns: Column | str
) -> DataFrame:
    """Return one row per complete item: ``keep_columns``, ``page_item_no`` and the item columns."""
    exploded = parsed_pages.select("*", posexplode("items").alias("_place", "_item"))
    converted_columns = {
        name: convert(col(name)) for name, convert in resource.conversions.items()
    }
    return (
        exploded.filter(col("_item").isNotNull())
        .select(*keep_columns, (col("_place") + 1).alias("page_item_no"), "_item.*")
        .withColumns(converted_columns)
    )


def flatten_pages(pages: DataFrame, resource: Resource, key_name: str) -> DataFrame:
    """Return the complete items of successfully parsed pages, with the request key as ``key_name``."""
    parsed_pages = parse_pages(deduplicate_pages(pages), resource)
    return explode_page_items(
        parsed_pages, resource, "run_id", col("request_key").alias(key_name), "page_no"
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with its verdict and ``copies`` count. Only invalid pages keep a body."""

    def build_item_mask_sql(resource: Resource) -> str:
        return f"transform({_page_content_sql(resource)}.items, item -> nullif(item IS NULL, true))"

    when_clauses = " ".join(
        f"WHEN '{resource.name}' THEN {build_item_mask_sql(resource)}"
        for resource in RESOURCES
    )
    items_sql = f"CASE resource {when_clauses} ELSE {build_item_mask_sql(_UNKNOWN_RESOURCE)} END"
    return (
        _with_verdict(
            pages.selectExpr("*", f"explode_outer(array({items_sql})) AS items")
        )
        .withColumn("body", when(col("verdict") != "ok", col("body")))
        .groupBy(*pages.columns, "verdict", "item_count", "incomplete_items")
        .agg(count("*").alias("copies"))
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Return one row per page with its ``error`` and ``outcome`` (error, malformed or ok).

    Items are not validated, and bodies are dropped before deduplication.
    """
    is_json_object = expr(_parse_body_sql("nextPageToken: STRING", "true"))
    outcome = when(col("error").isNotNull(), "error").when(is_json_object, "ok")
    classified_pages = pages.select(
        *PAGE_KEY, "error", outcome.otherwise("malformed").alias("outcome")
    )
    return classified_pages.distinct()


def _page_content_sql(resource: Resource) -> str:
    """Build SQL for a struct of ``next_token`` and flattened ``items``, null for a broken page."""
    is_complete_sql = (
        " AND ".join(f"item.{path} IS NOT NULL" for path in resource.required) or "true"
    )
    columns_sql = ", ".join(
        f"item.{path} AS {name}" for name, path in resource.columns.items()
    )
    return _parse_body_sql(
        f"nextPageToken: STRING, items: ARRAY<STRUCT<{resource.item_schema}>>",
        f"""struct(
            {_PAGE_EXPR}.nextPageToken AS next_token,
            transform(
                coalesce({_PAGE_EXPR}.items, array()),
                item -> CASE WHEN {is_complete_sql} THEN struct({columns_sql}) END) AS items)""",
    )


def _parse_body_sql(body_schema: str, value_sql: str) -> str:
    """Build SQL that evaluates ``value_sql`` on the parsed body, or gives null for a broken page.

    Spark's parser ignores trailing content after a JSON value, so the body is wrapped in an array
    between two sentinels and must parse as the only element between them. Each sentinel holds the
    body's hash, so the body cannot forge it.
    """
    sentinel_sql = """'{"seal":' || xxhash64(body) || '}'"""
    return f"""transform(
        array(from_json(
            '{{"parts":[' || {sentinel_sql} || ',' || body || ',' || {sentinel_sql} || ']}}',
            'parts ARRAY<STRUCT<seal: STRING, {body_schema}>>, unparsed STRING',
            {_STRICT_JSON_OPTIONS})),
        envelope -> CASE
            WHEN error IS NULL AND envelope.unparsed IS NULL AND size(envelope.parts) = 3
                AND get(envelope.parts, 0).seal = string(xxhash64(body))
                AND get(envelope.parts, 2).seal = get(envelope.parts, 0).seal
                AND {_PAGE_EXPR} IS NOT NULL
            THEN {value_sql}
        END)[0]"""


def _with_verdict(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "*",
        "array_size(items) AS item_count",
        "array_size(filter(items, item -> item IS NULL)) AS incomplete_items",
        """nullifzero(array_position(transform(items, item -> item IS NULL), true))
               AS first_incomplete""",
        """CASE WHEN error IS NOT NULL THEN 'error'
                WHEN items IS NULL THEN 'malformed'
                WHEN exists(items, item -> item IS NULL) THEN 'incomplete'
                ELSE 'ok' END AS verdict""",
    )
