"""Explicit schemas for the input and store tables. Schema inference is never used."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema by appending nullable ``columns``, in order, to the fields of ``base``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


@dataclass(frozen=True)
class TableSpec:
    """Name, unique key and schema of a stored table. ``upkeep`` columns are hidden from readers."""

    name: str
    key: tuple[str, ...]
    schema: StructType
    upkeep: StructType = field(default_factory=StructType)


# A fetch is the sequence of pages returned by one request for one resource.
FETCH_KEY = ("run_id", "request_key")
PAGE_KEY = ("run_id", "resource", "request_key", "page_no")

REQUESTS = schema_of(
    request_id=BIGINT, run_id=BIGINT, channel_input=STRING, requested_at=TIMESTAMP
)
PAGES = schema_of(
    run_id=BIGINT,
    resource=STRING,
    request_key=STRING,
    page_no=INT,
    body=STRING,
    error=STRING,
    fetched_at=TIMESTAMP,
)
VIDEO_RECORDS = schema_of(
    record_id=BIGINT,
    run_id=BIGINT,
    video_id=STRING,
    channel_id=STRING,
    video_title=STRING,
    published_at=TIMESTAMP,
    like_count=BIGINT,
    comment_count=BIGINT,
    fetched_at=TIMESTAMP,
)
COMMENT_RECORDS = schema_of(
    record_id=BIGINT,
    run_id=BIGINT,
    comment_id=STRING,
    video_id=STRING,
    author_name=STRING,
    comment_text=STRING,
    like_count=BIGINT,
    published_at=TIMESTAMP,
    fetched_at=TIMESTAMP,
)
HUMAN_LABELS = schema_of(comment_id=STRING, human_label=STRING, labeled_at=TIMESTAMP)
LEXICON = schema_of(token=STRING, weight=INT)
MODEL_PIECES = schema_of(piece=STRING, weight=INT)

CHANNELS = TableSpec(
    "channels",
    ("channel_id",),
    schema_of(
        channel_id=STRING,
        channel_title=STRING,
        channel_url=STRING,
        retrieved_at=TIMESTAMP,
    ),
)
VIDEOS = TableSpec(
    "videos",
    ("video_id",),
    schema_of(
        video_id=STRING,
        channel_id=STRING,
        video_title=STRING,
        published_at=TIMESTAMP,
        like_count=BIGINT,
        comment_count=BIGINT,
        video_url=STRING,
    ),
)
COMMENTS = TableSpec(
    "comments",
    ("comment_id",),
    schema_of(
        comment_id=STRING,
        video_id=STRING,
        author_name=STRING,
        comment_text=STRING,
        like_count=BIGINT,
        published_at=TIMESTAMP,
        sentiment_label=STRING,
        sentiment_score=DOUBLE,
        raw_language=STRING,
        is_valid=INT,
    ),
)
SUMMARY = TableSpec(
    "sentiment_summary",
    ("video_id",),
    schema_of(
        video_id=STRING,
        total_comments=BIGINT,
        pos_count=BIGINT,
        neg_count=BIGINT,
        neu_count=BIGINT,
        avg_sentiment_score=DOUBLE,
        pos_pct=DOUBLE,
        neg_pct=DOUBLE,
        neu_pct=DOUBLE,
        channel_id=STRING,
        video_title=STRING,
    ),
    upkeep=schema_of(score_count=BIGINT),
)

RESOLUTIONS = TableSpec(
    "resolutions",
    ("request_id",),
    schema_of(
        request_id=BIGINT,
        run_id=BIGINT,
        status=STRING,
        channel_id=STRING,
        channel_title=STRING,
        uploads_playlist_id=STRING,
    ),
)
REQUEST_STATUS = TableSpec(
    "request_status",
    ("request_id",),
    schema_of(
        request_id=BIGINT,
        run_id=BIGINT,
        channel_input=STRING,
        channel_id=STRING,
        status=STRING,
        videos_found=BIGINT,
        failed_videos=BIGINT,
        comments_fetched=BIGINT,
    ),
)
COMMENT_FETCHES = TableSpec(
    "comment_fetches",
    ("run_id", "video_id"),
    schema_of(
        run_id=BIGINT,
        video_id=STRING,
        items_taken=BIGINT,
        cause=STRING,
        page_no=INT,
        error_text=STRING,
    ),
)
STALE_SUMMARIES = TableSpec(
    "stale_summaries", ("video_id",), schema_of(video_id=STRING)
)
QUARANTINED_PAGES = TableSpec(
    "quarantined_pages", PAGE_KEY, schema_of(PAGES, verdict=STRING)
)
REJECTED_VIDEOS = TableSpec("rejected_videos", ("record_id",), VIDEO_RECORDS)
REJECTED_COMMENTS = TableSpec("rejected_comments", ("record_id",), COMMENT_RECORDS)
REJECTED_IMPORTS = TableSpec(
    "rejected_imports",
    ("table_name", "record"),
    schema_of(table_name=STRING, record=STRING),
)
