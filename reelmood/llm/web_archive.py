"""Archive and restore web pages as WARC files, deduplicating large payloads."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from reelmood.llm.corpus import settle, utf8_bytes
from reelmood.llm.warc_source import read_warc, write_warc
from reelmood.skew.keyed import join_skewed

# Defined by the WARC standard.
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a ``response``, and the others as ``revisit`` records without a payload. Smaller
    payloads are always written as responses. Records are dated ``captured_at`` (default: now).

    Payloads are never truncated, and null html is treated as empty. The header field for a null URL
    or id is omitted. Pages with a null id are always responses, as are duplicate rows with the
    largest id. Extra columns are ignored, and empty input produces an empty folder.
    """
    payload = col("payload")
    df = pages.select(
        col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    df = df.withColumn("content", unhex(sha2(payload, 256)))
    # Keep only duplicated payloads in the lookup so Spark can often avoid shuffling the pages.
    originals = settle(
        df.filter(length(payload) >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    is_revisit = col("page_id") < col("original.page_id")
    header = concat(lit(_HTTP_HEADER_PREFIX), length(payload), lit("\r\n\r\n")).cast(
        "binary"
    )
    date = lit(
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    records = join_skewed(df, originals, ["content"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(struct("page_id", "url"), date).alias("record_id"),
        date.alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, _record_id(col("original"), date)).alias("refers_to"),
        when(is_revisit, col("original.url")).alias("WARC-Refers-To-Target-URI"),
        when(is_revisit, IDENTICAL_PAYLOAD).alias("WARC-Profile"),
        unhex(sha1(payload)).alias("payload_digest"),
        lit(HTTP_RESPONSE).alias("content_type"),
        col("page_id").alias("Page-ID"),
        when(is_revisit, header).otherwise(concat(header, payload)).alias("block"),
    )
    write_warc(records, path)


def restore_pages(spark: SparkSession, path: str, **projections: Column) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    Each revisit gets the payload of its original response, whose page id is in ``refers_to``. If
    given, ``projections`` are named expressions over ``payload`` that replace that column, which
    avoids shuffling full payloads.
    """
    projections = projections or {"payload": col("payload")}
    cols = [col("page_id").cast("long"), col("target_uri").alias("url"), "record_type"]

    def read_records(record_type: str, *extra_columns: str) -> DataFrame:
        columns = ["page_id", "target_uri", "record_type", *extra_columns]
        return read_warc(spark, path, columns, where=col("record_type") == record_type)

    responses = read_records("response", "record_id", "payload").withColumns(
        projections
    )
    responses = settle(responses.select(*cols, "record_id", *projections))
    revisits = read_records("revisit", "refers_to").select(
        *cols, col("refers_to").alias("record_id")
    )
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), *projections
    )
    resolved = join_skewed(
        revisits, originals.dropDuplicates(["record_id"]), ["record_id"], "left"
    )
    restored = resolved.unionByName(responses, allowMissingColumns=True)
    return restored.select("page_id", "url", "record_type", "refers_to", *projections)


def _record_id(page: Column, date: Column) -> Column:
    """Build a name-based UUID so revisits can reference responses and retries are idempotent."""
    digest = md5(concat(to_json(page), date, F.hex("content")))
    urn_template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return regexp_replace(digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", urn_template)
