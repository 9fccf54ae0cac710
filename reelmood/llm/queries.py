"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length, lit, lower, lpad, sha1, sha2

from reelmood.llm.corpus import read_table
from reelmood.llm.decontamination import Decontamination
from reelmood.llm.lines import LineDedup
from reelmood.llm.packing import BestFitPacking
from reelmood.llm.quality import QualityRules, train_line_model
from reelmood.llm.sharding import BalancedSharding, link_exact_duplicates
from reelmood.llm.simhash import SimHash
from reelmood.llm.spans import total_span_length
from reelmood.llm.substrings import SubstringDedup
from reelmood.llm.urls import Rule, UrlFilter, label_pages
from reelmood.llm.web_archive import archive_pages, restore_pages
from reelmood.runtime.scratch import resolve_output_path

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Reference SQL for ``suffix_array_dedup`` that does not use a suffix array.
SUFFIX_ARRAY_DEDUP_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents
),
blocks AS MATERIALIZED (
    SELECT doc_id, base, data[base + 1 : base + 256 + 399] AS block
    FROM (SELECT *, unnest(range(0, n_bytes - 399, 256)) AS base FROM texts)
),
repeats AS (
    SELECT doc_id, base + step AS place
    FROM (SELECT *, unnest(generate_series(1, octet_length(block) - 399)) AS step FROM blocks)
    QUALIFY count(*) OVER (PARTITION BY md5_number(block[step : step + 399])) > 1
),
stops AS (
    SELECT *, lag(place + 400, 1, 1) OVER (PARTITION BY doc_id ORDER BY place) AS first_free
    FROM (FROM repeats UNION ALL SELECT doc_id, n_bytes + 1 FROM texts)
),
rests AS (
    SELECT doc_id, n_bytes, count(*) FILTER (place <= n_bytes) AS n_spans,
        unhex(string_agg(hex(data[first_free : place - 1]), '' ORDER BY place)) AS kept
    FROM stops JOIN texts USING (doc_id)
    WHERE place > first_free OR place IN (1, n_bytes + 1)
    GROUP BY doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
    sha256(kept) AS kept_sha256
FROM rests
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# Reference SQL for ``benchmark_decontamination`` that does not use an index.
BENCHMARK_DECONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words, len(words) AS n_words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, words[place : place + 12] AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place FROM items)
    WHERE len(words) > 0
),
places AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(n_words)) AS place FROM texts)
),
phrases AS (
    SELECT doc_id, place, ahead[:width] AS phrase
    FROM places JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(ahead)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

# Reference SQL for ``warc_round_trip`` that does not use an archive.
WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM grouped
"""


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = SimHash().groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining text."""
    result = SubstringDedup().apply(read_table(spark, data_dir, "documents"))
    return result.select(
        "doc_id",
        "n_bytes",
        total_span_length(col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 words and return the placements."""
    return BestFitPacking().apply(read_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    report = Decontamination().report(docs, benchmark)
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and the line model."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    report = QualityRules(train_line_model(docs, labels)).report(docs)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return report.select("doc_id", *metric_cols, "base_failed", "kept", "content_share")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within two edits."""
    report = LineDedup().report(read_table(spark, data_dir, "documents"))
    near_duplicates = F.filter("removed", lambda line: line.distance > 0)
    return report.select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed_lines"),
        F.size(near_duplicates).cast("long").alias("n_near_lines"),
    )


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating exact duplicates.

    ``grown_shard`` is null because balancing by bytes gives no guarantee about assignments when a
    ninth shard is added.
    """
    docs = read_table(spark, data_dir, "documents")
    manifest = BalancedSharding(shards=8).assign(docs, link_exact_duplicates(docs))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to its host's content history."""
    pages = read_table(spark, data_dir, "pages")
    return UrlFilter(URL_RULES).judge(pages, label_pages(pages))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back, and return payload and record metadata per page."""
    path = resolve_output_path(spark, output_dir)
    archive_pages(read_table(spark, data_dir, "pages"), path)
    size = length("payload").cast("long")
    digest = sha1("payload")
    restored = restore_pages(spark, path, payload_bytes=size, payload_digest=digest)
    return restored.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
