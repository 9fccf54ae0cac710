"""Test the WARC format, data source and page round trip. All records are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import StructType

from reelmood.llm.warc_format import (
    WarcError,
    WarcFile,
    encode_record,
    gzip_member,
    parse_http,
)
from reelmood.llm.warc_source import WarcReader, read_warc, write_warc
from reelmood.llm.web_archive import archive_pages, restore_pages
from tests.llm.texts import assert_rows, make_prose

BLOCKS = [
    b"",
    b"WARC/1.1\r\n\r\n",
    random.Random(0).randbytes(100_000),
    b"a" * 3_000_000,
    b"end",
]
RECORDS = [
    encode_record({"WARC-Type": "resource", "N": n}, b) for n, b in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "one member": gzip.compress(b"".join(RECORDS)),
    "member per record": b"".join(map(gzip.compress, RECORDS)),
    "skippable members": b"".join(gzip_member(record, 1) for record in RECORDS),
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [range(5), [1, 3], [0, 2, 4], []])
def test_reads_any_subset_of_blocks(layout, wanted):
    records = WarcFile(io.BytesIO(LAYOUTS[layout]))
    actual = [
        records.block() if int(headers["n"]) in wanted else None for headers in records
    ]
    assert actual == [block if n in wanted else None for n, block in enumerate(BLOCKS)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises_warc_error(layout):
    with pytest.raises(WarcError):
        list(WarcFile(io.BytesIO(LAYOUTS[layout][:50_000])))


def test_skippable_members_are_valid_gzip():
    assert gzip.decompress(LAYOUTS["skippable members"]) == LAYOUTS["plain"]


def test_decodes_chunked_transfer_encoding():
    headers = (
        b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\nX: a\r\n b\r\nx: c\r\n\r\n"
    )
    status, fields, payload = parse_http(
        headers + b"3;ext\r\nabc\r\n2\r\n\r\n\r\n0\r\n\r\n"
    )
    assert (status, fields["x"], payload) == (404, "a b, c", b"abc\r\n")
    assert parse_http(headers + b"<html>\r\n")[2] == b"<html>\r\n"


def test_column_pruning_and_predicate_pushdown_skip_payload_decoding(spark, tmp_path):
    def make_member(record_type, block):
        return gzip_member(encode_record({"WARC-Type": record_type}, block), 1)

    corrupted = bytearray(make_member("request", BLOCKS[2]))
    corrupted[50_000:50_100] = bytes(100)
    (tmp_path / "crawl.warc.gz").write_bytes(
        corrupted + make_member("response", b"wanted")
    )
    path = str(tmp_path)

    assert_rows(read_warc(spark, path, ["record_type"]), [("request",), ("response",)])
    responses_df = read_warc(spark, path, where="record_type = 'response'")
    assert_rows(responses_df.select("payload"), [(b"wanted",)])
    with pytest.raises(Exception, match="crawl.warc.gz"):
        read_warc(spark, path).collect()


def test_predicate_pushdown_matches_sql_semantics(spark, tmp_path):
    rows = [("response", "http://a.test/", b"1"), ("revisit", "ftp://b.test/x", b"22")]
    rows += [("warcinfo", None, b"333")]
    columns = ["record_type", "target_uri", "payload"]
    records_df = spark.createDataFrame(rows, columns).withColumn(
        "content_length", length("payload")
    )
    write_warc(
        spark.createDataFrame(rows, [*columns[:2], "block"]),
        str(tmp_path),
        maxFileBytes=1,
    )
    for condition in [
        "record_type IN ('revisit', 'warcinfo') AND content_length < 3",
        "NOT target_uri LIKE 'http%'",
        "target_uri NOT IN ('http://a.test/', NULL)",
        "NOT target_uri <=> 'http://a.test/' AND length(payload) > 2",
        "target_uri IS NULL OR content_length = 1",
    ]:
        pushdown_df = read_warc(spark, str(tmp_path), records_df.columns, condition)
        assert_rows(pushdown_df, map(tuple, records_df.filter(condition).collect()))


def test_filters_do_not_leak_between_queries_on_same_dataframe(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(LAYOUTS["plain"])
    numbers_df = read_warc(spark, str(tmp_path / "crawl.warc"), ["n"])
    assert_rows(
        numbers_df.filter("n = '1'").union(numbers_df.filter("n = '4'")), zip("14")
    )
    assert_rows(numbers_df, zip("01234"))


def test_partitioning_packs_small_files_and_skips_in_progress_files(tmp_path):
    for name, size in {
        "a.warc": 900,
        "b.warc.gz": 300,
        "c.warc": 200,
        "d.warc.gz.open": 9,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        {"path": str(tmp_path), "maxPartitionBytes": "500"}, StructType()
    )
    file_names = [
        [path.rsplit("/")[-1] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert file_names == [["a.warc"], ["b.warc.gz", "c.warc"]]


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(
    spark, documents, tmp_path
):
    large_html = "é" * 500
    small_html = "s" * 999
    long_html = make_prose(1, 100_000) + "\r\n\r\nWARC/1.1\r\n\0"
    cases = [
        (1, large_html, "revisit", 10),
        (1, large_html, "revisit", 10),
        (9, large_html, "revisit", 10),
        (10, large_html, "response", None),
        (10, large_html, "response", None),
        (None, large_html, "response", None),
        (3, small_html, "response", None),
        (4, small_html, "response", None),
        (5, None, "response", None),
        (6, "", "response", None),
        (7, long_html, "response", None),
    ]
    pages_df = documents([case[:2] for case in cases])
    pages_df = pages_df.withColumnsRenamed({"doc_id": "page_id", "text": "html"})
    url = when(col("page_id") != 10, "http://é.test/a\r\nWARC-Type: forged")
    archive_dir = tmp_path / "my crawl"
    archive_pages(pages_df.withColumn("url", url), str(archive_dir))

    restored_df = restore_pages(spark, str(archive_dir))
    expected = [
        (page_id, (html or "").encode(), *record) for page_id, html, *record in cases
    ]
    assert_rows(
        restored_df.select("page_id", "payload", "record_type", "refers_to"), expected
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert archive_bytes.count(large_html.encode()) == 3
    assert (
        "WARC-Target-URI: http://é.test/a%0D%0AWARC-Type: forged\r\n".encode()
        in archive_bytes
    )
    assert (
        b"WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"
        in archive_bytes
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], "page_id long, url string, html string"),
        str(tmp_path),
    )
    assert restore_pages(spark, str(tmp_path)).collect() == []
