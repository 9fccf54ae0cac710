"""Test the built-in corpus queries and the pipeline that chains five of the operators."""

from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelmood.llm import queries
from reelmood.llm.__main__ import main
from tests.compare import assert_same
from tests.llm.texts import EDGE_CASE_DOCUMENTS, assert_rows, make_prose

QUESTION = make_prose(50, 30)
FOOTER = "All rights reserved by the owners of this site."
ARTICLE = make_prose(1, 900)


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes documents, a small benchmark and an empty labels table."""

    def write_dataset(docs):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark = pa.table({"item_id": [9, 10], "text": [QUESTION, QUESTION]})
        labels = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table()
        pq.write_table(benchmark, tmp_path / "benchmark.parquet")
        pq.write_table(labels, tmp_path / "labels.parquet")
        return str(tmp_path)

    return write_dataset


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_queries_summarize_operator_output(spark, documents, folder):
    data_dir = folder(documents([(1, None), (2, f"{QUESTION} {'z' * 401}")]))
    fingerprints = queries.simhash_near_dedup(spark, data_dir)
    assert_rows(fingerprints.filter("doc_id = 1"), [(1, "0" * 16, 1)])
    assert fingerprints.filter("fingerprint RLIKE '^[0-9a-f]{16}$'").count() == 2
    remaining = f"{QUESTION} "
    assert_rows(
        queries.suffix_array_dedup(spark, data_dir),
        [
            (1, 0, 0, 0, digest("")),
            (2, len(remaining.encode()) + 401, 401, 1, digest(remaining)),
        ],
    )
    assert_rows(
        queries.benchmark_decontamination(spark, data_dir),
        [(1, 0, 0, 0, digest(""), False), (2, 31, 30, 2, digest("10,9"), True)],
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.suffix_array_dedup, queries.SUFFIX_ARRAY_DEDUP_SQL),
        (queries.benchmark_decontamination, queries.BENCHMARK_DECONTAMINATION_SQL),
    ],
    ids=["substrings", "decontamination"],
)
def test_query_matches_reference_sql_on_sample_corpus(
    spark, sample_dir, query, statement
):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(statement).to_arrow_table()
    affected = [count > 0 for count in expected.column(2).to_pylist()]
    assert any(affected) and not all(affected)
    assert_same(query(spark, sample_dir), expected)


def test_query_runs_from_cli(spark, documents, folder, tmp_path):
    data_dir = folder(documents([(1, ARTICLE), (2, "Too short.")]))
    main(["quality_rules", f"--data-dir={data_dir}", f"--output={tmp_path}/result"])
    result = spark.read.parquet(f"{tmp_path}/result")
    assert_rows(
        result.select("doc_id", "n_words", "kept"), [(1, 900, True), (2, 2, False)]
    )


def test_warc_round_trip_matches_reference_sql(spark, sample_dir, tmp_path):
    pages = duckdb.sql(
        f"""SELECT page_id + copy * 1000000 AS page_id, url, if(page_id = 4, NULL, html) AS html
            FROM '{sample_dir}/pages.parquet', range(3) copies(copy) WHERE copy <= page_id % 3"""
    ).to_arrow_table()
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = (
        duckdb.from_arrow(pages)
        .query("pages", queries.WARC_ROUND_TRIP_SQL)
        .to_arrow_table()
    )
    assert "revisit" in expected["record_type"].to_pylist()
    assert_same(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_pipeline_applies_every_stage(spark, documents, folder):
    rows = [
        (1, f"{ARTICLE}\n{FOOTER}"),
        # Synthetic low-quality text.
        (2, make_prose(2, 80).replace(" ", "$$$ ")),
        (3, f"{make_prose(3, 70)}\n{FOOTER[:-1]}!"),
        (4, f"{ARTICLE} Afterthought"),
        (5, f"{make_prose(5, 60)} {QUESTION}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    packed = corpus_pipeline.run(spark, folder(documents(rows)))
    expected = [
        (1, 909),
        (3, 70),
        (906, 30_000),
        (907, 90),
        (908, 120),
        (None, 120),
        (-(2**63), 60),
    ]
    assert_rows(packed.groupBy("doc_id").sum("n_tokens"), expected)


def test_pipeline_handles_empty_corpus(spark, documents, folder):
    assert corpus_pipeline.run(spark, folder(documents([]))).collect() == []
