"""Summaries, reports and exports of the stored tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from reelmood import schemas
from reelmood.functions.sentiment import is_positive
from reelmood.jobs.maintenance import load_comment_records, load_video_records
from reelmood.operators.summaries import (
    report_channels,
    summarize_channels,
    summarize_videos,
    to_summary_rows,
    video_totals,
)
from reelmood.plans.common import load_lexicon, open_store
from reelmood.runtime.session import run_concurrently
from reelmood.sources.csv_export import DIALECT, read_manifest_paths
from reelmood.sources.inputs import read_input, read_inputs

_STORED_TABLES = (schemas.CHANNELS, schemas.VIDEOS, schemas.COMMENTS)

# Join videos to channels first, so that the comments table is joined only once.
_COMMENT_DETAILS_SQL = """
    WITH catalog AS (
        SELECT video_id, video_title, channel_id, channel_title
        FROM videos LEFT JOIN channels USING (channel_id)
    )
    SELECT comment_id, video_id, video_title, channel_id, channel_title,
           author_name, comment_text, like_count, published_at,
           CASE WHEN is_valid IS DISTINCT FROM 1 THEN NULL
                WHEN sentiment_label = 'POSITIVE' THEN 'pos'
                WHEN sentiment_label = 'NEGATIVE' THEN 'neg'
                ELSE 'neu' END AS sentiment_bucket,
           sentiment_score
    FROM comments LEFT JOIN catalog USING (video_id)
"""


def video_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the summary table with recomputed counts, shares and mean confidence per video."""
    summary = open_store(spark, data_dir, output_dir).summary
    comments, videos = read_inputs(spark, data_dir, "stored_comments", "stored_videos")
    summary.replace(to_summary_rows(video_totals(comments), videos))
    return summary.read()


def channel_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the video summary to comment-weighted sentiment shares per channel."""
    return summarize_channels(_build_video_summary(spark, data_dir))


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a one-sentence report for each stored channel."""
    channels = read_input(spark, data_dir, "stored_channels")
    reports = report_channels(channels, channel_sentiment_summary(spark, data_dir))
    return reports.select("channel_id", "report")


def sql_comment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored tables as temp views, and join each comment to its video and channel."""
    for spec in _STORED_TABLES:
        read_input(spark, data_dir, f"stored_{spec.name}").createOrReplaceTempView(
            spec.name
        )
    return spark.sql(_COMMENT_DETAILS_SQL)


def export_tables_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored tables and their summary as CSV, then read back the exported comments."""
    store = open_store(spark, data_dir, output_dir)
    channels, videos, comments = read_inputs(
        spark, data_dir, "stored_channels", "stored_videos", "stored_comments"
    )
    summary = summarize_videos(comments, videos)
    run_concurrently(
        spark,
        lambda: store.export(schemas.CHANNELS).write(channels),
        lambda: store.export(schemas.VIDEOS).write(videos),
        lambda: store.export(schemas.COMMENTS).write(comments),
        lambda: store.export(schemas.SUMMARY).write(summary, ordered=True),
    )
    return store.export(schemas.COMMENTS).read()


def export_catalog_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export channels and videos as CSV, and return the raw text of each exported record."""
    store = open_store(spark, data_dir, output_dir)

    def export_table(spec: schemas.TableSpec) -> DataFrame:
        export = store.export(spec)
        export.write(
            read_input(spark, data_dir, f"stored_{spec.name}"), records_per_file=20_000
        )
        return export.read_records().select(lit(spec.name).alias("table_name"), "*")

    channels, videos = run_concurrently(
        spark,
        lambda: export_table(schemas.CHANNELS),
        lambda: export_table(schemas.VIDEOS),
    )
    return channels.unionByName(videos)


def export_summary_ordered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the video summary sorted by video id, and return its rows numbered in file order."""
    export = open_store(spark, data_dir, output_dir).export(schemas.SUMMARY)
    export.write(_build_video_summary(spark, data_dir), ordered=True)
    return export.read_numbered()


def publish_current_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish exports to fixed paths before and after an upsert, and return headers and counts."""
    store = open_store(spark, data_dir, output_dir, "channels", "videos", "comments")
    videos, comments = read_inputs(spark, data_dir, "raw_videos", "raw_comments")

    def publish_and_inspect(export_no: int) -> list[DataFrame]:
        manifests = store.publish().items()
        return run_concurrently(
            spark,
            *(
                partial(_inspect_export, spark, export_no, *entry)
                for entry in manifests
            ),
        )

    initial_stats = publish_and_inspect(1)
    run_concurrently(
        spark,
        lambda: load_video_records(store, videos),
        lambda: load_comment_records(store, comments, load_lexicon(spark, data_dir)),
    )
    return reduce(DataFrame.union, initial_stats + publish_and_inspect(2))


def _inspect_export(
    spark: SparkSession, export_no: int, table_name: str, listing: str
) -> DataFrame:
    """Read an export using only its manifest, ``listing``, and return its header and counts."""
    paths = read_manifest_paths(spark, listing)
    header = spark.read.text(paths[0]).first().value
    schema = schemas.schema_of(**dict.fromkeys(header.split(","), schemas.STRING))
    positive_count_exprs = {
        schemas.COMMENTS.name: count_if(is_positive()),
        schemas.SUMMARY.name: zeroifnull(F.sum(col("pos_count").cast(schemas.BIGINT))),
    }
    records = spark.read.schema(schema).options(**DIALECT, multiLine=True).csv(paths)
    return records.agg(
        lit(export_no).alias("export_no"),
        lit(table_name).alias("table_name"),
        lit(header).alias("header"),
        count("*").alias("record_count"),
        positive_count_exprs.get(table_name, lit(None))
        .cast(schemas.BIGINT)
        .alias("positive_count"),
    )


def _build_video_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_videos(
        *read_inputs(spark, data_dir, "stored_comments", "stored_videos")
    )
