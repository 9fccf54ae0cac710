"""Batch and streaming readers for the input tables in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from reelmood import schemas
from reelmood.runtime.folders import Folder

INPUT_SCHEMAS = {
    "channel_requests": schemas.REQUESTS,
    "api_pages": schemas.PAGES,
    "retry_pages": schemas.PAGES,
    "raw_videos": schemas.VIDEO_RECORDS,
    "raw_comments": schemas.COMMENT_RECORDS,
    "stored_channels": schemas.CHANNELS.schema,
    "stored_videos": schemas.VIDEOS.schema,
    "stored_comments": schemas.COMMENTS.schema,
    "comment_labels": schemas.HUMAN_LABELS,
    "sentiment_lexicon": schemas.LEXICON,
    "model_pieces": schemas.MODEL_PIECES,
}

MAX_BATCH_BYTES = 256 * 2**30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, splitting a backlog into size-limited micro-batches."""
    if not Folder(spark, data_dir).holds(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    path_glob = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path_glob)
