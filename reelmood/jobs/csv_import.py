"""Building a store from CSV exports without refetching or rescoring any data."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.types import StructField

from reelmood import schemas
from reelmood.functions.times import parse_instant
from reelmood.runtime.scratch import scratch_scope, materialize
from reelmood.runtime.session import run_concurrently
from reelmood.skew.keyed import latest_per_key
from reelmood.sources.csv_export import DIALECT
from reelmood.sources.keyed_table import KeyedTable
from reelmood.sources.store import Store


@scratch_scope()
def import_exports(
    spark: SparkSession,
    store_dir: str,
    channels: str,
    videos: str,
    comments: str,
    line_ending: str = "\n",
) -> Store:
    """Upsert three CSV files or folders into a store, compute its summary, and return the store.

    Text is imported verbatim. Empty fields become null, except for keys and comment text. Counts
    may be formatted like ``3.0``, and timestamps without a zone are treated as UTC. Records are
    deduplicated by key, keeping the last. Records with the wrong field count or an unparseable
    number or timestamp go to the ``rejected_imports`` table. A header that does not match the
    schema fails the import. The import is idempotent.
    """
    store = Store(spark, store_dir)
    sources = (
        (store.channels, channels),
        (store.videos, videos),
        (store.comments, comments),
    )
    rejected_dfs = run_concurrently(
        spark, *(partial(_import_table, *source, line_ending) for source in sources)
    )
    rejected = reduce(DataFrame.union, rejected_dfs).distinct()
    run_concurrently(
        spark,
        store.refresh_summary,
        lambda: store.table(schemas.REJECTED_IMPORTS).upsert(rejected),
    )
    return store


def _import_table(table: KeyedTable, path: str, line_ending: str) -> DataFrame:
    """Upsert the records that match the table schema and return the rejected ones."""
    spec = table.spec
    string_schema = schemas.schema_of(
        **dict.fromkeys([*spec.schema.names, "_raw"], schemas.STRING)
    )
    reader = table.spark.read.schema(string_schema).options(
        **DIALECT | {"lineSep": line_ending},
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord="_raw",
    )
    source_position = struct(
        "_metadata.file_path", monotonically_increasing_id().alias("number")
    )
    records = materialize(reader.csv(path).select("*", source_position.alias("_place")))

    parsed_columns = {field.name: _parse_field(field) for field in spec.schema}
    parse_checks = (
        col(name).isNull() | value.isNotNull() for name, value in parsed_columns.items()
    )
    matches_schema = reduce(
        lambda acc, check: acc & check, parse_checks, col("_raw").isNull()
    )
    non_null_columns = [
        name for name in parsed_columns if name in (*spec.key, "comment_text")
    ]
    valid_records = (
        records.filter(matches_schema)
        .withColumns(parsed_columns)
        .fillna("", non_null_columns)
    )
    table.upsert(latest_per_key(valid_records.drop("_raw"), spec.key, ["_place"]))

    raw_record = coalesce("_raw", to_json(struct(*parsed_columns))).alias("record")
    return records.filter(~matches_schema).select(
        lit(spec.name).alias("table_name"), raw_record
    )


def _parse_field(field: StructField) -> Column:
    """Cast a string column to the field's data type; null if the value cannot be parsed."""
    text = col(field.name)
    if field.dataType == schemas.TIMESTAMP:
        return coalesce(parse_instant(text), parse_instant(concat(text, lit("Z"))))
    if field.dataType in (schemas.INT, schemas.BIGINT):
        text = regexp_replace(text, r"\.0*\z", "")
    return text.try_cast(field.dataType)
