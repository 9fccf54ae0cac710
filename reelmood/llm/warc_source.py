"""A Spark data source for WARC files, registered as ``warc``.

The reader packs files into partitions by size. It parses each record's header first and evaluates
pushed-down predicates against it. Content is decoded only for matching records, and only if the
schema includes a content column. Paths are URIs that ``pyarrow.fs`` can open.
"""

import io
import operator
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmood.llm.warc_format import (
    WarcError,
    WarcFile,
    encode_record,
    gzip_member,
    parse_http,
)
from reelmood.runtime.folders import Folder
from reelmood.runtime.session import register_pickle_by_value

# Maps column names to WARC header fields. Any other string column maps to the field of the same
# name, e.g. ``page_id`` to ``Page-ID``.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CONTENT_COLUMNS = {
    "http_status": "int",
    "http_headers": "map<string,string>",
    "payload": "binary",
}
COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "headers": "map<string,string>",
    "file": "string",
    **CONTENT_COLUMNS,
}

_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096
_READ_BUFFER = 1 << 20
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source and enable filter pushdown for the session."""
    register_pickle_by_value()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
) -> DataFrame:
    """Read one row per record from a file, or all ``.warc`` and ``.warc.gz`` files under a folder.

    Missing fields are null, an empty folder returns no rows, and a corrupt file fails the job.
    Spark does not prune columns for Python data sources, so request only those you need.

    Only ``where`` is pushed down. Spark 4.1 keeps one reader per ``load``, so a filter pushed down
    by one query would silently apply to other queries on the same DataFrame. The ``inline``
    generator acts as a pushdown barrier for later filters.
    """
    register(spark)
    schema = ", ".join(f"`{name}` {COLUMNS.get(name, 'string')}" for name in columns)
    reader = spark.read.format("warc").schema(schema)
    parallelism = spark.sparkContext.defaultParallelism
    records = reader.option("minPartitions", parallelism).load(Folder(spark, path).uri)
    return records.where(where).select(inline(array(struct("*"))))


def write_warc(records: DataFrame, path: str, **options: Any) -> None:
    """Append records to a folder as ``.warc.gz`` files. See ``WarcWriter`` for the columns."""
    register(records.sparkSession)
    writer = records.write.format("warc").mode("append").options(**options)
    writer.save(Folder(records.sparkSession, path).uri)


class WarcDataSource(datasource.DataSource):
    """Reads and appends WARC files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"`{name}` {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or choose a new folder"
            )
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    """Reads WARC files without splitting them across partitions.

    Options: ``maxPartitionBytes`` (default 128 MiB) and ``minPartitions`` (default 1).
    """

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._uri = options["path"]
        self._max_bytes = int(options.get("maxPartitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._schema = to_arrow_schema(schema)
        self._filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Push down predicates that need only the record header, and return the rest to Spark."""
        pushable = {
            (name,) for name in set(self._schema.names) - {"headers", *CONTENT_COLUMNS}
        }
        self._filters = [
            pred for pred in filters if _filter_attribute(pred) in pushable
        ]
        return [pred for pred in filters if _filter_attribute(pred) not in pushable]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack files into partitions, largest first, up to a target partition size."""
        files = sorted(self._files(), key=lambda file: (-file.size, file.path))
        target_size = min(
            self._max_bytes, sum(file.size for file in files) / self._min_partitions
        )
        groups: list[list[str]] = [[]]
        group_size = 0
        for file in files:
            if groups[-1] and group_size + file.size > target_size:
                groups.append([])
                group_size = 0
            groups[-1].append(file.path)
            group_size += file.size
        return [datasource.InputPartition(paths) for paths in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload") or b"")
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _files(self) -> list[fs.FileInfo]:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        return [
            file
            for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            if file.is_file and file.path.endswith((".warc", ".warc.gz"))
        ]

    def _rows(self, path: str) -> Iterator[dict[str, Any]]:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        fields = {name: _field_name(name).lower() for name in self._schema.names}
        needs_content = any(name in CONTENT_COLUMNS for name in fields)
        with io.BufferedReader(filesystem.open_input_file(path), _READ_BUFFER) as file:
            records = WarcFile(file)
            try:
                for headers in records:
                    row = {name: headers.get(field) for name, field in fields.items()}
                    length = int(headers["content-length"])
                    row.update(content_length=length, headers=headers, file=path)
                    if all(_evaluate_filter(pred, row) for pred in self._filters):
                        yield (
                            row | _parse_content(headers, records.block())
                            if needs_content
                            else row
                        )
            except (WarcError, zlib.error) as error:
                raise WarcError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes the binary ``block`` column as record content and all other columns as header fields.

    A binary ``payload_digest`` is treated as a SHA-1 digest. Options: ``maxFileBytes`` (default
    128 MiB), after which a task rolls over to a new file, and ``compressionLevel`` (default 1).
    Files are renamed to their final paths only on job commit, so readers never see output from
    failed or duplicate task attempts.
    """

    _PENDING = ".open"

    def __init__(self, options: Mapping[str, str]) -> None:
        self._uri = options["path"]
        self._max_bytes = int(options.get("maxFileBytes", 128 << 20))
        self._level = int(options.get("compressionLevel", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(folder)
        members = map(self._member, _as_dicts(iterator))
        paths = []
        for first_member in members:
            paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                paths[-1] + self._PENDING, None, _READ_BUFFER
            ) as f:
                for member in chain([first_member], members):
                    f.write(member)
                    if f.tell() >= self._max_bytes:
                        break
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(folder)
        for path in (path for message in messages if message for path in message.paths):
            filesystem.move(path + self._PENDING, path)

    def _member(self, row: dict[str, Any]) -> bytes:
        block = row.pop("block") or b""
        if isinstance(digest := row.get("payload_digest"), bytes):
            row["payload_digest"] = f"sha1:{b32encode(digest).decode()}"
        fields = {_field_name(name): value for name, value in row.items()}
        return gzip_member(encode_record(fields, block), self._level)


def _field_name(column: str) -> str:
    return HEADER_COLUMNS.get(column) or column.replace("_", "-")


def _as_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _parse_content(headers: Mapping[str, str], block: bytes) -> dict[str, Any]:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    return dict(
        zip(CONTENT_COLUMNS, parse_http(block) if is_http else (None, None, block))
    )


def _filter_attribute(pred: datasource.Filter) -> tuple[str, ...]:
    return (
        _filter_attribute(pred.child)
        if isinstance(pred, datasource.Not)
        else tuple(pred.attribute)
    )


def _evaluate_filter(pred: datasource.Filter, row: Mapping[str, Any]) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(pred, datasource.Not):
        child_result = _evaluate_filter(pred.child, row)
        return None if child_result is None else not child_result
    value = row[pred.attribute[0]]
    match pred:
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == pred.value
        case _ if value is None or pred.value is None:
            return None
        case datasource.In():
            return value in pred.value or (None if None in pred.value else False)
    return _COMPARISONS[type(pred)](value, pred.value)
