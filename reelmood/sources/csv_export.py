"""Lossless CSV exports for external tools."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
)

from reelmood.functions.times import iso_micros, iso_seconds
from reelmood.runtime.folders import Folder
from reelmood.schemas import STRING, TableSpec, schema_of
from reelmood.skew.ordered import SLICE_COL, OrderedGroups
from reelmood.sources.keyed_table import KeyedTable, Snapshot
from reelmood.sources.versions import FULL, SUCCESS_MARKER_OPTIONS, VersionLog

# Multiline CSV files are not splittable, so keep the files small.
RECORDS_PER_FILE = 500_000
MANIFEST_NAME = "CURRENT"

DIALECT = {"header": "true", "encoding": "UTF-8", "lineSep": "\n", "escape": '"'}
_WRITE_OPTIONS = {
    **DIALECT,
    **SUCCESS_MARKER_OPTIONS,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The writer quotes a record that starts with the comment character; commas are quoted anyway.
    "comment": ",",
}
_TIME_FORMATS = {"published_at": iso_seconds, "retrieved_at": iso_micros}

# A record ends at the first unquoted line feed.
_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


class CsvExport:
    """A versioned export of one table: a directory of UTF-8 CSV files, each with a header.

    Fields are quoted only when necessary; nulls and empty strings are both written as empty fields.
    Each export is written to a new version directory and atomically replaces the previous one on
    completion; ``path`` points to the current version. External tools find it through the manifest
    at ``listing_path``, which lists the current files, one per line, relative to the manifest.
    """

    def __init__(self, parent: Folder, spec: TableSpec) -> None:
        self.spec = spec
        self._folder = parent / spec.name
        self.versions = VersionLog(self._folder)
        self.listing_path = f"{self._folder.path}/{MANIFEST_NAME}"
        self._spark = parent.spark

    @property
    def path(self) -> str:
        current = self.versions.current()
        if not current:
            raise FileNotFoundError(f"{self.spec.name} has not been exported yet")
        return current[-1].path

    def write(
        self,
        df: DataFrame,
        ordered: bool = False,
        records_per_file: int = RECORDS_PER_FILE,
    ) -> None:
        """Export ``df``. If ``ordered``, sort by ascending key across files in file name order."""
        names = self.spec.schema.names
        time_cols = {
            name: fmt(name) for name, fmt in _TIME_FORMATS.items() if name in names
        }
        df = df.select(*names).withColumns(time_cols)
        if ordered:
            df = df.orderBy(*self.spec.key)
        target = self.versions.new_path(self.versions.last_number() + 1, FULL)
        df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=records_per_file).csv(
            target
        )
        version, names = posixpath.basename(target), sorted(
            Folder(self._spark, target).names()
        )
        manifest = "".join(
            f"{version}/{name}\n" for name in names if name.endswith(".csv")
        )
        self._folder.publish_text(MANIFEST_NAME, manifest)

    def update(self, table: KeyedTable | Snapshot, ordered: bool = False) -> None:
        """Export the current revision of ``table``, unless the export is already up to date."""
        # Write the marker last, so an export interrupted before publishing its manifest is redone.
        marker = f"_SHOWS-{table.revision()}"
        if not (self._is_listed() and Folder(self._spark, self.path).holds(marker)):
            self.write(table.read(), ordered)
            Folder(self._spark, self.path).publish_text(marker, "")

    def read(self) -> DataFrame:
        """Read the export, keeping timestamps as strings and parsing empty fields as null."""
        columns = {
            field.name: STRING if field.name in _TIME_FORMATS else field.dataType
            for field in self.spec.schema
        }
        reader = self._spark.read.schema(schema_of(**columns))
        return reader.options(**DIALECT, multiLine=True, mode="FAILFAST").csv(self.path)

    def read_numbered(self) -> DataFrame:
        """Read the export and add ``record_no``, the row number across all files in name order."""
        df = self.read().select(
            "*",
            col("_metadata.file_name").alias(SLICE_COL),
            monotonically_increasing_id().alias("_place_in_file"),
        )
        in_file_order = OrderedGroups([], [SLICE_COL, "_place_in_file"], sliced=df)
        return in_file_order.numbered("record_no").rows.select(
            "record_no", *self.spec.schema.names
        )

    def read_records(self) -> DataFrame:
        """Read each record's raw text as ``csv_record``, with its first field as ``row_key``.

        Each file is loaded into memory as one string, so export with a small ``records_per_file``.
        """
        files_df = self._spark.read.text(self.path, wholetext=True)
        records = posexplode(regexp_extract_all("value", lit(_RECORD_PATTERN)))
        first_field = from_csv("csv_record", lit("row_key STRING"), {"escape": '"'})
        return (
            files_df.select(records.alias("place", "csv_record"))
            .filter(col("place") > 0)
            .select(
                coalesce(first_field["row_key"], lit("")).alias("row_key"), "csv_record"
            )
        )

    def _is_listed(self) -> bool:
        return self._folder.holds(MANIFEST_NAME) and bool(self.versions.current())


def read_manifest_paths(spark: SparkSession, manifest_path: str) -> list[str]:
    """Return the current CSV file paths using only the manifest, as an external tool would."""
    base_dir = posixpath.dirname(manifest_path)
    return sorted(
        f"{base_dir}/{line.value}" for line in spark.read.text(manifest_path).collect()
    )
