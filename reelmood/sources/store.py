"""Storage for channels, videos, comments and the video summary, with their CSV exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmood import schemas
from reelmood.operators.summaries import to_summary_rows, video_totals
from reelmood.runtime.folders import Folder
from reelmood.runtime.scratch import scratch_scope
from reelmood.runtime.session import run_concurrently
from reelmood.sources.csv_export import CsvExport
from reelmood.sources.keyed_table import KeyedTable, Snapshot
from reelmood.sources.versions import VersionLog


class Store:
    """A directory with Parquet tables under ``tables/`` and CSV exports under ``exports/``.

    All state is persisted in the directory, so a store reopened on it resumes from that state.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._tables = Folder(spark, f"{path}/tables")
        self._exports = Folder(spark, f"{path}/exports")
        self.channels = self.table(schemas.CHANNELS)
        self.videos = self.table(schemas.VIDEOS)
        self.comments = self.table(schemas.COMMENTS)
        self.summary = self.table(schemas.SUMMARY)
        self._main_tables = (self.channels, self.videos, self.comments, self.summary)

    def table(self, spec: schemas.TableSpec, step: int | None = None) -> KeyedTable:
        """Open any table in the store, such as a log of statuses or of rejected records."""
        return KeyedTable(self._tables, spec, step)

    def export(self, spec: schemas.TableSpec) -> CsvExport:
        """Return the CSV export of a table."""
        return CsvExport(self._exports, spec)

    def create_tables(self) -> None:
        """Create any of the four main tables that are missing. Existing rows are preserved."""
        run_concurrently(self.spark, *(table.create for table in self._main_tables))

    def seed(self, **seed_data: DataFrame) -> None:
        """Create missing main tables from existing rows, as in ``store.seed(videos=archive)``."""
        tables = {table.spec.name: table for table in self._main_tables}
        create_tasks = (
            partial(tables[name].create, df) for name, df in seed_data.items()
        )
        run_concurrently(self.spark, *create_tasks)

    def refresh_summary(self, comments: Snapshot | None = None) -> None:
        """Recompute the video summary from all stored data and overwrite it.

        A caller that also reads the comments can pass its snapshot as ``comments`` for reuse.
        """
        totals = video_totals((comments or self.comments).read())
        self.summary.replace(to_summary_rows(totals, self.videos.read()))

    @scratch_scope()
    def publish(self) -> dict[str, str]:
        """Refresh the summary and export the main tables as CSV, sorting the summary by video ID.

        The summary is not recomputed if it is up to date with the comments and videos, and tables
        unchanged since their last export are not exported again. Returns, for each table, the
        stable path of the manifest that lists its current CSV files.
        """
        videos = Snapshot(self.videos)
        comments = Snapshot(self.comments)
        self._update_summary(videos, comments)

        def export_table(table: KeyedTable | Snapshot) -> tuple[str, str]:
            csv_export = self.export(table.spec)
            csv_export.update(table, ordered=table is self.summary)
            return table.spec.name, csv_export.listing_path

        tables = (self.channels, videos, comments, self.summary)
        export_tasks = (partial(export_table, table) for table in tables)
        return dict(run_concurrently(self.spark, *export_tasks))

    def register_views(self) -> None:
        """Register the current version of each main table as a temp view of the same name."""
        for table in self._main_tables:
            table.read().createOrReplaceTempView(table.spec.name)

    def superseded_paths(self) -> list[str]:
        """List old versions that a retention job may expire. The store itself deletes nothing."""
        return [
            path
            for parent in (self._tables, self._exports)
            for name in sorted(parent.names())
            for path in VersionLog(parent / name).superseded()
        ]

    def _update_summary(self, videos: Snapshot, comments: Snapshot) -> None:
        # The marker is written last, into the latest version, so a crash or later write invalidates it.
        marker = f"_SUMS-{comments.revision()}-{videos.revision()}"
        versions = self.summary.versions.current()
        if not (versions and Folder(self.spark, versions[-1].path).holds(marker)):
            self.refresh_summary(comments)
            Folder(self.spark, self.summary.versions.current()[-1].path).publish_text(
                marker, ""
            )
