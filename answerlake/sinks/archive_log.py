"""Track the zip archives a job has processed so that later runs do not extract them again."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from answerlake.file_tasks import column_ddl
from answerlake.sinks.versions import VersionedTable
from answerlake.sources.archives import filter_archives


@dataclass(frozen=True)
class ArchiveLog:
    """A log with one row per processed archive, plus the project records parsed from it.

    Jobs append to the log as their last step. If a job stops before then, the next run
    reprocesses the same archives.
    """

    versions: VersionedTable

    def is_empty(self) -> bool:
        """Return True if no run has completed yet."""
        return next(self.versions.newest_first(), None) is None

    def ids(self, archives: DataFrame) -> DataFrame:
        """Return each processed ``archive_id``, with the same data type as in ``archives``."""
        schema = f"{column_ddl(archives, 'archive_id')}, id BIGINT"
        return (
            self.versions.read(self.versions.complete(), schema)
            .filter("id IS NULL")
            .drop("id")
        )

    def unseen(self, archives: DataFrame) -> DataFrame:
        """Return the archives that are not in the log."""
        if self.is_empty():
            return archives
        new_ids = archives.select("archive_id").join(
            self.ids(archives), "archive_id", "left_anti"
        )
        return filter_archives(archives, new_ids)

    def with_earlier(self, projects: DataFrame) -> DataFrame:
        """Union the project records from new archives with those already logged."""
        logged = self.versions.read(self.versions.complete(), projects.schema)
        return projects.union(logged.filter("id IS NOT NULL"))

    def add(self, archives: DataFrame, projects: DataFrame | None = None) -> None:
        """Log processed archives and their ``projects`` in one write. Projects need an ``id``."""
        log_rows = archives.select("archive_id")
        if projects is not None:
            log_rows = projects.unionByName(log_rows, allowMissingColumns=True)
        self.versions.write(log_rows)
