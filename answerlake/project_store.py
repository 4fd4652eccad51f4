"""Incrementally sync completed projects from landed zip archives into the project store.

The store has three components: a *snapshot* with the latest row for each project, a *keyed table*
for downstream consumers, and an *object directory* with all other exported files.

A sync writes the snapshot first, then diffs the full snapshot (not just the new records) against
the keyed table. If a sync is interrupted at any step, the next run therefore completes the work.

The snapshot and keyed table have a ``further_fields`` map column. With ``all_fields``, a sync
stores undeclared project fields there as strings, so new fields require no schema change.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, localtimestamp, struct

from answerlake.file_tasks import column_ddl
from answerlake.functions.dates import DateRange, DateLike
from answerlake.functions.paths import PROJECT_LIST_FILE
from answerlake.model import (
    ARCHIVED_RECORD_ORDER,
    EXTRA_FIELDS_COLUMN,
    KEYED_PROJECT_SCHEMA,
    MEMBER_ORDER,
    PROJECT_COLUMNS,
    STORAGE_KEYS,
)
from answerlake.operators.changes import (
    find_changes,
    upsert_projects,
    with_storage_keys,
)
from answerlake.operators.problems import filter_valid_rows
from answerlake.operators.projects import ProjectFilter
from answerlake.sinks.archive_log import ArchiveLog
from answerlake.sinks.keyed_table import KeyedTable
from answerlake.sinks.objects import copy_members, last_per_target, require_written
from answerlake.sinks.versions import VersionedTable
from answerlake.sinks.workspace import Workspace
from answerlake.sources.archives import select_file_members, list_members, read_members
from answerlake.sources.lake import read_input, ensure_parallelism
from answerlake.sources.records import (
    PROJECT_FIELDS,
    TEXT,
    scan_records,
    with_further_fields,
    with_validated_id,
)
from answerlake.storage import materialize

SYNCED_STATUSES = ("completed",)

_LIST_FIELDS = {**PROJECT_FIELDS, "id": TEXT}
_ALL_LIST_FIELDS = with_further_fields(
    _LIST_FIELDS, ["custom_fields", "written_at", *STORAGE_KEYS]
)
_FURTHER_TYPE = "MAP<STRING, STRING>"
_TABLE_SCHEMA = f"{KEYED_PROJECT_SCHEMA}, {EXTRA_FIELDS_COLUMN} {_FURTHER_TYPE}"


@dataclass(frozen=True)
class ProjectStore:
    """The project snapshots, keyed table and object directory, plus a workspace for sync state."""

    snapshots: VersionedTable
    table: KeyedTable
    objects: str
    workspace: Workspace

    @classmethod
    def at(
        cls,
        workspace: Workspace,
        snapshot: str | None = None,
        table: str | None = None,
        objects: str | None = None,
    ) -> "ProjectStore":
        """Open the store at the given paths; omitted paths default to the workspace."""
        spark = workspace.spark
        table = table or workspace.path("keyed_table")
        return cls(
            VersionedTable(spark, snapshot or workspace.path("snapshot")),
            KeyedTable(spark, table, _TABLE_SCHEMA, STORAGE_KEYS),
            objects or workspace.path("objects"),
            workspace,
        )

    def adopt(
        self, snapshot: DataFrame | None = None, keyed_rows: DataFrame | None = None
    ) -> None:
        """Initialize the store from external state, skipping components that already exist."""
        if snapshot is not None and not self.snapshots.complete():
            self.snapshots.write(snapshot)
        if keyed_rows is not None and not self.table.exists():
            self.table.upsert(keyed_rows)

    def read_snapshot(self) -> DataFrame | None:
        """Read the latest committed snapshot. Returns ``None`` only on a first run."""
        snapshot = self.snapshots.latest()
        if snapshot is not None and not set(PROJECT_COLUMNS) <= set(snapshot.columns):
            raise ValueError(
                f"{self.snapshots.location} does not hold a snapshot of projects"
            )
        return snapshot

    def sync(
        self,
        archives: DataFrame,
        as_of: DateLike | None,
        label: str | None = None,
        all_fields: bool = False,
    ) -> DataFrame:
        """Run :meth:`merge` for completed projects created in the year up to ``as_of``."""
        project_filter = ProjectFilter(DateRange.trailing(as_of), SYNCED_STATUSES)
        return self.merge(archives, project_filter, label, all_fields)

    def merge(
        self,
        archives: DataFrame,
        project_filter: ProjectFilter,
        label: str | None = None,
        all_fields: bool = False,
        with_objects: bool = True,
    ) -> DataFrame:
        """Merge archives into the store and return the upserted rows with their ``change`` type.

        The snapshot tracks row lineage, so late or replayed archives never overwrite newer data.
        Streaming callers pass only new archives with a batch ``label``, and steps already completed
        for that label are skipped. Without a label, parsed project lists are cached in the
        workspace: processed archives are not reopened, but their records are filtered again.
        """
        previous_snapshot = self.read_snapshot()
        log_name_parts = [
            "synced" if with_objects else "merged",
            "full_lists" if all_fields else "lists",
        ]
        archive_log = ArchiveLog(self.workspace.versions("_".join(log_name_parts)))
        new_archives = archives if label else archive_log.unseen(archives)
        members = list_members(new_archives)
        is_project_list = col("path") == PROJECT_LIST_FILE
        fields = _ALL_LIST_FIELDS if all_fields else _LIST_FIELDS
        project_lists = read_members(members.filter(is_project_list))
        records = materialize(with_validated_id(scan_records(project_lists, fields)))
        quarantine_inputs = [records, members]
        if with_objects:
            files = select_file_members(members)
            latest_files, conflicts = last_per_target(
                filter_valid_rows(files).filter(~is_project_list)
            )
            quarantine_inputs = [records, files, conflicts]
        self.workspace.quarantine.add(*quarantine_inputs, label=label)

        valid_records = filter_valid_rows(records).select(
            *fields, *ARCHIVED_RECORD_ORDER
        )
        updates = project_filter.apply(
            valid_records if label else archive_log.with_earlier(valid_records)
        )
        snapshot = self.snapshots.write(
            upsert_projects(previous_snapshot, updates, ARCHIVED_RECORD_ORDER), label
        )
        upserted = self.push(snapshot, label)
        if with_objects:
            self._store_objects(latest_files, label)
        if not label:
            archive_log.add(new_archives, valid_records)
        return upserted

    def push(self, snapshot: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert new and changed rows from ``snapshot`` into the keyed table."""
        if EXTRA_FIELDS_COLUMN not in snapshot.columns:
            snapshot = snapshot.withColumn(
                EXTRA_FIELDS_COLUMN, lit(None).cast(_FURTHER_TYPE)
            )
        source_rows = with_storage_keys(snapshot).select(
            *STORAGE_KEYS, *PROJECT_COLUMNS, EXTRA_FIELDS_COLUMN
        )
        changes = find_changes(source_rows, self.table.read(), STORAGE_KEYS)
        return self.table.upsert(
            changes.withColumn("written_at", localtimestamp()), label
        )

    def _store_objects(self, files: DataFrame, label: str | None) -> None:
        # The index tracks each object's source archive member, so older or already stored members
        # are skipped. It is updated last so that the next run retries failed writes.
        index = KeyedTable(
            self.workspace.spark,
            self.workspace.path("object_index"),
            f"path STRING, {column_ddl(files, 'archive_id')}, member_pos INT",
            ["path"],
        )
        member_order = struct(*MEMBER_ORDER)
        stored_objects = index.read().select(
            col("path").alias("target"), member_order.alias("stored")
        )
        needs_write = isnull("stored") | (member_order > col("stored"))
        pending_files = files.join(stored_objects, "target", "left").filter(needs_write)
        index.upsert(require_written(copy_members(pending_files, self.objects)), label)


def run_sync(
    spark: SparkSession,
    landing: str,
    snapshot: str,
    table: str,
    objects: str,
    as_of: DateLike | None = None,
    work_dir: str | None = None,
    all_fields: bool = False,
) -> DataFrame:
    """Sync the archives in ``landing`` to the given paths and return the upserted rows.

    ``landing`` is a directory or ``.parquet`` table of zip archives. ``as_of`` defaults to today.
    """
    store = ProjectStore.at(Workspace(spark, work_dir), snapshot, table, objects)
    archives = ensure_parallelism(read_input(spark, "export_archives", landing))
    return store.sync(archives, as_of, all_fields=all_fields)
