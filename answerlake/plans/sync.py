"""Jobs that maintain the project store's snapshot and keyed table.

Inputs are never modified. A job initializes the store in its work directory from
``project_snapshot`` and ``keyed_projects``, if they exist. Later runs with the same work directory
resume from the stored state.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, localtimestamp, when

from answerlake.functions.dates import DateLike
from answerlake.model import (
    EXTRA_FIELDS_COLUMN,
    PROJECT_COLUMNS,
    RECORD_ORDER,
    STORAGE_KEYS,
)
from answerlake.operators.changes import (
    find_changes,
    upsert_projects,
    with_storage_keys,
)
from answerlake.operators.latest import current_projects, keep_last
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.problems import mark_missing_key
from answerlake.operators.projects import ProjectFilter
from answerlake.plans import defaults
from answerlake.project_store import ProjectStore
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import Lake, ensure_parallelism
from answerlake.sources.snapshot_documents import scan_snapshot_documents

RECENTLY_COMPLETED = (
    "status = 'Completed' AND written_at >= TIMESTAMP_NTZ '2020-06-30 00:00:00'"
)


def sync_projects(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike | None = defaults.AS_OF,
    all_fields: bool = False,
    snapshot: str | None = None,
    table: str | None = None,
    objects: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Merge the trailing year's completed projects from all archives into the project store.

    ``snapshot``, ``table`` and ``objects`` override the default paths in the work directory.
    ``all_fields`` also stores and compares project fields that are not in the schema. Returns
    the keyed table with an ``action`` column: 'inserted', 'replaced' or 'kept'.
    """
    lake = Lake(spark, data_dir)
    store = ProjectStore.at(Workspace(spark, work_dir), snapshot, table, objects)
    store.adopt(
        lake.read_if_present("project_snapshot"), lake.read_if_present("keyed_projects")
    )
    result = _table_with_actions(
        store, store.sync(lake.archives(), as_of, all_fields=all_fields)
    )
    return result if all_fields else result.drop(EXTRA_FIELDS_COLUMN)


def widen_project_store(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Merge all projects and all fields from every archive into the snapshot and keyed table.

    Fields not in the schema are stored in the ``further_fields`` map, and changes to them also
    trigger an upsert. The output matches :func:`sync_projects`, exploded to one row per extra
    ``field`` and ``value``. Both are null for projects with no extra fields.
    """
    lake = Lake(spark, data_dir)
    store = ProjectStore.at(Workspace(spark, work_dir))
    store.adopt(
        lake.read_if_present("project_snapshot"), lake.read_if_present("keyed_projects")
    )
    upserted = store.merge(
        lake.archives(), ProjectFilter(), all_fields=True, with_objects=False
    )
    extra_fields = explode_outer(EXTRA_FIELDS_COLUMN).alias("field", "value")
    return (
        _table_with_actions(store, upserted)
        .select("*", extra_fields)
        .drop(EXTRA_FIELDS_COLUMN)
    )


def sync_first_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike | None = defaults.AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the project store's initial load from the archives only and return the keyed table."""
    store = ProjectStore.at(Workspace(spark, work_dir))
    store.sync(Lake(spark, data_dir).archives(), as_of)
    return store.table.read().select(*STORAGE_KEYS, *PROJECT_COLUMNS)


def sync_resume_after_stop(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Resume a sync that wrote its snapshot but did not finish updating the keyed table.

    Reads no exports and leaves the snapshot unchanged. The output matches
    :func:`sync_projects`.
    """
    lake = Lake(spark, data_dir)
    store = ProjectStore.at(Workspace(spark, work_dir))
    store.adopt(
        lake.read_if_present("project_snapshot"), lake.read_if_present("keyed_projects")
    )
    snapshot = store.read_snapshot()
    if snapshot is None:
        raise FileNotFoundError(
            f"{store.snapshots.location} has no snapshot to resume from"
        )
    return _table_with_actions(store, store.push(snapshot)).drop(EXTRA_FIELDS_COLUMN)


def merge_snapshot(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Merge all project records into a new snapshot, regardless of date or status.

    ``export_id`` comes from the latest record, and is null where the existing row was retained.
    """
    lake = Lake(spark, data_dir)
    store = ProjectStore.at(Workspace(spark, work_dir))
    store.adopt(snapshot=lake.read_if_present("project_snapshot"))
    merged = upsert_projects(
        store.read_snapshot(), _records_with_ids(lake, store), RECORD_ORDER
    )
    return store.snapshots.write(merged).select(
        *PROJECT_COLUMNS, *STORAGE_KEYS, "export_id"
    )


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff current projects against the keyed table and report new and changed rows."""
    lake = Lake(spark, data_dir)
    projects = with_storage_keys(current_projects(lake.read("project_records")))
    source_rows = projects.select(*STORAGE_KEYS, *PROJECT_COLUMNS)
    return find_changes(source_rows, lake.read("keyed_projects"), STORAGE_KEYS)


def upsert_keyed_table(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert all project records into the keyed table, replacing whole rows, and return the table.

    Rows are never deleted, so a project seen under two entities has two rows. ``export_id``
    is null for rows with no matching source record. Unchanged rows are not rewritten.
    """
    lake = Lake(spark, data_dir)
    store = ProjectStore.at(Workspace(spark, work_dir))
    store.adopt(keyed_rows=lake.read_if_present("keyed_projects"))
    table = replace(store.table, schema=f"{store.table.schema}, export_id BIGINT")
    latest_records = keep_last(
        with_storage_keys(_records_with_ids(lake, store)), STORAGE_KEYS, RECORD_ORDER
    )
    changes = find_changes(latest_records, table.read(), STORAGE_KEYS)
    table.upsert(changes.withColumn("written_at", localtimestamp()))
    return table.read().select(*STORAGE_KEYS, *PROJECT_COLUMNS, "export_id")


def scan_keyed_table(
    spark: SparkSession,
    data_dir: str,
    *,
    where: Column | str | None = RECENTLY_COMPLETED,
    work_dir: str | None = None,
) -> DataFrame:
    """Scan the keyed table with a SQL predicate; an empty predicate returns all rows."""
    store = ProjectStore.at(Workspace(spark, work_dir))
    store.adopt(keyed_rows=Lake(spark, data_dir).read_if_present("keyed_projects"))
    return store.table.read(where).drop(EXTRA_FIELDS_COLUMN)


def read_stored_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read record-oriented or column-oriented JSON snapshots into a single project table."""
    documents = ensure_parallelism(Lake(spark, data_dir).read("snapshot_files"))
    return Workspace(spark, work_dir, strict).quarantine.sift(
        scan_snapshot_documents(documents)
    )


def _records_with_ids(lake: Lake, store: ProjectStore) -> DataFrame:
    records = lake.read("project_records")
    store.workspace.quarantine.add(mark_missing_key(records, "id"))
    return filter_not_null(records, "id").select(*PROJECT_COLUMNS, *RECORD_ORDER)


def _table_with_actions(store: ProjectStore, upserted: DataFrame) -> DataFrame:
    change = col("change")
    action = when(change == "new", "inserted").when(change == "changed", "replaced")
    return (
        store.table.read()
        .join(upserted.select(*STORAGE_KEYS, "change"), list(STORAGE_KEYS), "left")
        .withColumn("action", action.otherwise("kept"))
        .select(*STORAGE_KEYS, *PROJECT_COLUMNS, EXTRA_FIELDS_COLUMN, "action")
    )
