"""Sync the project store from a stream of export archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from answerlake.functions.dates import DateLike, parse_date
from answerlake.model import PROJECT_COLUMNS, STORAGE_KEYS
from answerlake.plans import defaults
from answerlake.project_store import ProjectStore
from answerlake.sinks.workspace import Workspace
from answerlake.sources.folders import is_hidden_from_streams
from answerlake.sources.lake import MAX_BATCH_BYTES, Lake, ensure_parallelism
from answerlake.streaming.batches import start_foreach_batch


def sync_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike | None = defaults.AS_OF,
    all_fields: bool = False,
    work_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Sync the archives that have arrived since the last run.

    Return the keyed table row for every project in the snapshot, with its source ``archive_id``
    (null for rows unchanged from the initial state). ``all_fields`` also stores and compares each
    project's undeclared fields. Archives that Spark's file source skips, such as empty files from
    failed downloads, are synced or quarantined after the stream has caught up.
    """
    lake = Lake(spark, data_dir)
    store = ProjectStore.at(Workspace(spark, work_dir))
    store.adopt(
        lake.read_if_present("project_snapshot"), lake.read_if_present("keyed_projects")
    )
    archives = lake.stream("export_archives", max_batch_bytes)
    start_sync(archives, store, as_of, all_fields=all_fields).awaitTermination()
    if "location" in archives.columns:
        skipped_archives = lake.read("export_archives").filter(is_hidden_from_streams())
        if not skipped_archives.isEmpty():
            store.sync(skipped_archives, as_of, all_fields=all_fields)

    snapshot = store.read_snapshot()
    if snapshot is None or "archive_id" not in snapshot.columns:
        # No archives have arrived yet. An empty sync still updates the keyed table from the snapshot.
        store.sync(spark.createDataFrame([], archives.schema), as_of)
        snapshot = store.read_snapshot()
    return (
        store.table.read()
        .join(snapshot.select(*STORAGE_KEYS, "archive_id"), list(STORAGE_KEYS))
        .select(*STORAGE_KEYS, *PROJECT_COLUMNS, "archive_id")
    )


def start_sync(
    archives: DataFrame,
    store: ProjectStore,
    as_of: DateLike | None = None,
    interval: str | None = None,
    all_fields: bool = False,
) -> StreamingQuery:
    """Start syncing archives; the lookback date ``as_of`` defaults to each batch's own date."""
    as_of_date = None if as_of is None else parse_date(as_of, "as_of")
    return start_foreach_batch(
        archives,
        lambda batch_df, label: store.sync(
            ensure_parallelism(batch_df), as_of_date, label, all_fields
        ),
        store.workspace,
        interval,
    )
