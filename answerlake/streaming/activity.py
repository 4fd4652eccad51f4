"""Track answer edit activity from response records that are duplicated across exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, unix_date
from pyspark.sql.streaming import StreamingQuery

from answerlake.operators.nulls import filter_not_null
from answerlake.operators.sessions import editing_sessions
from answerlake.operators.skew import skew_join
from answerlake.sinks.keyed_table import KeyedTable
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import MAX_BATCH_BYTES, Lake
from answerlake.streaming.batches import start_foreach_batch
from answerlake.streaming.ledger import Ledger, bucket_of

SESSION_GAP_MINUTES = 30

_EDIT_KEYS = ["project_id", "question_id", "sequence_id", "updated_at"]
_EDIT_TIME_KEYS = ["project_id", "updated_at"]
_BUCKET_DAYS, _BUCKET_PROJECTS = 14, 1024


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update and return exact daily counts of edits and edited projects."""
    workspace = Workspace(spark, work_dir)
    records = Lake(spark, data_dir).stream("response_records", max_batch_bytes)
    start_daily_activity(records, workspace).awaitTermination()
    return daily_activity_table(workspace).read()


def start_daily_activity(
    response_records: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts deduplicated edits by event date, including late arrivals.

    Each batch recomputes only the days for which it contains new edits.
    """
    edits = filter_not_null(response_records, *_EDIT_TIME_KEYS).select(
        *_EDIT_KEYS, col("updated_at").cast("date").alias("day")
    )
    ledger = Ledger(
        workspace.versions("edits"),
        _EDIT_KEYS,
        bucket_of(unix_date("day"), _BUCKET_DAYS),
    )

    def upsert_daily_counts(batch_df: DataFrame, label: str) -> None:
        daily_counts = (
            _append_and_read_affected(ledger, batch_df, label, "day")
            .groupBy("day")
            .agg(
                count("*").alias("n_edits"),
                count_distinct("project_id").alias("n_projects"),
            )
        )
        daily_activity_table(workspace).upsert(daily_counts, label)

    return start_foreach_batch(edits, upsert_daily_counts, workspace, interval)


def daily_activity_table(workspace: Workspace) -> KeyedTable:
    """Return the daily activity table."""
    schema = "day DATE, n_edits BIGINT, n_projects BIGINT"
    return workspace.keyed_table("daily_activity", schema, ["day"])


def stream_editing_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = SESSION_GAP_MINUTES,
    work_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update and return each project's editing sessions, split on gaps over ``gap_minutes``."""
    workspace = Workspace(spark, work_dir)
    records = Lake(spark, data_dir).stream("response_records", max_batch_bytes)
    start_editing_sessions(records, workspace, gap_minutes).awaitTermination()
    return editing_sessions_table(workspace).read()


def start_editing_sessions(
    response_records: DataFrame,
    workspace: Workspace,
    gap_minutes: int = SESSION_GAP_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that sessionizes edits.

    A late edit may extend a session or merge two, so all sessions are recomputed for any project
    with new edit timestamps.
    """
    edit_times = filter_not_null(response_records, *_EDIT_TIME_KEYS).select(
        *_EDIT_TIME_KEYS
    )
    bucket = bucket_of(col("project_id"), _BUCKET_PROJECTS)
    ledger = Ledger(workspace.versions("edit_times"), _EDIT_TIME_KEYS, bucket)

    def upsert_sessions(batch_df: DataFrame, label: str) -> None:
        sessions = editing_sessions(
            _append_and_read_affected(ledger, batch_df, label, "project_id"),
            gap_minutes,
        )
        editing_sessions_table(workspace).upsert(sessions, label)

    return start_foreach_batch(edit_times, upsert_sessions, workspace, interval)


def editing_sessions_table(workspace: Workspace) -> KeyedTable:
    """Return the editing sessions table."""
    schema = (
        "project_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, "
        "n_edit_times BIGINT"
    )
    return workspace.keyed_table("editing_sessions", schema, ["project_id"])


def _append_and_read_affected(
    ledger: Ledger, batch_df: DataFrame, label: str, group_key: str
) -> DataFrame:
    """Append a batch's new rows and return all rows for the affected ``group_key`` values."""
    existing_rows, new_rows = ledger.admit(batch_df, label)
    affected_keys = new_rows.select(group_key).distinct()
    return skew_join(existing_rows, affected_keys, [group_key], "left_semi").union(
        new_rows
    )
