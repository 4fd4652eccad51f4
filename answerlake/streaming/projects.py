"""Streaming aggregations and joins over project records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lower, struct
from pyspark.sql.streaming import StreamingQuery

from answerlake.model import RECORD_ORDER
from answerlake.operators.latest import current_projects
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.responses import n_items
from answerlake.operators.skew import skew_join
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import MAX_BATCH_BYTES, Lake
from answerlake.streaming.batches import start_foreach_batch
from answerlake.streaming.ledger import Ledger, bucket_of

_BUCKET_PROJECTS, _BUCKET_EXPORTS = 1024, 4
_COUNTS_SCHEMA = "template_name STRING, status STRING, n_projects BIGINT, oldest_created_at TIMESTAMP_NTZ"
_RECORD_KEYS = ("record_pos", "export_id", "is_project")
_PAIRS_SCHEMA = (
    "export_id BIGINT, project_pos INT, record_pos INT, project_id BIGINT, entity_id BIGINT, "
    "template_name STRING, status STRING, question_id BIGINT, response_type STRING, "
    "updated_at TIMESTAMP_NTZ, n_items INT"
)


def stream_status_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update and return project counts by template and status."""
    workspace = Workspace(spark, work_dir)
    records = Lake(spark, data_dir).stream("project_records", max_batch_bytes)
    start_status_counts(records, workspace).awaitTermination()
    counts_table = workspace.versions("status_counts")
    return counts_table.read(counts_table.complete()[-1:], _COUNTS_SCHEMA)


def start_status_counts(
    project_records: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a query that writes a version of ``status_counts`` per batch of project records.

    A ledger retains each project's latest record regardless of arrival order. A project leaving a
    group may change the group's minimum ``created_at``, so aggregates cannot be updated by deltas.
    Subtotals are stored per project bucket, and each batch recomputes only the affected buckets.
    """
    project_states = project_records.select(
        "id",
        *RECORD_ORDER,
        "template_name",
        lower("status").alias("status"),
        "created_at",
    )
    bucket = bucket_of(col("id"), _BUCKET_PROJECTS)
    ledger = Ledger(
        workspace.versions("project_states"), RECORD_ORDER, bucket, current_projects
    )
    subtotals = workspace.keyed_table(
        "subtotals", f"bucket BIGINT, {_COUNTS_SCHEMA}", ["bucket"]
    )

    def write_status_counts(batch_df: DataFrame, label: str) -> None:
        existing_rows, new_rows = ledger.admit(current_projects(batch_df), label)
        bucket_counts = (
            current_projects(existing_rows.union(new_rows))
            .groupBy(bucket.alias("bucket"), "template_name", "status")
            .agg(
                count("*").alias("n_projects"),
                F.min("created_at").alias("oldest_created_at"),
            )
        )
        subtotals.upsert(bucket_counts, label)
        groups = subtotals.read().groupBy("template_name", "status")
        counts = groups.agg(
            F.sum("n_projects").alias("n_projects"),
            F.min("oldest_created_at").alias("oldest_created_at"),
        )
        workspace.versions("status_counts").write(counts, label)

    return start_foreach_batch(project_states, write_status_counts, workspace, interval)


def stream_project_response_join(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Join response and project records from the same export, regardless of arrival order."""
    lake = Lake(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    start_project_response_join(
        lake.stream("project_records", max_batch_bytes),
        lake.stream("response_records", max_batch_bytes),
        workspace,
    ).awaitTermination()
    pairs_table = workspace.versions("pairs")
    return pairs_table.read(pairs_table.complete(), _PAIRS_SCHEMA)


def start_project_response_join(
    project_records: DataFrame,
    response_records: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each joined row to ``pairs`` once, when both sides have arrived.

    Either side may arrive arbitrarily late, so a stream-stream join would keep both inputs in
    executor state indefinitely, with a hot project's rows in a single task. Instead, both sides are
    stored in a ledger, and each micro-batch runs a batch join against the affected exports.
    """
    projects = project_records.select(
        *RECORD_ORDER,
        col("id").alias("project_id"),
        struct("entity_id", "template_name", "status").alias("project"),
    )
    responses = response_records.select(
        *RECORD_ORDER,
        "project_id",
        struct("question_id", "response_type", "updated_at", n_items()).alias(
            "response"
        ),
    )
    records = filter_not_null(
        projects.unionByName(responses, allowMissingColumns=True), "project_id"
    )
    bucket = bucket_of(col("export_id"), _BUCKET_EXPORTS)
    ledger = Ledger(workspace.versions("records"), _RECORD_KEYS, bucket)

    def append_pairs(batch_df: DataFrame, label: str) -> None:
        existing_rows, new_rows = ledger.admit(batch_df, label)
        pairs = _join_projects_and_responses(
            existing_rows.union(new_rows), new_rows
        ).union(_join_projects_and_responses(new_rows, existing_rows))
        workspace.versions("pairs").write(pairs, label)

    tagged_records = records.withColumn("is_project", isnotnull("project"))
    return start_foreach_batch(tagged_records, append_pairs, workspace, interval)


def _join_projects_and_responses(
    project_source: DataFrame, response_source: DataFrame
) -> DataFrame:
    join_keys = ["project_id", "export_id"]
    projects = project_source.filter("is_project").select(
        *join_keys, col("record_pos").alias("project_pos"), "project"
    )
    responses = response_source.filter("NOT is_project").select(
        *join_keys, "record_pos", "response"
    )
    return skew_join(responses, projects, join_keys).select(
        "export_id",
        "project_pos",
        "record_pos",
        "project_id",
        "project.*",
        "response.*",
    )
