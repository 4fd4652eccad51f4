"""Maintain a table of current answers from a stream of response records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from answerlake.functions.json_values import json_as_text
from answerlake.model import ANSWER_COLUMNS, ITEM_ORDER, QUESTION_SCHEMA
from answerlake.operators.answers import flatten
from answerlake.operators.latest import get_current_responses, filter_to_latest_export
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.problems import mark_missing_key
from answerlake.sinks.keyed_table import KeyedTable
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import MAX_BATCH_BYTES, Lake
from answerlake.streaming.batches import start_foreach_batch

_SCHEMA = (
    f"export_id BIGINT, record_pos INT, item_pos INT, {QUESTION_SCHEMA}, "
    "value STRING, table_data STRING"
)


def stream_current_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update and return the answers from each project's latest export."""
    workspace = Workspace(spark, work_dir)
    records = Lake(spark, data_dir).stream("response_records", max_batch_bytes)
    start_current_answers(records, workspace).awaitTermination()
    return read_current_answers(workspace)


def start_current_answers(
    response_records: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the workspace's answers from a stream of response records.

    Each batch writes its latest answers without reading the table, and the table's merge function
    resolves conflicts between batches. An export may therefore span batches, in any order.
    Records without a project ID are quarantined.
    """
    table = _answers_table(workspace)

    def upsert_answers(batch_df: DataFrame, label: str) -> None:
        workspace.quarantine.add(mark_missing_key(batch_df, "project_id"), label=label)
        # Keep a row for records without items so that an empty export supersedes older answers.
        answers = flatten(get_current_responses(batch_df), keep_empty=True)
        rows = answers.withColumn("value", json_as_text("value"))
        table.upsert(rows.select(*ITEM_ORDER, *ANSWER_COLUMNS, "table_data"), label)

    return start_foreach_batch(response_records, upsert_answers, workspace, interval)


def read_current_answers(workspace: Workspace) -> DataFrame:
    """Read the answers as of the last completed batch."""
    return filter_not_null(_answers_table(workspace).read(), "item_pos")


def _answers_table(workspace: Workspace) -> KeyedTable:
    return workspace.keyed_table("answers", _SCHEMA, ["project_id"], _latest_answers)


def _latest_answers(rows: DataFrame) -> DataFrame:
    return filter_to_latest_export(rows).dropDuplicates(
        ["project_id", "record_pos", "item_pos"]
    )
