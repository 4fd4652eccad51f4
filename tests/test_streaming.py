"""Streaming jobs converge to the same result regardless of batching, restarts and replays."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from answerlake.jobs import discover_jobs
from answerlake.project_store import ProjectStore
from answerlake.sinks.versions import VersionedTable
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import Lake
from answerlake.streaming.activity import (
    daily_activity_table,
    start_daily_activity,
    stream_editing_sessions,
)
from answerlake.streaming.answers import stream_current_answers
from answerlake.streaming.ledger import Ledger, bucket_of
from answerlake.streaming.projects import stream_status_counts
from answerlake.streaming.sync import start_sync, sync_stream
from tests.expected import expected_rows
from tests.lakes import (
    LANDED_AT,
    make_archive_row,
    assert_rows,
    append_input_rows,
    listed,
    quarantined_problems,
    read_lake,
    tree,
    collect_tuples,
    write_lake,
)

STREAMED_INPUTS = {
    "stream_current_answers": ["response_records"],
    "stream_daily_activity": ["response_records"],
    "stream_editing_sessions": ["response_records"],
    "stream_project_response_join": ["project_records", "response_records"],
    "stream_status_counts": ["project_records"],
    "sync_stream": ["export_archives"],
}


def record(export_id, record_pos=0, **fields):
    return {
        "export_id": export_id,
        "record_pos": record_pos,
        "landed_at": LANDED_AT,
        **fields,
    }


def read_output_files(workspace):
    return {
        path: data
        for path, data in tree(workspace.location).items()
        if "progress" not in path
    }


@pytest.mark.parametrize("name", STREAMED_INPUTS)
def test_results_are_unaffected_by_out_of_order_input_crash_and_replay(
    spark, awkward_lake, tmp_path, workspace, monkeypatch, name
):
    tables = read_lake(awkward_lake)
    data_dir = tmp_path / "data"
    for table in ("project_snapshot", "keyed_projects"):
        append_input_rows(data_dir, table, tables[table])

    def append_batch(batch_index):
        for table in STREAMED_INPUTS[name]:
            rows = random.Random(0).sample(tables[table], len(tables[table]))
            append_input_rows(data_dir, table, rows[batch_index::3])

    def run_job():
        job = discover_jobs()[name]
        return job(spark, str(data_dir), work_dir=workspace.location, max_batch_bytes=1)

    original_write = VersionedTable.write

    def write_then_crash(versioned_table, rows, label=None, **options):
        written_df = original_write(versioned_table, rows, label, **options)
        if str(label).startswith("batch-1-") and not versioned_table.location.endswith(
            "quarantine"
        ):
            raise InterruptedError("the machine was lost")
        return written_df

    append_batch(0)
    run_job()
    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="was lost"
    ):
        patch.setattr(VersionedTable, "write", write_then_crash)
        run_job()
    append_batch(2)
    assert_rows(run_job(), expected_rows(name, awkward_lake))

    # Deleting the commit marker makes Spark replay the last batch even though its writes completed.
    files_before_replay = read_output_files(workspace)
    for marker in Path(workspace.path("progress/commits")).glob("*2*"):
        marker.unlink()
    run_job()
    assert read_output_files(workspace) == files_before_replay


def test_small_batch_reads_only_matching_buckets_from_few_versions(spark, workspace):
    ledger = Ledger(workspace.versions("ledger"), ["id"], bucket_of(col("id"), 100))
    for batch_id in range(17):
        ledger.admit(spark.range(batch_id, 300, 20, 1), f"batch-{batch_id}")
    existing_df, new_df = ledger.admit(spark.range(116, 118), "batch-17")
    assert collect_tuples(new_df) == [(117,)]
    assert collect_tuples(existing_df) == [
        (key,) for key in range(100, 200) if key % 20 < 17
    ]
    partition_dirs = {Path(file).parent for file in existing_df.inputFiles()}
    assert [partition_dir.name for partition_dir in partition_dirs] == [
        "bucket=1",
        "bucket=1",
    ]


def test_export_without_items_supersedes_older_answers(spark, tmp_path, workspace):
    answer_fields = {"project_id": 1, "response": [{"value": "1"}]}
    append_input_rows(
        tmp_path, "response_records", [record(1, **answer_fields), record(1, 1)]
    )
    append_input_rows(
        tmp_path, "response_records", [record(3, project_id=1, response=[])]
    )
    append_input_rows(tmp_path, "response_records", [record(2, **answer_fields)])
    options = {"work_dir": workspace.location, "max_batch_bytes": 1}
    assert stream_current_answers(spark, str(tmp_path), **options).isEmpty()
    assert quarantined_problems(workspace) == ["missing_id"]


def test_late_arriving_edit_merges_sessions(spark, tmp_path, workspace):
    def process_edits(export_id, *minute_offsets):
        timestamps = [
            LANDED_AT + dt.timedelta(minutes=offset) for offset in minute_offsets
        ]
        edits = [
            record(export_id, pos, project_id=1, updated_at=ts)
            for pos, ts in enumerate(timestamps)
        ]
        append_input_rows(tmp_path, "response_records", edits)
        sessions_df = stream_editing_sessions(
            spark, str(tmp_path), work_dir=workspace.location
        )
        return collect_tuples(sessions_df, "n_edit_times")

    assert process_edits(1, 0, 30, 90) == [(1,), (2,)]
    assert process_edits(2, 60, 90) == [(4,)]


def test_project_is_counted_only_under_latest_status(spark, tmp_path, workspace):
    for export_id, status in enumerate(["Started", "Completed"]):
        append_input_rows(
            tmp_path, "project_records", [record(export_id, id=1, status=status)]
        )
        counts_df = stream_status_counts(
            spark, str(tmp_path), work_dir=workspace.location
        )
        assert collect_tuples(counts_df, "status", "n_projects") == [
            (status.lower(), 1)
        ]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    store_paths = [str(tmp_path / name) for name in ("snapshot", "table", "objects")]
    for project_id in (1, 2):
        data_dir = tmp_path / f"data-{project_id}"
        append_input_rows(
            data_dir,
            "export_archives",
            [make_archive_row(project_id, [("projects.json", [listed(project_id)])])],
        )
        store = ProjectStore.at(
            Workspace(spark, tmp_path / f"work-{project_id}"), *store_paths
        )
        archives_df = Lake(spark, str(data_dir)).stream("export_archives")
        start_sync(archives_df, store, "2021-06-30").awaitTermination()
    assert collect_tuples(store.table.read(), "id") == [(1,), (2,)]


def test_sync_without_archives_returns_initial_snapshot(spark, tmp_path):
    snapshot_row = {"id": 1, "partition_key": "None", "row_key": "1"}
    (tmp_path / "export_archives").mkdir()
    result_df = sync_stream(
        spark, write_lake(tmp_path, project_snapshot=[snapshot_row])
    )
    assert collect_tuples(result_df, "id", "archive_id") == [(1, None)]


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, workspace):
    append_input_rows(tmp_path, "response_records", [])
    records_df = Lake(spark, str(tmp_path)).stream("response_records")
    query = start_daily_activity(records_df, workspace, interval="100 milliseconds")
    try:
        for count in (1, 2):
            edit = record(count, project_id=count, updated_at=LANDED_AT)
            append_input_rows(tmp_path, "response_records", [edit])
            query.processAllAvailable()
            assert collect_tuples(daily_activity_table(workspace).read()) == [
                (LANDED_AT.date(), count, count)
            ]
    finally:
        query.stop()
