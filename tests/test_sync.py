"""Tests for project sync: initial runs, reruns, interruptions and corrupt data.

The corrupt files are synthetic test data.
"""

from pathlib import Path

import pytest

from answerlake.plans.sync import (
    merge_snapshot,
    scan_keyed_table,
    sync_projects,
    sync_resume_after_stop,
    upsert_keyed_table,
    widen_project_store,
)
from answerlake.project_store import ProjectStore, run_sync
from answerlake.sinks.keyed_table import KeyedTable
from tests.lakes import (
    LANDED_AT,
    make_archive_row,
    make_archives_df,
    append_input_rows,
    listed,
    quarantined_problems,
    tree,
    collect_tuples,
    make_zip,
)

AS_OF = "2021-06-30"


@pytest.fixture
def store(workspace):
    return ProjectStore.at(workspace)


def export(*projects, note="first"):
    return [("projects.json", list(projects)), ("1_AFund/notes/n.txt", note)]


def test_initial_sync_populates_snapshot_table_and_objects(spark, tmp_path, workspace):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    members = export(listed(1), listed("draft"), listed(2, status="Started"))
    (landing_dir / "a.zip").write_bytes(
        make_zip([*members, ("../out.txt", "x"), ("1_AFund/", "")])
    )
    (landing_dir / "b.zip").write_bytes(b"Bad gateway")
    (landing_dir / "c.zip").write_bytes(make_zip([("projects.json", '[{"id": 3')]))
    output_paths = [str(tmp_path / name) for name in ("snapshot", "table", "objects")]

    upserted_df = run_sync(
        spark, str(landing_dir), *output_paths, AS_OF, workspace.location
    )

    store = ProjectStore.at(workspace, *output_paths)
    for df in (upserted_df, store.table.read(), store.read_snapshot()):
        assert collect_tuples(df, "partition_key", "row_key") == [("10", "1")]
    assert tree(output_paths[2]) == {"1_AFund/notes/n.txt": b"first"}
    expected_problems = ["invalid_zip", "unreadable_file", "unsafe_path", "unusable_id"]
    assert quarantined_problems(workspace) == expected_problems


def test_partition_key_change_keeps_old_row_and_late_archive_overwrites_nothing(
    spark, store
):
    store.sync(make_archives_df(spark, {2: export(listed(1))}), AS_OF)
    store.sync(
        make_archives_df(spark, {3: export(listed(1, entity_id=None), note="newest")}),
        AS_OF,
    )
    late_upserts_df = store.sync(
        make_archives_df(spark, {1: export(listed(1, entity_id=5), note="late")}), AS_OF
    )
    assert late_upserts_df.isEmpty()
    assert collect_tuples(store.table.read(), "partition_key", "row_key") == [
        ("10", "1"),
        ("None", "1"),
    ]
    assert collect_tuples(store.read_snapshot(), "partition_key") == [("None",)]
    assert tree(store.objects) == {"1_AFund/notes/n.txt": b"newest"}


def test_undeclared_fields_are_stored_and_upserted_on_change(spark, store):
    def sync_all_fields(exports):
        upserted_df = store.sync(
            make_archives_df(spark, exports), AS_OF, all_fields=True
        )
        return collect_tuples(upserted_df, "id", "changed_columns")

    initial_exports = {
        1: export(
            listed(1, due_at="May"), listed(2, due_at="May", Locked=True), listed(3)
        )
    }
    store.sync(make_archives_df(spark, initial_exports), AS_OF)
    assert sync_all_fields(initial_exports) == [
        (1, "further_fields"),
        (2, "further_fields"),
    ]
    assert sync_all_fields({2: export(listed(1, due_at="June", locked=[1.50]))}) == [
        (1, "further_fields")
    ]
    store.table.compact()
    for df in (store.read_snapshot(), store.table.read()):
        assert collect_tuples(df, "id", "further_fields") == [
            (1, {"due_at": "June", "locked": "[1.5]"}),
            (2, {"due_at": "May", "Locked": "true"}),
            (3, None),
        ]


def test_later_as_of_date_reevaluates_already_ingested_archives(spark, store):
    archives_df = make_archives_df(spark, {1: export(listed(1))})
    assert store.sync(archives_df, "2020-01-01").isEmpty()
    assert collect_tuples(store.sync(archives_df, AS_OF), "id") == [(1,)]


def test_next_sync_recovers_from_interruption_after_snapshot_write(
    spark, store, monkeypatch
):
    def raise_interrupted(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        store.sync(make_archives_df(spark, {1: export(listed(1))}), AS_OF)
    assert (store.read_snapshot().count(), store.table.exists()) == (1, False)
    store.sync(make_archives_df(spark, {2: export(listed(2))}), AS_OF)
    assert collect_tuples(store.table.read(), "id") == [(1,), (2,)]


def test_corrupt_snapshot_fails_sync_before_any_write(spark, store):
    version_dir = Path(store.snapshots.location, "v00000001")
    version_dir.mkdir(parents=True)
    (version_dir / "part-0.parquet").write_text("not Parquet")
    (version_dir / "_SUCCESS").touch()
    files_before = tree(store.workspace.location)
    with pytest.raises(Exception, match="FOOTER"):
        store.sync(make_archives_df(spark, {1: export(listed(1))}), AS_OF)
    assert tree(store.workspace.location) == files_before


def test_sync_rejects_snapshot_with_wrong_schema(spark, store):
    store.snapshots.write(spark.range(1))
    with pytest.raises(ValueError, match="snapshot of projects"):
        store.sync(make_archives_df(spark, {1: export(listed(1))}), AS_OF)


@pytest.mark.parametrize(
    "job", [sync_projects, sync_resume_after_stop, widen_project_store]
)
def test_second_run_upserts_nothing(spark, awkward_lake, workspace, job):
    first_run_df = job(spark, awkward_lake, work_dir=workspace.location)
    second_run_df = job(spark, awkward_lake, work_dir=workspace.location)
    assert set(collect_tuples(first_run_df, "action")) == {
        ("inserted",),
        ("replaced",),
        ("kept",),
    }
    assert set(collect_tuples(second_run_df, "action")) == {("kept",)}
    assert collect_tuples(second_run_df.drop("action")) == collect_tuples(
        first_run_df.drop("action")
    )


def test_missing_initial_state_is_treated_as_empty(spark, tmp_path):
    record = {"id": 1, "export_id": 4, "record_pos": 0, "landed_at": LANDED_AT}
    append_input_rows(tmp_path, "project_records", [record])
    append_input_rows(
        tmp_path, "export_archives", [make_archive_row(1, export(listed(1)))]
    )
    lake_dir = str(tmp_path)
    assert collect_tuples(sync_projects(spark, lake_dir), "id", "action") == [
        (1, "inserted")
    ]
    assert collect_tuples(upsert_keyed_table(spark, lake_dir), "id", "export_id") == [
        (1, 4)
    ]
    assert (
        collect_tuples(scan_keyed_table(spark, lake_dir), "row_key", "written_at") == []
    )
    with pytest.raises(FileNotFoundError, match="no snapshot"):
        sync_resume_after_stop(spark, lake_dir)


def test_resume_ignores_partial_snapshot_and_leaves_snapshots_unchanged(
    spark, awkward_lake, store
):
    work_dir = store.workspace.location
    expected = collect_tuples(
        sync_resume_after_stop(spark, awkward_lake, work_dir=work_dir).drop("action")
    )
    partial_version_dir = Path(store.snapshots.location, "v00000002")
    partial_version_dir.mkdir()
    (partial_version_dir / "part-0.parquet").write_text("cut off")
    files_before = tree(store.snapshots.location)
    resumed_df = sync_resume_after_stop(spark, awkward_lake, work_dir=work_dir)
    assert collect_tuples(resumed_df.drop("action")) == expected
    assert tree(store.snapshots.location) == files_before


@pytest.mark.parametrize("job", [merge_snapshot, upsert_keyed_table])
def test_applying_records_is_idempotent(spark, awkward_lake, workspace, job):
    table = ProjectStore.at(workspace).table
    first_run_rows = collect_tuples(
        job(spark, awkward_lake, work_dir=workspace.location)
    )
    written_at = collect_tuples(table.read(), "written_at")
    assert (
        collect_tuples(job(spark, awkward_lake, work_dir=workspace.location))
        == first_run_rows
    )
    assert collect_tuples(table.read(), "written_at") == written_at
    assert set(quarantined_problems(workspace)) == {"missing_id"}
