"""Jobs return the same results for raw files in landing folders as for the equivalent tables."""

import json
import os
import shutil
from pathlib import Path

import pytest

from answerlake.jobs import discover_jobs
from answerlake.plans.answers import flatten_responses
from answerlake.plans.loads import load_record_tables
from answerlake.sinks.archive_log import ArchiveLog
from answerlake.sources import folders
from answerlake.sources.folders import read_files_recursively
from answerlake.sources.lake import Lake
from tests.brute_force import terms
from tests.expected import expected_rows
from tests.lakes import (
    assert_rows,
    append_input_rows,
    listed,
    quarantined_problems,
    read_lake,
    collect_tuples,
    make_zip,
)

# Inputs that can be a folder of documents, mapped to (ID column, content column, file extension).
DOCUMENT_TABLES = {
    "export_archives": ("archive_id", "content", ".zip"),
    "snapshot_files": ("snapshot_id", "content", ".json"),
    "firm_listings": ("listing_id", "body", ".json"),
    "product_listings": ("listing_id", "body", ".json"),
}


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


@pytest.fixture(scope="module")
def landed_lake(awkward_lake, tmp_path_factory):
    root = tmp_path_factory.mktemp("landed")
    for name, rows in read_lake(awkward_lake).items():
        if name in DOCUMENT_TABLES:
            id_col, content_col, extension = DOCUMENT_TABLES[name]
            for row in rows:
                # File names sort in reverse arrival order, so jobs must order by modification time.
                path = root / name / f"{99 - row[id_col]} pull{extension}"
                write_file(path, row[content_col])
                os.utime(path, (0, 1_600_000_000 + row[id_col]))
        elif name == "export_files":
            for row in rows:
                write_file(
                    root / name / f"export {row['folder_id']:02d}" / row["path"],
                    row["content"],
                )
        else:
            append_input_rows(root, name, rows)
    return str(root)


@pytest.mark.parametrize(
    "name",
    [
        "archive_integrity_report",
        "attach_responses",
        "attachment_reconciliation",
        "download_projects_by_id",
        "export_updated_projects",
        "firm_coverage",
        "load_answer_table",
        "read_stored_snapshots",
        "sync_stream",
        "template_answers",
    ],
)
def test_job_on_landed_files(spark, awkward_lake, landed_lake, name):
    id_cols = ("archive_id", "duplicate_of", "folder_id", "snapshot_id")
    assert_rows(
        discover_jobs()[name](spark, landed_lake).drop(*id_cols),
        expected_rows(name, awkward_lake),
    )


def test_archives_load_into_tables_for_downstream_jobs(
    spark, awkward_lake, landed_lake, tmp_path
):
    archive_paths = sorted(
        Path(landed_lake, "export_archives").iterdir(), key=os.path.getmtime
    )
    (tmp_path / "export_archives").mkdir()
    for batch in (archive_paths[:9], archive_paths[9:]):
        for file in batch:
            shutil.copy2(file, tmp_path / "export_archives")
        load_record_tables(spark, str(tmp_path), work_dir=str(tmp_path))
    expected = []
    for export_id, row in enumerate(
        read_lake(awkward_lake)["export_archives"], start=1
    ):
        members = terms.read_zip_members(row["content"]) or []
        last_position = {path: position for position, (path, _) in enumerate(members)}
        records = [
            record
            for position, (path, content) in enumerate(members)
            if last_position[path] == position and path.endswith(terms.RESPONSES_SUFFIX)
            for record in terms.split_by_question_text(content)
        ]
        expected += [
            {**answer, "export_id": export_id, "value": terms.text(answer["parsed"])}
            for answer in terms.parse_file_answers(terms.compact(records))
        ]
    assert_rows(flatten_responses(spark, str(tmp_path)), expected)


def test_recursive_read_includes_empty_and_hidden_files(spark, tmp_path):
    files = {
        "top.json": b"1",
        "a/_b/.c/d/e+%20 é.json": b"\r\n2\n",
        "a/empty.json": b"",
    }
    for path, content in {**files, "a/other.txt": b"3"}.items():
        write_file(tmp_path / path, content)
    assert (
        dict(
            collect_tuples(
                read_files_recursively(spark, str(tmp_path), ".json"), "path", "content"
            )
        )
        == files
    )


def write_landing_file(data_dir, name, content, mtime_offset):
    path = data_dir / "export_archives" / name
    write_file(path, content)
    os.utime(path, (0, 1_600_000_000 + mtime_offset))


def build_export_archive(project_id, *items):
    responses = [{"project_id": project_id, "response": list(items)}]
    path = f"{project_id}_AFund/responses/responses.json"
    return make_zip([("projects.json", [listed(project_id)]), (path, responses)])


def test_discovers_empty_and_hidden_archives(spark, tmp_path):
    write_landing_file(tmp_path, "failed.zip", b"", 1)
    write_landing_file(tmp_path, "_first.zip", build_export_archive(1), 2)
    write_landing_file(tmp_path, "next.zip.part", b"", 3)
    report_df = discover_jobs()["archive_integrity_report"](spark, str(tmp_path))
    assert collect_tuples(report_df, "state") == [("invalid_zip",), ("ok",)]


def test_sync_stream_discovers_empty_and_hidden_archives(spark, tmp_path, workspace):
    write_landing_file(tmp_path, "failed.zip", b"", 0)
    for index, name in enumerate(
        ["_first.zip", ".second.zip", "_a=b.zip", "plain.zip"], 1
    ):
        write_landing_file(tmp_path, name, build_export_archive(index), index)
    write_landing_file(
        tmp_path,
        "newer.zip",
        make_zip([("projects.json", [listed(1, template_name="New")])]),
        9,
    )
    problems_by_run = []
    for _ in range(2):
        synced_df = discover_jobs()["sync_stream"](
            spark, str(tmp_path), work_dir=workspace.location
        )
        assert collect_tuples(synced_df, "id") == [(1,), (2,), (3,), (4,)]
        assert collect_tuples(synced_df.filter("template_name = 'New'"), "id") == [(1,)]
        problems_by_run.append(quarantined_problems(workspace))
    assert (
        "invalid_zip" in problems_by_run[0] and problems_by_run[0] == problems_by_run[1]
    )


@pytest.mark.parametrize(
    ("name", "options", "key"),
    [
        ("sync_projects", {}, "id"),
        ("load_answer_table", {}, "project_id"),
        ("download_projects_by_id", {"project_ids": [1, 3]}, "id"),
    ],
)
def test_rerun_skips_processed_archives(spark, tmp_path, workspace, name, options, key):
    def run_job():
        result_df = discover_jobs()[name](
            spark, str(tmp_path), work_dir=workspace.location, **options
        )
        return [project_id for (project_id,) in collect_tuples(result_df, key)]

    for index in (1, 2):
        write_landing_file(
            tmp_path, f"{index}.zip", build_export_archive(index, {}), index
        )
    run_job()
    write_landing_file(
        tmp_path,
        "2.zip",
        b"damaged on purpose, which only a second reading would notice",
        2,
    )
    write_landing_file(tmp_path, "3.zip", build_export_archive(3, {}), 3)
    assert run_job() == options.get("project_ids", [1, 2, 3])
    assert "invalid_zip" not in quarantined_problems(workspace)


def test_interrupted_load_preserves_export_ids_and_question_texts(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_args):
        raise InterruptedError

    data_dir = str(tmp_path)
    write_landing_file(
        tmp_path,
        "newer.zip",
        build_export_archive(2, {"text": "Q1"}, {"text": "Q2"}, {"text": "Q2"}),
        2,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ArchiveLog, "add", raise_interrupted)
        load_record_tables(spark, data_dir, work_dir=data_dir)
    write_landing_file(tmp_path, "older.zip", build_export_archive(1), 1)
    assert collect_tuples(load_record_tables(spark, data_dir, work_dir=data_dir)) == [
        (1, 1, 2),
        (2, 1, 1),
    ]
    projects_df = Lake(spark, data_dir).read("project_records").distinct()
    assert collect_tuples(projects_df, "export_id", "record_pos", "id") == [
        (1, 0, 2),
        (2, 0, 1),
    ]
    answers_df = flatten_responses(spark, data_dir).select(
        "record_pos", "item_pos", "text"
    )
    assert collect_tuples(answers_df.distinct()) == [
        (0, 0, "Q1"),
        (1, 0, "Q2"),
        (1, 1, "Q2"),
    ]


@pytest.mark.parametrize(
    "name", ["template_answers", "first_project_responses", "attachment_reconciliation"]
)
def test_lists_directory_once_and_opens_only_selected_files(
    spark, tmp_path, monkeypatch, name
):
    root = tmp_path / "export_files"
    listings = []
    original_list_tree = folders.list_tree
    write_file(root / "a/projects.json", json.dumps([listed(1)]))
    write_file(root / "a/1_AFund/responses/responses.json", '[{"response": [{}]}]')
    write_file(root / "b/projects.json", json.dumps([listed(2, status="Started")]))
    excluded_paths = [
        root / "a/1_AFund/documents/a.pdf",
        root / "b/2_AFund/responses/responses.json",
    ]
    for path in excluded_paths:
        write_file(path, "[]")

    def list_then_delete_excluded(*args):
        listings.append(original_list_tree(*args))
        for path in excluded_paths:
            path.unlink()
        return listings[-1]

    monkeypatch.setattr(folders, "list_tree", list_then_delete_excluded)
    assert (
        len(discover_jobs()[name](spark, str(tmp_path)).collect()) == len(listings) == 1
    )
