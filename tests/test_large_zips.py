"""Results do not depend on archive or member size. The corrupt files are synthetic."""

import io
import json
import zipfile

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark import TaskContext

from answerlake.jobs import discover_jobs
from answerlake.sources.archives import list_members, map_members, read_members
from answerlake.sources.json_pieces import pieces, iter_raw_records
from answerlake.sources.records import ID, read_records
from answerlake.storage import materialize
from tests.expected import expected_rows
from tests.lakes import (
    make_archives_df,
    assert_rows,
    get_physical_plan,
    collect_tuples,
    make_zip,
)
from tests.odd_lake import MALFORMED_PAYLOADS

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.floats(-1e30, 1e30) | st.text('a"\\[]{},é🙂\n'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text("ab"), children, max_size=3),
    max_leaves=8,
)


@pytest.fixture
def tiny_limits(settings):
    settings(
        {"spark.answerlake.zip.partBytes": 2000, "spark.answerlake.zip.pieceBytes": 150}
    )


@hypothesis.given(
    st.lists(st.fixed_dictionaries({"a": JSON_VALUES}), max_size=6), st.integers(1, 60)
)
@hypothesis.settings(deadline=None, suppress_health_check=list(hypothesis.HealthCheck))
def test_json_chunking_preserves_records_and_positions(records, chunk_size):
    stream = io.StringIO(json.dumps(records, indent=chunk_size % 3))
    parsed_records = []
    for start_pos, chunk in pieces(iter_raw_records(stream, chunk_size), chunk_size):
        assert start_pos == len(parsed_records)
        parsed_records += json.loads(chunk)
    assert parsed_records == records


@pytest.mark.parametrize(
    "text", [*MALFORMED_PAYLOADS, '[{"id":1},]', '[{"id":"open}]', "[{}{}]"]
)
def test_iter_raw_records_rejects_malformed_payloads(text):
    with pytest.raises(ValueError):
        list(iter_raw_records(io.StringIO(text), 3))


@pytest.mark.parametrize(
    "name",
    [
        "archive_integrity_report",
        "export_updated_projects",
        "join_archive_responses",
        "load_answer_table",
        "scan_archive_members",
        "sync_projects",
        "validate_ids",
    ],
)
def test_splitting_archives_and_members_preserves_results(
    spark, awkward_lake, tiny_limits, name
):
    assert_rows(
        discover_jobs()[name](spark, awkward_lake), expected_rows(name, awkward_lake)
    )


def test_archive_is_split_across_tasks_and_invalid_if_any_part_is_corrupt(
    spark, tiny_limits
):
    valid_zip = make_zip(
        [(f"{n}.txt", f"<{n}>" * 500) for n in range(40)], zipfile.ZIP_STORED
    )
    members_df = list_members(
        make_archives_df(spark, {1: valid_zip, 2: valid_zip.replace(b"<39>", b"<00>")})
    )
    assert collect_tuples(members_df.filter("archive_id = 2"), "path", "problem") == [
        (None, "invalid_zip")
    ]
    task_rows = map_members(
        members_df.filter("archive_id = 1"),
        lambda *_: [{"task": TaskContext.get().partitionId()}],
        "task INT",
    ).collect()
    assert len(task_rows) == 40 and len({row.task for row in task_rows}) > 1


def test_storage_error_is_not_reported_as_invalid_zip(spark, tmp_path):
    missing_archives = [(1, f"file:{tmp_path}/gone.zip", 5)]
    with pytest.raises(Exception, match="StorageError"):
        list_members(
            spark.createDataFrame(
                missing_archives, "archive_id LONG, location STRING, n_bytes LONG"
            )
        )


def test_encoding_detection_is_opt_in(spark, settings):
    encodings = ("utf-8", "utf-8-sig", "utf-16")
    archives = {
        1: [(encoding, '[{"id": 7}]'.encode(encoding)) for encoding in encodings]
    }
    members_df = list_members(make_archives_df(spark, archives))
    assert collect_tuples(
        read_records(read_members(members_df), {"id": ID}), "path"
    ) == [("utf-8",)]
    settings({"spark.answerlake.zip.detectEncoding": "true"})
    assert (
        collect_tuples(read_records(read_members(members_df), {"id": ID}), "id")
        == [(7,)] * 3
    )


def test_archive_table_is_staged_and_listed_in_one_arrow_pass(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "answerlake.sources.archives.materialize", capture_plan_and_materialize
    )
    members_df = list_members(
        make_archives_df(spark, {1: [("a.json", "[]")], 2: b"no zip"})
    )
    assert [plan.count("MapInArrow") for plan in plans] == [1]
    assert collect_tuples(members_df, "archive_id", "problem") == [
        (1, None),
        (2, "invalid_zip"),
    ]
    assert collect_tuples(
        read_members(members_df.filter("problem IS NULL")), "content"
    ) == [("[]",)]
