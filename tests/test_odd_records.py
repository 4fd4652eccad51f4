"""Jobs that read response records handle null, duplicate and empty rows as specified.

All records here, including the truncated JSON, are synthetic.
"""

import pytest

from answerlake.plans.answers import join_project_responses
from answerlake.plans.history import answer_revisions
from answerlake.plans.questionnaires import answer_completeness
from tests.lakes import LANDED_AT, collect_tuples, write_lake


def record(export_id, record_pos, **fields):
    return {
        "export_id": export_id,
        "record_pos": record_pos,
        "landed_at": LANDED_AT,
        **fields,
    }


@pytest.fixture(params=["ordinary", "hot"])
def revisions(request, spark, tmp_path):
    """Return an answer_revisions runner; "hot" duplicates the first record to create a hot key."""

    def compute_revisions(records):
        duplicates = records[:1] * (20_000 if request.param == "hot" else 0)
        return answer_revisions(
            spark, write_lake(tmp_path, response_records=records + duplicates)
        )

    return compute_revisions


def test_join_returns_each_current_record_of_known_projects_once(spark, tmp_path):
    projects = [
        record(1, 0, id=1, entity_name="old"),
        record(3, 0, id=1, entity_name="listed twice"),
        record(3, 1, id=1, entity_name="new"),
        record(3, 2, id=2, entity_name="silent"),
        record(3, 3, id=None),
    ]
    records = [
        record(1, 0, project_id=1, response=[{}]),
        record(1, 90_000, project_id=1, response=[{}]),
        record(2, 0, project_id=1, response=None),
        record(2, 1, project_id=1, response=[]),
        record(2, 50_000, project_id=1, response=[None, {}], entity_name="own"),
        record(2, 2, project_id=3, response=[{}]),
        record(4, 0, project_id=None, response=[{}]),
    ]
    lake = write_lake(
        tmp_path, project_records=projects * 2, response_records=records * 3
    )
    joined_df = join_project_responses(spark, lake)
    assert (
        collect_tuples(joined_df, "id", "entity_name_x", "export_id_x")
        == [(1, "new", 3)] * 3
    )
    assert collect_tuples(
        joined_df, "export_id_y", "record_pos_y", "entity_name_y", "n_items"
    ) == [
        (2, 0, None, None),
        (2, 1, None, 0),
        (2, 50_000, "own", 2),
    ]


def test_completeness_counts_each_current_record_once(spark, tmp_path):
    answered = [[None, {"value": "0"}], [{"table_data": '{"columns": [], "a": 1}'}]]
    unanswered = [
        None,
        [],
        [None],
        [{"value": "[1,"}],
        [{"value": '" "'}],
        [{"table_data": "{}"}],
    ]
    records = [
        *(
            record(2, 3000 * index, project_id=1, response=response)
            for index, response in enumerate([*answered, *unanswered])
        ),
        record(1, 0, project_id=1, response=answered[0], updated_at=LANDED_AT),
        record(1, 1, project_id=2, updated_at=LANDED_AT),
        record(3, 0, project_id=4, response=answered[0]),
        record(3, 1, project_id=None, response=answered[0]),
    ]
    projects = [
        record(1, pos, id=project_id)
        for pos, project_id in enumerate([1, 1, 2, 3, None])
    ]
    lake = write_lake(
        tmp_path, project_records=projects * 2, response_records=records * 3
    )
    assert collect_tuples(
        answer_completeness(spark, lake).drop("template_name", "status")
    ) == [
        (1, 8, 2, 0.25, None),
        (2, 1, 0, 0.0, LANDED_AT),
        (3, 0, 0, None, None),
    ]


def test_completeness_tolerates_oversized_value_in_superseded_export(spark, tmp_path):
    records = [
        record(1, 0, project_id=1, response=[{"value": f' ["{"x" * 21_000_000}"]'}]),
        record(2, 0, project_id=1, response=[{"value": "[]"}]),
    ]
    lake = write_lake(
        tmp_path, project_records=[record(1, 0, id=1)], response_records=records
    )
    assert collect_tuples(
        answer_completeness(spark, lake), "n_records", "n_answered"
    ) == [(1, 0)]


def test_revisions_compare_full_response_arrays(revisions):
    a = {"value": "1"}
    b = {"value": "2"}
    grid = {"value": "1", "table_data": "{}"}
    unchanged = [(None, []), ([None], [{}]), ([a], [a]), ([a, None], [a, {}])]
    changed = [
        ([], [None]),
        ([a], [a, None]),
        ([a], [grid]),
        ([b, a], [b, grid]),
        ([a, b], [b, a]),
    ]
    records = [
        record(
            export_id,
            pos,
            project_id=1,
            question_id=pos,
            sequence_id=1,
            response=response,
        )
        for pos, pair in enumerate([*unchanged, *changed])
        for export_id, response in enumerate(pair)
    ]
    assert collect_tuples(
        revisions(records), "question_id", "change", "old_value", "new_value"
    ) == [
        (4, "changed", None, None),
        (5, "changed", "1", "1"),
        (6, "changed", "1", "1"),
        (7, "changed", "2", "2"),
        (8, "changed", "1", "2"),
    ]


def test_revisions_ignore_duplicates_null_keys_and_single_export_projects(revisions):
    def make_answer(export_id, record_pos, value, **key_overrides):
        answer_key = {
            "project_id": 1,
            "question_id": 1,
            "sequence_id": 1,
            **key_overrides,
        }
        return record(export_id, record_pos, **answer_key, response=[{"value": value}])

    records = [
        make_answer(1, 0, "0"),
        make_answer(1, 1, "1"),
        make_answer(2, 0, "2", question_id=None),
        make_answer(2, 1, "2", sequence_id=None),
        make_answer(2, 2, "2", project_id=None),
        make_answer(3, 0, "3", question_id=2),
        make_answer(3, 1, "3", project_id=2),
        make_answer(3, 2, "3", project_id=None),
        make_answer(4, 0, "1"),
    ]
    assert collect_tuples(revisions(records * 2)) == [
        (1, 3, 1, 1, 1, "removed", "1", None),
        (1, 3, 2, 1, 1, "added", None, "3"),
        (1, 4, 1, 1, 3, "added", None, "1"),
        (1, 4, 2, 1, 3, "removed", "3", None),
    ]


def test_revisions_treat_null_export_id_as_oldest(revisions):
    answer_key = {"project_id": 1, "question_id": 1, "sequence_id": 1}
    records = [
        record(None, 0, **answer_key, response=[{"value": "0"}]),
        record(1, 0, **answer_key, response=[{"value": "1"}]),
    ]
    assert collect_tuples(revisions(records)) == [
        (1, 1, 1, 1, None, "changed", "0", "1")
    ]
