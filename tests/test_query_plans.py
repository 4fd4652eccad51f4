"""Check that jobs produce physical plans that scale to large inputs."""

import re

import pytest

from answerlake.jobs import discover_jobs, get_job_options
from tests.lakes import get_physical_plan

ROW_WISE_JOBS = [
    "date_answers",
    "flatten_responses",
    "grid_cells",
    "typed_compound_answers",
    "typed_list_answers",
    "typed_scalar_answers",
    "typed_series_answers",
]


@pytest.fixture
def plan(spark, awkward_lake, settings, monkeypatch):
    """Return a function that explains each step of a job at scale: many splits, no auto-broadcast."""
    settings(
        {
            "spark.sql.files.minPartitionNum": 4,
            "spark.sql.files.openCostInBytes": 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )
    written_dfs = []
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget

    def capture_write(df):
        written_dfs.append(df)
        return get_writer(df)

    def explain_job(name, mode="simple", **options):
        result_df = discover_jobs()[name](spark, awkward_lake, **options)
        return "\n".join(
            get_physical_plan(df, mode) for df in [*written_dfs, result_df]
        )

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write))
    return explain_job


@pytest.mark.parametrize(
    "name", ["filter_answers", "join_project_responses", "question_catalog"]
)
def test_current_responses_are_selected_once_with_single_shuffle(plan, name):
    plan_text = plan(name)
    assert len(re.findall("FileScan.*response_records", plan_text)) == 2
    assert not re.search(r"Exchange hashpartitioning\([^)]*record_pos", plan_text)


def test_project_join_does_not_reshuffle_responses(plan):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plan("join_project_responses", "formatted")
    )
    assert sum("response#" in columns for columns in shuffle_inputs) == 1


def test_completeness_shuffles_records_once_without_response_column(plan):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plan("answer_completeness", "formatted")
    )
    assert not [columns for columns in shuffle_inputs if "response#" in columns]
    assert (
        sum(
            "record_pos#" in columns and "project_id#" in columns
            for columns in shuffle_inputs
        )
        == 1
    )


def test_revisions_shuffle_answers_once_to_join_and_once_to_compare(plan):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plan("answer_revisions", "formatted")
    )
    assert sum("question_id#" in columns for columns in shuffle_inputs) == 2
    assert sum("items#" in columns for columns in shuffle_inputs) == 1


def test_null_asset_ids_are_filtered_before_asset_shuffle(plan):
    *_table_plans, result_plan = plan("load_fund_asset_model").split(
        "== Physical Plan =="
    )
    asset_shuffle_pattern = (
        r"Exchange hashpartitioning\(coalesce\(asset_id.*?PushedFilters: \[(.*?)\]"
    )
    assert re.findall(asset_shuffle_pattern, result_plan, re.DOTALL) == [
        "IsNotNull(asset_id)"
    ]


@pytest.mark.parametrize("name", ROW_WISE_JOBS)
def test_answer_decoding_avoids_shuffles_and_python_udfs(plan, name):
    *_quarantine_plans, result_plan = plan(name).split("== Physical Plan ==")
    assert not re.search("Exchange|Python|Arrow", result_plan)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("date_answers", "EqualTo(response_type,type_date)", "section_name"),
        ("grid_table", "EqualTo(text,Assets held at period end)", "entity_name"),
        (
            "grid_shape_report",
            "In(response_type, [type_dynamicgrid,type_grid])",
            "value:",
        ),
        ("aum_history", "EqualTo(response_type,type_aumtable)", "table_data"),
        ("answer_matrix", "In(text, [", "table_data"),
        ("approx_numeric_quantiles", "IsNotNull(question_id)", "table_data"),
        ("approx_question_cardinality", "IsNotNull(question_id)", "table_data"),
        ("projects_updated_between", "GreaterThanOrEqual(updated_at,", "response:"),
        ("sector_exposure", "EqualTo(subsection_name,Holdings)", "custom_fields"),
        ("join_project_responses", "IsNotNull(project_id)", "custom_fields"),
        ("first_project_responses", "EqualTo(path,projects.json)", "modified_at"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(plan, name, pushed, unread):
    scans = " ".join(re.findall("PushedFilters: .*", plan(name)))
    assert pushed in scans and unread not in scans


@pytest.mark.parametrize(
    "name",
    sorted(
        name
        for name, job in discover_jobs().items()
        if "work_dir" not in get_job_options(job)
    ),
)
def test_reports_do_not_force_broadcast_cross_join_or_single_partition(plan, name):
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|EvalPython", plan(name)
    )
