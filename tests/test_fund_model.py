"""Test loading answers into the fund data model."""

import json

import pytest

from answerlake.plans.defaults import TEMPLATE
from answerlake.plans.fund_model import load_fund_asset_model
from tests.brute_force import terms
from tests.brute_force.funds import fund_answers
from tests.lakes import (
    LANDED_AT,
    quarantined_problems,
    read_lake,
    collect_tuples,
    write_lake,
)

KEY_COLUMNS = {"funds": "fund_id", "assets": "asset_id", "attributes": "attribute_id"}


def test_keys_are_unique_and_every_answer_is_loaded_or_quarantined(
    spark, lake, workspace
):
    values_df = load_fund_asset_model(spark, lake, work_dir=workspace.location)
    holdings_df = workspace.versions("holdings").latest()
    for table_name, key_column in KEY_COLUMNS.items():
        dimension_keys = collect_tuples(
            workspace.versions(table_name).latest(), key_column
        )
        assert len(set(dimension_keys) - {(None,)}) == len(dimension_keys)
        for fact_df in (values_df, holdings_df):
            if key_column in fact_df.columns:
                assert set(collect_tuples(fact_df, key_column)) - {(None,)} <= set(
                    dimension_keys
                )

    tables = read_lake(lake)
    projects = terms.current_projects(tables)
    quarantined_df = workspace.quarantine.read().filter("problem <> 'missing_id'")
    quarantined_keys = {
        tuple(json.loads(origin).values())
        for (origin,) in collect_tuples(quarantined_df, "origin")
    }
    assert collect_tuples(
        values_df, "fund_id", "project_id", "record_pos", "item_pos"
    ) == sorted(
        (
            answer["entity_id"],
            answer["project_id"],
            answer["record_pos"],
            answer["item_pos"],
        )
        for answer in fund_answers(tables)
        if answer["completed_at"]
        and projects[answer["project_id"]]["template_name"] == TEMPLATE
        and (answer["export_id"], answer["record_pos"]) not in quarantined_keys
    )


@pytest.mark.parametrize(
    "is_reversed", [True, False], ids=["exported backwards", "place missing"]
)
def test_assigns_answers_to_preceding_asset_name(
    spark, tmp_path, workspace, is_reversed
):
    grid = {
        "columns": ["Asset", "Sector", "Value"],
        "r0": ["Port", "Transport", "12.50"],
    }
    name_question = (2, "Name of the asset", "type_text", "Asset detail")
    revenue_question = (3, "Revenue", "type_numeric", "Asset detail")
    answers = [
        ((1, "Assets held", "type_grid", "Holdings"), {"table_data": json.dumps(grid)}),
        (name_question, {"value": '" PORT "'}),
        (revenue_question, {"value": "5"}),
        ((2, None, None, None), {"value": '"Rail"'}),
        (revenue_question, {"value": '"7"'}),
        (name_question, {"value": '""'}),
        (revenue_question, {"value": "8"}),
        ((4, "Gearing", "type_percentage", "Exposure"), {"value": "40"}),
    ]
    ingest_metadata = {"export_id": 1, "record_pos": 0, "landed_at": LANDED_AT}
    question_fields = ("question_id", "text", "response_type", "subsection_name")
    records = [
        dict(
            zip(question_fields, question),
            project_id=1,
            response=[item],
            sequence_id=position,
        )
        | ingest_metadata
        | {"record_pos": len(answers) - position if is_reversed else position}
        for position, (question, item) in enumerate(answers)
    ]
    if not is_reversed:
        records[3]["sequence_id"] = None
    project = {
        "id": 1,
        "entity_id": 10,
        "template_name": TEMPLATE,
        "completed_at": LANDED_AT,
    }
    listing = {
        "listing_id": 1,
        "fetched_at": LANDED_AT,
        "body": '[{"id": "10", "name": "A Fund"}]',
    }
    lake = write_lake(
        tmp_path,
        project_records=[project | ingest_metadata],
        response_records=records,
        product_listings=[listing],
    )

    values_df = load_fund_asset_model(spark, lake, work_dir=workspace.location)

    numeric_df = values_df.filter("value_number IS NOT NULL")
    assert collect_tuples(
        numeric_df, "fund_name", "asset_name", "attribute_name", "value_number"
    ) == [
        ("A Fund", None, "Gearing", 40),
        ("A Fund", "Port", "Revenue", 5),
        ("A Fund", "Rail", "Revenue", 7),
    ]
    assets_df = workspace.versions("assets").latest()
    holdings_df = workspace.versions("holdings").latest().join(assets_df, "asset_id")
    columns = ("fund_id", "asset_name", "sector", "amount")
    assert collect_tuples(holdings_df, *columns) == [(10, "Port", "Transport", 12.5)]
    assert quarantined_problems(workspace) == ["unnamed_asset"] * 2
