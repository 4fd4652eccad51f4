"""Test lossless parsing of numbers a double cannot represent, anywhere in the JSON. Data is synthetic."""

import pytest
from pyspark.sql.functions import coalesce, col, get

from answerlake.functions.grids import extract_grid_cells
from answerlake.functions.json_values import (
    as_string,
    as_text,
    get_field,
    json_type,
    parse_variant,
)
from answerlake.operators.answers import flatten, decode_answers
from answerlake.sources.records import (
    PROJECT_FIELDS,
    RESPONSE_FIELDS,
    read_records,
    with_further_fields,
)
from tests.lakes import collect_tuples

LONG_DIGITS = "1234567890" * 4 + "1"
EXPECTED_RENDERINGS = {
    "123456789012345678e0": "123456789012345678",
    "-1.2345678901234567891E-3": "-0.0012345678901234567891",
    f"{LONG_DIGITS}.50": f"{LONG_DIGITS}.5",
    "1e400": "1" + "0" * 400,
    "1e999999999": "1e999999999",
    f'{{"b": [{LONG_DIGITS}, "1e5]"], "a": 2e23}}': f'{{"a":2{"0" * 23},"b":[{LONG_DIGITS},"1e5]"]}}',
    '"a \\"1e5, b"': 'a "1e5, b',
}


def files(spark, contents):
    return spark.createDataFrame(list(enumerate(contents)), "file INT, content STRING")


def grid(value):
    return f'{{"columns": [{value}], "row": [{value} ]}}'


def test_preserves_precision_in_grid_headers_and_cells(spark):
    cell = extract_grid_cells(col("content"))[0]
    actual = collect_tuples(
        files(spark, map(grid, EXPECTED_RENDERINGS)),
        "file",
        cell["column_name"],
        cell["cell"],
    )
    assert actual == [
        (file_id, text, text)
        for file_id, text in enumerate(EXPECTED_RENDERINGS.values())
    ]


@pytest.mark.parametrize(
    "further_items", ["", ", 7"], ids=["regular", "with a stray item"]
)
def test_preserves_precision_in_response_values_and_grids(spark, further_items):
    contents = (
        f'[{{"response": [{{"value": {value}}}{further_items}]}},'
        f' {{"response_type": "type_grid", "response": [{{"table_data": {grid(value)}}}]}}]'
        for value in EXPECTED_RENDERINGS
    )
    answers_df = decode_answers(
        flatten(read_records(files(spark, contents), RESPONSE_FIELDS))
    )
    answer = coalesce("value", get("grid", 0)["cell"])
    expected = sorted([*enumerate(EXPECTED_RENDERINGS.values())] * 2)
    assert collect_tuples(answers_df.filter("item_pos = 0"), "file", answer) == expected


def test_preserves_precision_in_declared_and_extra_project_fields(spark):
    contents = (
        f'[{{"id": 123456789012345678e0, "status": {v}, "new": {v}}}]'
        for v in EXPECTED_RENDERINGS
    )
    projects_df = read_records(
        files(spark, contents), with_further_fields(PROJECT_FIELDS)
    )
    assert collect_tuples(
        projects_df, "file", "id", "status", "further_fields.new"
    ) == [
        (file_id, 123456789012345678, text, text)
        for file_id, text in enumerate(EXPECTED_RENDERINGS.values())
    ]


def test_malformed_files_yield_no_records(spark):
    contents = [
        f'[{{"id": 1e1, {LONG_DIGITS} : 2}}]',
        '[{"id": 01e1}]',
        '[{"id": 1e1, "status": "1e5}]',
    ]
    assert read_records(files(spark, contents), PROJECT_FIELDS).collect() == []


def test_nested_numbers_keep_json_number_type(spark):
    max_field = get_field(parse_variant("content"), "max")
    files_df = files(spark, ['{"max": 123456789012345678e0}'])
    actual = collect_tuples(
        files_df, as_text(max_field), json_type(max_field), as_string(max_field)
    )
    assert actual == [("123456789012345678", "number", None)]
