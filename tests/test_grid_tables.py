"""Test the wide tables written for grid questions by reading them back as plain Parquet."""

import json

from answerlake.sinks.grid_tables import write_grid_tables
from tests.lakes import collect_tuples

GRID_SCHEMA = (
    "question_id LONG, project_id LONG, record_pos INT, item_pos INT, table_data STRING"
)


def test_splits_large_question_into_files_with_identical_schema(spark, tmp_path):
    grids = [
        {"columns": ["A b", "a b", "None", "A b"], "r": [i, 2, 3, 4]} for i in range(9)
    ]
    rows = [
        (7, i, 0, 0, json.dumps(grid))
        for i, grid in enumerate([*grids, {"columns": [5]}])
    ]
    rows.append((8, 0, 1, 0, '{"columns": [], "r": []}'))
    write_grid_tables(
        spark.createDataFrame(rows, GRID_SCHEMA), str(tmp_path), rows_per_file=3
    )

    column_mapping = collect_tuples(spark.read.parquet(str(tmp_path / "columns")))
    assert [row[1:3] for row in column_mapping] == [
        ("5", 1),
        ("A b", 1),
        ("A b", 2),
        ("a b", 1),
    ]
    wide_df = spark.read.parquet(str(tmp_path / "7"))
    assert len(wide_df.inputFiles()) == 4
    cells = collect_tuples(wide_df, *(row[3] for row in column_mapping))
    assert cells == [(None, str(i), "4", "2") for i in range(9)]
    assert collect_tuples(spark.read.parquet(str(tmp_path / "8"))) == [
        (0, 1, 0, 0, "r")
    ]
