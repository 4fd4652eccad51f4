"""Write one wide Parquet table per grid question in a single pass, each with its own schema.

``<location>/<question_id>/`` is a standard Parquet table. It has the ``ROW_COLUMNS`` followed by
one string column per (header, occurrence) pair. Spark column names are case-insensitive, so
columns are named ``<position>_<sanitized header>``. The original header and occurrence are stored
in the file metadata and in the ``<location>/columns`` table.
"""

import json
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    inline,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from answerlake.file_tasks import map_files, repartition_by_file_size
from answerlake.functions.grids import decode_grid, is_data_header
from answerlake.functions.json_values import as_text
from answerlake.operators.skew import skew_join
from answerlake.sinks.objects import open_object, open_target
from answerlake.storage import TaskFolder, materialize, open_file

ROW_COLUMNS = {
    "project_id": pa.int64(),
    "record_pos": pa.int32(),
    "item_pos": pa.int32(),
    "row_pos": pa.int32(),
    "row_label": pa.string(),
}

_HEADER_KEYS = ("column_name", "occurrence")
_ROW_SCHEMA = (
    "project_id BIGINT, record_pos INT, item_pos INT, row_pos INT, row_label STRING"
)
_CELLS_SCHEMA = (
    "cells ARRAY<STRUCT<column_name: STRING, occurrence: INT, cell: STRING>>"
)
_CELLS_PER_ROW_GROUP = 500_000


def write_grid_tables(
    grids: DataFrame, location: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write valid grid answers and return each file's ``question_id``, ``location`` and size.

    Large questions are hash-partitioned across several files. Each file's task receives the column
    layout before the data rows. Task retries are idempotent: the same rows go to the same path.
    """
    grid = col("grid")
    answer_keys = ["project_id", "record_pos", "item_pos"]
    text_rows = transform(
        grid["rows"],
        lambda row: row.withField("cells", transform(row["cells"], as_text)),
    )
    decoded = materialize(
        grids.withColumn("grid", decode_grid(col("table_data"))).select(
            "question_id",
            *answer_keys,
            _number_header_occurrences(grid["headers"]).alias("headers"),
            text_rows.alias("rows"),
        )
    )
    columns = materialize(_build_column_layout(decoded))
    columns.write.parquet(f"{location}/columns")
    file_counts = decoded.groupBy("question_id").agg(
        (floor(F.sum(size("rows")) / rows_per_file) + 1).alias("n_files")
    )
    layouts = columns.groupBy("question_id").agg(
        sort_array(collect_list(struct(*_HEADER_KEYS, "stored_as"))).alias("layout")
    )
    layout_rows = file_counts.join(layouts, "question_id", "left").select(
        "question_id",
        explode(sequence(lit(0), col("n_files") - 1)).alias("file"),
        "layout",
    )
    file_index = pmod(xxhash64(*answer_keys), col("n_files"))
    data_rows = skew_join(decoded, file_counts, ["question_id"]).withColumn(
        "file", file_index
    )
    sorted_df = (
        layout_rows.unionByName(data_rows, allowMissingColumns=True)
        .repartition("question_id", "file")
        .sortWithinPartitions("question_id", "file", *answer_keys)
    )
    folder = open_target(grids, location)
    schema = "question_id BIGINT, location STRING, n_bytes BIGINT"
    return materialize(
        map_files(sorted_df, lambda rows: _write_files(rows, folder), schema)
    )


def read_grid_cells(files: DataFrame) -> DataFrame:
    """Read grid ``files`` for any questions and unpivot to one row per cell, including nulls."""

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for file in rows:
            with open_file(file["location"]) as stream:
                parquet_file = pq.ParquetFile(stream)
                layout = json.loads(parquet_file.schema_arrow.metadata[b"headers"])
                for batch in parquet_file.iter_batches(_rows_per_row_group(layout)):
                    for row in batch.to_pylist():
                        cells = [
                            {**column, "cell": row[column["stored_as"]]}
                            for column in layout
                        ]
                        yield {
                            **row,
                            "question_id": file["question_id"],
                            "cells": cells,
                        }

    schema = f"question_id BIGINT, {_ROW_SCHEMA}, {_CELLS_SCHEMA}"
    grid_rows = map_files(
        repartition_by_file_size(files, "location"), read_partition, schema
    )
    return grid_rows.select("question_id", *ROW_COLUMNS, inline("cells"))


def _number_header_occurrences(headers: Column) -> Column:
    """Pair each header with its 1-based occurrence number among identical headers."""

    def add_occurrence(header: Column, position: Column) -> Column:
        matches = F.filter(
            F.slice(headers, 1, position + 1), lambda other: other == header
        )
        return struct(header.alias("column_name"), size(matches).alias("occurrence"))

    return transform(headers, add_occurrence)


def _build_column_layout(decoded: DataFrame) -> DataFrame:
    position = row_number().over(
        Window.partitionBy("question_id").orderBy(*_HEADER_KEYS)
    )
    sanitized_name = substring(regexp_replace("column_name", r"\W+", "_"), 1, 60)
    return (
        decoded.select("question_id", inline("headers"))
        .filter(is_data_header(col("column_name")))
        .distinct()
        .withColumn("stored_as", concat_ws("_", position, sanitized_name))
    )


def _write_files(rows: Iterator[dict], folder: TaskFolder) -> Iterator[dict]:
    for (question_id, file_index), file_rows in groupby(
        rows, itemgetter("question_id", "file")
    ):
        layout = next(file_rows)["layout"] or []
        fields = {
            **ROW_COLUMNS,
            **{column["stored_as"]: pa.string() for column in layout},
        }
        schema = pa.schema(fields, {"headers": json.dumps(layout)})
        pivoted = _pivot_rows(file_rows, layout)
        name = f"{question_id}/part-{file_index:05d}.parquet"
        with open_object(*folder.open(), name) as file:
            with pq.ParquetWriter(file, schema) as writer:
                while row_group := list(islice(pivoted, _rows_per_row_group(layout))):
                    writer.write_table(pa.Table.from_pylist(row_group, schema))
            n_bytes = file.tell()
        yield {
            "question_id": question_id,
            "location": folder.location_of(name),
            "n_bytes": n_bytes,
        }


def _pivot_rows(grids: Iterator[dict], layout: list[dict]) -> Iterator[dict]:
    """Key each row's cells by output column name. Cells of dropped headers get an empty key."""
    header_key = itemgetter(*_HEADER_KEYS)
    name_by_header = {header_key(column): column["stored_as"] for column in layout}
    for grid in grids:
        column_names = [
            name_by_header.get(header_key(header), "") for header in grid["headers"]
        ]
        for position, row in enumerate(grid["rows"]):
            cells = dict(zip(column_names, row["cells"]))
            yield {**grid, "row_pos": position, "row_label": row["label"], **cells}


def _rows_per_row_group(layout: list[dict]) -> int:
    return _CELLS_PER_ROW_GROUP // (len(ROW_COLUMNS) + len(layout)) + 1
