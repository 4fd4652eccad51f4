"""Decode grid answers, the small tables that respondents fill in.

A grid is *valid* if it is a JSON object whose ``columns`` field is a list of headers. Every
non-metadata key labels a *data row*, in document order. Grids are parsed as maps, because a
variant would sort the keys and lose that order.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    flatten,
    get,
    isnotnull,
    map_entries,
    struct,
    transform,
    when,
)

from answerlake.functions.json_values import as_list, as_text, bind, parse_json_strict

GRID_SCHEMA = "MAP<STRING, VARIANT>"

# Grid keys that hold metadata rather than data rows.
METADATA_KEYS = ("columns", "rows", "column_types", "column_options")

# Unused grid columns are exported with headers that contain this word.
PLACEHOLDER_HEADER = "None"

CELL_COLUMNS = ("row_pos", "row_label", "col_pos", "column_name", "cell")


def is_valid_grid(table_data: Column) -> Column:
    """Check whether JSON text is a valid grid, without building its rows."""
    return isnotnull(
        parse_json_strict(table_data, "STRUCT<columns: ARRAY<VARIANT>>")["columns"]
    )


def decode_grid(table_data: Column) -> Column:
    """Parse JSON text into ``struct<headers, rows>``, or return null for an invalid grid.

    Each row is ``struct<label, is_list, cells>``, where cell *i* belongs to header *i*. A non-list
    row value is repeated across all columns if all the grid's lists, including metadata, have the
    same length. Otherwise it fills only the first column.
    """
    entries = transform(
        map_entries(parse_json_strict(table_data, GRID_SCHEMA)),
        lambda entry: entry.withField("list", as_list(entry["value"])),
    )
    return bind(bind(entries, _extract_grid_structure), _build_grid)


def is_data_header(header: Column, keep_placeholders: bool = False) -> Column:
    """Check whether a header names a data column.

    With ``keep_placeholders`` only null headers are dropped, which preserves real headers such as
    "None of these".
    """
    has_name = isnotnull(header)
    return (
        has_name
        if keep_placeholders
        else has_name & ~header.contains(PLACEHOLDER_HEADER)
    )


def extract_grid_cells(table_data: Column, keep_placeholders: bool = False) -> Column:
    """Return a grid's cells as an array of ``CELL_COLUMNS`` structs in row-major order.

    Short rows are padded with null and extra cells are dropped. Positions are zero-based and are
    not renumbered when a header is dropped. Returns null for an invalid grid.
    """

    def build_row_cells(headers: Column, row: Column, row_pos: Column) -> Column:
        return transform(
            headers,
            lambda header, col_pos: struct(
                row_pos.alias("row_pos"),
                row["label"].alias("row_label"),
                col_pos.alias("col_pos"),
                header.alias("column_name"),
                as_text(get(row["cells"], col_pos)).alias("cell"),
            ),
        )

    def flatten_grid(grid: Column) -> Column:
        by_row = transform(
            grid["rows"], lambda row, pos: build_row_cells(grid["headers"], row, pos)
        )
        return F.filter(
            flatten(by_row),
            lambda cell: is_data_header(cell["column_name"], keep_placeholders),
        )

    return bind(decode_grid(table_data), flatten_grid)


def extract_grid_rows(table_data: Column, headers: Mapping[str, str]) -> Column:
    """Return a grid's data rows as ``array<struct<row_pos, row_label, is_list, ...>>``.

    ``headers`` maps each additional output field to the exact header to read, as text. Duplicate
    headers resolve to the first occurrence. A missing header or a short row yields null.
    """

    def get_cell(grid: Column, row: Column, header: str) -> Column:
        position = array_position(grid["headers"], header).cast("int") - 1
        return as_text(get(row["cells"], position))

    def build_rows(grid: Column) -> Column:
        return transform(
            grid["rows"],
            lambda row, row_pos: struct(
                row_pos.alias("row_pos"),
                row["label"].alias("row_label"),
                row["is_list"].alias("is_list"),
                *(
                    get_cell(grid, row, header).alias(name)
                    for name, header in headers.items()
                ),
            ),
        )

    return bind(decode_grid(table_data), build_rows)


def _extract_grid_structure(entries: Column) -> Column:
    headers = get(F.filter(entries, lambda entry: entry["key"] == "columns"), 0)["list"]
    lengths = transform(entries, lambda entry: array_size(entry["list"]))
    return struct(
        transform(headers, as_text).alias("headers"),
        (array_min(lengths) == array_max(lengths)).alias("is_even"),
        F.filter(entries, lambda entry: ~entry["key"].isin(*METADATA_KEYS)).alias(
            "entries"
        ),
    )


def _build_grid(outline: Column) -> Column:
    headers = outline["headers"]
    scalar_width = when(outline["is_even"], array_size(headers)).otherwise(1)
    rows = transform(
        outline["entries"],
        lambda entry: struct(
            entry["key"].alias("label"),
            isnotnull(entry["list"]).alias("is_list"),
            coalesce(entry["list"], array_repeat(entry["value"], scalar_width)).alias(
                "cells"
            ),
        ),
    )
    return when(
        isnotnull(headers), struct(headers.alias("headers"), rows.alias("rows"))
    )
