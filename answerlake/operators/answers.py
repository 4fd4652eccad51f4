"""Flatten nested response records into answers.

An answer's ``value`` and ``table_data`` are JSON strings until an operator decodes them. All
transformations in this module are row-wise, so none requires a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    exists,
    get,
    inline_outer,
    isnotnull,
    lit,
    nvl2,
    posexplode,
    posexplode_outer,
    raise_error,
    when,
)

from answerlake.functions.grids import extract_grid_cells, is_valid_grid
from answerlake.functions.json_values import json_as_text
from answerlake.model import GRID_TYPES
from answerlake.operators.problems import mark_problem, lineage_as_json


def has_response_type(*response_types: str) -> Column:
    """Return a predicate matching response records or answers of the given types."""
    return col("response_type").isin(list(response_types))


def flatten(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``response`` into one row per item: record columns, ``item_pos`` and item fields.

    A field declared on both the record and the item takes whichever value is non-null. If both
    are non-null, the job fails; use :func:`mark_ambiguous` to detect such records beforehand. With
    ``keep_empty``, a record with no items produces one row with a null ``item_pos``.
    """
    record_cols = [name for name in records.columns if name != "response"]
    item_cols = records.schema["response"].dataType.elementType.names
    explode = posexplode_outer if keep_empty else posexplode
    items = records.select(*record_cols, explode("response").alias("item_pos", "item"))
    return items.select(
        *(
            (
                _coalesce_record_and_item(name, lineage_as_json(items))
                if name in item_cols
                else name
            )
            for name in record_cols
        ),
        "item_pos",
        *(f"item.{name}" for name in item_cols if name not in record_cols),
    )


def first_item_value() -> Column:
    """Return the raw value of a record's first item."""
    return get("response.value", 0)


def has_items(field: str = "value") -> Column:
    """Match records with at least one item, reading only ``field`` to allow column pruning."""
    return array_size(f"response.{field}") > 0


def decode_answers(
    answers: DataFrame,
    grid_types: Sequence[str] = GRID_TYPES,
    keep_placeholders: bool = False,
) -> DataFrame:
    """Decode flattened answers: ``value`` to text, and ``table_data`` to a ``grid`` array.

    Each answer of one of the ``grid_types`` gets a null ``value`` and its own cells in ``grid``.
    ``grid`` is null for other answers and for invalid grids.
    """
    is_grid = has_response_type(*grid_types)
    return answers.withColumns(
        {
            "value": when(is_grid, None).otherwise(json_as_text("value")),
            "grid": when(
                is_grid, extract_grid_cells(col("table_data"), keep_placeholders)
            ),
        }
    ).drop("table_data")


def expand_grids(decoded_answers: DataFrame) -> DataFrame:
    """Explode grids to one row per cell; an answer with no cells keeps a row, padded with nulls."""
    other_cols = [name for name in decoded_answers.columns if name != "grid"]
    return decoded_answers.select(*other_cols, inline_outer("grid"))


def mark_invalid_grids(records: DataFrame) -> DataFrame:
    """Return the grid answers in ``records``, flagging unparseable ones as 'invalid_grid'."""
    table_data = col("table_data")
    grids = flatten(records).filter(has_response_type(*GRID_TYPES))
    return mark_problem(grids, ~is_valid_grid(table_data), "invalid_grid", table_data)


def mark_ambiguous(records: DataFrame) -> DataFrame:
    """Flag a record as 'ambiguous_field' if a field is set on both the record and an item."""
    item_cols = records.schema["response"].dataType.elementType.names
    conflicts = (
        when(isnotnull(name) & exists(f"response.{name}", isnotnull), name)
        for name in item_cols
        if name in records.columns
    )
    ambiguous_fields = concat_ws(",", *conflicts)
    return mark_problem(
        records, ambiguous_fields != "", "ambiguous_field", ambiguous_fields
    )


def _coalesce_record_and_item(name: str, lineage: Column) -> Column:
    item_col = f"item.{name}"
    message = f"the field '{name}' is set both on a response record and on its item at "
    conflict_error = raise_error(concat(lit(message), lineage))
    return nvl2(item_col, nvl2(name, conflict_error, item_col), name).alias(name)
