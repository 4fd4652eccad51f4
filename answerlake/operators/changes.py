"""Upsert project records and detect the new or changed rows that need to be written."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    equal_null,
    lit,
    map_entries,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import MapType

from answerlake.operators.latest import keep_last

# Partition key for projects with a null ``entity_id``.
NO_ENTITY = "None"


def with_storage_keys(projects: DataFrame) -> DataFrame:
    """Add the keyed table's ``partition_key`` (entity id) and ``row_key`` (id), as strings."""
    return projects.withColumns(
        {
            "partition_key": coalesce(col("entity_id").cast("string"), lit(NO_ENTITY)),
            "row_key": col("id").cast("string"),
        }
    )


def upsert_projects(
    existing: DataFrame | None, incoming: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Union ``incoming`` with ``existing`` by column name and keep the latest row per id.

    Incoming rows take precedence on ties and over existing rows that lack the ``order_by``
    columns. The latest row is kept in full, including nulls, and its storage keys are recomputed.
    ``custom_fields`` is dropped.
    """
    combined = incoming.withColumn("_is_incoming", lit(True))
    if existing is not None:
        combined = combined.unionByName(existing, allowMissingColumns=True)
    latest = keep_last(
        combined.drop("custom_fields"), ["id"], [*order_by, "_is_incoming"]
    )
    return with_storage_keys(latest.drop("_is_incoming"))


def differing_columns(left: Column, right: Column, columns: Sequence[str]) -> Column:
    """Return the sorted, comma-separated names of the struct fields that differ (null-safe)."""
    names = (
        when(~equal_null(left[name], right[name]), name) for name in sorted(columns)
    )
    return concat_ws(",", *names)


def find_changes(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``source`` rows that are new or changed relative to ``target``.

    Both sides must have one row per key, and are compared on all shared columns with null-safe
    equality. ``change`` is 'new' or 'changed', and ``changed_columns`` lists the differing columns.
    """
    shared_cols = [name for name in source.columns if name in target.columns]
    row = struct(*(_to_comparable_column(source, name) for name in shared_cols))
    target_row = col("_stored")
    is_new = target_row.isNull()
    return (
        source.join(target.select(*keys, row.alias("_stored")), list(keys), "left")
        .filter(~equal_null(row, target_row))
        .select(
            *source.columns,
            when(is_new, "new").otherwise("changed").alias("change"),
            when(~is_new, differing_columns(row, target_row, shared_cols)).alias(
                "changed_columns"
            ),
        )
    )


def _to_comparable_column(df: DataFrame, name: str) -> Column:
    is_map = isinstance(df.schema[name].dataType, MapType)
    return sort_array(map_entries(name)).alias(name) if is_map else col(name)
