"""Read snapshots stored as single JSON documents.

A document is either record-oriented (an array of project records) or column-oriented
(``{column: {row label: value}}``). Row labels are integers and may appear in any order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    create_map,
    flatten,
    forall,
    isnotnull,
    isnull,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from answerlake.functions.json_values import bind, parse_json_strict
from answerlake.operators.problems import mark_problem
from answerlake.sources.records import PROJECT_FIELDS, TEXT, convert, parse_records

_FIELDS = {**PROJECT_FIELDS, "PartitionKey": TEXT, "RowKey": TEXT}
_STORED_COLUMN_TYPE = "MAP<STRING, VARIANT>"


def scan_snapshot_documents(documents: DataFrame) -> DataFrame:
    """Return one row per project in each document (``snapshot_id``, ``content``).

    ``row_label`` is the stored label, or the array index for a record-oriented document.
    ``record_pos`` numbers a document's rows in label order. A document that matches neither layout
    produces one row flagged 'unreadable_snapshot'. Each document is transposed within its
    partition, which avoids a shuffle.
    """
    json_text = col("content")
    rows = when(
        json_text.rlike(r"\A\s*\["), _parse_record_oriented(json_text)
    ).otherwise(_parse_column_oriented(json_text))
    parsed = documents.withColumn("rows", rows)
    passthrough_cols = ("snapshot_id", "problem", "evidence")
    return (
        mark_problem(parsed, isnull("rows"), "unreadable_snapshot", json_text)
        .select(*passthrough_cols, posexplode_outer("rows").alias("record_pos", "row"))
        .filter("record_pos IS NOT NULL OR problem IS NOT NULL")
        .select(
            *passthrough_cols,
            "row.row_label",
            "record_pos",
            *convert(col("row"), _FIELDS),
        )
        .withColumnsRenamed({"PartitionKey": "partition_key", "RowKey": "row_key"})
    )


def _parse_record_oriented(json_text: Column) -> Column:
    return transform(
        parse_records(json_text, _FIELDS),
        lambda record, position: record.withField("row_label", position.cast("bigint")),
    )


def _parse_column_oriented(json_text: Column) -> Column:
    def transpose(columns: Column) -> Column:
        # A JSON null column has no keys, so the null propagates to the labels and the result.
        keys = array_distinct(flatten(transform(map_values(columns), map_keys)))
        labels = sort_array(
            transform(
                keys,
                lambda key: struct(
                    key.try_cast("bigint").alias("number"), key.alias("key")
                ),
            )
        )
        return bind(
            labels, lambda sorted_labels: _columns_to_rows(columns, sorted_labels)
        )

    return bind(
        parse_json_strict(json_text, f"MAP<STRING, {_STORED_COLUMN_TYPE}>"), transpose
    )


def _columns_to_rows(columns: Column, labels: Column) -> Column:
    # A map key lookup is a linear search. map_zip_with hashes the keys and preserves the first
    # map's order, so it aligns an entire column with the labels in linear time.
    label_map = map_from_arrays(labels["key"], labels["number"])
    empty_map = create_map().cast(_STORED_COLUMN_TYPE)

    def align_column(name: str) -> Column:
        value_map = coalesce(columns[name], empty_map)
        return map_values(
            map_zip_with(label_map, value_map, lambda _key, _number, value: value)
        )

    rows = arrays_zip(
        *(align_column(name).alias(name) for name in _FIELDS),
        labels["number"].alias("row_label"),
    )
    return when(forall(labels["number"], isnotnull), rows)
