"""Parse JSON record files using explicit schemas.

A file is *readable* if it is a single well-formed array of objects. Regardless of source, each file
is a row with its text in ``content`` and is parsed in the JVM. Records retain their position in the
file, which last-record-wins deduplication requires and Spark's JSON source does not expose. A row
with ``first_record`` is a file chunk whose record positions are offset by that value.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    forall,
    get_json_object,
    isnotnull,
    isnull,
    json_object_keys,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_variant_get,
    when,
    zip_with,
)

from answerlake.functions.grids import GRID_SCHEMA
from answerlake.functions.json_values import (
    as_id,
    as_json,
    as_list,
    as_text,
    as_timestamp,
    bind,
    parse_json_permissive,
    parse_json_strict,
    parse_variant,
)
from answerlake.model import EXTRA_FIELDS_COLUMN
from answerlake.operators.problems import mark_problem

_UNTYPED_RECORD_TYPE = "MAP<STRING, VARIANT>"


@dataclass(frozen=True)
class Field:
    """The Spark type used to parse a JSON field, and its conversion to an output column.

    ``reorder`` applies to values whose key order matters. It takes the parsed value with sorted
    keys and the raw JSON, and restores the original key order.
    """

    parsed_as: str
    convert: Callable[[Column], Column]
    reorder: Callable[[Column, Column], Column] | None = None


Fields = Mapping[str, Field]


def _restore_key_order(grid: Column, written: Column) -> Column:
    keys = json_object_keys(written)
    reordered = map_from_arrays(keys, transform(keys, lambda key: grid[key]))
    return when(isnotnull(grid), reordered)


ID = Field("VARIANT", lambda value: as_id(as_text(value)))
TEXT = Field("VARIANT", as_text)
TIME = Field("VARIANT", lambda value: as_timestamp(as_text(value)))
JSON = Field("VARIANT", as_json)
GRID = Field(GRID_SCHEMA, as_json, _restore_key_order)
ELEMENTS = Field("VARIANT", as_list)


def nested(fields: Fields) -> Field:
    """Define a field containing an array of objects with the given ``fields``."""
    order_sensitive_fields = {
        name: field for name, field in fields.items() if field.reorder
    }

    def reorder_item_keys(item: Column, written: Column) -> Column:
        reordered = item
        for name, field in order_sensitive_fields.items():
            field_json = get_json_object(written, f"$.{name}")
            reordered = reordered.withField(name, field.reorder(item[name], field_json))
        return reordered

    def reorder_keys(items: Column, written: Column) -> Column:
        raw_items = parse_json_strict(written, "ARRAY<STRING>")
        return zip_with(items, raw_items, reorder_item_keys)

    return Field(
        _to_array_ddl(fields),
        lambda items: transform(items, lambda item: struct(*convert(item, fields))),
        reorder_keys if order_sensitive_fields else None,
    )


def with_further_fields(fields: Fields, exclude: Iterable[str] = ()) -> Fields:
    """Extend a schema with ``further_fields``, a string map of a record's undeclared fields.

    The map is sorted by key and omits null values. It is null if there are no entries.
    """
    known_names = [*fields, *exclude]

    def extract_extra_fields(record: Column) -> Column:
        extra_fields = map_filter(record, lambda name, _: ~name.isin(known_names))
        text_entries = map_entries(
            transform_values(extra_fields, lambda _, value: as_text(value))
        )
        non_null_entries = sort_array(
            F.filter(text_entries, lambda entry: isnotnull(entry["value"]))
        )
        return bind(
            non_null_entries,
            lambda entries: when(size(entries) > 0, map_from_entries(entries)),
        )

    return {
        **fields,
        EXTRA_FIELDS_COLUMN: Field(_UNTYPED_RECORD_TYPE, extract_extra_fields),
    }


def select_fields(fields: Fields, *names: str) -> Fields:
    """Select a subset of a schema's fields; the parser skips undeclared fields."""
    return {name: fields[name] for name in names}


def convert(record: Column, fields: Fields) -> list[Column]:
    """Convert a parsed record to one typed column per field."""
    return [field.convert(record[name]).alias(name) for name, field in fields.items()]


def _to_array_ddl(fields: Fields) -> str:
    declared_names = (name for name in fields if name != EXTRA_FIELDS_COLUMN)
    fields_ddl = ", ".join(
        f"`{name}`: {fields[name].parsed_as}" for name in declared_names
    )
    return f"ARRAY<STRUCT<{fields_ddl}>>"


PROJECT_FIELDS = {
    "id": ID,
    "entity_id": ID,
    "entity_name": TEXT,
    "template_name": TEXT,
    "status": TEXT,
    "created_at": TIME,
    "started_at": TIME,
    "completed_at": TIME,
}
LISTED_PROJECT_FIELDS = {**PROJECT_FIELDS, "custom_fields": TEXT}

_QUESTION_FIELDS = {
    "project_id": ID,
    "entity_name": TEXT,
    "section_id": ID,
    "section_name": TEXT,
    "subsection_id": ID,
    "subsection_name": TEXT,
    "sequence_id": ID,
    "question_id": ID,
    "response_type": TEXT,
    "text": TEXT,
}
_ITEM_FIELDS = {"value": JSON, "table_data": GRID}

# Standard export schema: the question text is the only question field allowed on items.
RESPONSE_FIELDS = {
    **_QUESTION_FIELDS,
    "updated_at": TIME,
    "response": nested({"text": TEXT, **_ITEM_FIELDS}),
}

# Relaxed schema: any answer field may appear at the record or item level.
LOOSE_RESPONSE_FIELDS = {
    **_QUESTION_FIELDS,
    "updated_at": TIME,
    **_ITEM_FIELDS,
    "response": nested({**_QUESTION_FIELDS, **_ITEM_FIELDS}),
}


def count_records(json_text: Column) -> Column:
    """Count a file's records without materializing them; return null if it is unreadable."""
    return array_size(_parse_object_array(json_text, "STRUCT<>"))


def parse_untyped_records(json_text: Column) -> Column:
    """Parse a file into one map per record, preserving all fields in their original order."""
    return _parse_object_array(json_text, _UNTYPED_RECORD_TYPE)


def parse_records(json_text: Column, fields: Fields) -> Column:
    """Parse a file into an array of records for :func:`convert`; return null if it is unreadable.

    A field that does not match the schema becomes null without making the file unreadable. Only
    files with parse errors are parsed again, to distinguish schema mismatches from malformed files.
    """

    def validate_or_reparse(parsed: Column) -> Column:
        matches_schema = parsed["fits"] & forall(parsed["body"], isnotnull)
        is_readable = isnotnull(count_records(json_text))
        return when(matches_schema, parsed["body"]).when(
            is_readable, _parse_leniently(json_text, fields)
        )

    records = bind(
        parse_json_permissive(json_text, _to_array_ddl(fields)), validate_or_reparse
    )
    if EXTRA_FIELDS_COLUMN not in fields:
        return records
    return zip_with(
        records,
        parse_untyped_records(json_text),
        lambda typed, untyped: typed.withField(EXTRA_FIELDS_COLUMN, untyped),
    )


def read_records(
    files: DataFrame, fields: Fields, keep_empty: bool = False
) -> DataFrame:
    """Return one row per record in each readable file.

    ``content`` is replaced by ``record_pos`` and the declared fields; other columns pass through.
    With ``keep_empty``, a file without records produces one row with a null ``record_pos``.
    """
    passthrough_cols = [column for column in files.columns if column != "content"]
    explode = posexplode_outer if keep_empty else posexplode
    records = explode(parse_records(col("content"), fields)).alias(
        "record_pos", "record"
    )
    return _convert_records(files.select(*passthrough_cols, records), fields)


def scan_records(
    files: DataFrame, fields: Fields, keep_empty: bool = False
) -> DataFrame:
    """Like :func:`read_records`, but emit a row flagged 'unreadable_file' per unreadable file."""
    json_text = col("content")
    parsed = files.withColumn("records", parse_records(json_text, fields))
    flagged = mark_problem(parsed, isnull("records"), "unreadable_file", json_text)
    passthrough_cols = [
        column for column in flagged.columns if column not in ("content", "records")
    ]
    exploded = flagged.select(
        *passthrough_cols, posexplode_outer("records").alias("record_pos", "record")
    )
    if not keep_empty:
        exploded = exploded.filter("record_pos IS NOT NULL OR problem IS NOT NULL")
    return _convert_records(exploded, fields)


def with_validated_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Cast ``key`` from string to integer, flagging records that fail as 'unusable_id'."""
    flagged = mark_problem(df, isnull(as_id(key)), "unusable_id", col(key))
    return flagged.withColumn(key, as_id(key))


def _parse_object_array(json_text: Column, object_type: str) -> Column:
    return bind(
        parse_json_strict(json_text, f"ARRAY<{object_type}>"),
        lambda records: when(forall(records, isnotnull), records),
    )


def _convert_records(df: DataFrame, fields: Fields) -> DataFrame:
    if "first_record" in df.columns:
        df = df.withColumn("record_pos", col("first_record") + col("record_pos"))
    passthrough_cols = [
        column for column in df.columns if column not in ("first_record", "record")
    ]
    return df.select(*passthrough_cols, *convert(col("record"), fields))


def _parse_leniently(json_text: Column, fields: Fields) -> Column:
    # The parser rejects an entire response if any item is not an object. A variant cast nulls only
    # that item but sorts grid rows, so their original order is restored from the raw JSON.
    root_field = nested(fields)
    records = try_variant_get(parse_variant(json_text), "$", root_field.parsed_as)
    return root_field.reorder(records, json_text) if root_field.reorder else records
