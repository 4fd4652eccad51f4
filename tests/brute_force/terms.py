"""Reference implementation of the export format rules, using only the standard library."""

import datetime as dt
import io
import json
import re
import zipfile
import zlib
from collections import defaultdict
from decimal import Decimal
from itertools import groupby

PROJECT_ID_FIELDS = ("id", "entity_id")
PROJECT_TEXT_FIELDS = ("entity_name", "template_name", "status")
PROJECT_TIME_FIELDS = ("created_at", "started_at", "completed_at")
PROJECT_FIELDS = (*PROJECT_ID_FIELDS, *PROJECT_TEXT_FIELDS, *PROJECT_TIME_FIELDS)
RESPONSE_ID_FIELDS = (
    "project_id",
    "section_id",
    "subsection_id",
    "sequence_id",
    "question_id",
)
RESPONSE_TEXT_FIELDS = (
    "entity_name",
    "section_name",
    "subsection_name",
    "response_type",
    "text",
)
GRID_TYPES = ("type_grid", "type_dynamicgrid")
NUMBER_TYPES = ("type_numeric", "type_integer", "type_percentage")
TEMPLATE = "Infrastructure Year End"
RESPONSES_SUFFIX = "/responses/responses.json"
NULL_CELL = dict.fromkeys(("row_pos", "row_label", "col_pos", "column_name", "cell"))


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json(raw_json):
    try:
        decoded = raw_json.decode() if isinstance(raw_json, bytes) else raw_json
        return json.loads(
            decoded, parse_float=Decimal, parse_constant=_reject_json_constant
        )
    except (TypeError, ValueError):
        return None


def compact(value):
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(k)}:{compact(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, Decimal):
        digits = format(value, "f") if value else "0"
        return digits.rstrip("0").rstrip(".") if "." in digits else digits
    return json.dumps(value, ensure_ascii=False)


def text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def trim(value):
    return (text(value) or "").strip(" ") or None


def _read(value, pattern, convert):
    try:
        return (
            convert(trim(value))
            if re.fullmatch(pattern, trim(value) or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_id(value):
    return _read(value, r"\d{1,18}", int)


def number(value):
    return _read(value, r"-?\d{1,18}(\.\d{1,10})?", Decimal)


def date(value):
    return _read(value, r"\d{4}-\d\d-\d\d", dt.date.fromisoformat)


def parse_timestamp(value):
    return _read(value, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", dt.datetime.fromisoformat)


def flag(value):
    booleans = {
        "true": True,
        "yes": True,
        "1": True,
        "false": False,
        "no": False,
        "0": False,
    }
    return booleans.get((trim(value) or "").lower())


def field(value, name):
    return value.get(name) if isinstance(value, dict) else None


def elements(value):
    return value if isinstance(value, list) else []


def in_date_range(timestamp, start_date, end_date="9999-12-31"):
    return (
        timestamp is not None and start_date <= timestamp.date().isoformat() <= end_date
    )


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def sort_key(*keys):
    """Return a sort key function that orders nulls first."""
    return lambda row: [(row[key] is not None, row[key]) for key in keys]


def records(content):
    parsed = parse_json(content)
    is_valid = isinstance(parsed, list) and all(
        isinstance(record, dict) for record in parsed
    )
    return parsed if is_valid else None


def project(record):
    return {
        **{name: parse_id(record.get(name)) for name in PROJECT_ID_FIELDS},
        **{name: text(record.get(name)) for name in PROJECT_TEXT_FIELDS},
        **{name: parse_timestamp(record.get(name)) for name in PROJECT_TIME_FIELDS},
    }


def response(record):
    items = record.get("response")
    return {
        **{name: parse_id(record.get(name)) for name in RESPONSE_ID_FIELDS},
        **{name: text(record.get(name)) for name in RESPONSE_TEXT_FIELDS},
        "updated_at": parse_timestamp(record.get("updated_at")),
        "n_items": len(items) if isinstance(items, list) else None,
    }


def parse_file_answers(content):
    for record_pos, record in enumerate(records(content) or []):
        for item_pos, item in enumerate(elements(record.get("response"))):
            row = {**response(record), "record_pos": record_pos, "item_pos": item_pos}
            if row["text"] is None:
                row["text"] = text(field(item, "text"))
            yield {
                **row,
                "parsed": field(item, "value"),
                "grid": field(item, "table_data"),
            }


def split_by_question_text(content):
    for record in records(content) or []:
        default = text(record.get("text"))
        items = elements(record.get("response"))
        texts = [text(field(item, "text")) for item in items]
        groups = groupby(
            zip(texts, items), lambda pair: default if pair[0] is None else pair[0]
        )
        for question_text, group in groups:
            yield {
                **record,
                "text": question_text,
                "response": [item for _, item in group],
            }
        if not items:
            yield record


def response_path(row):
    if row["id"] is None or row["entity_name"] is None:
        return None
    return f"{row['id']}_{row['entity_name'].replace(' ', '')}{RESPONSES_SUFFIX}"


def has_status(row, *statuses):
    return (row["status"] or "").lower() in statuses


def is_unsafe(path):
    return path.startswith("/") or ".." in path.split("/")


def read_zip_members(content):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def is_grid(grid):
    return isinstance(field(grid, "columns"), list)


def data_rows(grid):
    metadata = ("columns", "rows", "column_types", "column_options")
    return (
        [(key, row) for key, row in grid.items() if key not in metadata]
        if is_grid(grid)
        else []
    )


def pad_row(grid, row):
    width = len(grid["columns"])
    if not isinstance(row, list):
        same_width = all(
            len(entry) == width for entry in grid.values() if isinstance(entry, list)
        )
        row = [row] * (width if same_width else 1)
    return [text(cell) for cell in (row + [None] * width)[:width]]


def get_cell(grid, row, header):
    headers = [text(name) for name in grid["columns"]]
    return pad_row(grid, row)[headers.index(header)] if header in headers else None


def cells(grid):
    return [
        dict(zip(NULL_CELL, (row_pos, label, col_pos, text(header), cell)))
        for row_pos, (label, row) in enumerate(data_rows(grid))
        for col_pos, (header, cell) in enumerate(
            zip(grid["columns"], pad_row(grid, row))
        )
        if header is not None and "None" not in text(header)
    ]


def explode_cells(answer):
    if answer["response_type"] not in GRID_TYPES:
        return [{**answer, "value": text(answer["parsed"]), **NULL_CELL}]
    return [
        {**answer, "value": None, **cell}
        for cell in cells(answer["grid"]) or [NULL_CELL]
    ]


def current_projects(tables):
    sorted_records = sorted(
        tables["project_records"], key=sort_key("export_id", "record_pos")
    )
    return {row["id"]: row for row in sorted_records if row["id"] is not None}


def current_responses(tables):
    for project_id, rows in group_by(tables["response_records"], "project_id").items():
        if project_id is not None:
            latest_id = max(row["export_id"] for row in rows)
            yield from {
                r["record_pos"]: r for r in rows if r["export_id"] == latest_id
            }.values()


def answers(response_records, *response_types):
    for record in response_records:
        if not response_types or record["response_type"] in response_types:
            for item_pos, item in enumerate(record["response"] or []):
                raw_value = field(item, "value")
                table_data = field(item, "table_data")
                yield {
                    **record,
                    "item_pos": item_pos,
                    "raw_value": raw_value,
                    "table_data": table_data,
                    "parsed": parse_json(raw_value),
                    "value": text(parse_json(raw_value)),
                    "grid": parse_json(table_data),
                }
