"""Reference implementations of the jobs that parse the answers in ``response_records``."""

import math
import re
from bisect import bisect_left
from collections import Counter
from fractions import Fraction
from itertools import pairwise

from tests.brute_force import terms as t

_TEXT_TYPES = (
    "text",
    "textmultiline",
    "textemail",
    "textphone",
    "identifier",
    "dropdown",
)


def flatten_responses(tables):
    return t.answers(tables["response_records"])


def stream_current_answers(tables):
    return t.answers(t.current_responses(tables))


def filter_answers(tables):
    for answer in t.answers(t.current_responses(tables)):
        yield from t.explode_cells(answer)


def template_answers_in_period(tables):
    selected_ids = {
        project_id
        for project_id, project in t.current_projects(tables).items()
        if project["template_name"] == t.TEMPLATE
        and t.has_status(project, "completed")
        and t.in_date_range(project["created_at"], "2020-06-30", "2020-12-31")
    }
    return [row for row in filter_answers(tables) if row["project_id"] in selected_ids]


def date_answers(tables):
    for answer in t.answers(tables["response_records"], "type_date"):
        yield {**answer, "value_date": t.date(answer["value"])}


def typed_scalar_answers(tables):
    text_types = [f"type_{name}" for name in _TEXT_TYPES]
    for answer in t.answers(
        tables["response_records"], *t.NUMBER_TYPES, "type_boolean", *text_types
    ):
        kind = answer["response_type"]
        value = answer["value"]
        number = t.number(value) if kind in t.NUMBER_TYPES else None
        is_text = kind in text_types and not isinstance(answer["parsed"], (list, dict))
        yield {
            **answer,
            "value_number": (
                None if kind == "type_integer" and number and number % 1 else number
            ),
            "value_boolean": t.flag(value) if kind == "type_boolean" else None,
            "value_text": value if is_text else None,
        }


def typed_compound_answers(tables):
    explanation_triggers = {"type_noplus": False, "type_booleanplus": True}
    for answer in t.answers(
        tables["response_records"], "type_bookends", *explanation_triggers
    ):
        kind = answer["response_type"]
        bounds, payload = (
            (None, answer["parsed"])
            if kind in explanation_triggers
            else (answer["parsed"], None)
        )
        flag = t.flag(t.field(payload, "answer"))
        explanation = t.field(payload, "explanation")
        is_missing = (
            None
            if flag is None
            else flag == explanation_triggers[kind] and not t.trim(explanation)
        )
        yield {
            **answer,
            "range_min": t.number(t.field(bounds, "min")),
            "range_max": t.number(t.field(bounds, "max")),
            "answer": flag,
            "explanation": t.text(explanation),
            "explanation_missing": is_missing,
        }


def _posexplode_outer(value):
    return list(enumerate(t.elements(value))) or [(None, None)]


def typed_list_answers(tables):
    for answer in t.answers(
        tables["response_records"], "type_checkbox", "type_attachment"
    ):
        for position, element in _posexplode_outer(answer["parsed"]):
            yield {**answer, "element_pos": position, "element": t.text(element)}


def typed_series_answers(tables):
    for answer in t.answers(
        tables["response_records"], "type_aumtable", "type_returntable"
    ):
        for position, point in _posexplode_outer(answer["parsed"]):
            period = t.date(t.field(point, "period"))
            amount = t.number(t.field(point, "amount"))
            raw_value = answer["raw_value"] if None in (period, amount) else None
            parsed_point = {"point_pos": position, "period": period, "amount": amount}
            yield {**answer, **parsed_point, "raw_value": raw_value}


def _check_answer_type(answer):
    kind = (answer["response_type"] or "").removeprefix("type_")
    value = answer["parsed"]
    raw_json = answer["table_data" if f"type_{kind}" in t.GRID_TYPES else "raw_value"]
    is_blank = isinstance(t.parse_json(raw_json), str) and not t.trim(
        t.parse_json(raw_json)
    )
    if raw_json in (None, "null") or t.parse_json(raw_json) in ([], {}) or is_blank:
        return raw_json, None
    if f"type_{kind}" in t.GRID_TYPES:
        return raw_json, None if t.is_grid(answer["grid"]) else "invalid_grid"
    bounds = [t.number(t.field(value, name)) for name in ("min", "max")]
    flag = t.flag(value if kind == "boolean" else t.field(value, "answer"))
    points = [
        (t.field(point, "period"), t.field(point, "amount"))
        for point in t.elements(value)
    ]
    is_series = kind in ("aumtable", "returntable")
    checks = {
        "broken_json": value is None,
        "not_a_number": f"type_{kind}" in t.NUMBER_TYPES and t.number(value) is None,
        "not_whole": kind == "integer" and (t.number(value) or 0) % 1,
        "not_a_flag": kind in ("boolean", "noplus", "booleanplus") and flag is None,
        "not_a_date": kind == "date" and t.date(value) is None,
        "not_text": kind in _TEXT_TYPES and isinstance(value, (list, dict)),
        "not_a_range": kind == "bookends" and (None in bounds or bounds[0] > bounds[1]),
        "not_a_list": (is_series or kind in ("checkbox", "attachment"))
        and type(value) is not list,
        "unreadable_point": is_series
        and any(None in (t.date(p), t.number(a)) for p, a in points),
    }
    return raw_json, next((reason for reason, failed in checks.items() if failed), None)


def answer_type_violations(tables):
    for answer in t.answers(t.current_responses(tables)):
        raw_json, reason = _check_answer_type(answer)
        if reason:
            yield {**answer, "raw_value": raw_json, "reason": reason}


def grid_cells(tables):
    for answer in t.answers(tables["response_records"], *t.GRID_TYPES):
        for cell in t.cells(answer["grid"]):
            yield {**answer, **cell}


def grid_table(tables):
    headers = ("Asset", "Sector", "Region", "Value", "Stake")
    for answer in t.answers(t.current_responses(tables), *t.GRID_TYPES):
        if answer["text"] == "Assets held at period end":
            for row_pos, (label, row) in enumerate(t.data_rows(answer["grid"])):
                cells = {
                    header.lower(): t.get_cell(answer["grid"], row, header)
                    for header in headers
                }
                yield {**answer, "row_pos": row_pos, "row_label": label, **cells}


def _grid_columns(grid):
    headers = [t.text(header) for header in grid["columns"]]
    return {
        (header, headers[: index + 1].count(header)): index
        for index, header in enumerate(headers)
        if header is not None and "None" not in header
    }


def publish_grid_tables(tables):
    answers = t.answers(t.current_responses(tables), *t.GRID_TYPES)
    valid_answers = (
        row
        for row in answers
        if t.is_grid(row["grid"]) and row["question_id"] is not None
    )
    for question_answers in t.group_by(valid_answers, "question_id").values():
        columns = {
            column
            for answer in question_answers
            for column in _grid_columns(answer["grid"])
        }
        for answer in question_answers:
            column_indices = _grid_columns(answer["grid"])
            for row_pos, (label, row) in enumerate(t.data_rows(answer["grid"])):
                cells = dict(enumerate(t.pad_row(answer["grid"], row)))
                for column in columns:
                    row_fields = {**answer, "row_pos": row_pos, "row_label": label}
                    header = dict(zip(("column_name", "occurrence"), column))
                    yield {
                        **row_fields,
                        **header,
                        "cell": cells.get(column_indices.get(column)),
                    }


def _profile_grid(answer):
    grid = answer["grid"]
    if not t.is_grid(grid):
        return "missing" if answer["table_data"] is None else "invalid", {}
    rows = [row for _, row in t.data_rows(grid)]
    headers = grid["columns"]
    width_diffs = [len(row) - len(headers) for row in rows if isinstance(row, list)]
    shapes = {
        "empty": not rows,
        "scalar": len(width_diffs) < len(rows),
        "ragged": any(width_diffs),
    }
    return next((shape for shape, matches in shapes.items() if matches), "regular"), {
        "n_rows": len(rows),
        "n_padded": sum(-n for n in width_diffs if n < 0),
        "n_surplus": sum(n for n in width_diffs if n > 0),
        "n_dropped_headers": sum(
            name is None or "None" in t.text(name) for name in headers
        ),
    }


def grid_shape_report(tables):
    initial_counts = dict.fromkeys(
        ("n_rows", "n_padded", "n_surplus", "n_dropped_headers"), 0
    )
    totals = {}
    for answer in t.answers(t.current_responses(tables), *t.GRID_TYPES):
        shape, metrics = _profile_grid(answer)
        counts = totals.setdefault(
            (answer["question_id"], shape), Counter(initial_counts)
        )
        counts.update(metrics, n_grids=1)
    return [
        {"question_id": key, "shape": shape, **counts}
        for (key, shape), counts in totals.items()
    ]


def answer_matrix(tables):
    questions = {
        "launch_date": ("Launch date of the fund", t.date),
        "staff": ("Number of investment staff", t.number),
        "gearing": ("Gearing", t.number),
        "fee": ("Management fee", t.number),
        "audited": ("Are the accounts audited independently?", t.flag),
    }
    values_by_project = _latest_first_items(tables, "text")
    for project_id, project in t.current_projects(tables).items():
        if project["template_name"] == t.TEMPLATE:
            values = values_by_project.get(project_id, {})
            yield project | {
                name: parse(values.get(text))
                for name, (text, parse) in questions.items()
            }


def _latest_first_items(tables, question_key, *types):
    values_by_project = {}
    for answer in sorted(
        t.answers(t.current_responses(tables), *types), key=t.sort_key("record_pos")
    ):
        if answer["item_pos"] == 0 and answer[question_key] is not None:
            values_by_project.setdefault(answer["project_id"], {})[
                answer[question_key]
            ] = answer["value"]
    return values_by_project


def answer_changes_between_questionnaires(tables):
    values_by_project = _latest_first_items(
        tables, "question_id", *t.NUMBER_TYPES, "type_date", "type_dropdown"
    )
    completed_projects = [
        project
        for project in t.current_projects(tables).values()
        if None
        not in (project["entity_id"], project["template_name"], project["completed_at"])
    ]
    for projects in t.group_by(
        completed_projects, "entity_id", "template_name"
    ).values():
        for previous, current in pairwise(
            sorted(projects, key=t.sort_key("completed_at", "id"))
        ):
            for question_id, new in values_by_project.get(current["id"], {}).items():
                old = values_by_project.get(previous["id"], {}).get(question_id)
                numbers = [t.number(old), t.number(new)]
                delta = (
                    None
                    if None in numbers
                    else Fraction(numbers[1]) - Fraction(numbers[0])
                )
                if None not in (old, new) and old != new and delta != 0:
                    change = {"old_value": old, "new_value": new, "delta": delta}
                    key_fields = {
                        "question_id": question_id,
                        "previous_id": previous["id"],
                    }
                    yield current | key_fields | change


def answer_completeness(tables):
    def is_answered(record):
        return any(
            t.data_rows(a["grid"])
            or (t.trim(a["value"]) and a["value"] not in ("[]", "{}"))
            for a in t.answers([record])
        )

    responses_by_project = t.group_by(t.current_responses(tables), "project_id")
    for project_id, project in t.current_projects(tables).items():
        records = responses_by_project[project_id]
        n_answered = sum(map(is_answered, records))
        yield {
            **project,
            "n_records": len(records),
            "n_answered": n_answered,
            "share": n_answered / len(records) if records else None,
            "last_updated_at": max(
                filter(None, (r["updated_at"] for r in records)), default=None
            ),
        }


def search_answers(tables):
    explanation_types = ("type_noplus", "type_booleanplus")
    types = ("type_text", "type_textmultiline", *explanation_types)
    for answer in t.answers(t.current_responses(tables), *types):
        text = answer["parsed"]
        text = (
            t.field(text, "explanation")
            if answer["response_type"] in explanation_types
            else text
        )
        words = list(re.finditer("[A-Za-z0-9]+", t.text(text) or ""))
        for term in ("breach", "fraud", "litigation"):
            if hits := [word.start() for word in words if word[0].lower() == term]:
                yield {**answer, "term": term, "n_hits": len(hits), "first_at": hits[0]}


def choice_distribution(tables):
    choice_answers = t.answers(
        t.current_responses(tables), "type_dropdown", "type_checkbox"
    )
    for question_id, answers in t.group_by(choice_answers, "question_id").items():
        selections = []
        for answer in answers if question_id is not None else []:
            value = answer["parsed"]
            values = (
                [value]
                if answer["response_type"] == "type_dropdown"
                else t.elements(value)
            )
            if choices := {
                t.trim(v).lower() for v in values if isinstance(v, str) and t.trim(v)
            }:
                selections.append((answer["project_id"], choices))
        for choice in set().union(*(choices for _, choices in selections)):
            project_ids = [
                project_id for project_id, choices in selections if choice in choices
            ]
            yield {
                "question_id": question_id,
                "choice": choice,
                "n_answers": len(project_ids),
                "n_projects": len(set(project_ids)),
                "share": len(project_ids) / len(selections),
            }


def numeric_peer_ranks(tables):
    numeric_answers = [
        {
            **answer,
            "amount": Fraction(t.number(answer["value"])),
            "year": answer["updated_at"].year,
        }
        for answer in t.answers(t.current_responses(tables), *t.NUMBER_TYPES)
        if None
        not in (t.number(answer["value"]), answer["question_id"], answer["updated_at"])
    ]
    for peers in t.group_by(numeric_answers, "question_id", "year").values():
        amounts = sorted(peer["amount"] for peer in peers)
        n = len(peers)
        q1 = amounts[math.ceil(n / 4) - 1]
        q3 = amounts[math.ceil(3 * n / 4) - 1]
        iqr_margin = (q3 - q1) * 3 / 2
        for peer in peers:
            yield {
                **peer,
                "n_peers": n,
                "rank_share": (
                    bisect_left(amounts, peer["amount"]) / (n - 1) if n > 1 else 0.0
                ),
                "is_outlier": not q1 - iqr_margin <= peer["amount"] <= q3 + iqr_margin,
            }
