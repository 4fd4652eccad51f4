"""Reference implementations of the jobs that process ZIP archives."""

import re
from hashlib import sha256

from tests.brute_force import terms as t


def _valid_archives(tables):
    for archive in sorted(tables["export_archives"], key=t.sort_key("archive_id")):
        if (members := t.read_zip_members(archive["content"])) is not None:
            yield archive["archive_id"], members


def _archive_entries(tables):
    for archive_id, members in _valid_archives(tables):
        for member_pos, (path, content) in enumerate(members):
            yield {
                "archive_id": archive_id,
                "member_pos": member_pos,
                "path": path,
                "content": content,
                "n_bytes": len(content),
                "sha256": sha256(content).hexdigest(),
            }


def scan_archive_members(tables):
    for entry in _archive_entries(tables):
        kinds = [
            k for k in ("responses", "projects") if entry["path"].endswith(f"{k}.json")
        ]
        records = t.records(entry["content"]) if kinds else None
        n_records = None if records is None else len(records)
        yield {**entry, "kind": kinds[0] if kinds else "other", "n_records": n_records}


def validate_ids(tables):
    for entry in scan_archive_members(tables):
        id_field = {"projects": "id", "responses": "project_id"}.get(entry["kind"])
        for record_pos, record in enumerate(
            id_field and t.records(entry["content"]) or []
        ):
            raw_id = t.text(record.get(id_field))
            parsed_id = t.parse_id(record.get(id_field))
            status = (
                "missing"
                if raw_id is None
                else "malformed" if parsed_id is None else "ok"
            )
            validation = {
                "field": id_field,
                "raw_id": raw_id,
                "id": parsed_id,
                "verdict": status,
            }
            yield {**entry, "record_pos": record_pos, **validation}


def _project_list(members):
    project_files = [
        content for path, content in members if path.endswith("projects.json")
    ]
    return [
        t.project(record)
        for record in (project_files and t.records(project_files[-1])) or []
    ]


def join_archive_responses(tables):
    for archive_id, members in _valid_archives(tables):
        responses = [
            {**t.response(record), "member_pos": member_pos, "record_pos": record_pos}
            for member_pos, (path, content) in enumerate(members)
            if path.endswith("responses.json")
            for record_pos, record in enumerate(t.records(content) or [])
        ]
        for project_pos, project in enumerate(_project_list(members)):
            for response in responses:
                if (
                    project["id"] is not None
                    and project["id"] == response["project_id"]
                ):
                    yield {
                        **project,
                        **response,
                        "archive_id": archive_id,
                        "project_pos": project_pos,
                        "entity_name_x": project["entity_name"],
                        "entity_name_y": response["entity_name"],
                    }


def download_projects_by_id(tables):
    latest_archive_ids = {
        row["id"]: key
        for key, members in _valid_archives(tables)
        for row in _project_list(members)
    }
    joined_rows = t.group_by(join_archive_responses(tables), "archive_id", "id")
    requests = {
        (row["request_id"], t.parse_id(row["project_id"]))
        for row in tables["id_requests"]
    }
    for request_id, project_id in requests:
        for joined_row in joined_rows[latest_archive_ids.get(project_id), project_id]:
            yield {**joined_row, "request_id": request_id}


def extract_archives(tables):
    latest_by_path = {entry["path"]: entry for entry in _archive_entries(tables)}
    return [
        entry
        for path, entry in latest_by_path.items()
        if path[-1] != "/" and not t.is_unsafe(path)
    ]


def store_archive_members(tables):
    stored_files = {}
    for entry in _archive_entries(tables):
        path = entry["path"]
        if path.endswith("/") or path == "projects.json":
            continue
        if t.is_unsafe(path):
            outcome = "rejected"
        elif path not in stored_files:
            outcome = "created"
        else:
            outcome = (
                "unchanged" if stored_files[path] == entry["content"] else "replaced"
            )
        stored_files[path] = entry["content"]
        yield {**entry, "ok": outcome != "rejected", "outcome": outcome}


def _build_exports(tables, is_selected, excluded_folders):
    for archive_id, members in _valid_archives(tables):
        files = {
            path: data
            for path, data in members
            if path[-1] != "/" and not t.is_unsafe(path)
        }
        rows, n_projects = {}, 0
        for project in map(t.project, t.records(files.get("projects.json")) or []):
            project_files = {
                p: data
                for p, data in files.items()
                if p.startswith(f"{project['id']}_")
            }
            if project["id"] is not None and is_selected(project, project_files):
                n_projects += 1
                rows["projects.json"] = (None, None, n_projects)
                for path, data in project_files.items():
                    if not any(folder in path for folder in excluded_folders):
                        rows[path] = (project["id"], sha256(data).hexdigest(), None)
        for path, values in rows.items():
            metadata = dict(zip(("project_id", "sha256", "n_projects"), values))
            yield {"archive_id": archive_id, "path": path, **metadata}


def export_projects(tables):
    def is_selected(project, _files):
        return t.in_date_range(project["created_at"], "2020-06-30", "2020-12-31")

    return _build_exports(tables, is_selected, ("/documents/", "/notes/"))


def export_updated_projects(tables):
    def is_selected(project, files):
        return t.has_status(project, "started", "completed", "invited") and any(
            t.in_date_range(
                t.parse_timestamp(record.get("updated_at")), "2020-06-30", "2020-12-31"
            )
            for path, content in files.items()
            if path.endswith(t.RESPONSES_SUFFIX)
            for record in t.records(content) or []
        )

    return _build_exports(tables, is_selected, ())


def archive_integrity_report(tables):
    first_id_by_content = {}
    for archive in sorted(tables["export_archives"], key=t.sort_key("archive_id")):
        row = dict.fromkeys(("n_response_files", "n_unreadable", "n_unsafe"))
        row |= dict.fromkeys(("n_projects", "n_missing", "n_unlisted"))
        row |= {
            "archive_id": archive["archive_id"],
            "duplicate_of": first_id_by_content.get(archive["content"]),
        }
        first_id_by_content.setdefault(archive["content"], archive["archive_id"])
        if (members := t.read_zip_members(archive["content"])) is None:
            yield {**row, "state": "invalid_zip"}
            continue
        files = dict(members)
        actual = {path for path in files if path.endswith(t.RESPONSES_SUFFIX)}
        row["n_response_files"] = len(actual)
        row["n_unreadable"] = sum(t.records(files[path]) is None for path in actual)
        row["n_unsafe"] = sum(map(t.is_unsafe, files))
        if (project_records := t.records(files.get("projects.json"))) is None:
            yield {
                **row,
                "state": "unreadable_list" if "projects.json" in files else "no_list",
            }
            continue
        expected = {
            t.response_path(t.project(record)) for record in project_records
        } - {None}
        row |= {
            "n_missing": len(expected - actual),
            "n_unlisted": len(actual - expected),
        }
        yield {**row, "state": "ok", "n_projects": len(project_records)}


def _listed_projects(tables):
    for entry in _archive_entries(tables):
        if entry["path"] == "projects.json":
            for record in t.records(entry["content"]) or []:
                if (project := t.project(record))["id"] is not None:
                    yield {
                        **project,
                        "archive_id": entry["archive_id"],
                        "record": record,
                    }


def load_answer_table(tables):
    projects = {project["id"]: project for project in _listed_projects(tables)}
    files = {}
    for entry in _archive_entries(tables):
        match = re.fullmatch(
            r"([0-9]{1,18})_.*/responses/responses\.json", entry["path"], re.S
        )
        if match and t.records(entry["content"]) is not None:
            files[int(match[1])] = entry
    for project_id, entry in files.items():
        project = projects.get(project_id, {})
        project_fields = {key: project.get(key) for key in ("template_name", "status")}
        for answer in t.parse_file_answers(entry["content"]):
            source_fields = {
                "archive_id": entry["archive_id"],
                "project_id": project_id,
            }
            yield {
                **answer,
                **source_fields,
                **project_fields,
                "value": t.text(answer["parsed"]),
            }


def load_record_tables(tables):
    for archive_id, members in _valid_archives(tables):
        files = dict(members)
        responses = (
            content
            for path, content in files.items()
            if path.endswith(t.RESPONSES_SUFFIX)
        )
        counts = {
            "n_project_records": len(t.records(files.get("projects.json")) or []),
            "n_response_records": sum(
                len([*t.split_by_question_text(file)]) for file in responses
            ),
        }
        if any(counts.values()):
            yield {"export_id": archive_id, **counts}


def _merge_snapshot(tables, existing_rows):
    snapshot = {row["id"]: {**row, "archive_id": None} for row in existing_rows}
    for project in _listed_projects(tables):
        is_recent = t.in_date_range(project["created_at"], "2020-06-30", "2021-06-30")
        if is_recent and t.has_status(project, "completed"):
            snapshot[project["id"]] = project
    for row in snapshot.values():
        yield {**row, "partition_key": str(row["entity_id"]), "row_key": str(row["id"])}


def sync_first_run(tables):
    return _merge_snapshot(tables, [])


def sync_stream(tables):
    return _merge_snapshot(tables, tables["project_snapshot"])


def sync_projects(tables):
    target = {
        (row["partition_key"], row["row_key"]): {**row, "action": "kept"}
        for row in tables["keyed_projects"]
    }
    for row in sync_stream(tables):
        key = row["partition_key"], row["row_key"]
        if key not in target:
            target[key] = {**row, "action": "inserted"}
        elif any(target[key][name] != row[name] for name in t.PROJECT_FIELDS):
            target[key] = {**row, "action": "replaced"}
    return target.values()


def widen_project_store(tables):
    known_fields = {
        *t.PROJECT_FIELDS,
        "custom_fields",
        "partition_key",
        "row_key",
        "written_at",
    }
    target = {
        (row["partition_key"], row["row_key"]): {**row, "action": "kept", "further": {}}
        for row in tables["keyed_projects"]
    }
    for row in {
        row["id"]: row
        for row in [*tables["project_snapshot"], *_listed_projects(tables)]
    }.values():
        fields = row.get("record", {}).items()
        extra_fields = {
            name: t.text(v)
            for name, v in fields
            if name not in known_fields and v is not None
        }
        key = str(row["entity_id"]), str(row["id"])
        row = {
            **row,
            "partition_key": key[0],
            "row_key": key[1],
            "further": extra_fields,
        }
        if key not in target:
            target[key] = {**row, "action": "inserted"}
        elif extra_fields or any(
            target[key][name] != row[name] for name in t.PROJECT_FIELDS
        ):
            target[key] = {**row, "action": "replaced"}
    for row in target.values():
        for name, value in (row["further"] or {None: None}).items():
            yield {**row, "field": name, "value": value}
