"""Reference implementations of the jobs that read extracted files, listings and snapshots."""

from collections import Counter, defaultdict

from tests.brute_force import terms as t


def _listing_records(listings, *field_names):
    for listing in sorted(listings, key=t.sort_key("listing_id")):
        for record_pos, record in enumerate(t.records(listing["body"]) or []):
            fields = {name: t.text(record.get(name)) for name in field_names}
            yield {**listing, **fields, "record_pos": record_pos}


def list_firms(tables):
    return _listing_records(tables["firm_listings"], "id", "name", "region")


def list_products(tables):
    return _listing_records(
        tables["product_listings"], "id", "name", "firm_id", "asset_class"
    )


def firm_coverage(tables):
    firm_names = {t.parse_id(row["id"]): row["name"] for row in list_firms(tables)}
    firm_by_product = {
        t.parse_id(row["id"]): t.parse_id(row["firm_id"])
        for row in list_products(tables)
    }
    firm_names.pop(None, None)
    firm_by_product.pop(None, None)
    projects_by_entity = t.group_by(t.current_projects(tables).values(), "entity_id")
    for firm_id, name in firm_names.items():
        products = [
            product
            for product, owner_id in firm_by_product.items()
            if owner_id == firm_id
        ]
        projects = [
            project for product in products for project in projects_by_entity[product]
        ]
        recent = [
            p
            for p in projects
            if t.in_date_range(p["completed_at"], "2020-06-30", "2021-06-30")
        ]
        yield {
            "firm_id": firm_id,
            "name": name,
            "n_products": len(products),
            "n_projects": len(projects),
            "n_covered": len({project["entity_id"] for project in recent}),
            "last_completed_at": max(
                filter(None, (p["completed_at"] for p in projects)), default=None
            ),
        }


def read_stored_snapshots(tables):
    for document in tables["snapshot_files"]:
        parsed = t.parse_json(document["content"])
        rows = defaultdict(dict, enumerate(t.records(document["content"]) or []))
        if isinstance(parsed, dict) and all(
            isinstance(column, dict) for column in parsed.values()
        ):
            for name, column in parsed.items():
                for label, value in column.items():
                    rows[int(label)][name] = value
        for record_pos, label in enumerate(sorted(rows)):
            yield {
                **t.project(rows[label]),
                "snapshot_id": document["snapshot_id"],
                "row_label": label,
                "record_pos": record_pos,
                "partition_key": t.text(rows[label].get("PartitionKey")),
                "row_key": t.text(rows[label].get("RowKey")),
            }


def _contents_by_path(tables):
    return {
        (file["folder_id"], file["path"]): file["content"]
        for file in tables["export_files"]
    }


def _projects(tables):
    for (folder_id, path), content in _contents_by_path(tables).items():
        for record_pos, record in enumerate(
            path == "projects.json" and t.records(content) or []
        ):
            yield {
                **t.project(record),
                "folder_id": folder_id,
                "record_pos": record_pos,
                "custom_fields": t.text(record.get("custom_fields")),
                "file_path": t.response_path(t.project(record)),
            }


def _selected_projects(tables):
    for row in _projects(tables):
        is_selected = row["template_name"] == t.TEMPLATE and t.has_status(
            row, "completed"
        )
        if is_selected and row["file_path"]:
            yield row


def list_projects(tables):
    for row in _projects(tables):
        if t.in_date_range(row["started_at"], "2020-06-30") and t.has_status(
            row, "started", "completed"
        ):
            yield row


def scan_response_files(tables):
    for (folder_id, path), content in _contents_by_path(tables).items():
        if path.endswith("responses.json"):
            for record_pos, record in enumerate(t.records(content) or []):
                source_fields = {
                    "folder_id": folder_id,
                    "path": path,
                    "record_pos": record_pos,
                }
                yield {**t.response(record), **source_fields}


def attach_responses(tables):
    contents = _contents_by_path(tables)
    for row in _projects(tables):
        content = contents.get((row["folder_id"], row["file_path"]))
        if (records := t.records(content)) is not None:
            n_items = sum(len(t.elements(record.get("response"))) for record in records)
            yield {
                **row,
                "state": "loaded",
                "n_responses": len(records),
                "n_items": n_items,
            }
        else:
            state = "missing" if content is None else "unreadable"
            state = state if row["file_path"] else "no_path"
            yield {**row, "state": state, "n_responses": None, "n_items": None}


def first_project_responses(tables):
    records_by_file = t.group_by(scan_response_files(tables), "folder_id", "path")
    for folder_id, (first_project, *_) in t.group_by(
        _selected_projects(tables), "folder_id"
    ).items():
        for record in records_by_file[folder_id, first_project["file_path"]]:
            yield {**record, "id": first_project["id"]}


def template_answers(tables):
    contents = _contents_by_path(tables)
    for folder_id, file_path in t.group_by(
        _selected_projects(tables), "folder_id", "file_path"
    ):
        for answer in t.parse_file_answers(contents.get((folder_id, file_path))):
            yield from t.explode_cells(
                {**answer, "folder_id": folder_id, "file_path": file_path}
            )


def resolve_response_files(tables):
    for (folder_id, path), content in _contents_by_path(tables).items():
        for answer in t.parse_file_answers(
            content if path.endswith(t.RESPONSES_SUFFIX) else None
        ):
            value, grid = t.text(answer["parsed"]), None
            if answer["response_type"] in t.GRID_TYPES:
                output_fields = ("row_label", "column_name", "cell")
                cells = [
                    [cell[name] for name in output_fields]
                    for cell in t.cells(answer["grid"])
                ]
                value = None
                grid = t.compact(cells) if t.is_grid(answer["grid"]) else None
            yield {
                **answer,
                "folder_id": folder_id,
                "path": path,
                "value": value,
                "grid": grid,
            }


def export_schema_drift(tables):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    occurrences = defaultdict(list)
    for (folder_id, path), content in _contents_by_path(tables).items():
        objects = []
        for record in t.records(content) or []:
            if path == "projects.json":
                objects.append(("project", record))
            elif path.endswith(t.RESPONSES_SUFFIX):
                items = [
                    item
                    for item in t.elements(record.get("response"))
                    if type(item) is dict
                ]
                objects += [("response", record), *(("item", item) for item in items)]
        for level, fields in objects:
            for name, value in fields.items():
                occurrences[level, name, json_types.get(type(value), "number")].append(
                    folder_id
                )
    for key, folder_ids in occurrences.items():
        yield {
            **dict(zip(("level", "field", "json_type"), key)),
            "n_values": len(folder_ids),
            "n_folders": len(set(folder_ids)),
            "first_folder_id": min(folder_ids),
            "last_folder_id": max(folder_ids),
        }


def attachment_reconciliation(tables):
    contents = _contents_by_path(tables)
    sizes = {
        (folder_id, *path.split("/documents/", 1)): len(content.encode())
        for (folder_id, path), content in contents.items()
        if "/documents/" in path
    }
    folders_with_documents = {folder_id for folder_id, _, _ in sizes}
    ref_counts = Counter(
        (folder_id, path.removesuffix(t.RESPONSES_SUFFIX), name)
        for (folder_id, path), content in contents.items()
        if folder_id in folders_with_documents and path.endswith(t.RESPONSES_SUFFIX)
        for answer in t.parse_file_answers(content)
        if answer["response_type"] == "type_attachment"
        for name in t.elements(answer["parsed"])
        if isinstance(name, str)
    )
    for key in {*sizes, *ref_counts}:
        state = (
            "missing"
            if key not in sizes
            else "matched" if ref_counts[key] else "unreferenced"
        )
        key_fields = dict(zip(("folder_id", "project_folder", "file_name"), key))
        yield {
            **key_fields,
            "n_mentions": ref_counts[key],
            "state": state,
            "n_bytes": sizes.get(key),
        }
