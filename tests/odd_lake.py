"""Generate small input tables that cover the edge cases of the format.

All data is synthetic, including the malformed JSON and the corrupt zip archives. JSON is built
from string fragments to preserve the exact formatting of numeric literals.
"""

import datetime as dt
import json
import random
import zipfile

from tests.lakes import LANDED_AT, make_archive_row, make_export_file_row, make_zip

NUMBER_VALUES = [
    *(
        "0",
        "1",
        "7",
        "7.0",
        "-3.50",
        "12.25",
        "25000000.5",
        "100.00",
        "-0.0",
        "1e3",
        "2.5E-7",
    ),
    *(
        '"7"',
        '" 007 "',
        '"7.50"',
        '"-12"',
        '"1,200"',
        '"5%"',
        '"1e3"',
        '"7\\n"',
        '"\\u0667"',
    ),
    *('"+4"', '".5"', '"5."', "0.0000000001", "0.00000000001", "1234567890123456789"),
    *("999999999999999999.9999999999", "-999999999999999999.9999999998"),
]
FLAG_VALUES = [
    "true",
    "false",
    '"Yes"',
    '" NO "',
    "1",
    "0",
    '"y"',
    '"t"',
    "1.0",
    '"TRUE"',
    '"no\\n"',
]
DATE_VALUES = [
    *('"2020-03-31"', '"2020-06-30"', '" 2020-09-30 "', '"2020-12-31"', '"2020-02-29"'),
    *(
        '"2021-02-29"',
        '"2020-12"',
        '"31/12/2020"',
        '"2020-03-31T00:00:00"',
        '"0000-01-01"',
    ),
    *('"1500-03-01"', '"2020-1-1"'),
]
TEXT_VALUES = [
    *(
        '"n/a"',
        '""',
        '"  "',
        '"[]"',
        '" {} "',
        '"\\t"',
        '"null"',
        '"Côte"',
        '" CÔTE "',
        '"ΟΔΟΣ"',
    ),
    *(
        '"İstanbul"',
        '"🙂🙂 Anti-FRAUD, fraud; fraudster\\nbreach"',
        '"breaches 2fraud _fraud_"',
    ),
    *(
        '"\\u0066raud é\\"litigation\\"\\\\"',
        '"lİtigation frauð"',
        '"1.0E5"',
        '"100.0"',
    ),
]
WRONG_TYPE_VALUES = [
    "null",
    "[]",
    "{}",
    '{"z":1.50,"a":["é🙂",null,{"y":2,"b":3}]}',
    '["fraud"]',
    " [ 1 ]",
]
TRUNCATED_JSON_VALUES = ['"abc', '{"min":1,', "[1,", "tru", ""]
ID_FORMATS = ["{}", "{}", '"{}"', '"{}"', '" 00{} "', "{}.0"]
INVALID_IDS = [
    "null",
    '""',
    '"draft-1"',
    "-1",
    "1.5",
    "true",
    "[1]",
    '"1234567890123456789"',
]
MALFORMED_PAYLOADS = [
    *(
        "",
        "null",
        '{"detail":"timed out"}',
        '[{"id":1},',
        '[{"id":1},null]',
        '[{"id":1},2]',
    ),
    *(
        '[{"id":1}] x',
        '[{"id":1}][]',
        "[{'id':1}]",
        '[{"id":NaN}]',
        '[[{"id":1}]]',
        '[""]',
    ),
    '[{"project_id":1,"response":[{"value":tru}]}]',
]
NAMES = [
    *("A Fund", "A + B #1", "Long/Short 100%", "Größe\u00a0Zwei"),
    *("x/_hidden/.y", "a:b*[c]{d}", ""),
]
TEMPLATES = ["Infrastructure Year End"] * 5 + [
    "infrastructure year end",
    "Fee Study",
    "",
    None,
]
STATUSES = ["Completed"] * 4 + [
    "completed",
    "Completed ",
    "Started",
    "INVITED",
    "Approved",
    None,
]
TIMESTAMPS = [
    *(
        "2020-06-29T23:59:59",
        "2020-06-30T00:00:00",
        "2020-09-15T10:00:00",
        "2020-09-15T10:30:00",
    ),
    *(
        "2020-09-15T11:00:01",
        "2020-09-15T11:20:00",
        "2020-12-31T23:59:59",
        "2021-01-01T00:00:00",
    ),
    *(
        "2021-06-30T23:59:59",
        "2021-07-01T00:00:00",
        "2020-10-25T02:30:00",
        "2021-03-14T02:30:00",
    ),
]
INVALID_TIMESTAMPS = [
    None,
    "unknown",
    "2020-09-15",
    "2020-09-15 10:00:00",
    "2020-09-15T24:00:00",
]
HEADERS = ['"Asset"', '"Sector"', '"Region"', '"Value"', '"Stake"']
EDGE_CASE_HEADERS = [
    '"Asset"',
    "null",
    '"None of these"',
    '"none"',
    "2021",
    "1.50",
    '["None"]',
    '""',
]
QUESTIONS = [
    ("Number of investment staff", "integer", "Team"),
    ("Gearing", "percentage", "Exposure"),
    ("Management fee", "numeric", "Fees"),
    ("Are the accounts audited independently?", "boolean", "Oversight"),
    ("Launch date of the fund", "date", "Identity"),
    ("Assets held at period end", "dynamicgrid", "Holdings"),
    ("Assets held at period end", "grid", "Holdings"),
    ("Name of the asset", "text", "Asset detail"),
    ("Yearly revenue of the asset", "numeric", "Asset detail"),
    *(
        (f"About {response_type}", response_type, "Other")
        for response_type in (
            *(
                "textmultiline",
                "identifier",
                "dropdown",
                "checkbox",
                "attachment",
                "bookends",
            ),
            *("noplus", "booleanplus", "aumtable", "returntable", "rating"),
        )
    ),
]
N_PROJECTS = 40


def _json_array(elements):
    return "[" + ",".join(elements) + "]"


def _json_object(fields):
    return (
        "{" + ", ".join(f"{json.dumps(name)}: {value}" for name, value in fields) + "}"
    )


def generate_edge_case_tables(seed=0):
    """Return all input tables as lists of dicts."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self):
        snapshot = [
            self.keyed(self.project(project_id))
            for project_id in range(1, N_PROJECTS, 2)
        ]
        extra_projects = [
            self.keyed(self.project(self.project_id())) for _ in range(25)
        ]
        projects_by_key = {
            (row["partition_key"], row["row_key"]): row
            for row in snapshot[::2] + extra_projects
        }
        exports = {
            export_id: dict(self.export(extracted=True)) for export_id in range(12)
        }
        return {
            "project_records": self.delivered(self.project_record, 25),
            "response_records": self.delivered(self.response_record, 300),
            "export_archives": self.archives(),
            "export_files": [
                make_export_file_row(k, *file)
                for k in exports
                for file in exports[k].items()
            ],
            "snapshot_files": [
                {
                    "snapshot_id": snapshot_id,
                    "saved_at": LANDED_AT,
                    "content": self.snapshot_document(),
                }
                for snapshot_id in range(20)
            ],
            "project_snapshot": [
                row | {"entity_id": self.maybe(row["entity_id"])} for row in snapshot
            ],
            "keyed_projects": [
                {**row, "written_at": self.moment(0)}
                for row in projects_by_key.values()
            ],
            "id_requests": [
                {"request_id": self.randrange(3), "project_id": self.requested_id()}
                for _ in range(40)
            ],
            "firm_listings": self.listings(4),
            "product_listings": self.listings(16),
        }

    def chance(self, probability):
        return self.random() < probability

    def maybe(self, value, null_rate=0.07):
        return None if self.chance(null_rate) else value

    def some(self, make_item, max_items):
        return [make_item() for _ in range(self.randint(0, max_items))]

    def fields(self, **fields):
        present = [
            (name, value) for name, value in fields.items() if not self.chance(0.04)
        ]
        return _json_object(self.sample(present, len(present)))

    def project_id(self):
        return 1 if self.chance(0.3) else self.randint(2, N_PROJECTS)

    def requested_id(self):
        return self.choice(
            [None, "x", "999", f" 0{self.project_id()}", str(self.project_id())]
        )

    def json_id(self, value):
        return (
            self.choice(INVALID_IDS)
            if self.chance(0.08)
            else self.choice(ID_FORMATS).format(value)
        )

    def moment(self, null_rate=0.1):
        return self.maybe(dt.datetime.fromisoformat(self.choice(TIMESTAMPS)), null_rate)

    def json_moment(self):
        return json.dumps(
            self.choice(INVALID_TIMESTAMPS if self.chance(0.1) else TIMESTAMPS)
        )

    def json_file(self, records):
        if self.chance(0.12):
            return self.choice(MALFORMED_PAYLOADS)
        return (
            self.choice(["", "\n  "]) + _json_array(records) + self.choice(["", "\r\n"])
        )

    def value(self, response_type):
        if self.chance(0.15):
            return self.choice(
                NUMBER_VALUES
                + FLAG_VALUES
                + DATE_VALUES
                + TEXT_VALUES
                + WRONG_TYPE_VALUES * 4
            )
        if response_type in ("noplus", "booleanplus"):
            return self.fields(
                answer=self.value("boolean"), explanation=self.value("text")
            )
        if response_type == "bookends":
            return self.fields(min=self.value("numeric"), max=self.value("numeric"))
        if response_type in ("checkbox", "attachment"):
            names = ['"a.pdf"', '"A.pdf"', '"sub/documents/é.txt"', self.value("text")]
            return _json_array(self.some(lambda: self.choice(names), 4))
        if response_type in ("aumtable", "returntable"):
            return _json_array(self.some(lambda: self.point(response_type), 4))
        numeric = dict.fromkeys(("integer", "percentage", "numeric"), NUMBER_VALUES)
        return self.choice(
            {**numeric, "boolean": FLAG_VALUES, "date": DATE_VALUES}.get(
                response_type, TEXT_VALUES
            )
        )

    def point(self, response_type):
        returns = ["1.5", '"-2.25"', "0", "10", "-30", "-100", "-150", '"n/a"']
        amount = self.choice(NUMBER_VALUES if response_type == "aumtable" else returns)
        return (
            "3"
            if self.chance(0.05)
            else self.fields(amount=amount, period=self.choice(DATE_VALUES))
        )

    def grid(self):
        if self.chance(0.1):
            return self.choice(
                ["null", '"text"', "[]", '[{"columns":[]}]', '{"columns":""}', "{}"]
            )
        headers = HEADERS[: self.choice([0, 3, 5, 5, 5])]
        headers += self.sample(EDGE_CASE_HEADERS, self.randint(0, 2))
        self.shuffle(headers)
        rows = {
            label: self.grid_row(headers)
            for label in self.sample(["r2", "r10", "", "é"], 3)
        }
        metadata = {
            "rows": _json_array(["0"] * self.choice([1, len(headers)])),
            "column_types": "null",
        }
        rows = {} if self.chance(0.1) else rows
        return self.fields(columns=_json_array(headers), **metadata, **rows)

    def grid_row(self, headers):
        if self.chance(0.15):
            return self.choice(["9.50", '"Port"', "null", '{"b":1,"a":2}'])
        asset = self.choice(['"Port {}"', '" PORT {} "', "{}", '" "']).format(
            self.randrange(150)
        )
        column_types = {'"Value"': "numeric", '"Stake"': "numeric"}
        cells = [
            asset if name == '"Asset"' else self.value(column_types.get(name))
            for name in headers
        ]
        return _json_array(
            [*cells, '"extra"'][: len(cells) + self.choice([0, 0, 0, -1, 1])]
        )

    def project(self, project_id):
        entity_id = (
            100
            if project_id % 3 == 0
            else 100 + project_id // 3 + (self.chance(0.03) and 5)
        )
        return {
            "id": project_id,
            "entity_id": self.maybe(entity_id),
            "entity_name": self.maybe(NAMES[project_id % len(NAMES)]),
            "template_name": self.choice(TEMPLATES),
            "status": self.choice(STATUSES),
            **{
                name: self.moment()
                for name in ("created_at", "started_at", "completed_at")
            },
        }

    def keyed(self, project):
        return project | {
            "partition_key": str(project["entity_id"]),
            "row_key": str(project["id"]),
        }

    def project_record(self):
        # Limit each project to a few distinct states so its history includes repeats and reverts.
        project_id = self.project_id()
        state = _EdgeCaseGenerator(f"{project_id}-{self.randrange(3)}").project(
            project_id
        )
        custom_fields = self.choice(
            [None, "{}", '{"priority":"high"}', '{"priority":', "[1]"]
        )
        return {**state, "id": self.maybe(project_id), "custom_fields": custom_fields}

    def response_record(self):
        question_id = self.randrange(len(QUESTIONS))
        text, response_type, subsection = QUESTIONS[question_id]

        def make_item():
            value = (
                self.choice(TRUNCATED_JSON_VALUES)
                if self.chance(0.04)
                else self.value(response_type)
            )
            grid = self.grid() if "grid" in response_type or self.chance(0.03) else None
            grid = grid[:-1] if grid and self.chance(0.05) else grid
            return self.maybe(
                {"value": self.maybe(value), "table_data": self.maybe(grid)}
            )

        record = {
            "project_id": self.project_id(),
            "entity_name": self.choice(NAMES),
            "section_id": 1,
            "section_name": self.choice(["One", "Two"]),
            "subsection_id": 2,
            "subsection_name": subsection,
            "sequence_id": self.choice([1, 1, 1, 2]),
            "question_id": question_id,
            "response_type": (
                "type_text" if self.chance(0.05) else f"type_{response_type}"
            ),
            "text": f"{text} " if self.chance(0.05) else text,
            "updated_at": self.moment(),
            "response": [make_item() for _ in range(self.choice([0, 1, 1, 1, 2, 3]))],
        }
        return {name: self.maybe(value, 0.04) for name, value in record.items()}

    def delivered(self, make_record, records_per_export):
        rows = [
            dict(
                make_record(),
                export_id=export_id,
                record_pos=pos,
                landed_at=dt.datetime(2015 + export_id, 1, 1),
            )
            for export_id in (1, 2, 3, 5, 8, 10)
            for pos in range(records_per_export * (3 if export_id == 10 else 1))
        ]
        # Drop some projects from the latest exports and heavily duplicate one record.
        rows = [
            r
            for r in rows
            if (r.get("project_id") or r.get("id") or 1) % 13 != r["export_id"]
        ]
        rows += self.sample(rows, len(rows) // 10) + [rows[-1]] * 50
        return self.sample(rows, len(rows))

    def listed_project(self, project_id):
        project = self.project(project_id)
        text_fields = ("entity_name", "template_name", "status")
        return {
            **{name: json.dumps(project[name]) for name in text_fields},
            **{
                name: self.json_moment()
                for name in ("created_at", "started_at", "completed_at")
            },
            "id": self.json_id(project_id),
            "entity_id": self.json_id(100 + project_id % 2),
            "custom_fields": self.choice(WRONG_TYPE_VALUES + TEXT_VALUES[:2]),
            "RowKey": self.json_id(project_id),
        }

    def file_record(self, project_id):
        question_id = self.randrange(len(QUESTIONS))
        text, response_type, subsection = QUESTIONS[question_id]
        record_fields, item_fields = self.sample([{"text": json.dumps(text)}, {}], 2)

        def make_item():
            if self.chance(0.08):
                return (
                    "null"
                    if "grid" in response_type
                    else self.choice(["null", "3", '"x"', "[1]"])
                )
            grid = self.grid() if "grid" in response_type else "null"
            return self.fields(
                value=self.value(response_type), table_data=grid, **item_fields
            )

        invalid_response = self.choice(["null", '"n/a"', '{"value":1}', '""'])
        return self.fields(
            project_id=self.json_id(
                self.project_id() if self.chance(0.1) else project_id
            ),
            entity_name=self.choice(
                [json.dumps(NAMES[project_id % len(NAMES)]), "1.50"]
            ),
            section_id=self.json_id(1),
            subsection_name=json.dumps(subsection),
            sequence_id=self.json_id(self.randrange(9)),
            question_id=self.json_id(question_id),
            response_type=f'"type_{response_type}"',
            updated_at=self.json_moment(),
            response=(
                invalid_response
                if self.chance(0.08)
                else _json_array(self.some(make_item, 3))
            ),
            locked="false",
            **record_fields,
        )

    def export(self, extracted=False):
        project_ids = [self.project_id() for _ in range(6)]

        def make_projects_json():
            return self.json_file(
                self.fields(**self.listed_project(project_id))
                for project_id in project_ids
            )

        members = [("projects.json", make_projects_json())]
        members += [
            (name, make_projects_json())
            for name in ("projects.json", "old_projects.json")
        ][: self.choice([0, 0, 1, 2])]
        for project_id in [*project_ids[1:], self.project_id()]:
            padding = "0" if self.chance(0.05) else ""
            folder = f"{padding}{project_id}_{NAMES[project_id % len(NAMES)].replace(' ', '')}"
            responses = self.json_file(
                self.some(lambda: self.file_record(project_id), 12)
            )
            extras = [
                (f"{folder}/responses/draft_responses.json", responses),
                (f"{folder}/documents/a.pdf", self.choice(["", "é", "same"])),
                (f"{folder}/documents/sub/documents/é.txt", "nested"),
                (f"{folder}/notes/_note.txt.gz", "plain text"),
                (f"{folder}/summary.txt", "one\r\ntwo\n"),
            ]
            if not extracted:
                extras += [
                    (f"{folder}/", ""),
                    (f"{folder}/../out.txt", "x"),
                    ("/abs.txt", "x"),
                ]
                extras += [(f"{folder}/binary_responses.json", b'[{"text":"\xff"}]')]
            members += [
                (f"{folder}/responses/responses.json", responses),
                *self.sample(extras, 2),
            ]
        return self.sample(members, len(members) - 1)

    def archives(self):
        contents = [make_zip(self.export()) for _ in range(14)]
        valid_zip = make_zip(
            [("projects.json", "[]"), ("a.txt", "checksummed")], zipfile.ZIP_STORED
        )
        contents += [
            contents[0],
            contents[1][:-30],
            b"",
            *[b"Bad gateway"] * 2,
            make_zip([]),
        ]
        contents.append(valid_zip.replace(b"checksummed", b"checksumMed"))
        return [
            make_archive_row(i, data)
            for i, data in enumerate(self.sample(contents, len(contents)))
        ]

    def snapshot_document(self):
        rows = {
            str(label): self.listed_project(self.project_id())
            for label in self.sample(range(30), self.randrange(6))
        }
        if self.chance(0.4):
            return self.json_file(self.fields(**row) for row in rows.values())
        columns = {
            name: self.fields(**{label: row[name] for label, row in rows.items()})
            for name in self.listed_project(1)
        }
        extra = self.choice(['{"31": 1}', "{}", "{}", "null", "5"])
        return self.choice(["", "\n "]) + self.fields(**columns, extra=extra)

    def listings(self, n_ids):
        def make_record():
            return self.fields(
                id=self.json_id(100 + self.randrange(n_ids)),
                name=self.value("text"),
                firm_id=self.json_id(100 + self.randrange(5)),
                region=self.value("text"),
                asset_class=self.value("text"),
            )

        return [
            {
                "listing_id": listing_id,
                "fetched_at": LANDED_AT,
                "body": self.json_file(self.some(make_record, 8)),
            }
            for listing_id in range(12)
        ]
