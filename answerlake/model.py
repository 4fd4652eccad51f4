"""Data model for questionnaire exports: columns, answer types and input schemas.

A *project* is one questionnaire for one product (a fund, also called an entity). It has
*response records*, and each item in a record's ``response`` array is one *answer*.
"""

PROJECT_COLUMNS = (
    "id",
    "entity_id",
    "entity_name",
    "template_name",
    "status",
    "created_at",
    "started_at",
    "completed_at",
)

# Columns of a flattened answer, in order: project and section, question, answer value.
QUESTION_COLUMNS = (
    "project_id",
    "entity_name",
    "section_id",
    "section_name",
    "subsection_id",
    "subsection_name",
    "sequence_id",
    "question_id",
    "response_type",
    "text",
)
ANSWER_COLUMNS = (*QUESTION_COLUMNS, "value")

# Each tuple is a composite key that identifies a row and sorts rows in arrival order.
RECORD_ORDER = ("export_id", "record_pos")
ITEM_ORDER = (*RECORD_ORDER, "item_pos")
MEMBER_ORDER = ("archive_id", "member_pos")
ARCHIVED_RECORD_ORDER = (*MEMBER_ORDER, "record_pos")

STORAGE_KEYS = ("partition_key", "row_key")

# Column that stores a record's undeclared fields, keyed by name.
EXTRA_FIELDS_COLUMN = "further_fields"

# Columns that trace a row to its source. A row may have any subset of them.
LINEAGE_COLUMNS = (
    "request_id",
    "listing_id",
    "snapshot_id",
    "export_id",
    "archive_id",
    "folder_id",
    "member_pos",
    "path",
    "file_path",
    "record_pos",
    "item_pos",
)

# Values of ``response_type``, grouped by answer structure.
GRID_TYPES = ("type_grid", "type_dynamicgrid")
NUMBER_TYPES = ("type_numeric", "type_integer", "type_percentage")
FREE_TEXT_TYPES = ("type_text", "type_textmultiline")
TEXT_TYPES = (
    *FREE_TEXT_TYPES,
    "type_textemail",
    "type_textphone",
    "type_identifier",
    "type_dropdown",
)
EXPLAINED_TYPES = ("type_noplus", "type_booleanplus")
LIST_TYPES = ("type_checkbox", "type_attachment")
SERIES_TYPES = ("type_aumtable", "type_returntable")

PROJECT_SCHEMA = (
    "id BIGINT, entity_id BIGINT, entity_name STRING, template_name STRING, status STRING, "
    "created_at TIMESTAMP_NTZ, started_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ"
)
QUESTION_SCHEMA = (
    "project_id BIGINT, entity_name STRING, section_id BIGINT, section_name STRING, "
    "subsection_id BIGINT, subsection_name STRING, sequence_id BIGINT, question_id BIGINT, "
    "response_type STRING, text STRING"
)
STORAGE_KEY_SCHEMA = "partition_key STRING, row_key STRING"
INGESTION_METADATA_SCHEMA = "export_id BIGINT, record_pos INT, landed_at TIMESTAMP_NTZ"
KEYED_PROJECT_SCHEMA = (
    f"{STORAGE_KEY_SCHEMA}, {PROJECT_SCHEMA}, written_at TIMESTAMP_NTZ"
)
LISTING_SCHEMA = "listing_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING"

INPUT_SCHEMAS = {
    "project_records": f"{PROJECT_SCHEMA}, custom_fields STRING, {INGESTION_METADATA_SCHEMA}",
    "response_records": (
        f"{QUESTION_SCHEMA}, updated_at TIMESTAMP_NTZ, "
        f"response ARRAY<STRUCT<value: STRING, table_data: STRING>>, {INGESTION_METADATA_SCHEMA}"
    ),
    "export_archives": (
        "archive_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, content BINARY"
    ),
    "export_files": "folder_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, content STRING",
    "snapshot_files": "snapshot_id BIGINT, saved_at TIMESTAMP_NTZ, content STRING",
    "project_snapshot": f"{PROJECT_SCHEMA}, {STORAGE_KEY_SCHEMA}",
    "keyed_projects": KEYED_PROJECT_SCHEMA,
    "id_requests": "request_id BIGINT, project_id STRING",
    "firm_listings": LISTING_SCHEMA,
    "product_listings": LISTING_SCHEMA,
}
