"""Jobs that read already extracted exports, one folder per export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    to_json,
    transform,
    when,
)

from answerlake.functions.paths import RESPONSE_FILE, RESPONSE_SUFFIX, response_path
from answerlake.model import ANSWER_COLUMNS, QUESTION_COLUMNS
from answerlake.operators.answers import (
    expand_grids,
    flatten,
    mark_ambiguous,
    mark_invalid_grids,
    decode_answers,
)
from answerlake.operators.latest import keep_first
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.problems import mark_problem, filter_valid_rows
from answerlake.operators.projects import ProjectFilter, Statuses, has_template
from answerlake.operators.responses import items, n_items
from answerlake.operators.skew import skew_join
from answerlake.plans import defaults
from answerlake.sinks.workspace import Workspace
from answerlake.sources.folders import load_text
from answerlake.sources.lake import Lake
from answerlake.sources.records import (
    ELEMENTS,
    LOOSE_RESPONSE_FIELDS,
    PROJECT_FIELDS,
    RESPONSE_FIELDS,
    nested,
    select_fields,
    parse_records,
    read_records,
    scan_records,
)
from answerlake.storage import materialize

_SELECTION_FIELDS = select_fields(
    PROJECT_FIELDS, "id", "entity_name", "template_name", "status"
)
_FILE_KEYS = ["folder_id", "file_path"]


def template_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    template: str | None = defaults.TEMPLATE,
    status: Statuses | None = defaults.STATUS,
    fields_on_items: bool = False,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the flattened answers of all questionnaires with the given template and status.

    A grid yields one row per cell; any other answer yields one row. Only response files referenced
    by matching projects are read, and each only once, even if referenced repeatedly. With
    ``fields_on_items``, any answer field may appear at item level, not just the question text.
    Missing or unreadable files, invalid grids and records with the same field at both record and
    item level are quarantined.
    """
    lake = Lake(spark, data_dir)
    workspace = Workspace(spark, work_dir, strict)
    projects = materialize(scan_records(lake.project_lists(), _SELECTION_FIELDS))
    # Materialize so Spark knows the size and can broadcast a small selection, avoiding a shuffle.
    required_files = materialize(
        _filter_projects(filter_valid_rows(projects), template, status)
        .select(*_FILE_KEYS)
        .distinct()
    )
    response_files = load_text(
        _list_response_files(lake).join(required_files, _FILE_KEYS, "left_semi")
    )
    fields = LOOSE_RESPONSE_FIELDS if fields_on_items else RESPONSE_FIELDS
    scanned_records = mark_ambiguous(
        materialize(scan_records(response_files, fields, keep_empty=True))
    )
    scanned_files = scanned_records.select(*_FILE_KEYS).distinct()
    missing_files = mark_problem(
        required_files.join(scanned_files, _FILE_KEYS, "left_anti"),
        lit(True),
        "missing_file",
    )
    valid_records = filter_valid_rows(scanned_records)
    workspace.quarantine.add(
        projects, missing_files, scanned_records, mark_invalid_grids(valid_records)
    )
    answers = decode_answers(flatten(valid_records))
    return expand_grids(
        answers.select(*_FILE_KEYS, "record_pos", "item_pos", *ANSWER_COLUMNS, "grid")
    )


def resolve_response_files(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write every answer in every response file as a flat JSON record with its decoded grid.

    Records are written as JSON Lines to ``answer_records`` in the work directory, including null
    fields. A grid is a nested array of ``[row label, header, cell]``. Returns the records read back
    from the output, with the grid serialized as a JSON string.
    """
    workspace = Workspace(spark, work_dir, strict)
    files = Lake(spark, data_dir).files(RESPONSE_SUFFIX)
    scanned_records = materialize(scan_records(files, LOOSE_RESPONSE_FIELDS))
    valid_records = filter_valid_rows(scanned_records)
    workspace.quarantine.add(scanned_records, mark_invalid_grids(valid_records))
    grid_cells = transform(
        "grid", lambda cell: array(cell["row_label"], cell["column_name"], cell["cell"])
    )
    answers = decode_answers(flatten(valid_records)).select(
        "folder_id",
        "path",
        "record_pos",
        "item_pos",
        *ANSWER_COLUMNS,
        grid_cells.alias("grid"),
    )
    published = workspace.publish("answer_records", answers, file_format="json")
    return published.withColumn("grid", to_json("grid"))


def scan_response_files(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_items: bool = False,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read all response files into one typed DataFrame; unreadable files are quarantined.

    With ``keep_items``, records keep their nested ``response``; otherwise only its item count.
    """
    files = Lake(spark, data_dir).files(RESPONSE_FILE)
    quarantine = Workspace(spark, work_dir, strict).quarantine
    return quarantine.sift(scan_records(files, RESPONSE_FIELDS)).select(
        "folder_id",
        "path",
        "record_pos",
        *QUESTION_COLUMNS,
        "updated_at",
        items(keep_items),
    )


def attach_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join each listed project to the records in its response file.

    The projects are published as ``attached_responses``, with the records as a nested column.
    Returns a summary of each project's file. With ``strict``, a missing or unreadable file fails
    the job before anything is published.
    """
    lake = Lake(spark, data_dir)
    workspace = Workspace(spark, work_dir, strict)
    projects = read_records(lake.project_lists().drop("path"), PROJECT_FIELDS)
    joined = _join_responses(projects, load_text(_list_response_files(lake)))
    if strict:
        joined = materialize(joined)
        validated = mark_problem(joined, col("state") == "missing", "missing_file")
        workspace.quarantine.add(
            mark_problem(validated, col("state") == "unreadable", "unreadable_file")
        )
    return workspace.publish("attached_responses", joined).select(
        "folder_id",
        "record_pos",
        "id",
        "entity_name",
        "file_path",
        "state",
        array_size("responses").alias("n_responses"),
        aggregate("responses", lit(0).cast("bigint"), _add_item_count).alias("n_items"),
    )


def first_project_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    template: str | None = defaults.TEMPLATE,
    status: Statuses | None = defaults.STATUS,
) -> DataFrame:
    """Preview the responses of each export's first project with the given template and status.

    If that project's response file cannot be read, the export yields no rows.
    """
    lake = Lake(spark, data_dir)
    selected_projects = _filter_projects(
        read_records(lake.project_lists(), _SELECTION_FIELDS), template, status
    )
    first_projects = materialize(
        keep_first(selected_projects, ["folder_id"], ["record_pos"]).select(
            *_FILE_KEYS, "id"
        )
    )
    preview_fields = select_fields(
        RESPONSE_FIELDS, "sequence_id", "question_id", "response_type"
    )
    files = load_text(first_projects.join(_list_response_files(lake), _FILE_KEYS))
    records = read_records(files, {**preview_fields, "response": ELEMENTS})
    return records.select("folder_id", "record_pos", "id", *preview_fields, n_items())


def _join_responses(projects: DataFrame, response_files: DataFrame) -> DataFrame:
    """Add ``file_path``, the nested ``responses`` and their ``state`` to listed projects.

    ``state`` is 'no_path', 'missing', 'unreadable' or 'loaded'. ``responses`` is null unless the
    file was loaded, which distinguishes an empty file from a missing one.
    """
    records = parse_records(col("content"), RESPONSE_FIELDS)
    joined = skew_join(_with_file_path(projects), response_files, _FILE_KEYS, "left")
    state = (
        when(isnull("file_path"), "no_path")
        .when(isnull("content"), "missing")
        .when(isnull("responses"), "unreadable")
        .otherwise("loaded")
    )
    return (
        joined.withColumn("responses", nested(RESPONSE_FIELDS).convert(records))
        .withColumn("state", state)
        .drop("content")
    )


def _list_response_files(lake: Lake) -> DataFrame:
    """List the response files without loading them."""
    files = lake.listed_files.filter(col("path").endswith(RESPONSE_SUFFIX))
    return files.withColumnRenamed("path", "file_path")


def _with_file_path(projects: DataFrame) -> DataFrame:
    return projects.withColumn(
        "file_path", response_path(col("id"), col("entity_name"))
    )


def _filter_projects(
    projects: DataFrame, template: str | None, status: Statuses | None
) -> DataFrame:
    selected_projects = ProjectFilter.of(status=status).apply(
        projects.filter(has_template(template))
    )
    return filter_not_null(_with_file_path(selected_projects), "file_path")


def _add_item_count(total: Column, record: Column) -> Column:
    return total + coalesce(array_size(record["response"]), lit(0))
