"""Jobs that load landed zip archives into persistent tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    equal_null,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from answerlake.functions.json_values import bind, json_as_text
from answerlake.functions.paths import (
    PROJECT_LIST_FILE,
    RESPONSE_SUFFIX,
    extract_project_id,
)
from answerlake.model import (
    ANSWER_COLUMNS,
    ARCHIVED_RECORD_ORDER,
    INPUT_SCHEMAS,
    MEMBER_ORDER,
)
from answerlake.operators.answers import flatten, mark_ambiguous
from answerlake.operators.latest import deduplicate_records, keep_last, keep_last_group
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.ordered import distribution
from answerlake.operators.problems import mark_problem, filter_valid_rows
from answerlake.operators.skew import skew_join
from answerlake.sinks.archive_log import ArchiveLog
from answerlake.sinks.versions import VersionedTable
from answerlake.sinks.workspace import Workspace
from answerlake.sources.archives import list_members, read_members
from answerlake.sources.lake import Lake
from answerlake.sources.records import (
    JSON,
    LOOSE_RESPONSE_FIELDS,
    PROJECT_FIELDS,
    RESPONSE_FIELDS,
    count_records,
    select_fields,
    read_records,
    scan_records,
)
from answerlake.storage import materialize

_PROJECT_RECORD_FIELDS = {**PROJECT_FIELDS, "custom_fields": JSON}
_RECORDS_PER_BLOCK = 4096


def load_answer_table(
    spark: SparkSession,
    data_dir: str,
    *,
    fields_on_items: bool = False,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load all archives into a table of the answers from each project's latest response file.

    Returns the stored table without its grid data. With ``fields_on_items``, any answer field may
    appear at item level, not just the question text.
    """
    archives = Lake(spark, data_dir).archives()
    return load_answers(
        archives, Workspace(spark, work_dir, strict), fields_on_items
    ).select(
        "archive_id",
        "record_pos",
        "item_pos",
        *ANSWER_COLUMNS,
        "updated_at",
        "template_name",
        "status",
    )


def load_answers(
    archives: DataFrame, workspace: Workspace, fields_on_items: bool = False
) -> DataFrame:
    """Incrementally load new archives into the workspace's answers table and return the table.

    A newer response file replaces all of its project's rows, even if it is empty; an older one is
    ignored. The project ID comes from the file's directory. Template and status are stored once
    per project and joined at read time, so a status change does not rewrite any answers.
    """
    path = col("path")
    is_project_list = path == PROJECT_LIST_FILE
    project_id = extract_project_id(path, allow_padding=True)
    is_response_file = path.endswith(RESPONSE_SUFFIX) & isnotnull(project_id)
    archive_log = ArchiveLog(workspace.versions("answer_archives"))
    new_archives = archive_log.unseen(archives)
    members = list_members(new_archives)
    content = col("content")
    files = read_members(members.filter(is_project_list | is_response_file)).withColumn(
        "n", count_records(content)
    )
    files = materialize(
        mark_problem(files, isnull("n"), "unreadable_file", content).drop("n")
    )
    response_files = (
        filter_valid_rows(files)
        .filter(~is_project_list)
        .withColumn("project_id", project_id)
    )
    fields = dict(LOOSE_RESPONSE_FIELDS if fields_on_items else RESPONSE_FIELDS)
    del fields["project_id"]
    latest_files = keep_last_group(response_files, ["project_id"], MEMBER_ORDER)
    records = mark_ambiguous(
        materialize(read_records(latest_files, fields, keep_empty=True))
    )
    workspace.quarantine.add(members, files, records)
    answers = _upsert_answers(records.drop("path"), workspace)
    projects = _upsert_projects(
        filter_valid_rows(files).filter(is_project_list).drop("path"), workspace
    )
    archive_log.add(new_archives)
    project_metadata = projects.select(
        col("id").alias("project_id"), "template_name", "status"
    )
    return skew_join(
        filter_not_null(answers, "item_pos"), project_metadata, ["project_id"], "left"
    )


def load_record_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append records from new archives to ``project_records`` and ``response_records``.

    The tables are written to ``target`` (default: the work directory), which downstream jobs and
    streams can use as their ``data_dir``. Each archive's ``export_id`` is persisted in the work
    directory before appending, so retrying an interrupted run appends exact duplicates, which
    readers of these tables expect. For duplicate paths in an archive, the last member is used.
    Records whose items differ in question text are split. Returns the distinct record counts per
    export.
    """
    workspace = Workspace(spark, work_dir, strict)
    path = col("path")
    archive_log = ArchiveLog(workspace.versions("loaded_exports"))
    new_archives = archive_log.unseen(Lake(spark, data_dir).archives())
    members = list_members(new_archives)
    projects, responses = (
        materialize(
            scan_records(
                read_members(members.filter(col("is_last") & path_filter)), fields
            )
        )
        for path_filter, fields in [
            (path == PROJECT_LIST_FILE, _PROJECT_RECORD_FIELDS),
            (path.endswith(RESPONSE_SUFFIX), RESPONSE_FIELDS),
        ]
    )
    workspace.quarantine.add(members, projects, responses)
    exports = _assign_export_ids(new_archives, workspace.versions("export_numbers"))
    tables = {
        "project_records": filter_valid_rows(projects),
        "response_records": _split_by_question_text(filter_valid_rows(responses)),
    }
    lake = Lake(spark, target or workspace.location)
    for name, records in tables.items():
        rows = skew_join(records, exports, ["archive_id"])
        rows.to(StructType.fromDDL(INPUT_SCHEMAS[name])).write.parquet(
            lake.locate(name), "append"
        )
    archive_log.add(new_archives)
    project_counts, response_counts = (
        deduplicate_records(lake.read(name))
        .groupBy("export_id")
        .agg(count("*").alias(f"n_{name}"))
        for name in tables
    )
    return project_counts.join(response_counts, "export_id", "full").fillna(0)


def _assign_export_ids(
    archives: DataFrame, export_id_table: VersionedTable
) -> DataFrame:
    """Return each archive's ``landed_at`` and an ``export_id`` that is stable across runs.

    Numeric archive IDs are reused. Otherwise, new archives get sequential IDs in arrival order.
    """
    archive_metadata = archives.select("archive_id", "landed_at")
    if not isinstance(archive_metadata.schema["archive_id"].dataType, StringType):
        return archive_metadata.withColumn("export_id", col("archive_id"))
    existing_ids = export_id_table.read(
        export_id_table.complete(), "archive_id STRING, export_id BIGINT"
    )
    last_id = existing_ids.agg(F.max("export_id")).first()[0] or 0
    new_archives = archive_metadata.join(
        existing_ids, "archive_id", "left_anti"
    ).withColumn("last_id", lit(last_id))
    export_id = (col("last_id") + col("n_below") + 1).alias("export_id")
    new_ids = distribution(new_archives, ["last_id"], "archive_id").select(
        "archive_id", export_id
    )
    return archive_metadata.join(
        existing_ids.union(export_id_table.write(new_ids)), "archive_id"
    )


def _split_by_question_text(records: DataFrame) -> DataFrame:
    """Split records into runs of items with the same question text and renumber per archive."""
    block_keys = [*MEMBER_ORDER, "block"]
    runs = records.select(
        *records.drop("text", "response").columns,
        floor(col("record_pos") / _RECORDS_PER_BLOCK).alias("block"),
        inline(_question_text_runs()),
    )
    # Each partition of this window spans a whole archive, but holds only one narrow row per block.
    archive_window = Window.partitionBy("archive_id").orderBy("member_pos", "block")
    offset = F.sum("count").over(archive_window) - col("count")
    offsets = (
        runs.groupBy(*block_keys).count().select(*block_keys, offset.alias("offset"))
    )
    block_row_number = row_number().over(
        Window.partitionBy(*block_keys).orderBy("record_pos", "first_item")
    )
    record_pos = (col("offset") + block_row_number - 1).cast("int")
    return runs.join(offsets, block_keys).withColumn("record_pos", record_pos)


def _question_text_runs() -> Column:
    """Split a record where the question text changes. Item text overrides the record's text."""
    n_items = greatest(array_size("response"), lit(1))

    def get_question_text(item_pos: Column) -> Column:
        return coalesce(get("response", item_pos)["text"], "text")

    def build_run(starts: Column, start: Column, run_index: Column) -> Column:
        end = coalesce(get(starts, run_index + 1), n_items)
        items = F.slice("response", start + 1, end - start).alias("response")
        return struct(
            start.alias("first_item"), get_question_text(start).alias("text"), items
        )

    run_starts = F.filter(
        sequence(lit(0), n_items - 1),
        lambda pos: (pos == 0)
        | ~equal_null(get_question_text(pos), get_question_text(pos - 1)),
    )
    return bind(
        run_starts,
        lambda starts: transform(starts, lambda start, i: build_run(starts, start, i)),
    )


def _upsert_answers(records: DataFrame, workspace: Workspace) -> DataFrame:
    # A file without answers produces a tombstone row (null item_pos) that replaces the old rows.
    cleaned_records = records.withColumn(
        "response", when(isnull("problem"), col("response"))
    )
    rows = flatten(cleaned_records.drop("problem", "evidence"), keep_empty=True)
    rows = rows.withColumn("value", json_as_text("value"))
    table = workspace.keyed_table(
        "answers", rows.schema, ["project_id"], _keep_latest_file_answers
    )
    table.upsert(rows)
    return table.read()


def _upsert_projects(project_lists: DataFrame, workspace: Workspace) -> DataFrame:
    rows = filter_not_null(
        read_records(
            project_lists,
            select_fields(PROJECT_FIELDS, "id", "template_name", "status"),
        ),
        "id",
    )
    table = workspace.keyed_table(
        "projects", rows.schema, ["id"], _deduplicate_projects
    )
    table.upsert(_deduplicate_projects(rows))
    return table.read()


def _keep_latest_file_answers(answers: DataFrame) -> DataFrame:
    latest_answers = keep_last_group(answers, ["project_id"], MEMBER_ORDER)
    return latest_answers.dropDuplicates(["project_id", "record_pos", "item_pos"])


def _deduplicate_projects(projects: DataFrame) -> DataFrame:
    return keep_last(projects, ["id"], ARCHIVED_RECORD_ORDER)
