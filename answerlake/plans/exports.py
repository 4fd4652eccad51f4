"""Jobs that write filtered exports from landed ZIP archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, posexplode

from answerlake.functions.dates import DateLike
from answerlake.functions.json_values import as_json
from answerlake.functions.paths import (
    DOCUMENTS_FOLDER,
    NOTES_FOLDER,
    PROJECT_LIST_FILE,
    RESPONSE_SUFFIX,
    extract_project_id,
)
from answerlake.operators.problems import mark_problem, filter_valid_rows
from answerlake.operators.projects import ProjectFilter, Statuses
from answerlake.operators.skew import skew_join
from answerlake.plans import defaults
from answerlake.sinks.quarantine import Quarantine
from answerlake.sinks.workspace import Workspace
from answerlake.sinks.zips import write_zips
from answerlake.sources.archives import select_file_members, list_members, read_members
from answerlake.sources.lake import Lake
from answerlake.sources.records import (
    PROJECT_FIELDS,
    TIME,
    convert,
    count_records,
    scan_records,
    parse_untyped_records,
)
from answerlake.storage import materialize


def export_projects(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike | None = defaults.START_DATE,
    end_date: DateLike | None = defaults.END_DATE,
    status: Statuses | None = None,
    date_type: str | None = "created_at",
    exclude_documents: bool = True,
    exclude_notes: bool = True,
    target: str | None = None,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a new archive of the selected projects and their files for each landed archive.

    Each run writes its archives to a new version directory under ``target``, which defaults to
    ``exports`` in the work directory. Archives with no selected projects produce no output. Returns
    the members of the new archives, read back after writing.
    """
    project_filter = ProjectFilter.of(start_date, end_date, status, date_type)
    workspace = Workspace(spark, work_dir, strict)
    archives = Lake(spark, data_dir).archives()
    records, members = plan_exports(
        archives, project_filter, workspace.quarantine, exclude_documents, exclude_notes
    )
    output_archives = write_zips(records, members, target or workspace.path("exports"))
    return _zip_contents(list_members(output_archives, with_digests=True))


def export_updated_projects(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike | None = defaults.START_DATE,
    end_date: DateLike | None = defaults.END_DATE,
    status: Statuses | None = "started,completed,invited",
    target: str | None = None,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export projects whose answers were updated in a date range, including documents and notes."""
    return export_projects(
        spark,
        data_dir,
        start_date=start_date,
        end_date=end_date,
        status=status,
        date_type="updated_at",
        exclude_documents=False,
        exclude_notes=False,
        target=target,
        work_dir=work_dir,
        strict=strict,
    )


def plan_exports(
    archives: DataFrame,
    project_filter: ProjectFilter,
    quarantine: Quarantine,
    exclude_documents: bool = True,
    exclude_notes: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Return the selected project records and their files, for :func:`write_zips`.

    Records keep all their fields, including undeclared ones. An unreadable response file cannot
    match the filter, but is still exported if its project is selected.
    """
    path, content = col("path"), col("content")
    members = select_file_members(list_members(archives))
    files = filter_valid_rows(members).filter("is_last")
    project_lists = materialize(read_members(files.filter(path == PROJECT_LIST_FILE)))
    validation_results = [
        members,
        mark_problem(
            project_lists, isnull(count_records(content)), "unreadable_file", content
        ),
    ]
    response_updates = None
    if project_filter.needs_responses:
        response_files = read_members(files.filter(path.endswith(RESPONSE_SUFFIX)))
        validation_results.append(
            materialize(scan_records(response_files, {"updated_at": TIME}))
        )
        response_updates = filter_valid_rows(validation_results[-1]).withColumn(
            "project_id", extract_project_id(path)
        )
    quarantine.add(*validation_results)

    projects = project_lists.select(
        "*", posexplode(parse_untyped_records(content)).alias("pos", "record")
    ).select(
        "archive_id",
        (col("first_record") + col("pos")).alias("record_pos"),
        as_json(col("record")).alias("json"),
        *convert(col("record"), PROJECT_FIELDS),
    )
    selected_projects = project_filter.apply(
        projects.filter("id IS NOT NULL"), response_updates, within=["archive_id"]
    )
    if exclude_documents:
        files = files.filter(~path.contains(DOCUMENTS_FOLDER))
    if exclude_notes:
        files = files.filter(~path.contains(NOTES_FOLDER))
    join_keys = ["archive_id", "id"]
    selected_ids = selected_projects.select(*join_keys).distinct()
    return selected_projects, skew_join(
        files.withColumn("id", extract_project_id(path)),
        selected_ids,
        join_keys,
        "left_semi",
    )


def _zip_contents(members: DataFrame) -> DataFrame:
    path = col("path")
    project_counts = (
        read_members(members.filter(path == PROJECT_LIST_FILE))
        .groupBy("archive_id", "path")
        .agg(F.sum(count_records(col("content"))).cast("int").alias("n_projects"))
    )
    files = members.filter(path != PROJECT_LIST_FILE).select(
        "archive_id", "path", extract_project_id(path).alias("project_id"), "sha256"
    )
    return files.unionByName(project_counts, allowMissingColumns=True)
