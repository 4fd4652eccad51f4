"""Jobs that read landed ZIP archives without extracting them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from answerlake.functions.json_values import as_id
from answerlake.functions.paths import PROJECT_LIST_FILE, RESPONSE_FILE, classify_member
from answerlake.model import ARCHIVED_RECORD_ORDER, MEMBER_ORDER
from answerlake.operators.latest import keep_last, keep_last_group
from answerlake.operators.problems import mark_problem, filter_valid_rows
from answerlake.operators.responses import join_responses, n_items
from answerlake.operators.skew import skew_join
from answerlake.sinks.archive_log import ArchiveLog
from answerlake.sinks.quarantine import Quarantine
from answerlake.sinks.workspace import Workspace
from answerlake.sources.archives import filter_archives, list_members, read_members
from answerlake.sources.lake import Lake
from answerlake.sources.records import (
    LISTED_PROJECT_FIELDS,
    RESPONSE_FIELDS,
    TEXT,
    Fields,
    count_records,
    read_records,
    scan_records,
    with_further_fields,
    with_validated_id,
)
from answerlake.storage import materialize

# The request_id used when the request does not come from a requests table.
_DEFAULT_REQUEST_ID = 0

_JOINED_COLUMNS = (
    "archive_id",
    "project_pos",
    "member_pos",
    "record_pos",
    "id",
    "entity_id",
    "entity_name_x",
    "template_name",
    "status",
    "project_id",
    "entity_name_y",
    "sequence_id",
    "question_id",
    "response_type",
)


def scan_archive_members(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List and classify the members of all valid archives; invalid archives are quarantined."""
    all_members = list_members(Lake(spark, data_dir).archives(), with_digests=True)
    Workspace(spark, work_dir, strict).quarantine.add(all_members)
    members = filter_valid_rows(all_members).withColumn(
        "kind", classify_member(col("path"))
    )
    record_counts = (
        read_members(members.filter("kind <> 'other'"))
        .groupBy(*MEMBER_ORDER)
        .agg(F.sum(count_records(col("content"))).cast("int").alias("n_records"))
    )
    return members.join(record_counts, list(MEMBER_ORDER), "left").select(
        *MEMBER_ORDER, "path", "kind", "n_bytes", "sha256", "n_records"
    )


def validate_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Classify the join key of every archived record as 'ok', 'missing' or 'malformed'.

    With ``strict``, any missing or malformed key fails the job.
    """
    kind = classify_member(col("path"))
    members = list_members(Lake(spark, data_dir).archives()).filter(kind != "other")
    join_keys = read_records(
        read_members(members), {"id": TEXT, "project_id": TEXT}
    ).select(
        *ARCHIVED_RECORD_ORDER,
        when(kind == "projects", "id").otherwise("project_id").alias("field"),
        when(kind == "projects", col("id"))
        .otherwise(col("project_id"))
        .alias("raw_id"),
    )
    key_status = when(isnotnull("id"), "ok").when(isnull("raw_id"), "missing")
    classified_keys = join_keys.withColumn("id", as_id("raw_id")).withColumn(
        "verdict", key_status.otherwise("malformed")
    )
    if not strict:
        return classified_keys
    validated_keys = mark_problem(
        classified_keys, isnull("id"), "unusable_id", col("raw_id")
    )
    return Workspace(spark, work_dir, strict).quarantine.sift(validated_keys)


def join_archive_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_items: bool = False,
    all_fields: bool = False,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join each archive's projects to the responses in the same archive.

    The join is published as ``joined_responses``, with the fields of both sides and ``response``
    still nested. ``all_fields`` adds undeclared fields as ``further_fields_x`` and ``_y``. Returns
    the full table if ``keep_items`` is set, otherwise its main columns and the item count.
    """
    workspace = Workspace(spark, work_dir, strict)
    archives = Lake(spark, data_dir).archives()
    joined = workspace.publish(
        "joined_responses",
        join_within_archives(archives, workspace.quarantine, all_fields),
    )
    return joined if keep_items else joined.select(*_JOINED_COLUMNS, n_items())


def join_within_archives(
    archives: DataFrame, quarantine: Quarantine, all_fields: bool = False
) -> DataFrame:
    """Join project and response records within each archive, keeping the fields of both.

    An archive's project list is its last member whose name ends in ``projects.json``. Invalid
    archives, unreadable members and records with invalid ids are quarantined.
    """
    members = list_members(archives)
    project_lists = _scan_project_lists(members, all_fields)
    responses = _scan_responses(members, all_fields)
    quarantine.add(members, project_lists, responses)
    return _join_valid_responses(_get_valid_projects(project_lists), responses)


def download_projects_by_id(
    spark: SparkSession,
    data_dir: str,
    *,
    project_ids: Iterable[int | str] | str | None = "id_requests",
    keep_items: bool = False,
    all_fields: bool = False,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the requested projects joined to their responses.

    By default, all requests in the ``id_requests`` input are processed. ``project_ids`` may instead
    be a list of ids, or ``None`` for every project. The join is published as ``served_projects``;
    see :func:`join_archive_responses` for ``keep_items`` and ``all_fields``. Project lists are
    cached in the work directory, so later calls open only new archives and those they need.
    """
    lake = Lake(spark, data_dir)
    workspace = Workspace(spark, work_dir, strict)
    requests = lake.read("id_requests") if project_ids == "id_requests" else project_ids
    published = workspace.publish(
        "served_projects",
        download_projects(lake.archives(), requests, workspace, all_fields),
    )
    return (
        published
        if keep_items
        else published.select("request_id", *_JOINED_COLUMNS, n_items())
    )


def download_projects(
    archives: DataFrame,
    project_ids: Iterable[int | str] | DataFrame | None,
    workspace: Workspace,
    all_fields: bool = False,
) -> DataFrame:
    """Join each requested project to its nested responses from the latest archive that lists it.

    ``project_ids`` is a list of ids, or a DataFrame of ``request_id`` and ``project_id`` for a
    batch of requests. ``None`` selects every project and an empty list selects none. Invalid or
    unknown requested ids are quarantined. Responses are parsed only in the required archives.
    """
    archive_log = ArchiveLog(
        workspace.versions("full_lists" if all_fields else "lists")
    )
    new_archives = archive_log.unseen(archives)
    members = list_members(new_archives)
    project_lists = _scan_project_lists(members, all_fields)
    validation_results = [members, project_lists]
    listed_projects = _get_valid_projects(project_lists)
    if not archive_log.is_empty():
        current_archive_ids = archives.select("archive_id")
        listed_projects = skew_join(
            archive_log.with_earlier(listed_projects),
            current_archive_ids,
            ["archive_id"],
            "left_semi",
        )
    projects = keep_last_group(listed_projects, ["id"], ["archive_id"])
    if project_ids is None:
        projects = materialize(
            projects.withColumn("request_id", lit(_DEFAULT_REQUEST_ID).cast("long"))
        )
    else:
        requests = _to_requests_df(archives.sparkSession, project_ids)
        requests = requests.withColumn("id", as_id("project_id"))
        requested_ids = requests.select("request_id", "id").distinct()
        projects = materialize(skew_join(projects, requested_ids, ["id"]))
        validation_results.append(_validate_requests(requests, projects))
    required_archive_ids = projects.select("archive_id").distinct()
    members = skew_join(members, required_archive_ids, ["archive_id"], "left_semi")
    if not archive_log.is_empty():
        logged_archive_ids = required_archive_ids.join(
            archive_log.ids(archives), "archive_id", "left_semi"
        )
        members = members.unionByName(
            list_members(filter_archives(archives, logged_archive_ids))
        )
    responses = _scan_responses(members, all_fields)
    workspace.quarantine.add(*validation_results, responses)
    archive_log.add(new_archives, _get_valid_projects(project_lists))
    return _join_valid_responses(projects, responses)


def _scan_project_lists(members: DataFrame, all_fields: bool) -> DataFrame:
    project_lists = members.filter(col("path").endswith(PROJECT_LIST_FILE))
    last_per_archive = keep_last(project_lists, ["archive_id"], ["member_pos"])
    return _scan_members(last_per_archive, LISTED_PROJECT_FIELDS, "id", all_fields)


def _scan_responses(members: DataFrame, all_fields: bool) -> DataFrame:
    response_files = members.filter(col("path").endswith(RESPONSE_FILE))
    return _scan_members(response_files, RESPONSE_FIELDS, "project_id", all_fields)


def _scan_members(
    members: DataFrame, fields: Fields, join_key: str, all_fields: bool
) -> DataFrame:
    """Parse members once, flagging unreadable members and records with an invalid ``join_key``."""
    fields = {**(with_further_fields(fields) if all_fields else fields), join_key: TEXT}
    return materialize(
        with_validated_id(scan_records(read_members(members), fields), join_key)
    )


def _get_valid_projects(project_lists: DataFrame) -> DataFrame:
    return (
        filter_valid_rows(project_lists)
        .drop("member_pos", "path")
        .withColumnRenamed("record_pos", "project_pos")
    )


def _join_valid_responses(projects: DataFrame, responses: DataFrame) -> DataFrame:
    return join_responses(
        projects, filter_valid_rows(responses).drop("path"), within=["archive_id"]
    )


def _to_requests_df(
    spark: SparkSession, project_ids: Iterable[int | str] | DataFrame
) -> DataFrame:
    if isinstance(project_ids, DataFrame):
        return project_ids
    if isinstance(project_ids, str):
        raise TypeError("project_ids must be a list of ids, not one string")
    rows = [(_DEFAULT_REQUEST_ID, str(project_id)) for project_id in project_ids]
    return spark.createDataFrame(rows, "request_id BIGINT, project_id STRING")


def _validate_requests(requests: DataFrame, projects: DataFrame) -> DataFrame:
    known_ids = projects.select("id", lit(True).alias("is_known")).distinct()
    joined = skew_join(requests, known_ids, ["id"], "left")
    raw_id = col("project_id")
    validated = mark_problem(joined, isnull("id"), "unusable_id", raw_id)
    return mark_problem(validated, isnull("is_known"), "unknown_id", raw_id)
