"""Read-only jobs that audit landed exports and the stored project tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    equal_null,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    nullif,
    posexplode,
    split,
    struct,
    transform,
    try_variant_get,
    when,
)

from answerlake.functions.dates import DateRange, DateLike
from answerlake.functions.json_values import as_list, as_string, get_field, json_type
from answerlake.functions.paths import (
    DOCUMENTS_FOLDER,
    PROJECT_LIST_FILE,
    RESPONSE_SUFFIX,
    is_unsafe_path,
    response_path,
)
from answerlake.model import PROJECT_COLUMNS, STORAGE_KEYS
from answerlake.operators.answers import has_response_type
from answerlake.operators.latest import current_projects
from answerlake.operators.projects import has_status
from answerlake.operators.skew import skew_join
from answerlake.plans import defaults
from answerlake.project_store import SYNCED_STATUSES
from answerlake.sources.archives import archive_digests, list_members, read_members
from answerlake.sources.folders import load_text
from answerlake.sources.lake import Lake, ensure_parallelism
from answerlake.sources.records import (
    ELEMENTS,
    ID,
    TEXT,
    count_records,
    nested,
    parse_records,
    read_records,
    parse_untyped_records,
)
from answerlake.storage import materialize


def archive_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archive is valid, is not a duplicate, and matches its project list.

    ``state`` is 'invalid_zip', 'no_list', 'unreadable_list' or 'ok'. ``n_missing`` counts response
    files expected from the project list but absent, and ``n_unlisted`` those present but not
    expected. ``duplicate_of`` identifies the first byte-identical archive.
    """
    archives = Lake(spark, data_dir).read("export_archives")
    digests = materialize(archive_digests(archives))
    first_per_digest = digests.groupBy("digest").agg(
        F.min("archive_id").alias("original")
    )
    state = (
        when(col("is_invalid"), "invalid_zip")
        .when(isnotnull("n_projects"), "ok")
        .when(col("has_list"), "unreadable_list")
        .otherwise("no_list")
    )
    is_valid_zip = col("state") != "invalid_zip"
    is_ok = col("state") == "ok"
    return (
        skew_join(digests, first_per_digest, ["digest"])
        .join(
            _aggregate_path_stats(
                _list_actual_and_expected_paths(ensure_parallelism(archives))
            ),
            "archive_id",
            "left",
        )
        .withColumn("state", state)
        .select(
            "archive_id",
            "state",
            *(
                when(is_valid_zip, coalesce(col_name, lit(0)))
                .cast("int")
                .alias(col_name)
                for col_name in ("n_response_files", "n_unreadable", "n_unsafe")
            ),
            *(
                when(is_ok, col(col_name)).cast("int").alias(col_name)
                for col_name in ("n_projects", "n_missing", "n_unlisted")
            ),
            nullif("original", "archive_id").alias("duplicate_of"),
        )
    )


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed fields and JSON types, and the exports they appear in.

    Fields are profiled at three levels: project, response record and item. Undeclared fields are
    included, so upstream schema drift shows up here before it breaks a load.
    """
    path = col("path")
    files = Lake(spark, data_dir).files(".json")
    records = files.filter(
        (path == PROJECT_LIST_FILE) | path.endswith(RESPONSE_SUFFIX)
    ).select(
        "folder_id",
        "path",
        explode(parse_untyped_records(col("content"))).alias("record"),
    )
    record = col("record")
    items = try_variant_get(record["response"], "$", "array<map<string,variant>>")
    project_levels = create_map(lit("project"), array(record))
    response_levels = create_map(lit("response"), array(record), lit("item"), items)
    objects_by_level = when(path == PROJECT_LIST_FILE, project_levels).otherwise(
        response_levels
    )
    return (
        records.select("folder_id", explode(objects_by_level).alias("level", "objects"))
        .select("folder_id", "level", explode("objects").alias("object"))
        .select("folder_id", "level", explode("object").alias("field", "value"))
        .groupBy("level", "field", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("n_values"),
            count_distinct("folder_id").alias("n_folders"),
            F.min("folder_id").alias("first_folder_id"),
            F.max("folder_id").alias("last_folder_id"),
        )
    )


def attachment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the attachments referenced in answers with the documents in each export.

    Each is 'matched', 'missing' or 'unreferenced'. Exports with no documents are skipped, because
    their documents were deliberately excluded at download time.
    """
    path = col("path")
    files = Lake(spark, data_dir).listed_files
    path_parts = split(path, DOCUMENTS_FOLDER, 2)
    documents = files.filter(path.contains(DOCUMENTS_FOLDER)).select(
        "folder_id",
        path_parts[0].alias("project_folder"),
        path_parts[1].alias("file_name"),
        "n_bytes",
    )
    documents = materialize(documents)
    folders_with_documents = documents.select("folder_id").distinct()
    response_files = files.filter(path.endswith(RESPONSE_SUFFIX))
    response_files = load_text(
        skew_join(response_files, folders_with_documents, ["folder_id"], "left_semi")
    )
    n_references = count_if(isnull("n_bytes"))
    n_bytes = F.max("n_bytes")
    state = when(n_bytes.isNull(), "missing").when(n_references > 0, "matched")
    return (
        documents.unionByName(
            _referenced_attachments(response_files), allowMissingColumns=True
        )
        .groupBy("folder_id", "project_folder", "file_name")
        .agg(
            n_references.alias("n_mentions"),
            state.otherwise("unreferenced").alias("state"),
            n_bytes.alias("n_bytes"),
        )
    )


def sync_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every mismatch between the snapshot and the keyed table.

    A composite key is 'unwritten' if it is only in the snapshot, and 'differs' if the rows do not
    match. A key only in the keyed table is 'left_behind' if it is stored under a previous entity,
    otherwise 'unknown'.
    """
    lake = Lake(spark, data_dir)
    project_struct = struct(*PROJECT_COLUMNS)
    snapshot = lake.read("project_snapshot").select(
        "row_key",
        col("partition_key").alias("snapshot_partition_key"),
        project_struct.alias("saved"),
    )
    keyed_projects = lake.read("keyed_projects").select(
        *STORAGE_KEYS, "written_at", project_struct.alias("keyed")
    )
    mismatch_type = (
        when(isnull("saved"), "unknown")
        .when(col("snapshot_partition_key") != col("partition_key"), "left_behind")
        .when(~equal_null("saved", "keyed"), "differs")
    )
    compared = skew_join(keyed_projects, snapshot, ["row_key"], "left").withColumn(
        "problem", mismatch_type
    )
    snapshot_only = (
        snapshot.withColumn("partition_key", col("snapshot_partition_key"))
        .join(keyed_projects, list(STORAGE_KEYS), "left_anti")
        .withColumn("problem", lit("unwritten"))
    )
    return (
        compared.filter(isnotnull("problem"))
        .unionByName(snapshot_only, allowMissingColumns=True)
        .select(*STORAGE_KEYS, "problem", "snapshot_partition_key", "written_at")
    )


def sync_window_gaps(
    spark: SparkSession, data_dir: str, *, as_of: DateLike | None = defaults.AS_OF
) -> DataFrame:
    """Find completed projects missing from the snapshot and report whether a sync would fetch them.

    Only those with reason 'next_sync' would be fetched; 'outside_window' and 'other_status' need a
    backfill.
    """
    sync_window = DateRange.trailing(as_of)
    lake = Lake(spark, data_dir)
    in_window = sync_window.contains(col("created_at"))
    reason = (
        when(in_window & has_status(SYNCED_STATUSES), "next_sync")
        .when(in_window, "other_status")
        .otherwise("outside_window")
    )
    return (
        current_projects(lake.read("project_records"))
        .filter(DateRange(end=sync_window.end).contains(col("completed_at")))
        .join(lake.read("project_snapshot"), "id", "left_anti")
        .select(*PROJECT_COLUMNS, reason.alias("reason"))
    )


def _list_actual_and_expected_paths(archives: DataFrame) -> DataFrame:
    """Return one row per path that is present in an archive or expected from its project list."""
    content = col("content")
    fields = {"id": ID, "entity_name": TEXT}
    listed_projects = nested(fields).convert(parse_records(content, fields))
    expected_paths = transform(
        listed_projects,
        lambda project: response_path(project["id"], project["entity_name"]),
    )
    members = list_members(archives)
    is_project_list = col("path") == PROJECT_LIST_FILE
    should_parse = col("is_last") & (
        is_project_list | col("path").endswith(RESPONSE_SUFFIX)
    )
    parsed_members = read_members(members.filter(should_parse)).select(
        "archive_id",
        "path",
        count_records(content).alias("n_records"),
        when(is_project_list, array_compact(expected_paths)).alias("expected"),
    )
    actual_paths = members.select(
        "archive_id", "path", isnotnull("problem").alias("is_invalid")
    )
    member_summaries = actual_paths.unionByName(
        parsed_members, allowMissingColumns=True
    )
    paths = concat(array("path"), coalesce("expected", array()))
    is_present = col("pos") == 0
    return (
        member_summaries.select("*", posexplode(paths).alias("pos", "named"))
        .groupBy("archive_id", col("named").alias("path"))
        .agg(
            bool_or("is_invalid").alias("is_invalid"),
            bool_or(is_present).alias("is_present"),
            bool_or(~is_present).alias("is_expected"),
            F.sum(when(is_present, col("n_records"))).alias("n_records"),
        )
    )


def _aggregate_path_stats(paths: DataFrame) -> DataFrame:
    path = col("path")
    is_present = col("is_present")
    is_project_list = path == PROJECT_LIST_FILE
    is_response_file = is_present & path.endswith(RESPONSE_SUFFIX)
    return paths.groupBy("archive_id").agg(
        bool_or("is_invalid").alias("is_invalid"),
        bool_or(is_project_list).alias("has_list"),
        F.max(when(is_project_list, col("n_records"))).alias("n_projects"),
        count_if(is_response_file).alias("n_response_files"),
        count_if(is_response_file & isnull("n_records")).alias("n_unreadable"),
        count_if(is_present & is_unsafe_path(path)).alias("n_unsafe"),
        count_if(~is_present).alias("n_missing"),
        count_if(is_response_file & ~col("is_expected")).alias("n_unlisted"),
    )


def _referenced_attachments(response_files: DataFrame) -> DataFrame:
    records = read_records(
        response_files, {"response_type": TEXT, "response": ELEMENTS}
    )
    project_folder = left("path", length("path") - len(RESPONSE_SUFFIX))
    return (
        records.filter(has_response_type("type_attachment"))
        .withColumn("item", explode("response"))
        .withColumn("name", explode(as_list(get_field(col("item"), "value"))))
        .select(
            "folder_id",
            project_folder.alias("project_folder"),
            as_string(col("name")).alias("file_name"),
        )
        .filter(isnotnull("file_name"))
    )
