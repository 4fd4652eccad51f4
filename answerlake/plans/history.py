"""Jobs that track changes to projects and answers over time.

Before applying a window over a project's exports, jobs reduce the records to one row per export.
This bounds each window partition by the number of exports, regardless of the project's record
count. A project's answers only share a single window partition if it is not a hot key.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    equal_null,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from answerlake.functions.dates import DateRange, DateLike, parse_date
from answerlake.functions.json_values import (
    AMOUNT_DECIMAL_TYPE,
    as_number,
    json_as_text,
)
from answerlake.model import NUMBER_TYPES, PROJECT_COLUMNS, RECORD_ORDER
from answerlake.operators.answers import first_item_value, has_items, has_response_type
from answerlake.operators.groups import group_by_shared_key
from answerlake.operators.latest import (
    current_projects,
    filter_to_latest_export,
    keep_last,
)
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.ordered import with_previous
from answerlake.operators.skew import build_hot_key_predicate, skew_join
from answerlake.plans import defaults
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import Lake
from answerlake.storage import materialize

# Response types that can be compared across questionnaires.
COMPARABLE_TYPES = (*NUMBER_TYPES, "type_date", "type_dropdown")


def export_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, unchanged and moved projects in each export."""
    records = Lake(spark, data_dir).read("project_records")
    record_counts = (
        records.select(*RECORD_ORDER, isnull("id").alias("lacks_id"))
        .distinct()
        .groupBy("export_id")
        .agg(count("*").alias("n_records"), count_if("lacks_id").alias("n_without_id"))
    )
    has_previous = isnotnull("previous")
    is_unchanged = equal_null("state", "previous")
    entity_changed = ~equal_null("state.entity_id", "previous.entity_id")
    change_counts = (
        _project_states(records)
        .groupBy("export_id")
        .agg(
            count_if(~has_previous).alias("n_new"),
            count_if(has_previous & ~is_unchanged).alias("n_changed"),
            count_if(is_unchanged).alias("n_unchanged"),
            count_if(has_previous & entity_changed).alias("n_moved"),
        )
    )
    return record_counts.join(change_counts, "export_id", "left").fillna(0)


def project_history(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Publish every version of each project as an SCD Type 2 table.

    A version is valid from ``from_export_id`` (inclusive) to ``to_export_id`` (exclusive).
    """
    project_window = Window.partitionBy("id").orderBy("export_id")
    unbounded_window = project_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = (
        _project_states(Lake(spark, data_dir).read("project_records"))
        .withColumns(
            {
                "place": row_number().over(project_window),
                "n_states": count("*").over(unbounded_window),
            }
        )
        .filter(~equal_null("state", "previous"))
    )
    next_version_pos = coalesce(lead("place").over(project_window), col("n_states") + 1)
    history = version_starts.select(
        "id",
        *(f"state.{name}" for name in PROJECT_COLUMNS if name != "id"),
        row_number().over(project_window).alias("version"),
        col("export_id").alias("from_export_id"),
        lead("export_id").over(project_window).alias("to_export_id"),
        col("landed_at").alias("valid_from"),
        lead("landed_at").over(project_window).alias("valid_to"),
        (next_version_pos - col("place")).alias("n_exports"),
    )
    return Workspace(spark, work_dir).publish("project_history", history)


def projects_as_of(
    spark: SparkSession, data_dir: str, *, day: DateLike = defaults.END_DATE
) -> DataFrame:
    """Return a point-in-time snapshot of the projects landed by the end of ``day``."""
    landed_by_cutoff = DateRange(end=parse_date(day, "day")).contains(col("landed_at"))
    records = Lake(spark, data_dir).read("project_records").filter(landed_by_cutoff)
    return current_projects(records).select(*PROJECT_COLUMNS, "export_id", "landed_at")


def answer_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the answers added, changed or removed between consecutive exports of a project."""
    slot_keys = ["project_id", "question_id", "sequence_id"]
    records = filter_not_null(
        Lake(spark, data_dir).read("response_records"), *slot_keys
    )
    project_window = Window.partitionBy("project_id").orderBy("export_id")
    adjacent_exports = (
        records.select("project_id", "export_id")
        .distinct()
        .withColumn("export_before", lag("export_id").over(project_window))
        .withColumn("export_after", lead("export_id").over(project_window))
    )

    # Comparing the fields as two arrays makes a null item equal to an item with all-null fields.
    # Single-item answers skip the arrays, which add more shuffle data than scalar columns.
    values, grids = (
        coalesce(f"response.{name}", array()) for name in ("value", "table_data")
    )
    answer_records = records.select(
        *slot_keys,
        *RECORD_ORDER,
        get(values, 0).alias("value"),
        get(grids, 0).alias("grid"),
        when(array_size(values) != 1, struct(values, grids)).alias("items"),
    )

    # Non-hot projects are shuffled once and compared within a task, so few answers reach the join.
    # Hot projects are reduced before their first shuffle and stay partitioned by slot key.
    is_hot = build_hot_key_predicate(records, "project_id")
    non_hot_answers = _with_previous_slot_record(
        answer_records.filter(~is_hot).repartition("project_id"), slot_keys
    )
    answers = _drop_unchanged_answers(non_hot_answers, slot_keys).unionByName(
        _with_previous_slot_record(answer_records.filter(is_hot), slot_keys)
    )
    return _classify_revisions(
        skew_join(answers, adjacent_exports, ["project_id", "export_id"])
    )


def stale_response_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports whose answers are older than those in an earlier export of the same project.

    The last export to arrive takes precedence, so ``is_last`` means the current answers are stale.
    """
    records = filter_not_null(
        Lake(spark, data_dir).read("response_records"), "project_id", "updated_at"
    )
    project_exports = records.groupBy("project_id", "export_id").agg(
        F.max("updated_at").alias("newest_edit")
    )
    project_window = Window.partitionBy("project_id").orderBy("export_id")
    preceding_window = project_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        project_exports.withColumns(
            {
                "best": F.max(struct("newest_edit", "export_id")).over(
                    preceding_window
                ),
                "is_last": isnull(lead("export_id").over(project_window)),
            }
        )
        .filter(col("newest_edit") < col("best.newest_edit"))
        .select(
            *project_exports.columns,
            col("best.export_id").alias("better_export_id"),
            col("best.newest_edit").alias("better_edit"),
            "is_last",
        )
    )


def answer_changes_between_questionnaires(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """List the answers that changed since a fund's previous questionnaire of the same template.

    Pairs of numbers are compared numerically and get a ``delta``; others are compared as text.
    """
    lake = Lake(spark, data_dir)
    partition_cols = ["entity_id", "template_name"]
    order_cols = ["completed_at", "id"]
    completed_projects = filter_not_null(
        current_projects(lake.read("project_records")), *partition_cols, *order_cols
    )
    project_pairs = with_previous(
        completed_projects.select(*partition_cols, *order_cols),
        partition_cols,
        order_cols,
        "id",
        "previous_id",
    )

    records = filter_not_null(
        filter_to_latest_export(lake.read("response_records")), "question_id"
    )
    comparable_answers = records.filter(
        has_response_type(*COMPARABLE_TYPES) & has_items()
    ).select(
        "project_id", "question_id", "record_pos", first_item_value().alias("value")
    )
    latest_answers = keep_last(
        comparable_answers, ["project_id", "question_id"], ["record_pos"]
    )
    answers = materialize(
        latest_answers.select(
            "project_id", "question_id", json_as_text("value").alias("value")
        )
    )

    new_answers = skew_join(
        answers.toDF("id", "question_id", "new_value"), project_pairs, ["id"]
    )
    old_answers = answers.toDF("previous_id", "question_id", "old_value")
    delta = as_number("new_value") - as_number("old_value")
    return (
        new_answers.join(old_answers, ["previous_id", "question_id"])
        .filter((col("old_value") != col("new_value")) & ~equal_null(delta, lit(0)))
        .select(
            "id",
            "question_id",
            "previous_id",
            *partition_cols,
            "old_value",
            "new_value",
            delta.cast(AMOUNT_DECIMAL_TYPE).alias("delta"),
        )
    )


def entity_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the entities that projects have moved between.

    The keyed table also retains a moved project under its former entity, so finding all of a
    fund's rows requires querying every entity in its lineage.
    """
    lake = Lake(spark, data_dir)
    project_records, keyed_projects = (
        lake.read(name).select("entity_id", "id")
        for name in ("project_records", "keyed_projects")
    )
    entity_projects = materialize(
        filter_not_null(project_records.union(keyed_projects), "entity_id").distinct()
    )
    lineages = group_by_shared_key(entity_projects, "entity_id", "id")

    # A project's entities all share one lineage, so count it once, under its minimum entity ID.
    canonical_entities = (
        filter_not_null(entity_projects, "id")
        .groupBy("id")
        .agg(F.min("entity_id").alias("entity_id"))
    )
    lineage_counts = (
        lineages.join(
            canonical_entities.groupBy("entity_id").count(), "entity_id", "left"
        )
        .groupBy("group_id")
        .agg(
            count("*").alias("n_entities"),
            coalesce(F.sum("count"), lit(0)).alias("n_projects"),
        )
    )
    return skew_join(lineages, lineage_counts, ["group_id"]).withColumnRenamed(
        "group_id", "lineage_id"
    )


def _project_states(records: DataFrame) -> DataFrame:
    """Return each project's ``state`` and ``previous`` state per export."""
    states = keep_last(
        filter_not_null(records, "id"), ["id", "export_id"], ["record_pos"]
    ).select("id", "export_id", "landed_at", struct(*PROJECT_COLUMNS).alias("state"))
    project_window = Window.partitionBy("id").orderBy("export_id")
    return states.withColumn("previous", lag("state").over(project_window))


def _with_previous_slot_record(records: DataFrame, slot_keys: list[str]) -> DataFrame:
    """Keep the last record per slot and export, and compare it with the slot's previous record."""
    slot_window = Window.partitionBy(*slot_keys).orderBy("export_id")
    content = struct("value", "grid", "items")
    return keep_last(records, [*slot_keys, "export_id"], ["record_pos"]).select(
        *slot_keys,
        "export_id",
        "value",
        lag("value").over(slot_window).alias("value_before"),
        (content != lag(content).over(slot_window)).alias("differs"),
        lag("export_id").over(slot_window).alias("seen_before"),
        lead("export_id").over(slot_window).alias("seen_after"),
    )


def _drop_unchanged_answers(answers: DataFrame, slot_keys: list[str]) -> DataFrame:
    """Drop unchanged answers whose slot appears in every export of the project."""
    n_exports = array_size(
        collect_set("export_id").over(Window.partitionBy("project_id"))
    )
    has_gaps = count("export_id").over(Window.partitionBy(*slot_keys)) < n_exports
    return (
        answers.withColumn("has_gaps", has_gaps)
        .filter("has_gaps OR differs")
        .drop("has_gaps")
    )


def _classify_revisions(answers: DataFrame) -> DataFrame:
    """Emit change events for answers added or changed in their export, or removed in the next."""
    in_previous_export = equal_null("seen_before", "export_before")
    upsert_event = struct(
        "export_id",
        col("export_before").alias("previous_export_id"),
        when(~in_previous_export, "added")
        .when(col("differs"), "changed")
        .alias("change"),
        when(in_previous_export, col("value_before")).alias("old_value"),
        col("value").alias("new_value"),
    )
    removal_event = struct(
        col("export_after").alias("export_id"),
        col("export_id").alias("previous_export_id"),
        when(~equal_null("seen_after", "export_after"), "removed").alias("change"),
        col("value").alias("old_value"),
        lit(None).cast("string").alias("new_value"),
    )
    events = inline(array(upsert_event, removal_event))
    change_cols = ("previous_export_id", "change", "old_value", "new_value")
    return (
        answers.select("project_id", "question_id", "sequence_id", events)
        .filter(isnotnull("change"))
        .select("project_id", "export_id", "question_id", "sequence_id", *change_cols)
    )
