"""Jobs that flatten, filter and parse the answers in ``response_records``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from answerlake.functions.dates import DateLike
from answerlake.functions.json_values import json_as_text
from answerlake.model import ANSWER_COLUMNS, GRID_TYPES, ITEM_ORDER, PROJECT_COLUMNS
from answerlake.operators import typed
from answerlake.operators.answers import (
    expand_grids,
    flatten,
    mark_invalid_grids,
    has_response_type,
    decode_answers,
)
from answerlake.operators.latest import (
    get_current_answers,
    current_projects,
    get_current_responses,
    filter_to_latest_export,
    get_latest_blocks,
)
from answerlake.operators.projects import ProjectFilter, Statuses, has_template
from answerlake.operators.responses import (
    items,
    join_responses,
    with_project_columns,
    with_suffix,
)
from answerlake.plans import defaults
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import Lake, ensure_parallelism
from answerlake.storage import materialize

_ANSWER_KEY = (*ITEM_ORDER, "project_id", "question_id")


def join_project_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_items: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Join all current projects to their current response records.

    The join is published as ``joined_responses``, with ``response`` still nested. If ``keep_items``
    is set, that table is returned; otherwise the result has an item count in place of ``response``.
    """
    lake = Lake(spark, data_dir)
    projects = current_projects(lake.read("project_records")).select(
        *PROJECT_COLUMNS, "export_id"
    )
    records = lake.read("response_records").drop("landed_at")
    common_columns = [name for name in projects.columns if name in records.columns]
    projects = with_suffix(projects, common_columns, "_x")

    # Join projects to their record blocks first, so the records are shuffled only once.
    blocks = join_responses(projects, get_latest_blocks(records))
    joined = get_current_responses(records, blocks).select(
        *projects.columns, *records.columns
    )
    joined = with_suffix(joined, [*common_columns, "record_pos"], "_y")
    published = Workspace(spark, work_dir).publish("joined_responses", joined)
    return published.select(*published.drop("response").columns, items(keep_items))


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per answer across all exports, with its value as text."""
    answers = _read_all_answers(spark, data_dir).withColumn(
        "value", json_as_text("value")
    )
    return answers.select(*ANSWER_COLUMNS, *ITEM_ORDER)


def filter_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    response_types: Sequence[str] | str | None = None,
    question_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the current answers and grid cells, optionally filtered by type and question."""
    predicate = lit(True)
    if isinstance(response_types, str):
        response_types = response_types.split(",")
    if response_types is not None:
        predicate &= has_response_type(*response_types)
    if question_ids is not None:
        predicate &= col("question_id").isin(list(question_ids))
    return _expand_to_cells(
        get_current_answers(Lake(spark, data_dir).read("response_records"), predicate)
    )


def template_answers_in_period(
    spark: SparkSession,
    data_dir: str,
    *,
    template: str | None = defaults.TEMPLATE,
    start_date: DateLike | None = defaults.START_DATE,
    end_date: DateLike | None = defaults.END_DATE,
    status: Statuses | None = defaults.STATUS,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the current answers and grid cells for a template's projects created in a date range.

    Invalid grids are quarantined and remain in the result as one row with null cell columns.
    """
    project_filter = ProjectFilter.of(start_date, end_date, status)
    lake = Lake(spark, data_dir)
    projects = current_projects(lake.read("project_records")).filter(
        has_template(template)
    )
    # Materialize the ids so Spark knows their size. If they are small enough to broadcast, only
    # the matching responses are shuffled.
    project_ids = materialize(project_filter.apply(projects).select("id"))
    matching_records = with_project_columns(
        lake.read("response_records"), project_ids, columns=[]
    )
    records = materialize(get_current_responses(matching_records))
    Workspace(spark, work_dir, strict).quarantine.add(mark_invalid_grids(records))
    return _expand_to_cells(flatten(records))


def date_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all date answers with both the original text and the parsed date."""
    dates = typed.parse_date_answers(_read_all_answers(spark, data_dir))
    return dates.select(*_ANSWER_KEY, "value", "value_date")


def typed_scalar_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all scalar answers as numbers, booleans or text according to their type."""
    return typed.parse_scalar_answers(_read_all_answers(spark, data_dir)).select(
        *_ANSWER_KEY,
        "response_type",
        "value",
        "value_number",
        "value_boolean",
        "value_text",
    )


def typed_compound_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all ranges and yes/no answers with explanations, and flag missing explanations."""
    return typed.parse_compound_answers(_read_all_answers(spark, data_dir)).select(
        *_ANSWER_KEY,
        "response_type",
        "raw_value",
        "range_min",
        "range_max",
        "answer",
        "explanation",
        "explanation_missing",
    )


def typed_list_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per selected choice or attachment name."""
    elements = typed.explode_list_answers(_read_all_answers(spark, data_dir))
    return elements.select(
        *_ANSWER_KEY, "response_type", "raw_value", "element_pos", "element"
    )


def typed_series_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per period of each asset history or track record.

    ``raw_value`` is populated only on rows that could not be fully parsed.
    """
    is_incomplete = isnull("period") | isnull("amount")
    return typed.explode_series_answers(_read_all_answers(spark, data_dir)).select(
        *_ANSWER_KEY,
        "response_type",
        "point_pos",
        "period",
        "amount",
        when(is_incomplete, col("raw_value")).alias("raw_value"),
    )


def answer_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current non-blank answers that fail type validation, with the reason.

    The typed jobs parse these answers as null, so they should be sent back to the respondents
    for correction.
    """
    records = filter_to_latest_export(
        ensure_parallelism(Lake(spark, data_dir).read("response_records"))
    )
    raw_value = when(has_response_type(*GRID_TYPES), col("table_data")).otherwise(
        col("value")
    )
    # Deduplicate last, so only the few invalid rows are shuffled.
    return (
        typed.find_type_violations(flatten(records))
        .select(*_ANSWER_KEY, "response_type", "reason", raw_value.alias("raw_value"))
        .distinct()
    )


def _read_all_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(ensure_parallelism(Lake(spark, data_dir).read("response_records")))


def _expand_to_cells(answers: DataFrame) -> DataFrame:
    return expand_grids(
        decode_answers(answers).select(
            "record_pos", "item_pos", *ANSWER_COLUMNS, "grid"
        )
    )
