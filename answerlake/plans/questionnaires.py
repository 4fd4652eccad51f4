"""Reports with one row per questionnaire or group of questionnaires."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    exists,
    floor,
    isnotnull,
    max_by,
    struct,
    trunc,
    when,
)

from answerlake.functions.dates import days_between
from answerlake.functions.grids import decode_grid
from answerlake.functions.json_values import (
    AMOUNT_DECIMAL_TYPE,
    as_date,
    as_flag,
    as_number,
    has_content,
    json_as_text,
)
from answerlake.model import RECORD_ORDER
from answerlake.operators.answers import first_item_value, has_items
from answerlake.operators.latest import (
    current_projects,
    deduplicate_records,
    filter_to_latest_export,
    get_latest_blocks,
)
from answerlake.operators.ordered import distribution, value_at
from answerlake.operators.projects import has_status, has_template
from answerlake.plans import defaults
from answerlake.sources.lake import Lake, ensure_parallelism

# Maps each answer matrix column to its (question text, value type).
MATRIX_QUESTIONS = {
    "launch_date": ("Launch date of the fund", "date"),
    **{name: (text, "number") for name, text in defaults.KEY_FIGURES.items()},
    "audited": ("Are the accounts audited independently?", "flag"),
}

_VALUE_PARSERS = {
    "text": col,
    "number": lambda text: as_number(text).cast(AMOUNT_DECIMAL_TYPE),
    "flag": as_flag,
    "date": as_date,
}


def answer_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    template: str | None = defaults.TEMPLATE,
    questions: Mapping[str, Sequence[str]] = MATRIX_QUESTIONS,
) -> DataFrame:
    """Pivot a template's answers to one row per questionnaire and a typed column per question.

    ``questions`` maps each column name to the exact question text and a type: 'text', 'number',
    'flag' or 'date'. Each cell holds the last answer, or null if it cannot be parsed as that type.
    """
    unknown_types = {value_type for _, value_type in questions.values()} - set(
        _VALUE_PARSERS
    )
    if unknown_types:
        raise ValueError(
            f"answers can be read as {sorted(_VALUE_PARSERS)}, not as {sorted(unknown_types)}"
        )
    lake = Lake(spark, data_dir)
    text = col("text")
    answers = (
        filter_to_latest_export(lake.read("response_records"))
        .filter(text.isin([question for question, _ in questions.values()]))
        .filter(has_items())
        .groupBy(col("project_id").alias("id"))
        .agg(
            *(
                max_by(
                    first_item_value(), when(text == question, col("record_pos"))
                ).alias(name)
                for name, (question, _) in questions.items()
            )
        )
    )
    return (
        current_projects(lake.read("project_records"))
        .filter(has_template(template))
        .select("id", "entity_id", "entity_name", "status")
        .join(answers, "id", "left")
        .withColumns({name: json_as_text(name) for name in questions})
        .withColumns(
            {
                name: _VALUE_PARSERS[value_type](name)
                for name, (_, value_type) in questions.items()
            }
        )
    )


def answer_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of answered records in each current questionnaire.

    A record is answered if an item has a grid with a data row, or a value that is neither blank
    nor an empty array or object.
    """
    lake = Lake(spark, data_dir)
    # Compute the flag before the shuffle to avoid shuffling the answer text.
    records = ensure_parallelism(lake.read("response_records")).select(
        *RECORD_ORDER,
        "project_id",
        "updated_at",
        exists("response", _is_answered).alias("answered"),
    )
    completeness = (
        filter_to_latest_export(
            deduplicate_records(records, by_block=True), get_latest_blocks(records)
        )
        .groupBy(col("project_id").alias("id"))
        .agg(
            count("*").alias("n_records"),
            count_if("answered").alias("n_answered"),
            (count_if("answered") / count("*")).alias("share"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )
    return (
        current_projects(lake.read("project_records"))
        .select("id", "template_name", "status")
        .join(completeness, "id", "left")
        .fillna(0, ["n_records", "n_answered"])
    )


def project_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report questionnaire funnel counts and turnaround days by template and month.

    The exact median is computed without collecting a group's durations into a single task.
    """
    group_keys = ["template_name", "month"]
    projects = current_projects(
        Lake(spark, data_dir).read("project_records")
    ).withColumns(
        {
            "month": trunc(col("created_at").cast("date"), "month"),
            "days": days_between(col("started_at"), col("completed_at")),
        }
    )
    n_total = col("n_total")
    lower_rank = floor((n_total + 1) / 2)
    upper_rank = floor(n_total / 2) + 1
    composite_key = struct(*group_keys).alias("packed")
    medians = (
        distribution(projects, group_keys, "days")
        .groupBy(composite_key)
        .agg(
            ((value_at("days", lower_rank) + value_at("days", upper_rank)) / 2).alias(
                "median_days"
            )
        )
    )
    counts = {
        "n_projects": count("*"),
        "n_started": count("started_at"),
        "n_completed": count("completed_at"),
        "n_approved": count_if(has_status("Approved")),
    }
    aggregations = {**counts, "max_days": F.max("days")}
    return (
        projects.groupBy(composite_key)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(medians, "packed", "left")
        .select("packed.*", *counts, "median_days", "max_days")
    )


def _is_answered(item: Column) -> Column:
    has_value = has_content(item["value"])
    grid = item["table_data"]
    return has_value | (isnotnull(grid) & (array_size(decode_grid(grid)["rows"]) > 0))
