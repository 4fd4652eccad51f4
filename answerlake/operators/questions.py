"""Summarize questions and their answers across questionnaires."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    min_by,
    struct,
    transform,
    trim,
    when,
)

from answerlake.functions.json_values import as_list, as_string, bind, parse_variant
from answerlake.model import RECORD_ORDER
from answerlake.operators.answers import has_response_type
from answerlake.operators.latest import get_current_responses, last_non_null
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.responses import n_items
from answerlake.storage import materialize

CHOICE_TYPES = ("type_dropdown", "type_checkbox")


def build_question_catalog(response_records: DataFrame) -> DataFrame:
    """Return one row per question: latest text and section, most common type, and usage counts.

    The current records are materialized once, with item counts computed at the scan. They are
    pre-aggregated to the few variants of each question, so the text columns pass through one
    aggregation and the distinct project count only processes ids.
    """
    text_columns = ("text", "section_name", "subsection_name")
    metadata_columns = ("project_id", "question_id", "response_type", "updated_at")
    with_item_counts = response_records.select(
        *RECORD_ORDER, *metadata_columns, *text_columns, n_items()
    )
    current_records = materialize(
        filter_not_null(get_current_responses(with_item_counts), "question_id")
    )
    variants = materialize(
        current_records.groupBy("question_id", "response_type", *text_columns).agg(
            F.max(struct("updated_at", *RECORD_ORDER)).alias("recency"),
            count("*").alias("n_records"),
            F.sum("n_items").alias("n_answers"),
        )
    )
    questions = variants.groupBy("question_id").agg(
        *(last_non_null(name, col("recency")).alias(name) for name in text_columns),
        count_distinct("text").alias("n_wordings"),
        coalesce(F.sum("n_answers"), lit(0)).alias("n_answers"),
    )
    most_common_types = (
        filter_not_null(variants, "response_type")
        .groupBy("question_id", "response_type")
        .agg((-F.sum("n_records")).alias("rarity"))
        .groupBy("question_id")
        .agg(
            min_by("response_type", struct("rarity", "response_type")).alias(
                "response_type"
            )
        )
    )
    project_counts = current_records.groupBy("question_id").agg(
        count_distinct("project_id").alias("n_projects")
    )
    return (
        questions.join(project_counts, "question_id")
        .join(most_common_types, "question_id", "left")
        .select(
            "question_id",
            *text_columns,
            "response_type",
            "n_wordings",
            "n_projects",
            "n_answers",
        )
    )


def choices() -> Column:
    """Return the distinct choices of a flattened dropdown or checkbox answer.

    Only non-blank strings count as choices. They are trimmed and lowercased.
    """

    def extract_choices(value: Column) -> Column:
        raw_choices = when(
            has_response_type("type_checkbox"), as_list(value)
        ).otherwise(array(value))
        normalized = transform(
            raw_choices, lambda choice: lower(trim(as_string(choice)))
        )
        return array_distinct(F.filter(normalized, lambda choice: choice != ""))

    return bind(parse_variant("value"), extract_choices)
