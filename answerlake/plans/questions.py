"""Reports on questions and their answers across questionnaires."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    split,
    struct,
    when,
    year,
)

from answerlake.functions.json_values import (
    AMOUNT_DECIMAL_TYPE,
    as_text,
    get_field,
    parse_variant,
)
from answerlake.model import EXPLAINED_TYPES, NUMBER_TYPES, FREE_TEXT_TYPES
from answerlake.operators.answers import flatten, has_response_type
from answerlake.operators.latest import get_current_answers, filter_to_latest_export
from answerlake.operators.ordered import distribution, value_at
from answerlake.operators.questions import CHOICE_TYPES, build_question_catalog, choices
from answerlake.operators.skew import skew_join
from answerlake.operators.typed import with_numeric_value
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import Lake, ensure_parallelism
from answerlake.storage import materialize

DEFAULT_SEARCH_TERMS = ("breach", "fraud", "litigation")


def question_catalog(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Publish a catalog of each question's latest text and location, most common type and usage."""
    records = Lake(spark, data_dir).read("response_records")
    return Workspace(spark, work_dir).publish(
        "question_catalog", build_question_catalog(records)
    )


def search_answers(
    spark: SparkSession, data_dir: str, *, terms: Sequence[str] = DEFAULT_SEARCH_TERMS
) -> DataFrame:
    """Search current free-text answers and explanations for whole-word matches of any of ``terms``.

    Matching is ASCII case-insensitive. ``first_at`` is the character offset of the first match.
    The search runs before deduplication so that only matching rows go through that shuffle.
    """
    if isinstance(terms, str) or not terms or not all(terms):
        raise ValueError("terms must be a list of words")
    records = filter_to_latest_export(
        ensure_parallelism(Lake(spark, data_dir).read("response_records"))
    )
    value = parse_variant("value")
    answer_text = when(has_response_type(*FREE_TEXT_TYPES), value).otherwise(
        get_field(value, "explanation")
    )
    answer_keys = ["project_id", "record_pos", "item_pos"]
    context_cols = ["question_id", "entity_name"]
    return (
        flatten(records.filter(has_response_type(*FREE_TEXT_TYPES, *EXPLAINED_TYPES)))
        .withColumn("prose", answer_text)
        .withColumn("prose", as_text(col("prose")))
        .select(*answer_keys, *context_cols, inline(array(*map(_split_on_term, terms))))
        .filter(array_size("pieces") > 1)
        .select(
            *answer_keys,
            "term",
            *context_cols,
            (array_size("pieces") - 1).alias("n_hits"),
            length(get("pieces", 0)).alias("first_at"),
        )
        .distinct()
    )


def choice_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current answers by choice for each dropdown and checkbox question.

    The denominator of ``share`` is the number of answers to the question with at least one choice,
    so the shares of a checkbox question may sum to more than 1.
    """
    predicate = has_response_type(*CHOICE_TYPES) & isnotnull("question_id")
    answers = get_current_answers(
        Lake(spark, data_dir).read("response_records"), predicate
    )
    # Each non-empty answer has exactly one choice at position 0, so n_first counts it once.
    choice_counts = materialize(
        answers.select(
            "question_id", "project_id", posexplode(choices()).alias("pos", "choice")
        )
        .groupBy("question_id", "choice")
        .agg(
            count("*").alias("n_answers"),
            count_distinct("project_id").alias("n_projects"),
            count_if(col("pos") == 0).alias("n_first"),
        )
    )
    totals = choice_counts.groupBy("question_id").agg(
        F.sum("n_first").alias("n_choosing")
    )
    return skew_join(choice_counts, totals, ["question_id"]).select(
        "question_id",
        "choice",
        "n_answers",
        "n_projects",
        (col("n_answers") / col("n_choosing")).alias("share"),
    )


def numeric_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent ranks of current numeric answers by question and year, and flag outliers.

    ``rank_share`` ranges from 0 for the minimum to 1 for a unique maximum. Outliers lie more than
    1.5 interquartile ranges outside the quartiles. Both are exact for peer groups of any size.
    """
    peer_keys = ["question_id", "year"]
    answer_keys = ["project_id", "record_pos", "item_pos"]
    predicate = (
        has_response_type(*NUMBER_TYPES)
        & isnotnull("question_id")
        & isnotnull("updated_at")
    )
    answers = get_current_answers(
        Lake(spark, data_dir).read("response_records"), predicate
    )
    numeric_answers = materialize(
        with_numeric_value(answers.withColumn("year", year("updated_at"))).select(
            *answer_keys, *peer_keys, "amount"
        )
    )
    ranked_values = distribution(numeric_answers, peer_keys, "amount")
    amount = col("amount")
    n_total = col("n_total")
    quartiles = ranked_values.groupBy(*peer_keys).agg(
        value_at("amount", ceil(n_total / 4)).alias("q1"),
        value_at("amount", ceil(n_total * 3 / 4)).alias("q3"),
    )
    q1, q3 = col("q1"), col("q3")
    value_stats = skew_join(ranked_values, quartiles, peer_keys).select(
        *peer_keys,
        "amount",
        n_total.alias("n_peers"),
        (col("n_below") / greatest(n_total - 1, lit(1))).alias("rank_share"),
        (greatest(q1 - amount, amount - q3) * 2 > (q3 - q1) * 3).alias("is_outlier"),
    )
    return skew_join(numeric_answers, value_stats, ["amount", *peer_keys]).withColumn(
        "amount", amount.cast(AMOUNT_DECIMAL_TYPE)
    )


def _split_on_term(term: str) -> Column:
    pattern = f"(?i)(?<![a-z0-9]){re.escape(term)}(?![a-z0-9])"
    return struct(
        lit(term.lower()).alias("term"), split("prose", pattern).alias("pieces")
    )
