"""Parse flattened answers into typed columns according to their ``response_type``.

Each operator filters to the types it handles and keeps every answer of those types. Unparseable
values become null, with the raw value preserved alongside.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    equal_null,
    exists,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from answerlake.functions.grids import is_valid_grid
from answerlake.functions.json_values import (
    AMOUNT_DECIMAL_TYPE,
    as_date,
    as_flag,
    as_list,
    as_number,
    as_text,
    get_field,
    get_field_text,
    json_as_text,
    parse_variant,
    trim_to_null,
)
from answerlake.model import (
    EXPLAINED_TYPES,
    GRID_TYPES,
    LIST_TYPES,
    NUMBER_TYPES,
    SERIES_TYPES,
    TEXT_TYPES,
)
from answerlake.operators.answers import has_response_type
from answerlake.operators.nulls import with_non_null_column


def parse_date_answers(answers: DataFrame) -> DataFrame:
    """Return date answers with ``value`` as text and the parsed ``value_date``."""
    dates = answers.filter(has_response_type("type_date")).withColumn(
        "value", json_as_text("value")
    )
    return dates.withColumn("value_date", as_date("value"))


def parse_scalar_answers(answers: DataFrame) -> DataFrame:
    """Return scalar answers with ``value`` as text and one typed column populated.

    The typed column is ``value_number``, ``value_boolean`` or ``value_text``. For integer answers,
    ``value_number`` is null unless the value is a whole number.
    """
    scalars = answers.filter(
        has_response_type(*NUMBER_TYPES, "type_boolean", *TEXT_TYPES)
    ).withColumns({"value": json_as_text("value"), "is_nested": _is_nested()})
    scalars = scalars.withColumn(
        "number", when(has_response_type(*NUMBER_TYPES), as_number("value"))
    )
    number = col("number")
    matches_type = ~has_response_type("type_integer") | (number == floor(number))
    return scalars.withColumns(
        {
            "value_number": when(matches_type, number).cast(AMOUNT_DECIMAL_TYPE),
            "value_boolean": when(has_response_type("type_boolean"), as_flag("value")),
            "value_text": when(
                has_response_type(*TEXT_TYPES) & ~col("is_nested"), col("value")
            ),
        }
    ).drop("number", "is_nested")


def parse_compound_answers(answers: DataFrame) -> DataFrame:
    """Parse ranges and yes/no answers with explanations into separate columns.

    Ranges populate ``range_min`` and ``range_max``. Yes/no answers populate ``answer``,
    ``explanation`` and ``explanation_missing``. An explanation is required on No for
    ``type_noplus`` and on Yes for ``type_booleanplus``.
    """
    parsed = _select_raw_answers(answers, "type_bookends", *EXPLAINED_TYPES).withColumn(
        "parsed", parse_variant("raw_value")
    )
    value = col("parsed")
    is_range = has_response_type("type_bookends")
    with_fields = parsed.withColumns(
        {
            "range_min": when(is_range, as_number(get_field_text(value, "min"))).cast(
                AMOUNT_DECIMAL_TYPE
            ),
            "range_max": when(is_range, as_number(get_field_text(value, "max"))).cast(
                AMOUNT_DECIMAL_TYPE
            ),
            "answer": when(~is_range, as_flag(get_field_text(value, "answer"))),
            "explanation": when(~is_range, as_text(get_field(value, "explanation"))),
        }
    )
    needs_explanation = col("answer") == has_response_type("type_booleanplus")
    is_missing = when(
        isnotnull("answer"), needs_explanation & isnull(trim_to_null("explanation"))
    )
    return with_fields.withColumn("explanation_missing", is_missing).drop("parsed")


def explode_list_answers(answers: DataFrame) -> DataFrame:
    """Explode selected choices and attachment names into ``element_pos`` and ``element`` rows."""
    exploded = _select_raw_answers(answers, *LIST_TYPES).select(
        "*", _explode_elements().alias("element_pos", "element")
    )
    return exploded.withColumn("element", as_text(col("element")))


def explode_series_answers(answers: DataFrame) -> DataFrame:
    """Explode time series into one row per point, with ``point_pos``, ``period`` and ``amount``."""
    point = col("point")
    return (
        _select_raw_answers(answers, *SERIES_TYPES)
        .select("*", _explode_elements().alias("point_pos", "point"))
        .withColumns(
            {
                "period": get_field_text(point, "period"),
                "amount": get_field_text(point, "amount"),
            }
        )
        .withColumns(
            {
                "period": as_date("period"),
                "amount": as_number("amount").cast(AMOUNT_DECIMAL_TYPE),
            }
        )
        .drop("point")
    )


def find_type_violations(answers: DataFrame) -> DataFrame:
    """Return the answers that fail type validation, with the ``reason``.

    Blank answers are valid for every type, and unknown types accept any well-formed value.
    """
    value, text = col("parsed"), col("given")
    parsed = answers.withColumn("parsed", parse_variant("value"))
    with_text = parsed.withColumn("given", when(~_is_nested(), as_text(value)))
    number = as_number(text)
    low, high = (as_number(get_field_text(value, name)) for name in ("min", "max"))
    has_invalid_point = exists(
        as_list(value),
        lambda point: isnull(as_date(get_field_text(point, "period")))
        | isnull(as_number(get_field_text(point, "amount"))),
    )
    answer_flag = as_flag(get_field_text(value, "answer"))
    is_invalid_grid = ~_is_blank(col("table_data")) & ~is_valid_grid(col("table_data"))
    reason = (
        when(has_response_type(*GRID_TYPES), when(is_invalid_grid, "invalid_grid"))
        .when(_is_blank(col("value")), None)
        .when(isnull(value), "broken_json")
        .when(has_response_type(*NUMBER_TYPES) & isnull(number), "not_a_number")
        .when(
            has_response_type("type_integer") & (number != floor(number)), "not_whole"
        )
        .when(has_response_type("type_boolean") & isnull(as_flag(text)), "not_a_flag")
        .when(has_response_type("type_date") & isnull(as_date(text)), "not_a_date")
        .when(has_response_type(*TEXT_TYPES) & _is_nested(), "not_text")
        .when(has_response_type(*EXPLAINED_TYPES) & isnull(answer_flag), "not_a_flag")
        .when(
            has_response_type("type_bookends") & ~equal_null(low <= high, lit(True)),
            "not_a_range",
        )
        .when(
            has_response_type(*LIST_TYPES, *SERIES_TYPES) & isnull(as_list(value)),
            "not_a_list",
        )
        .when(has_response_type(*SERIES_TYPES) & has_invalid_point, "unreadable_point")
    )
    return with_non_null_column(with_text, "reason", reason).drop("parsed", "given")


def with_numeric_value(answers: DataFrame, name: str = "amount") -> DataFrame:
    """Keep the answers with a numeric value, quoted or unquoted, and add it as column ``name``."""
    with_text = answers.withColumn(name, json_as_text("value"))
    return with_non_null_column(with_text, name, as_number(name))


def _is_nested() -> Column:
    return col("value").rlike(r"\A\s*[\[{]")


def _is_blank(raw_json: Column) -> Column:
    return isnull(raw_json) | raw_json.rlike(r'\A\s*(null|" *"|\[\s*\]|\{\s*\})\s*\z')


def _select_raw_answers(answers: DataFrame, *response_types: str) -> DataFrame:
    return answers.filter(has_response_type(*response_types)).withColumnRenamed(
        "value", "raw_value"
    )


def _explode_elements() -> Column:
    return posexplode_outer(as_list(parse_variant("raw_value")))
