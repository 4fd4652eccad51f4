"""Extract numeric and categorical features from answers for comparison and model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    isnotnull,
    log1p,
    signum,
    when,
)

from answerlake.functions.json_values import (
    as_flag,
    as_number,
    as_text,
    get_field,
    parse_variant,
)
from answerlake.model import EXPLAINED_TYPES, NUMBER_TYPES
from answerlake.operators.answers import has_response_type
from answerlake.operators.latest import get_current_answers
from answerlake.operators.questions import CHOICE_TYPES, choices

_BOOLEAN_TYPES = ("type_boolean", *EXPLAINED_TYPES)


def extract_answer_signals(response_records: DataFrame) -> DataFrame:
    """Return ``project_id``, ``question_id``, ``text``, ``size`` and ``label`` of current answers.

    Numeric answers set ``size`` to the signed ``log1p`` of their magnitude, so zero maps to zero.
    Boolean and choice answers set ``label``. Free text, tables and unparseable values are dropped.
    """
    predicate = has_response_type(
        *NUMBER_TYPES, *_BOOLEAN_TYPES, *CHOICE_TYPES
    ) & isnotnull("question_id")
    value = parse_variant("value")
    answer_value = when(
        has_response_type(*EXPLAINED_TYPES), get_field(value, "answer")
    ).otherwise(value)
    answers = (
        get_current_answers(response_records, predicate)
        .withColumn("given", answer_value)
        .withColumn("given", as_text(col("given")))
    )
    number = as_number("given")
    signed_log = when(
        has_response_type(*NUMBER_TYPES), signum(number) * log1p(F.abs(number))
    )
    boolean_label = when(has_response_type(*_BOOLEAN_TYPES), as_flag("given")).cast(
        "string"
    )
    labels = when(has_response_type(*CHOICE_TYPES), choices()).otherwise(
        array(boolean_label)
    )
    signals = arrays_zip(array(signed_log).alias("size"), labels.alias("label"))
    return answers.select("project_id", "question_id", "text", inline(signals)).filter(
        "size IS NOT NULL OR label IS NOT NULL"
    )
