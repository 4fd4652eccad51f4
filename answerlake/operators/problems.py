"""Flag invalid rows so that a single pass over the input yields both valid and invalid rows.

A flagged row has a ``problem`` (an error code such as 'invalid_zip') and ``evidence`` (the error
message or the offending text). Both are null on valid rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, struct, to_json, when

from answerlake.model import LINEAGE_COLUMNS


def mark_problem(
    df: DataFrame, condition: Column, problem: str, evidence: Column | None = None
) -> DataFrame:
    """Set ``problem`` on the rows that match ``condition`` and are not already flagged."""
    null_string = lit(None).cast("string")
    if "problem" not in df.columns:
        df = df.withColumns({"problem": null_string, "evidence": null_string})
    is_new_problem = isnull("problem") & condition
    evidence_value = null_string if evidence is None else evidence
    return df.withColumns(
        {
            "problem": coalesce("problem", when(is_new_problem, problem)),
            "evidence": coalesce("evidence", when(is_new_problem, evidence_value)),
        }
    )


def mark_missing_key(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a null ``key``, flagged 'missing_id' with the whole row as evidence."""
    evidence = to_json(struct(*df.columns))
    return mark_problem(df.filter(isnull(key)), lit(True), "missing_id", evidence)


def lineage_as_json(df: DataFrame) -> Column:
    """Serialize the lineage columns present in ``df`` as JSON."""
    return to_json(
        struct(*(column for column in LINEAGE_COLUMNS if column in df.columns))
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that are not flagged with a problem."""
    return df.filter("problem IS NULL").drop("problem", "evidence")
