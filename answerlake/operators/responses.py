"""Join projects to their response records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col

from answerlake.operators.nulls import filter_not_null
from answerlake.operators.skew import skew_join


def n_items() -> Column:
    """Count the items in a record's ``response``; null if it is not an array."""
    return array_size("response").alias("n_items")


def items(keep_items: bool) -> Column:
    """Select the nested ``response`` column if ``keep_items`` is set, otherwise its item count."""
    return col("response") if keep_items else n_items()


def with_suffix(df: DataFrame, columns: Sequence[str], suffix: str) -> DataFrame:
    """Append ``suffix`` to the names of ``columns``."""
    return df.withColumnsRenamed({name: name + suffix for name in columns})


def join_responses(
    projects: DataFrame, responses: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Inner-join projects to response records on ``id`` = ``project_id``.

    Both key columns are kept and ``response`` stays nested. ``within`` lists additional join keys,
    such as the export id. Other columns present on both sides are suffixed with ``_x`` on the
    project side and ``_y`` on the response side.
    """
    common_columns = [
        name
        for name in projects.columns
        if name in responses.columns and name not in within
    ]
    left = with_suffix(projects, common_columns, "_x")
    right = with_suffix(responses, common_columns, "_y")
    keyed_projects = filter_not_null(left, "id").withColumn("project_id", col("id"))
    return skew_join(keyed_projects, right, [*within, "project_id"])


def with_project_columns(
    responses: DataFrame,
    projects: DataFrame,
    columns: Sequence[str],
    required: Sequence[str] = (),
) -> DataFrame:
    """Enrich response rows with ``columns`` from their project.

    Rows are dropped if they have no matching project or any of its ``required`` columns is null.
    """
    project_lookup = filter_not_null(projects, "id", *required).select(
        col("id").alias("project_id"), *columns
    )
    return skew_join(responses, project_lookup, ["project_id"])
