"""Drop rows with null values, in ways that keep plans cheap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows in which none of ``columns`` is null, in a form that reaches the scan."""
    return rows.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def with_non_null_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Set column ``name`` to ``value`` and keep the rows where that is not null.

    A filter on a derived column is pushed below the projection and so parses every row again.
    Going through a generator evaluates ``value`` once.
    """
    others = [column for column in rows.columns if column != name]
    return rows.select(*others, explode(array(value)).alias(name)).filter(
        isnotnull(name)
    )
