"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, equal_null, isnull

from answerlake.operators.nulls import filter_not_null

# A key is hot if its row count exceeds the threshold and ranks in the top _MAX_HOT_KEYS.
_HOT_KEY_THRESHOLD = 10_000
_MAX_HOT_KEYS = 1_000


def build_hot_key_predicate(df: DataFrame, key: str) -> Column:
    """Eagerly count rows by a non-null ``key`` and return a predicate that matches the hot keys.

    The predicate lists a bounded number of keys regardless of input size. Any other key has few
    rows or less than 0.1% of the total, so a single task can process it.
    """
    key_counts = df.groupBy(key).count().filter(col("count") > _HOT_KEY_THRESHOLD)
    hot_keys = key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    return col(key).isin([row[key] for row in hot_keys])


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on non-null ``keys`` so that adaptive query execution can split a hot key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Joining rows to an aggregate on the same
    key meets neither condition, so the hot key stays in one task. Null-safe equality makes Spark
    partition on derived expressions, which meets both. No join hint is used: Spark broadcasts a
    side only if it is small enough.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. The keys appear once in the result.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    aliased_right = filter_not_null(right, *keys).withColumnsRenamed(aliases)
    return left.join(aliased_right, join_conditions, how).drop(*aliases.values())


def nullable_key_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join like :func:`skew_join`, on a ``key`` that is null in many rows of ``left``.

    Null-key rows never match and would all be shuffled to one partition, so they bypass the
    join. ``left`` is read twice and should be materialized.
    """
    joined = skew_join(filter_not_null(left, key), right, [key], "left")
    return joined.unionByName(left.filter(isnull(key)), allowMissingColumns=True)
