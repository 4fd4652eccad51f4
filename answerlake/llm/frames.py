"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    log2,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from answerlake.storage import materialize

MAX_BROADCAST_ROWS = 500_000


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` reuses it in higher-order functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def unwrap_row(rows: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the struct column ``row`` and append ``extra_columns``.

    Operators nest the caller's columns in that struct to avoid name collisions with internal
    columns. An extra column replaces a field of the same name.
    """
    replaced = {name.lower() for name in extra_columns}
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in fields),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def with_row_handles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a unique ``handle``, a surrogate key for joining results back."""
    return materialize(rows.withColumn("handle", monotonically_increasing_id()))


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a narrow table for a join, with a broadcast hint if its row count is small."""
    lookup_df = materialize(rows)
    return (
        broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def partition_by_row_count(df: DataFrame, rows_per_partition: int) -> DataFrame:
    """Coalesce a materialized DataFrame to a number of partitions based on its row count."""
    return df.coalesce(df.count() // rows_per_partition + 1)


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest positive ``count`` from a materialized table.

    The cutoff comes from a log-scale histogram with four buckets per doubling of the count, and
    buckets are never split. Unlike a top-k, this avoids collecting ``limit`` rows per partition.
    """
    bucket = floor(4 * log2("count"))
    cumulative_rows = 0
    for value, n_rows in sorted(
        counts.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return counts.filter(bucket > value).toArrow()
    return counts.toArrow()


def with_rank(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``rank``, the zero-based row number within each group, and ``total``, the group size.

    Rows are range-partitioned, so a large group is sorted in parallel. Each partition numbers its
    rows locally, and global offsets are computed from one summary row per partition and group.
    Sampling the range boundaries scans ``rows`` a second time. Null keys form their own group.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    indexed_df = materialize(
        sorted_df.select(
            "*",
            struct(spark_partition_id().alias("task"), *keys).alias("_slice"),
            monotonically_increasing_id().alias("_place"),
        )
    )
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys))
    preceding_rows = F.sum("size").over(group_window.orderBy("_slice.task")) - col(
        "size"
    )
    offsets = (
        indexed_df.groupBy("_slice")
        .agg(count("*").alias("size"), F.min("_place").alias("first"))
        .select(
            "_slice",
            (preceding_rows - col("first")).alias("_shift"),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    return indexed_df.join(materialize_lookup_table(offsets), "_slice").select(
        *rows.columns, (col("_place") + col("_shift")).alias("rank"), "total"
    )
