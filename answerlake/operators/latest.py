"""Deduplicate overlapping exports. The latest version fully replaces all earlier ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    equal_null,
    floor,
    isnotnull,
    lag,
    max_by,
    struct,
    when,
)

from answerlake.model import RECORD_ORDER
from answerlake.operators.answers import flatten
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.skew import skew_join

_RECORDS_PER_BLOCK = 4096
_BLOCK_KEYS = ["project_id", "export_id", "_block"]


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key, ordered by ``order_by`` with nulls first.

    Spark plans this as a top-1 per key in every task *before* the shuffle, so a hot key shuffles
    one row per task. Unlike an aggregate over a struct, it still allows column pruning.
    """
    return _keep_top(df, keys, [desc_nulls_last(column) for column in order_by])


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``. Planned like :func:`keep_last`."""
    return _keep_top(df, keys, [asc_nulls_first(column) for column in order_by])


def keep_last_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """For each non-null key, keep all rows tied for the maximum ``order_by`` value.

    The maximums are computed from the key and ordering columns alone and then joined back, so the
    rows for a key never have to be shuffled to a single task.
    """
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # A numeric column allows a hash aggregate, whereas a struct requires a sort aggregate.
        max_per_key = grouped.agg(F.max(order_by[0]).alias(order_by[0]))
    else:
        max_per_key = grouped.agg(F.max(struct(*order_by)).alias("last")).select(
            *keys, "last.*"
        )
    return skew_join(df, max_per_key, [*keys, *order_by], "left_semi")


def last_non_null(column: str, order_by: Column) -> Column:
    """Aggregate to the last non-null value of ``column``, ordered by ``order_by``."""
    return max_by(column, when(isnotnull(column), order_by))


def current_projects(project_records: DataFrame) -> DataFrame:
    """Return the latest record for each project."""
    return keep_last(filter_not_null(project_records, "id"), ["id"], RECORD_ORDER)


def get_latest_blocks(response_records: DataFrame) -> DataFrame:
    """Return the keys of each block of record positions in each project's latest export."""
    return (
        _with_block_salt(response_records)
        .select(*_BLOCK_KEYS)
        .distinct()
        .withColumn(
            "_latest", F.max("export_id").over(Window.partitionBy("project_id"))
        )
        .filter("export_id = _latest")
        .drop("_latest")
    )


def filter_to_latest_export(
    response_records: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    """Keep the rows from each project's latest export, which supersedes all earlier ones.

    This is the largest join in most jobs, so it is always salted by blocks of record positions.
    A typical questionnaire spans one or two blocks, and a very large one is distributed over as
    many tasks as it has blocks. The latest export is determined from one key-only row per block.

    ``blocks`` is the output of :func:`get_latest_blocks` for these records, or a subset of it. Any
    extra columns on it are included in the result, which avoids a shuffle for another join.
    """
    return _join_latest_blocks(response_records, blocks).drop("_block")


def deduplicate_records(records: DataFrame, by_block: bool = False) -> DataFrame:
    """Remove duplicate deliveries of the same record.

    Use ``by_block`` for response records that are then passed to :func:`filter_to_latest_export`
    with precomputed blocks. Duplicates fall in the same block, so both steps share one shuffle and
    one sort.
    """
    if by_block:
        previous_pos = lag("record_pos").over(
            Window.partitionBy(*_BLOCK_KEYS).orderBy("record_pos")
        )
        flagged = _with_block_salt(records).withColumn(
            "_is_copy", equal_null("record_pos", previous_pos)
        )
        return flagged.filter("NOT _is_copy").drop("_is_copy")
    # Spark sorts fastest when the highest-cardinality key comes first.
    return records.dropDuplicates(["record_pos", "export_id"])


def get_current_responses(
    response_records: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    """Return the deduplicated response records from each project's latest export.

    The records are shuffled once. For ``blocks``, see :func:`filter_to_latest_export`.
    """
    blocks = get_latest_blocks(response_records) if blocks is None else blocks
    return filter_to_latest_export(
        deduplicate_records(response_records, by_block=True), blocks
    )


def get_current_answers(response_records: DataFrame, predicate: Column) -> DataFrame:
    """Return the flattened answers of the current responses that match ``predicate``.

    ``predicate`` filters the result but does not affect which export is the latest. Filtering and
    flattening precede deduplication to allow predicate pushdown and pruning of nested item fields.
    """
    answers = flatten(_join_latest_blocks(response_records).filter(predicate))
    return answers.dropDuplicates(["record_pos", "item_pos", *_BLOCK_KEYS]).drop(
        "_block"
    )


def _join_latest_blocks(
    response_records: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    records = _with_block_salt(response_records)
    if blocks is None:
        return records.join(
            get_latest_blocks(records), _BLOCK_KEYS, "left_semi"
        ).select(*records.columns)
    return records.join(blocks, _BLOCK_KEYS).select(
        *records.columns, *blocks.drop(*_BLOCK_KEYS).columns
    )


def _with_block_salt(response_records: DataFrame) -> DataFrame:
    # Recomputing the column would stop Spark from reusing the existing partitioning on it.
    if "_block" in response_records.columns:
        return response_records
    salt = floor(col("record_pos") / _RECORDS_PER_BLOCK)
    return filter_not_null(response_records, "project_id").withColumn("_block", salt)


def _keep_top(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
