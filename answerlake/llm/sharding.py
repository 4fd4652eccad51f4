"""Stratified sharding: preserve the corpus mixture in every shard and every range within one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from answerlake.llm.frames import uniform, unwrap_row, with_row_handles, with_rank


def interleave_shards(
    df: DataFrame,
    n_shards: int,
    strata: Sequence[str] = ("source",),
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its consecutive position within that shard.

    Rows in each stratum are ordered by a seeded hash of their ``keys`` and spaced evenly over
    [0, 1) by rank. All rows are then sorted by that fractional rank and split into ``n_shards``
    contiguous ranges. Shard sizes differ by at most one row, and a stratum's count per shard is
    within a few rows of its exact share, whereas a random split has square-root error. Both sorts
    are range-partitioned, so a stratum may be of any size. They shuffle only keys and strata; the
    other columns are shuffled at most once, in the join with the slot assignments.

    The result depends on the seed, not on the partitioning. Null is a valid stratum or key. Rows
    with equal keys and strata get separate slots, in arbitrary order. With fewer rows than
    shards, some shards are empty. Existing ``shard`` or ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    hashed = with_row_handles(
        df.select(
            struct("*").alias("row"),
            struct(*strata).alias("stratum"),
            struct(*keys).alias("key"),
            xxhash64(lit(seed), *keys).alias("draw"),
        )
    )
    # Use a random offset per stratum so single-row strata do not all cluster at the midpoint.
    fraction = (col("rank") + uniform(lit(seed), "stratum")) / col("total")
    ranked = with_rank(hashed.drop("row"), ["stratum"], ["draw", "key"]).select(
        "handle", "stratum", fraction.alias("fraction")
    )
    shard_sql = f"rank * {n_shards} DIV total"
    first_rank_sql = f"(({shard_sql}) * total + {n_shards - 1}) DIV {n_shards}"
    return unwrap_row(
        with_rank(ranked, [], ["fraction", "stratum"]).join(
            hashed.drop("stratum"), "handle"
        ),
        {
            "shard": expr(shard_sql).cast("int"),
            "slot": col("rank") - expr(first_rank_sql),
        },
    )


def write_shards(df: DataFrame, location: str) -> None:
    """Write a new Parquet partition per shard, with file name order matching slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)
