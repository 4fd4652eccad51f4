"""Test that shards are balanced, have contiguous slots and preserve the source distribution."""

from collections import Counter

import pyarrow.parquet as pq

from answerlake.llm.sharding import interleave_shards, write_shards
from tests.lakes import collect_tuples
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns


def make_corpus_df(spark, n_rows):
    source_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 3) END AS source"
    return spark.range(n_rows).selectExpr("id AS doc_id", source_expr)


def test_shards_and_their_prefixes_preserve_source_distribution(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sharded_df = interleave_shards(
        with_conflicting_columns(make_corpus_df(spark, 2003)).selectExpr(
            "*", "0 AS shard"
        ),
        8,
    )
    assert sharded_df.columns == [
        "doc_id",
        "source",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    rows = collect_tuples(sharded_df, "shard", "slot", "source", "doc_id")
    assert sorted(row[3] for row in rows) == list(range(2003))
    source_totals = Counter(row[2] for row in rows)
    for shard in range(8):
        shard_rows = [row for row in rows if row[0] == shard]
        assert len(shard_rows) in (250, 251) and [row[1] for row in shard_rows] == list(
            range(len(shard_rows))
        )
        for prefix_len in (40, len(shard_rows)):
            counts = Counter(row[2] for row in shard_rows[:prefix_len])
            assert all(
                abs(counts[source] - prefix_len * n / 2003) < 3
                for source, n in source_totals.items()
            )


def test_order_depends_on_seed_not_partitioning(spark):
    corpus_df = make_corpus_df(spark, 100)
    baseline = collect_tuples(interleave_shards(corpus_df, 3))
    assert collect_tuples(interleave_shards(corpus_df.repartition(7), 3)) == baseline
    assert collect_tuples(interleave_shards(corpus_df, 3, seed=1)) != baseline


def test_duplicate_and_null_rows_get_unique_slots_and_are_written_in_order(
    spark, tmp_path
):
    corpus_df = spark.createDataFrame(
        [(None, None)] * 5 + [(1, "a")] * 5, "doc_id LONG, source STRING"
    )
    write_shards(interleave_shards(corpus_df, 2), str(tmp_path / "shards"))
    for shard in (0, 1):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(5))


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert collect_tuples(
        interleave_shards(make_corpus_df(spark, 2), 8), "shard", "slot"
    ) == [(0, 0), (4, 0)]
    assert interleave_shards(make_corpus_df(spark, 0), 8).collect() == []
