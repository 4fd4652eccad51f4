"""Operators must return exact results when a single group spans many partitions."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from answerlake.operators.groups import connected_components, group_by_shared_key
from answerlake.operators.latest import (
    get_current_responses,
    filter_to_latest_export,
    keep_last,
    keep_last_group,
    get_latest_blocks,
)
from answerlake.operators.responses import join_responses
from answerlake.operators.skew import (
    build_hot_key_predicate,
    skew_join,
    nullable_key_join,
)
from answerlake.plans.history import answer_revisions
from answerlake.storage import materialize
from tests.brute_force.funds import components
from tests.lakes import get_physical_plan, collect_tuples, write_lake


@pytest.fixture
def many_tasks(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 7,
        }
    )


@pytest.fixture
def cluster_sized(settings):
    """Lower Spark's size thresholds so that a few thousand rows behave like a large table."""
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return materialize(
        spark.range(0, 30_000, 1, 4).select(
            key.alias("key"), lit(1).alias("export"), xxhash64("id").alias("value")
        )
    )


def test_skew_join_to_aggregate_splits_hot_key(skewed, cluster_sized):
    joined_df = skew_join(skewed, skewed.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(
        F.max("value"), F.sum("count").alias("total")
    )
    assert max(row.total for row in totals_df.collect()) == 10_000**2
    assert "skew=true" in get_physical_plan(totals_df)


def test_keep_last_group_splits_hot_key(skewed, cluster_sized):
    latest_df = keep_last_group(skewed, ["key"], ["export"])
    assert len(latest_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(latest_df)


def test_large_project_is_distributed_without_aqe(spark, cluster_sized, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    records_df = spark.range(400_000).selectExpr(
        "id DIV 1000000 AS project_id",
        "id DIV 200000 AS export_id",
        "int(id) AS record_pos",
    )
    partition_counts_df = (
        filter_to_latest_export(records_df).groupBy(spark_partition_id()).count()
    )
    sizes = [size for (size,) in collect_tuples(partition_counts_df, "count")]
    assert sum(sizes) == 200_000 and max(sizes) < 30_000


def test_large_project_stays_distributed_after_block_join(
    spark, cluster_sized, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    records_df = spark.range(400_000).selectExpr(
        "id DIV 1000000 AS project_id",
        "id DIV 200000 AS export_id",
        "int(id) AS record_pos",
    )
    joined_df = get_current_responses(
        records_df, join_responses(spark.range(2), get_latest_blocks(records_df))
    )
    sizes = [
        size
        for (size,) in collect_tuples(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(sizes) == 200_000 and max(sizes) < 30_000


def test_null_join_keys_are_preserved_without_skew(spark, cluster_sized, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    left_df = spark.range(0, 8000, 1, 8).selectExpr(
        "id", "IF(id % 5 = 0, id, NULL) AS key"
    )
    lookup_rows = [(0, "once"), (5, "twice"), (5, "again"), (None, "never")]
    right_df = spark.createDataFrame(lookup_rows, "key BIGINT, name STRING")
    joined_df = nullable_key_join(left_df, right_df, "key")
    assert collect_tuples(joined_df) == collect_tuples(
        skew_join(left_df, right_df, ["key"], "left")
    )
    sizes = Counter(collect_tuples(joined_df, spark_partition_id()))
    assert sizes.total() == 8001 and max(sizes.values()) <= 1000


def test_keep_last_applies_group_limit_before_shuffle(skewed):
    after_shuffle, before_shuffle = get_physical_plan(
        keep_last(skewed, ["key"], ["value"])
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_hot_key_predicate_matches_only_high_frequency_keys(spark):
    df = spark.range(30_000).selectExpr("IF(id % 2 = 0, 0, id % 100) AS key")
    assert collect_tuples(df.filter(build_hot_key_predicate(df, "key")).distinct()) == [
        (0,)
    ]
    assert (
        df.filter(~build_hot_key_predicate(df.filter("key > 0"), "key")).count()
        == 30_000
    )


def test_hot_key_answers_are_deduplicated_before_shuffle(spark, tmp_path):
    def make_answer(project_id, export_id, record_pos):
        answer_key = {"project_id": project_id, "question_id": 1, "sequence_id": 1}
        response = [{"value": str(record_pos)}]
        return {
            **answer_key,
            "export_id": export_id,
            "record_pos": record_pos,
            "response": response,
        }

    hot_key_records = [make_answer(1, pos % 2, pos) for pos in range(2, 20_000)]
    lake = write_lake(
        tmp_path,
        response_records=[make_answer(2, 0, 0), make_answer(2, 1, 1), *hot_key_records],
    )
    revisions_df = answer_revisions(spark, lake)
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", get_physical_plan(revisions_df)
    )
    assert collect_tuples(revisions_df, "old_value", "new_value") == [
        ("0", "1"),
        ("19998", "19999"),
    ]


def test_connected_components_resolves_long_chains_across_partitions(
    spark, many_tasks, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    nodes = random.Random(3).sample(range(-500, 500), 300)
    chains = [nodes[:200], nodes[200:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    edges_df = spark.createDataFrame(sorted(edges), "child BIGINT, parent BIGINT")
    assert collect_tuples(connected_components(edges_df, edges_per_chunk=5)) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_group_by_shared_key_matches_graph_search_with_hot_key(spark, many_tasks):
    rng = random.Random(4)
    nodes = [*range(400)] * 2
    pairs = [
        (node, rng.choice([0, None, *rng.sample(range(900), 4)])) for node in nodes
    ]
    keys_by_node = defaultdict(set)
    for node, key in pairs:
        keys_by_node[node] |= {key} - {None}
    groups_df = group_by_shared_key(
        spark.createDataFrame(pairs, "node BIGINT, link INT"), "node", "link"
    )
    assert collect_tuples(groups_df) == sorted(
        (node, min(group)) for node, group in components(keys_by_node).items()
    )
