"""Tests for versioned tables, keyed tables and the shared staging directory."""

import hashlib
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from answerlake.sinks.keyed_table import KeyedTable
from answerlake.sinks.versions import VersionedTable
from answerlake.storage import materialize, shared_folder, staging_scope
from tests.lakes import collect_tuples

SCHEMA = "key STRING, value INT"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.latest() is None
    table.write(spark.range(1))
    with pytest.raises(Exception, match="lost midway"):
        table.write(
            spark.range(9).filter(assert_true(col("id") < 8, "lost midway").isNull())
        )
    assert collect_tuples(table.latest()) == [(0,)]
    table.write(spark.range(2))
    assert collect_tuples(table.latest()) == [(0,), (1,)]


def test_versioned_table_rejects_unversioned_directory(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="no versioned table"):
        VersionedTable(spark, str(tmp_path / "plain")).latest()


def test_writes_are_idempotent_per_label(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.write(spark.range(1), "batch-0")
    assert collect_tuples(table.write(spark.range(5), "batch-0")) == [(0,)]
    assert len(table.complete()) == 1


def test_missing_keyed_table_reads_as_empty_with_full_schema(spark, tmp_path):
    df = KeyedTable(spark, str(tmp_path / "missing"), SCHEMA, ["key"]).read("value > 1")
    assert (df.dtypes, df.count()) == ([("key", "string"), ("value", "int")], 0)


def test_upserts_replace_all_rows_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    expected = {}
    for rows in (
        [("a", 1), ("b", 1), ("b", 2), ("c", 1)],
        [("b", None)],
        [("b", 3), ("d", 1), ("d", 2)],
        [],
        [("a", 2), ("d", 3)],
        [("a", 3)],
    ):
        table.upsert(spark.createDataFrame(rows, SCHEMA))
        expected |= {key: [row for row in rows if row[0] == key] for key, _ in rows}
        assert collect_tuples(table.read()) == [
            row for key in sorted(expected) for row in expected[key]
        ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert collect_tuples(table.read(" ")) == collect_tuples(table.read())
    assert collect_tuples(table.read("value = 1")) == [("c", 1)]


def test_small_upserts_do_not_rewrite_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(spark.range(5000).selectExpr("md5(string(id)) AS key", "0 AS value"))
    for value in range(1, 6):
        table.upsert(spark.createDataFrame([("a", value)], SCHEMA))
    assert not list(tmp_path.glob("*compacted*"))
    assert collect_tuples(table.read("value > 0")) == [("a", 5)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(f"file://{checkpoint_dir}/") for file in files)


def test_staging_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with staging_scope():
        assert materialize(unscoped_df).count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
