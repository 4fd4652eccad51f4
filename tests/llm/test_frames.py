"""Test the DataFrame and text utilities shared by the operators."""

import hypothesis
import numpy as np
import pyarrow as pa
from hypothesis import strategies as st

from answerlake.llm import frames
from answerlake.llm.texts import chunk_slices, segment_sums, shingle_sets, split_words
from tests.lakes import get_physical_plan, collect_tuples
from tests.llm.corpus import shingles, words

TEXT_STRATEGY = st.none() | st.text("abAÉ \t\n\x0b\x0c\r\x1c\xa0\x00", max_size=30)


@hypothesis.given(st.lists(TEXT_STRATEGY, min_size=1))
@hypothesis.settings(deadline=None)
def test_words_and_shingles_match_reference(texts):
    encoded = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    decoded = [encoded.distinct[code] for code in encoded.codes]
    assert [decoded[a:b] for a, b in zip(encoded.bounds, encoded.bounds[1:])] == list(
        map(words, texts)
    )
    actual = [set(hashes) for hashes in shingle_sets(encoded, 3)]
    expected = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_chunks_are_bounded_and_cover_every_row():
    texts = pa.array(["x" * 3_000_000, None, "x" * 9_000_000, "", "x" * 3_000_000])
    assert list(chunk_slices(texts)) == [slice(0, 2), slice(2, 4), slice(4, 5)]
    assert list(chunk_slices(texts[:0])) == []


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.arange(4), np.array([0, 0, 3, 3, 4, 4])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_ranks_are_exact_when_group_spans_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(900).selectExpr("if(id % 3 = 0, 'rare', NULL) AS source", "id")
    ranked_rows = collect_tuples(
        frames.with_rank(df, ["source"], ["id"]), "id", "rank", "total"
    )
    assert ranked_rows == [
        (
            (row_id, row_id // 3, 300)
            if row_id % 3 == 0
            else (row_id, row_id - row_id // 3 - 1, 600)
        )
        for row_id in range(900)
    ]


def test_lookup_table_is_broadcast_only_within_row_limit(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 5)
    small_df, large_df = (
        spark.range(99).join(frames.materialize_lookup_table(spark.range(n)), "id")
        for n in (5, 6)
    )
    assert "Broadcast" in get_physical_plan(
        small_df
    ) and "Broadcast" not in get_physical_plan(large_df)


def test_collect_most_frequent_does_not_exceed_limit(spark):
    counts_df = spark.createDataFrame([(90,), (30,), (2,), (2,), (1,)], "count LONG")
    assert sorted(frames.collect_most_frequent(counts_df, 3)["count"].to_pylist()) == [
        30,
        90,
    ]
