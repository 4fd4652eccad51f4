"""Test fingerprint estimates against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from answerlake.llm import fingerprints as sketches
from answerlake.llm.fingerprints import fingerprint
from tests.lakes import get_physical_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
    shingles,
    uses_python,
)


def compare_fingerprints(spark, pairs, k):
    df = spark.createDataFrame(pairs, "first STRING, second STRING")
    first, second = col("first"), col("second")
    return (
        df.select(
            fingerprint(first, k).alias("first"), fingerprint(second, k).alias("second")
        )
        .select(
            sketches.estimate_jaccard(first, second, k),
            sketches.estimate_containment(first, second, k),
            sketches.estimate_distinct_shingles(first, k),
        )
        .collect()
    )


def exact_set_metrics(first, second):
    first, second = shingles(first), shingles(second)
    n_shared = len(first & second)
    n_union = len(first | second)
    return (
        n_shared / n_union if n_union else 1,
        n_shared / len(first) if first else 1,
        len(first),
    )


def test_estimates_are_exact_for_sets_smaller_than_k(spark):
    text = prose(0, 100)
    pairs = [
        (text, replace_random_words(text, 1, 4)),
        (text, text.upper()),
        (text[:200], text),
    ]
    pairs += [
        (first, second) for first in EDGE_CASE_TEXTS for second in EDGE_CASE_TEXTS
    ]
    assert list(map(tuple, compare_fingerprints(spark, pairs, 128))) == [
        exact_set_metrics(*pair) for pair in pairs
    ]


def test_long_text_estimates_are_within_sampling_error(spark):
    text = prose(0, 30_000)
    pairs = [
        (text, replace_random_words(text, 1, n_edits)) for n_edits in (0, 500, 3000)
    ]
    pairs += [(text[:50_000], text), (text, text[:50_000]), (text, prose(1, 30_000))]
    for estimates, pair in zip(compare_fingerprints(spark, pairs, 256), pairs):
        *similarities, cardinality = exact_set_metrics(*pair)
        assert list(estimates[:2]) == pytest.approx(similarities, abs=0.1)
        assert estimates[2] == pytest.approx(cardinality, rel=0.2)


def test_containment_is_null_when_sample_is_insufficient(spark):
    [(_, containment, _)] = compare_fingerprints(
        spark, [("a few words", prose(0, 30_000))], 4
    )
    assert containment is None


def test_merged_chunk_fingerprints_match_full_text_fingerprint(spark):
    text = col("text")
    tokens = prose(0, 2000).split()
    full_text_df = make_documents_df(spark, [" ".join(tokens)])
    expected, chunked = full_text_df.select(
        fingerprint(text), fingerprint(text, part_shingles=7)
    ).first()
    rows = [
        (None, " ".join(tokens[start : start + 104])) for start in range(0, 2000, 100)
    ]
    chunks_df = spark.createDataFrame(
        [*rows, rows[0], ("blank", None)], "hash STRING, text STRING"
    )
    merged_df = sketches.merge_fingerprints(
        chunks_df.withColumn("fingerprint", fingerprint(text)), ["hash"]
    )
    assert len(expected) == sketches.DEFAULT_K and chunked == expected
    assert collect_tuples(merged_df) == [(None, expected), ("blank", [])]


def test_fingerprinting_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    df = make_documents_df(spark, []).withColumn(
        "fingerprint", fingerprint(col("text"))
    )
    assert not uses_python(df) and "Exchange" not in get_physical_plan(df)
    assert sketches.merge_fingerprints(df, ["row"]).collect() == []
