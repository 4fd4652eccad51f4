"""Test raking against a reference implementation, and samples against their target margins."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from answerlake.llm.mixing import (
    Mixture,
    calibrate,
    count_words,
    mix,
    sample_by_rates,
    classify_topic,
)
from tests.lakes import collect_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python,
    with_conflicting_columns,
    words,
)

TOKEN_COUNT_SCHEMA = "doc_id LONG, source STRING, n_tokens LONG"


def sum_tokens_by(df, column):
    return [total for _, total in collect_tuples(df.groupBy(column).sum("n_tokens"))]


def test_rates_match_reference_raking_and_sample_meets_target_margins(spark):
    documents_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "least(id % 5, 2) AS source",
        "int(id % 5 + id % 7 > 4) AS lang",
        "int(id % 7 + id % 11 > 10) AS topic",
        "1 + id % 13 AS n_tokens",
    )
    mixture = Mixture(
        {"source": 0.0, "lang": {0: 3, 1: 1}, "topic": 1.0}, 0.2, 3, tolerance=1e-9
    )
    token_counts = np.zeros((3, 2, 2))
    for *cell, total in (
        documents_df.groupBy(*mixture.margins).sum("n_tokens").collect()
    ):
        token_counts[tuple(cell)] = total
    shares = [
        np.full(3, 1 / 3),
        np.array([0.75, 0.25]),
        token_counts.sum((0, 1)) / token_counts.sum(),
    ]
    targets = [0.2 * token_counts.sum() * share for share in shares]
    fitted = token_counts.copy()
    for axis in [0, 1, 2] * 200:
        view = np.moveaxis(fitted, axis, -1)
        view *= targets[axis] / view.sum((0, 1))

    rates_df = calibrate(documents_df, mixture)
    for cell, rate in rates_df.select("cell", "rate").collect():
        assert rate == pytest.approx(fitted[cell] / token_counts[cell], rel=1e-5)
    sample_df = sample_by_rates(with_conflicting_columns(documents_df), rates_df)
    for column, target in zip(mixture.margins, targets):
        assert sum_tokens_by(sample_df, column) == pytest.approx(target, rel=0.05)
    assert not uses_python(sample_df)
    resampled_df = sample_by_rates(documents_df.repartition(3), rates_df)
    assert collect_tuples(sample_df.drop(*CONFLICTING_COLUMNS)) == collect_tuples(
        resampled_df
    )


def test_upsamples_rare_level_to_max_copies_and_handles_edge_case_rows(spark):
    rows = [(doc_id, "large", 10) for doc_id in range(300)]
    rows += [(None, None, 10)] * 2 + [
        (-1, None, None),
        (-2, "blank", 0),
        (-3, "unnamed", 10),
    ]
    mixture = Mixture(
        {"source": {"large": 1, None: 1, "blank": 1, "absent": 1}}, max_copies=2
    )
    sample_df = mix(
        spark.createDataFrame(rows, TOKEN_COUNT_SCHEMA).withColumn("rate", lit("old")),
        mixture,
    )
    assert sample_df.columns == ["doc_id", "source", "n_tokens", "rate", "copy"]
    rates = dict(collect_tuples(sample_df, "source", "rate"))
    assert rates == {None: 2, "large": pytest.approx(3030 / 4 / 3000)}
    assert (
        collect_tuples(sample_df.filter("source IS NULL"), "copy")
        == [(0,)] * 3 + [(1,)] * 3
    )


def test_high_cardinality_calibration_gives_same_rates_without_windows(
    spark, monkeypatch
):
    documents_df = spark.range(900).selectExpr(
        "id % 101 AS source",
        "nullif(least(id % 5, 2), 1) AS lang",
        "id % 13 AS n_tokens",
    )
    mixture = Mixture({"source": 0.5, "lang": 0.0}, 0.2, max_sweeps=6)
    expected = dict(calibrate(documents_df, mixture).select("cell", "rate").collect())
    monkeypatch.setattr("answerlake.llm.mixing._CELLS_PER_TASK", 50)
    monkeypatch.delattr("answerlake.llm.mixing.Window")
    rates = dict(calibrate(documents_df, mixture).select("cell", "rate").collect())
    assert len(rates) == 303 and rates == pytest.approx(expected)


def test_warns_when_calibration_does_not_converge(spark, caplog):
    documents_df = spark.createDataFrame(
        [(1, "large", 90), (2, "small", 10)], TOKEN_COUNT_SCHEMA
    )
    calibrate(documents_df, Mixture({"source": 0.5}, 0.1, max_sweeps=2))
    assert "still moved" not in caplog.text
    calibrate(documents_df, Mixture({"source": 0.5}, 0.1, max_sweeps=1))
    assert "still moved 0.3 of" in caplog.text


def test_empty_input_returns_empty_sample(spark):
    assert (
        mix(
            spark.createDataFrame([], TOKEN_COUNT_SCHEMA), Mixture({"source": 0.5})
        ).collect()
        == []
    )


def test_word_count_and_topic_classification_use_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "filler " * 50_000 + "All rights reserved.",
        "x = 1",
        "Dear reader",
    ]
    text_col = col("text")
    rows = (
        make_documents_df(spark, texts)
        .select(count_words(text_col), classify_topic(text_col))
        .collect()
    )
    topics = ["general"] * len(EDGE_CASE_TEXTS) + [
        "legal",
        "technical",
        "correspondence",
    ]
    assert list(map(tuple, rows)) == [
        (len(words(text)), topic) for text, topic in zip(texts, topics)
    ]
