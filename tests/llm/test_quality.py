"""Test the quality classifier against a reference formula and held-out labels. Junk texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from answerlake.llm import jobs
from answerlake.llm.quality import FEATURE_NAMES, document_statistics, fit_quality_model
from tests.lakes import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "text STRING, quality INT"


def apply_to_texts(spark, column_fn, texts):
    rows = make_documents_df(spark, texts).select(column_fn(col("text"))).collect()
    return np.array([value for (value,) in rows])


def test_document_statistics_match_known_values(spark):
    texts = ["Go go go go go\n#1 apples.", None, ""]
    text_stats, null_stats, empty_stats = apply_to_texts(
        spark, document_statistics, texts
    )
    per_byte = np.sqrt(np.ones(4) / 44)
    per_word = np.sqrt(np.array([1, 6, 4, 4, 1]) / 12)
    assert text_stats == pytest.approx(
        [np.log(8), np.log1p(19 / 7), *per_byte, *per_word]
    )
    assert null_stats.tolist() == empty_stats.tolist() == [0] * len(FEATURE_NAMES)


def test_repeated_trigrams_ignores_header_repeated_as_footer(spark):
    header = prose(0, 10)
    texts = [f"{header}\n{prose(1, 8)}\n{header}", "\n".join([header] * 3)]
    footer_stats, repeated_stats = apply_to_texts(spark, document_statistics, texts)
    feature_idx = FEATURE_NAMES.index("repeated_trigrams")
    assert footer_stats[feature_idx] == 0 and repeated_stats[
        feature_idx
    ] == pytest.approx(np.sqrt(8 / 35))


def test_scores_match_regularised_discriminant_formula(spark):
    texts = [prose(seed, 20 + seed, 60 if seed % 3 else 40) for seed in range(60)]
    labels = np.array([int(seed % 3 > 0) for seed in range(60)])
    rows = [*zip(texts, labels.tolist()), ("unlabelled", None), ("mislabelled", 7)]
    train_df = with_conflicting_columns(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    model = fit_quality_model(train_df, pooling=0.2, shrinkage=0.3)

    features = apply_to_texts(spark, document_statistics, texts)
    classes = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in classes
    ) / len(features)
    variances = np.maximum(features.var(axis=0), 1e-4)
    joint = []
    for samples in classes:
        covariance = 0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        shrinkage_target = np.mean(np.diag(covariance) / variances) * np.diag(variances)
        covariance = 0.7 * covariance + 0.3 * shrinkage_target
        deviations = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        joint.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    assert apply_to_texts(spark, model.score, texts) == pytest.approx(
        joint[1] / sum(joint), abs=1e-6
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], 0.5), ([("fine", 1)] * 3, 0.8), ([(None, 0), ("", 1)], 0.5)],
    ids=["no examples", "one label", "equal classes"],
)
def test_scores_fall_back_to_prior_for_degenerate_training_data(spark, rows, expected):
    model = fit_quality_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    assert apply_to_texts(spark, model.score, EDGE_CASE_TEXTS) == pytest.approx(
        expected
    )
    assert apply_to_texts(spark, model.score, []).size == 0


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.01"
    labels_df = jobs.read_table(spark, data_dir, "labels")
    scores_df = jobs.quality_scores(spark, data_dir)
    held_out = collect_tuples(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in held_out
                    if actual == label
                ]
            )
            >= 0.9
        )

    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped = when(jobs.is_held_out(5), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rerun_scores = dict(
        collect_tuples(jobs.quality_scores(spark, tmp_path), "doc_id", "score")
    )
    assert rerun_scores == pytest.approx(
        dict(collect_tuples(scores_df, "doc_id", "score"))
    )
