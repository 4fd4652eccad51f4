"""Evaluate predictions on held-out rows and peer comparisons on injected outliers."""

import datetime as dt
import math
import random
from itertools import product

import numpy as np
import pytest

from answerlake.plans.defaults import KEY_FIGURES
from answerlake.plans.peers import peer_clusters, unusual_questionnaires
from answerlake.plans.predictions import predict_approval, predict_turnaround
from tests.brute_force import terms
from tests.brute_force.funds import fund_answers
from tests.lakes import LANDED_AT, assert_rows, read_lake, collect_tuples, write_lake

CUTOFF = dt.datetime(2020, 10, 1)


def get_duration_days(project):
    start = project["started_at"]
    end = project["completed_at"]
    return (
        (end - start).total_seconds() / 86_400
        if start and end and end >= start
        else None
    )


def is_new(project, timestamp_col):
    return project[timestamp_col] is not None and project[timestamp_col] >= CUTOFF


def test_predict_approval_scores_all_new_projects_with_answers(spark, lake):
    tables = read_lake(lake)
    answered_ids = {record["project_id"] for record in tables["response_records"]}
    labels = {"approved": 1, "notapproved": 0}
    scores_df = predict_approval(spark, lake)
    assert_rows(
        scores_df.drop("score"),
        (
            {"id": project_id, "label": labels.get((project["status"] or "").lower())}
            for project_id, project in terms.current_projects(tables).items()
            if project_id in answered_ids and is_new(project, "created_at")
        ),
    )
    assert all(0 <= score <= 1 for (score,) in collect_tuples(scores_df, "score"))


def test_predict_turnaround_covers_all_newly_started_projects(spark, lake):
    projects = terms.current_projects(read_lake(lake)).values()
    predictions_df = predict_turnaround(spark, lake)
    assert_rows(
        predictions_df.drop("predicted_days"),
        (
            {**row, "actual_days": get_duration_days(row)}
            for row in projects
            if is_new(row, "started_at")
        ),
    )
    assert all(
        0 <= days < math.inf
        for (days,) in collect_tuples(predictions_df, "predicted_days")
    )


def test_approval_scores_meet_auc_threshold_on_holdout(spark, sample_data):
    rows = predict_approval(spark, str(sample_data / "sf0.1")).collect()
    approved, rejected = (
        np.array([r.score for r in rows if r.label == label]) for label in (1, 0)
    )
    auc = (np.sign(approved[:, None] - rejected).mean() + 1) / 2
    assert auc >= 0.85


def test_turnaround_predictions_beat_median_baseline(spark, sample_data):
    lake = str(sample_data / "sf0.1")
    projects = terms.current_projects(read_lake(lake)).values()
    train_durations = [
        get_duration_days(p)
        for p in projects
        if get_duration_days(p) is not None and p["completed_at"] < CUTOFF
    ]
    labeled_df = predict_turnaround(spark, lake).dropna()
    actual, predicted = np.array(
        collect_tuples(labeled_df, "actual_days", "predicted_days")
    ).T
    assert (
        np.abs(actual - predicted).mean()
        <= 0.75 * np.abs(actual - np.median(train_durations)).mean()
    )


@pytest.mark.parametrize(
    ("job", "moment", "output"),
    [
        (predict_approval, "created_at", "score"),
        (predict_turnaround, "started_at", "predicted_days"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, sample_data, tmp_path, job, moment, output
):
    tables = read_lake(str(sample_data / "sf0.01"))
    projects = list(terms.current_projects(tables).values())
    null_outcome = {"status": None, "completed_at": None}
    masked_projects = [
        row | null_outcome if is_new(row, moment) else row for row in projects
    ]
    predictions = []
    for name, rows in {"open": projects, "blinded": masked_projects}.items():
        lake = write_lake(tmp_path / name, **tables | {"project_records": rows})
        predictions.append(dict(collect_tuples(job(spark, lake), "id", output)))
    assert predictions[0] == pytest.approx(predictions[1])


def test_fund_features_are_means_of_key_figures(spark, lake):
    expected = []
    for entity_id, answers in terms.group_by(
        fund_answers(read_lake(lake)), "entity_id"
    ).items():
        numeric_answers = terms.group_by(
            (a for a in answers if terms.number(a["value"]) is not None), "text"
        )
        if all(numeric_answers[text] for text in KEY_FIGURES.values()):
            means = {
                name: float(
                    sum(terms.number(a["value"]) for a in numeric_answers[text])
                )
                / len(numeric_answers[text])
                for name, text in KEY_FIGURES.items()
            }
            expected.append({"entity_id": entity_id, **means})
    clusters_df = peer_clusters(spark, lake)
    assert_rows(clusters_df.drop("cluster"), expected)
    assert {cluster for (cluster,) in collect_tuples(clusters_df, "cluster")} <= set(
        range(5)
    )


def test_groups_identical_features_when_fewer_funds_than_clusters(spark, tmp_path):
    metadata = {"export_id": 1, "landed_at": LANDED_AT}
    projects = [
        dict(metadata, record_pos=project_id, id=project_id, entity_id=project_id)
        for project_id in range(3)
    ]
    answers = product(enumerate(["5", "5", "9"]), KEY_FIGURES.values())
    records = [
        dict(
            metadata,
            record_pos=position,
            project_id=project_id,
            text=text,
            response=[{"value": value}],
        )
        for position, ((project_id, value), text) in enumerate(answers)
    ]
    lake = write_lake(tmp_path, project_records=projects, response_records=records)
    clusters = dict(collect_tuples(peer_clusters(spark, lake), "entity_id", "cluster"))
    assert clusters[0] == clusters[1] != clusters[2]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_peer_clusters_have_low_within_cluster_variance(spark, sample_data, size):
    table = np.array(
        collect_tuples(
            peer_clusters(spark, str(sample_data / size)), *KEY_FIGURES, "cluster"
        )
    )
    points = table[:, :3] / table[:, :3].std(axis=0)
    clusters = table[:, 3]
    assert set(clusters) == set(range(5))
    groups = [points[clusters == cluster] for cluster in range(5)]
    within_cluster_sse = sum(group.var(axis=0).sum() * len(group) for group in groups)
    assert within_cluster_sse <= 0.15 * points.var(axis=0).sum() * len(points)


def test_anomaly_scores_cover_all_completed_questionnaires(spark, lake):
    projects = terms.current_projects(read_lake(lake)).values()
    scores_df = unusual_questionnaires(spark, lake)
    assert_rows(
        scores_df.select("id"),
        (project for project in projects if project["completed_at"]),
    )
    for n_compared, score in collect_tuples(scores_df, "n_compared", "score"):
        assert 0 <= score < math.inf if n_compared else score is None


def test_questionnaire_without_peers_falls_back_to_all_templates_or_null_score(
    spark, tmp_path
):
    answers = [("Common", 1, 100 + offset) for offset in range(20)]
    answers += [("Lone", 1, 110), ("Other", 1, 90_000), ("Common", 2, 5)]
    projects, records = [], []
    for project_id, (template, question_id, value) in enumerate(answers):
        metadata = {"export_id": 1, "record_pos": project_id, "landed_at": LANDED_AT}
        projects.append(
            {
                **metadata,
                "id": project_id,
                "template_name": template,
                "completed_at": LANDED_AT,
            }
        )
        answer = {"response_type": "type_numeric", "response": [{"value": str(value)}]}
        records.append(
            {**metadata, **answer, "project_id": project_id, "question_id": question_id}
        )
    lake = write_lake(tmp_path, project_records=projects, response_records=records)
    *_, typical, outlier, unscored = (
        unusual_questionnaires(spark, lake).orderBy("id").collect()
    )
    assert (
        typical.score < 1
        and outlier.score > 10
        and (unscored.n_compared, unscored.score) == (0, None)
    )


def test_injected_outliers_rank_highest(spark, tmp_path):
    rng = random.Random(0)
    projects, records = [], []
    for project_id in range(120):
        # Large amounts are normal in the second template, so they must not score as outliers there.
        template, scale = ("Small", 1) if project_id < 60 else ("Large", 1000)
        answers = [
            ("type_numeric", f"{rng.uniform(50, 150) * scale:.2f}") for _ in range(3)
        ]
        answers += [("type_boolean", "false" if project_id == 2 else "true")] * 3
        if project_id == 1:
            answers[1] = ("type_numeric", "100000")
        metadata = {"export_id": 1, "landed_at": LANDED_AT}
        project = {
            "id": project_id,
            "template_name": template,
            "completed_at": LANDED_AT,
        }
        projects.append({**project, **metadata, "record_pos": project_id})
        for question_id, (response_type, value) in enumerate(answers):
            answer = dict(
                question_id=question_id,
                response_type=response_type,
                response=[{"value": value}],
            )
            records.append(
                {
                    **answer,
                    **metadata,
                    "project_id": project_id,
                    "record_pos": len(records),
                }
            )
    lake = write_lake(tmp_path, project_records=projects, response_records=records)
    first, second = (
        unusual_questionnaires(spark, lake).orderBy("score", ascending=False).take(2)
    )
    assert (first.id, first.oddest_question_id, second.id) == (1, 1, 2)
