"""Peer comparison jobs: fund clustering and questionnaire anomaly scoring."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from answerlake.functions.json_values import normalize_label
from answerlake.operators.latest import get_current_answers, current_projects
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.responses import with_project_columns
from answerlake.operators.signals import extract_answer_signals
from answerlake.operators.skew import skew_join
from answerlake.operators.typed import with_numeric_value
from answerlake.plans.defaults import KEY_FIGURES
from answerlake.sources.lake import Lake
from answerlake.storage import materialize

_PEER_GROUP_KEYS = ["peer_group", "question_id"]

# Widths of the central 50% and 90% of a normal distribution, in standard deviations. The 90%
# range keeps the sigma estimate realistic when most peers report an identical value.
_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
_INNER_WIDTH, _OUTER_WIDTH = 1.349, 3.290

# Lower bound on sigma: even if all peers agree, a deviation of 1 requires a roughly 10% difference.
_MIN_SIGMA = 0.1


def peer_clusters(
    spark: SparkSession, data_dir: str, *, n_clusters: int = 5
) -> DataFrame:
    """Cluster funds into peer groups by their mean reported staff, gearing and fee.

    Runs k-means on the three standardized features. Funds missing any feature are excluded.
    """
    lake = Lake(spark, data_dir)
    text = col("text")
    answers = get_current_answers(
        lake.read("response_records"), text.isin(*KEY_FIGURES.values())
    )
    numeric_answers = with_project_columns(
        with_numeric_value(answers).select("project_id", "text", "amount"),
        current_projects(lake.read("project_records")),
        ["entity_id"],
        required=["entity_id"],
    )
    # Decimal sums are exact, so funds that report the same values get identical means.
    amounts = {
        name: when(text == question, col("amount"))
        for name, question in KEY_FIGURES.items()
    }
    means = (
        try_divide(F.sum(amount).cast("double"), count(amount)).alias(name)
        for name, amount in amounts.items()
    )
    funds = materialize(
        filter_not_null(numeric_answers.groupBy("entity_id").agg(*means), *KEY_FIGURES)
    )

    n_funds, *stddevs = funds.agg(count("*"), *map(stddev_pop, KEY_FIGURES)).first()
    if n_funds < 2 or n_clusters < 2:
        return funds.withColumn("cluster", lit(0))
    # Mean centering does not affect distances, so the features only need scaling.
    scaled = (col(name) / (stddev or 1.0) for name, stddev in zip(KEY_FIGURES, stddevs))
    features = funds.withColumn("features", array_to_vector(array(*scaled)))
    # The block solver fails if there are fewer distinct funds than clusters.
    k_means = KMeans(
        k=n_clusters, solver="row", seed=0, tol=1e-3, predictionCol="cluster"
    )
    return k_means.fit(features).transform(features).drop("features")


def unusual_questionnaires(
    spark: SparkSession, data_dir: str, *, min_peers: int = 8
) -> DataFrame:
    """Compute an anomaly score for each completed questionnaire relative to its peers.

    Peers are answers to the same question in completed questionnaires with the same template.
    Statistics for groups smaller than ``min_peers`` are shrunk towards the question's statistics
    across all templates. Each answer gets a standardized deviation, and each question contributes
    its maximum. ``score`` is the root mean square over the ``n_compared`` questions, about 1 for
    a typical questionnaire. It is null if no other questionnaire answers any of the same
    questions. The ``oddest_`` columns identify the question with the largest deviation.
    """
    lake = Lake(spark, data_dir)
    projects = filter_not_null(
        current_projects(lake.read("project_records")), "completed_at"
    ).withColumn("peer_group", coalesce(normalize_label("template_name"), lit("")))
    signals = materialize(
        with_project_columns(
            extract_answer_signals(lake.read("response_records")),
            projects,
            ["peer_group"],
        )
    )
    columns = ["project_id", "question_id", "text", "deviation"]
    deviations = _numeric_deviations(signals, min_peers).select(*columns)
    deviations = deviations.union(
        _categorical_deviations(signals, min_peers).select(*columns)
    )
    top_anomaly = F.max(struct("deviation", "question_id", "text"))
    scores = (
        deviations.groupBy("project_id", "question_id")
        .agg(F.max("deviation").alias("deviation"), F.max("text").alias("text"))
        .groupBy(col("project_id").alias("id"))
        .agg(
            count("*").alias("n_compared"),
            sqrt(avg(F.pow("deviation", lit(2)))).alias("score"),
            top_anomaly["question_id"].alias("oddest_question_id"),
            top_anomaly["text"].alias("oddest_question"),
            top_anomaly["deviation"].alias("oddest_deviation"),
        )
    )
    return (
        projects.select("id", "entity_id", "entity_name", "template_name")
        .join(scores, "id", "left")
        .fillna(0, ["n_compared"])
    )


def _numeric_deviations(signals: DataFrame, min_peers: int) -> DataFrame:
    """Compute absolute robust z-scores using the median and a quantile-based sigma."""
    numeric_signals = filter_not_null(signals, "size")
    quantiles = percentile_approx("size", _QUANTILES)
    peer_stats = numeric_signals.groupBy(*_PEER_GROUP_KEYS).agg(
        count("*").alias("n_peers"), quantiles.alias("own")
    )
    global_stats = numeric_signals.groupBy("question_id").agg(
        quantiles.alias("overall"), _has_multiple_projects()
    )
    baselines = skew_join(peer_stats, global_stats.filter("is_shared"), ["question_id"])
    p05, p25, median, p75, p95 = (
        _apply_shrinkage(get("own", i), get("overall", i), min_peers)
        for i in range(len(_QUANTILES))
    )
    sigma = greatest(
        (p75 - p25) / _INNER_WIDTH, (p95 - p05) / _OUTER_WIDTH, lit(_MIN_SIGMA)
    )
    deviation = F.abs(col("size") - median) / sigma
    return skew_join(numeric_signals, baselines, _PEER_GROUP_KEYS).withColumn(
        "deviation", deviation
    )


def _categorical_deviations(signals: DataFrame, min_peers: int) -> DataFrame:
    """Score categorical answers by their frequency relative to the most frequent label.

    The deviation is the z-score at which the normal density falls to that fraction of its peak.
    """
    labels = filter_not_null(signals, "label")
    shared_questions = (
        labels.groupBy("question_id").agg(_has_multiple_projects()).filter("is_shared")
    )
    global_stats = skew_join(
        _relative_frequencies(labels, ["question_id"], "overall"),
        shared_questions,
        ["question_id"],
    )
    baselines = skew_join(
        _relative_frequencies(labels, _PEER_GROUP_KEYS, "own"),
        global_stats.drop("n_peers"),
        ["question_id", "label"],
    )
    deviation = sqrt(
        2 * F.abs(log(_apply_shrinkage(col("own"), col("overall"), min_peers)))
    )
    return skew_join(
        labels,
        baselines.withColumn("deviation", deviation),
        [*_PEER_GROUP_KEYS, "label"],
    )


def _relative_frequencies(
    labels: DataFrame, group_keys: list[str], output_col: str
) -> DataFrame:
    """Return each label's count divided by the highest label count in its group."""
    label_counts = labels.groupBy(*group_keys, "label").count()
    group_stats = label_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("n_peers"), F.max("count").alias("most")
    )
    frequency = (col("count") / col("most")).alias(output_col)
    return skew_join(label_counts, group_stats, group_keys).select(
        *group_keys, "label", "n_peers", frequency
    )


def _has_multiple_projects() -> Column:
    return (F.min("project_id") < F.max("project_id")).alias("is_shared")


def _apply_shrinkage(peer_stat: Column, global_stat: Column, min_peers: int) -> Column:
    weight = col("n_peers") / greatest("n_peers", lit(min_peers))
    return weight * peer_stat + (1 - weight) * global_stat
