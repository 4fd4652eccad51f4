"""Jobs that train on historical questionnaires to predict approval and turnaround time.

Each project's tokens are encoded as a fixed-length sparse vector using feature hashing.
This keeps the models small regardless of the number of questions and values, and lets them
handle values not seen during training.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expm1,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    map_entries,
    pmod,
    transform,
    transform_values,
    try_variant_get,
    when,
    xxhash64,
)

from answerlake.functions.dates import DateRange, DateLike, days_between, parse_date
from answerlake.functions.json_values import as_string, normalize_label, parse_variant
from answerlake.operators.latest import current_projects
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.projects import has_status
from answerlake.operators.signals import extract_answer_signals
from answerlake.operators.skew import skew_join
from answerlake.sources.lake import Lake
from answerlake.storage import materialize

CUTOFF = "2020-10-01"

# Default prediction when there are no completed questionnaires to train on.
FALLBACK_DAYS = 30.0

_N_FEATURES = 1 << 14
_BANDS_PER_SIZE = 3
_MAX_ITERATIONS = 15

# Prior weight, in questionnaires, for shrinking each fund's mean residual towards zero.
_FUND_PRIOR_WEIGHT = 1.5


def predict_approval(
    spark: SparkSession, data_dir: str, *, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Predict the approval probability of each questionnaire created on or after ``cutoff``.

    Trains a logistic regression on earlier outcomes, using only the template and answers as
    features. ``label`` holds the actual outcome, if known, for evaluating the scores.
    """
    is_new = DateRange(start=parse_date(cutoff, "cutoff")).contains(col("created_at"))
    lake = Lake(spark, data_dir)
    response_records = lake.read("response_records")
    project_id = col("project_id").alias("id")
    size_bucket = floor(col("size") * _BANDS_PER_SIZE).cast("string")
    # Hash before collect_set so that each project's set is bounded by the number of features.
    feature_indices = (
        extract_answer_signals(response_records)
        .groupBy(project_id)
        .agg(
            collect_set(
                _feature_index(col("question_id"), coalesce("label", size_bucket))
            ).alias("slots")
        )
    )
    projects = (
        filter_not_null(current_projects(lake.read("project_records")), "created_at")
        .join(response_records.select(project_id).distinct(), "id", "left_semi")
        .join(feature_indices, "id", "left")
    )
    tokens = array_append(
        coalesce("slots", array()), _feature_index(normalize_label("template_name"))
    )
    label = when(has_status("Approved"), 1).when(has_status("NotApproved"), 0)
    examples = _vectorize(
        projects, tokens, "id", label.alias("label"), is_new.alias("is_new")
    )

    training_df = filter_not_null(examples.filter("NOT is_new"), "label")
    scoring_df = examples.filter("is_new")
    n_train, n_approved = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_approved in (0, n_train):
        return scoring_df.select(
            "id", "label", lit((n_approved + 1) / (n_train + 2)).alias("score")
        )
    estimator = LogisticRegression(
        regParam=5 / n_train, standardization=False, maxIter=_MAX_ITERATIONS, tol=1e-3
    )
    predictions = estimator.fit(training_df).transform(scoring_df)
    return predictions.select(
        "id", "label", vector_to_array(col("probability"))[1].alias("score")
    )


def predict_turnaround(
    spark: SparkSession, data_dir: str, *, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Predict the turnaround in days of each questionnaire started on or after ``cutoff``.

    Fits a ridge regression to the log duration of questionnaires completed before the cutoff, using
    the template and custom fields as features. Each fund's mean residual is then added, shrunk
    towards zero for small samples. Residuals are joined because fund cardinality is unbounded.
    """
    cutoff_date = parse_date(cutoff, "cutoff")
    is_new = DateRange(start=cutoff_date).contains(col("started_at"))
    is_historical = DateRange(end=cutoff_date - dt.timedelta(days=1)).contains(
        col("completed_at")
    )
    days = days_between(col("started_at"), col("completed_at"))
    examples = _vectorize(
        current_projects(Lake(spark, data_dir).read("project_records")).filter(
            is_new | is_historical
        ),
        array_append(
            _custom_field_tokens(), _feature_index(normalize_label("template_name"))
        ),
        "id",
        "entity_id",
        days.alias("actual_days"),
        when(is_historical, log1p(days)).alias("label"),
        is_new.alias("is_new"),
    )

    training_df = filter_not_null(examples, "label")
    scoring_df = examples.filter("is_new")
    n_train = training_df.count()
    if n_train == 0:
        return scoring_df.select(
            "id", "actual_days", lit(FALLBACK_DAYS).alias("predicted_days")
        )
    model = LinearRegression(
        regParam=1 / n_train, standardization=False, maxIter=_MAX_ITERATIONS, tol=1e-3
    ).fit(training_df)
    residual = col("label") - col("prediction")
    fund_effects = (
        model.transform(training_df)
        .groupBy("entity_id")
        .agg((F.sum(residual) / (count("*") + _FUND_PRIOR_WEIGHT)).alias("pace"))
    )
    predicted_days = expm1(col("prediction") + coalesce("pace", lit(0.0)))
    return skew_join(
        model.transform(scoring_df), fund_effects, ["entity_id"], "left"
    ).select(
        "id", "actual_days", greatest(predicted_days, lit(0.0)).alias("predicted_days")
    )


def _feature_index(*columns: Column) -> Column:
    return pmod(xxhash64(*columns), lit(_N_FEATURES))


def _custom_field_tokens() -> Column:
    fields = try_variant_get(parse_variant("custom_fields"), "$", "map<string,variant>")
    normalized = transform_values(
        fields, lambda _name, value: normalize_label(as_string(value))
    )
    non_null_entries = F.filter(
        map_entries(normalized), lambda field: isnotnull(field["value"])
    )
    return coalesce(
        transform(non_null_entries, lambda field: _feature_index(field)), array()
    )


def _vectorize(
    projects: DataFrame, tokens: Column, *columns: Column | str
) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    features = hasher.transform(projects.select(*columns, tokens.alias("tokens")))
    return materialize(features.drop("tokens"))
