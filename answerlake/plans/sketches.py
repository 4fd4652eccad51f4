"""Approximate answer profiling using data sketches.

Each task aggregates its rows into fixed-size sketches, so shuffle size scales with the number
of questions rather than the number of answers.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from answerlake.functions.json_values import normalize_label, json_as_text
from answerlake.model import NUMBER_TYPES
from answerlake.operators.answers import flatten, has_response_type
from answerlake.operators.latest import get_current_answers
from answerlake.operators.nulls import filter_not_null, with_non_null_column
from answerlake.operators.skew import skew_join
from answerlake.operators.typed import with_numeric_value
from answerlake.sources.lake import Lake, ensure_parallelism
from answerlake.storage import materialize

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Enough counters to keep the count error below 0.03% of the total number of values.
_FREQUENT_COUNTERS = 10_000
_MIN_FREQUENT_SHARE = 0.001
_MERGE_BUCKETS = 512

# Longer values are replaced with a digest to bound the sketch's memory usage. Values are
# lowercased, so they cannot collide with the uppercase digest prefix.
_MAX_TRACKED_LENGTH = 256
_DIGEST_PREFIX = "SHA-256:"


def approx_question_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct projects and raw values per question across all exports."""
    records = filter_not_null(
        Lake(spark, data_dir).read("response_records"), "question_id"
    )
    answers = records.withColumn("value", explode("response.value"))
    # Hash the values first because the HLL sketch ignores empty strings.
    value_hash = when(isnotnull("value"), xxhash64("value"))
    return answers.groupBy("question_id").agg(
        count("*").alias("n_items"),
        *(
            hll_sketch_estimate(hll_sketch_agg(column, _HLL_PRECISION)).alias(name)
            for name, column in (
                ("approx_projects", "project_id"),
                ("approx_values", value_hash),
            )
        ),
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of current numeric answers per question, without interpolation."""
    predicate = has_response_type(*NUMBER_TYPES) & isnotnull("question_id")
    answers = get_current_answers(
        Lake(spark, data_dir).read("response_records"), predicate
    )
    amount = col("amount").cast("double")
    probabilities = list(QUANTILES.values())
    return (
        with_numeric_value(answers)
        .groupBy("question_id")
        .agg(
            count("*").alias("n_values"),
            F.min(amount).alias("min_value"),
            F.max(amount).alias("max_value"),
            percentile_approx(amount, probabilities, _QUANTILE_ACCURACY).alias("found"),
        )
        .withColumns({name: get("found", i) for i, name in enumerate(QUANTILES)})
        .drop("found")
    )


def approx_frequent_answers(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.003
) -> DataFrame:
    """Find frequent values, such as placeholders and boilerplate, for each response type.

    A value is reported if its estimated count is at least ``min_share`` of the type's values.
    Values are trimmed and lowercased, and blank values are excluded.
    """
    if not _MIN_FREQUENT_SHARE <= min_share <= 1:
        raise ValueError(
            f"min_share must be between {_MIN_FREQUENT_SHARE} and 1, not {min_share}"
        )
    records = filter_not_null(
        ensure_parallelism(Lake(spark, data_dir).read("response_records")),
        "response_type",
    )
    texts = flatten(records).select(
        "response_type", json_as_text("value").alias("value")
    )
    is_long = octet_length("value") > _MAX_TRACKED_LENGTH
    digest = concat(lit(_DIGEST_PREFIX), sha2("value", 256))
    values = with_non_null_column(texts, "value", normalize_label("value")).withColumn(
        "item", when(is_long, digest).otherwise(col("value"))
    )
    frequent_items = materialize(
        _estimate_frequent_items(values, 2 * math.ceil(1 / min_share)).filter(
            col("approx_count") >= col("n_values") * min_share
        )
    )
    return _restore_long_values(frequent_items, values.filter(is_long))


def _estimate_frequent_items(values: DataFrame, top_k: int) -> DataFrame:
    """Estimate the ``top_k`` most frequent items for each response type.

    There are few response types and the sketches are large, so partial sketches are merged in two
    stages to avoid a single-task bottleneck per type.
    """
    merge_bucket = pmod(spark_partition_id(), lit(_MERGE_BUCKETS))
    return (
        values.groupBy("response_type", merge_bucket)
        .agg(
            expr(f"approx_top_k_accumulate(item, {_FREQUENT_COUNTERS})").alias(
                "sketch"
            ),
            count("*").alias("n_values"),
        )
        .groupBy("response_type")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_FREQUENT_COUNTERS})").alias("sketch"),
            F.sum("n_values").alias("n_values"),
        )
        .withColumn("top", expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select(
            "response_type", inline("top").alias("item", "approx_count"), "n_values"
        )
    )


def _restore_long_values(
    frequent_items: DataFrame, long_values: DataFrame
) -> DataFrame:
    """Resolve digests to their values, rescanning the answers only if a long value is frequent."""
    join_keys = ["response_type", "item"]
    digests = frequent_items.filter(col("item").startswith(_DIGEST_PREFIX)).select(
        *join_keys
    )
    if digests.isEmpty():
        return frequent_items.withColumnRenamed("item", "value")
    digest_lookup = skew_join(long_values, digests, join_keys, "left_semi").distinct()
    return frequent_items.join(digest_lookup, join_keys, "left").select(
        "response_type",
        coalesce("value", "item").alias("value"),
        "approx_count",
        "n_values",
    )
