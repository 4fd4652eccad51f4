"""Sessionize edit timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    make_dt_interval,
)


def editing_sessions(edit_times: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate distinct ``project_id`` and ``updated_at`` rows into one row per session.

    An inactivity gap of more than ``gap_minutes`` starts a new session. Timestamps are
    pre-aggregated into fixed buckets of that length, which cannot contain such a gap. The window
    then processes one row per bucket, so its size is bounded by the time span, not the edit count.
    """
    if gap_minutes < 1:
        raise ValueError(f"gap_minutes must be at least 1, not {gap_minutes}")
    # Unlike timestamp_diff, subtracting timestamp_ntz values ignores DST in the session time zone.
    since_epoch = col("updated_at") - lit("1970-01-01").cast("timestamp_ntz")
    bucket = floor(since_epoch.cast("decimal(20,6)") / (60 * gap_minutes))
    buckets = edit_times.groupBy("project_id", bucket.alias("slot")).agg(
        F.min("updated_at").alias("first"),
        F.max("updated_at").alias("last"),
        count("*").alias("n_times"),
    )
    project_window = Window.partitionBy("project_id").orderBy("slot")
    gap = col("first") - lag("last").over(project_window)
    return (
        buckets.withColumn("is_start", gap > make_dt_interval(mins=lit(gap_minutes)))
        .withColumn("session", count_if("is_start").over(project_window))
        .groupBy("project_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("n_times").alias("n_edit_times"),
        )
        .drop("session")
    )
