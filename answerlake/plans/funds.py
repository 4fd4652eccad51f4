"""Reports on fund holdings and performance."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    lower,
    max_by,
    product,
    stddev_samp,
    try_divide,
    when,
)

from answerlake.functions.grids import extract_grid_rows
from answerlake.functions.json_values import AMOUNT_DECIMAL_TYPE, normalize_label
from answerlake.operators.funds import (
    HOLDING_HEADERS,
    get_holdings_answers,
    extract_holdings,
    get_latest_holdings_grids,
    merge_reported_series,
    get_reported_fund_sizes,
)
from answerlake.operators.groups import group_by_shared_key
from answerlake.operators.latest import current_projects
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.ordered import with_previous
from answerlake.operators.responses import with_project_columns
from answerlake.operators.skew import skew_join
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import Lake
from answerlake.storage import materialize


def fund_holdings(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Publish each fund's holdings from its latest completed questionnaire that reports them."""
    holdings = extract_holdings(
        get_latest_holdings_grids(*_read_projects_and_responses(spark, data_dir))
    )
    return Workspace(spark, work_dir).publish("fund_holdings", holdings)


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the funds' latest holdings by sector and region; null marks a subtotal."""
    dimensions = {
        name: coalesce(lower(name), lit("unknown")) for name in ("sector", "region")
    }
    return (
        extract_holdings(
            get_latest_holdings_grids(*_read_projects_and_responses(spark, data_dir))
        )
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            count("*").alias("n_holdings"),
            count_distinct("entity_id").alias("n_funds"),
            F.sum("amount").alias("total_value"),
        )
    )


def fund_size_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fund sizes reported in each completed questionnaire.

    A questionnaire is included if it has at least two of net asset value, total holdings and assets
    under management. ``gap_share`` is their range divided by the largest absolute value.
    """
    projects, responses = _read_projects_and_responses(spark, data_dir)
    size_cols = ["nav", "holdings_total", "aum"]
    gap = (greatest(*size_cols) - least(*size_cols)).cast("double")
    fund_sizes = get_reported_fund_sizes(responses).dropna(thresh=2, subset=size_cols)
    return with_project_columns(
        fund_sizes, projects, ["entity_id"], required=["completed_at"]
    ).select(
        col("project_id").alias("id"),
        "entity_id",
        *(col(name).cast(AMOUNT_DECIMAL_TYPE) for name in size_cols),
        "aum_period",
        try_divide(gap, greatest(*map(F.abs, size_cols)).cast("double")).alias(
            "gap_share"
        ),
    )


def holding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assets each fund 'acquired', 'disposed' of or 'revalued' in consecutive reports.

    A report is a completed questionnaire with a valid holdings grid, even an empty one. Assets are
    matched by case-insensitive name, and the values of duplicates within a report are summed.
    """
    grids = materialize(
        get_latest_holdings_grids(
            *_read_projects_and_responses(spark, data_dir), "project_id"
        )
    )
    order_cols = ["completed_at", "project_id"]
    reports = with_previous(
        grids.select("entity_id", *order_cols),
        ["entity_id"],
        order_cols,
        "project_id",
        "previous_id",
    )
    # Explode each report pair into one row per side, so the holdings are decoded only once.
    report_sides = filter_not_null(reports, "previous_id").withColumn(
        "side", explode(array("previous_id", "project_id"))
    )
    holdings = extract_holdings(grids).select(
        col("project_id").alias("side"), lower("asset").alias("asset"), "amount"
    )
    is_current = col("side") == col("project_id")
    old_amount, new_amount = (
        F.sum(when(side, col("amount"))) for side in (~is_current, is_current)
    )
    change_type = (
        when(bool_and(is_current), "acquired")
        .when(bool_and(~is_current), "disposed")
        .when(old_amount != new_amount, "revalued")
    )
    return (
        holdings.join(report_sides, "side")
        .groupBy("project_id", "asset", "previous_id", "entity_id", "completed_at")
        .agg(
            change_type.alias("change"),
            old_amount.alias("old_amount"),
            new_amount.alias("new_amount"),
        )
        .filter(isnotnull("change"))
    )


def shared_holding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group funds into connected components, linked directly or transitively by shared assets."""
    projects, response_records = _read_projects_and_responses(spark, data_dir)
    grids = with_project_columns(
        get_holdings_answers(response_records),
        projects,
        ["entity_id"],
        required=["entity_id"],
    )
    rows = inline(
        extract_grid_rows(col("table_data"), {"asset": HOLDING_HEADERS["asset"]})
    )
    asset_rows = (
        grids.select("entity_id", rows)
        .filter("is_list")
        .withColumn("asset", normalize_label("asset"))
    )
    fund_assets = materialize(
        filter_not_null(asset_rows, "asset").select("entity_id", "asset").distinct()
    )
    groups = group_by_shared_key(fund_assets, "entity_id", "asset")
    group_sizes = groups.groupBy("group_id").agg(count("*").alias("n_entities"))
    funds = (
        fund_assets.groupBy("entity_id")
        .agg(count("*").alias("n_assets"))
        .join(groups, "entity_id")
    )
    return skew_join(funds, group_sizes, ["group_id"])


def aum_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each fund's overlapping tables of assets under management into one time series.

    ``restated`` flags periods with conflicting reported values, and ``change`` is the difference
    from the previous available period.
    """
    history = merge_reported_series(
        *_read_projects_and_responses(spark, data_dir), "type_aumtable"
    )
    amount = col("amount")
    change = amount - lag(amount).over(_fund_period_window())
    return history.withColumns(
        {
            "amount": amount.cast(AMOUNT_DECIMAL_TYPE),
            "change": change.cast(AMOUNT_DECIMAL_TYPE),
        }
    )


def track_record_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's compound growth, maximum drawdown and volatility from its returns.

    ``growth`` is the final value of one unit invested. ``worst_ratio`` is the minimum ratio of the
    cumulative value to its running peak, so 1 means no drawdown.
    """
    history = merge_reported_series(
        *_read_projects_and_responses(spark, data_dir), "type_returntable"
    )
    cumulative_window = _fund_period_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return_pct = col("amount").cast("double")
    initial_level = lit(1.0)
    return (
        history.withColumn(
            "level", product(1 + return_pct / 100).over(cumulative_window)
        )
        .withColumn(
            "peak", greatest(F.max("level").over(cumulative_window), initial_level)
        )
        .groupBy("entity_id")
        .agg(
            count("*").alias("n_periods"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            max_by("level", "period").alias("growth"),
            F.min(col("level") / col("peak")).alias("worst_ratio"),
            stddev_samp(return_pct).alias("volatility"),
        )
    )


def _read_projects_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lake = Lake(spark, data_dir)
    return current_projects(lake.read("project_records")), lake.read("response_records")


def _fund_period_window() -> WindowSpec:
    # A history has at most one row per fund and day, so the date range bounds the partition size.
    return Window.partitionBy("entity_id").orderBy("period")
