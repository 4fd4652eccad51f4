"""Extract fund-reported holdings and time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from answerlake.functions.grids import is_valid_grid, extract_grid_rows
from answerlake.functions.json_values import (
    AMOUNT_DECIMAL_TYPE,
    NUMBER_DECIMAL_TYPE,
    as_date,
    as_list,
    as_number,
    bind,
    get_field_text,
    json_as_text,
    parse_variant,
    trim_to_null,
)
from answerlake.operators.answers import flatten, has_response_type
from answerlake.operators.latest import (
    get_current_answers,
    filter_to_latest_export,
    keep_last,
    last_non_null,
)
from answerlake.operators.nulls import with_non_null_column
from answerlake.operators.responses import with_project_columns
from answerlake.operators.typed import explode_series_answers

HOLDINGS_SUBSECTION = "Holdings"
NET_ASSET_VALUE = "Net asset value"

# Maps each holdings output column to its source grid header.
HOLDING_HEADERS = {
    "asset": "Asset",
    "sector": "Sector",
    "region": "Region",
    "amount": "Value",
    "stake": "Stake",
}

# One digit below the maximum decimal precision, so addition does not reduce the scale.
_RUNNING_TOTAL_TYPE = "decimal(37,10)"
_GRID_ORDER = ("completed_at", "project_id", "record_pos", "item_pos")
_STATEMENT_ORDER = ("updated_at", "project_id", "record_pos", "item_pos", "point_pos")


def get_holdings_answers(response_records: DataFrame) -> DataFrame:
    """Return the current holdings answers, without deduplicating redelivered records."""
    records = filter_to_latest_export(response_records)
    return flatten(records.filter(col("subsection_name") == HOLDINGS_SUBSECTION))


def get_latest_holdings_grids(
    projects: DataFrame, response_records: DataFrame, per: str = "entity_id"
) -> DataFrame:
    """Return the latest valid holdings grid across each fund's completed questionnaires.

    With ``per="project_id"``, return the latest grid per questionnaire instead. Grids are only
    validated here, so only the selected ones need to be decoded.
    """
    columns = ["entity_id", "completed_at"]
    answers = with_project_columns(
        get_holdings_answers(response_records), projects, columns, required=columns
    )
    valid_grids = answers.filter(is_valid_grid(col("table_data")))
    return keep_last(valid_grids, [per], _GRID_ORDER).select(
        *columns, "project_id", "table_data"
    )


def extract_holdings(grids: DataFrame) -> DataFrame:
    """Decode the output of :func:`get_latest_holdings_grids` into one row per holding.

    A holding is a list row with a non-blank asset.
    """
    grid_rows = grids.select(
        "*", inline(extract_grid_rows(col("table_data"), HOLDING_HEADERS))
    )
    return grid_rows.filter(col("is_list") & isnotnull(trim_to_null("asset"))).select(
        "entity_id",
        "row_pos",
        "project_id",
        "completed_at",
        *(trim_to_null(name).alias(name) for name in ("asset", "sector", "region")),
        *(
            as_number(name).cast(AMOUNT_DECIMAL_TYPE).alias(name)
            for name in ("amount", "stake")
        ),
    )


def merge_reported_series(
    projects: DataFrame, response_records: DataFrame, response_type: str
) -> DataFrame:
    """Merge the overlapping series of each fund into one row per ``entity_id`` and ``period``.

    ``amount`` and ``project_id`` come from the latest value reported for the period.
    ``n_statements`` counts all reported values, and ``restated`` is true if they differ.
    """
    answers = get_current_answers(response_records, has_response_type(response_type))
    fund_answers = with_project_columns(
        answers, projects, ["entity_id"], required=["entity_id"]
    )
    points = with_non_null_column(
        explode_series_answers(fund_answers), "point", _valid_series_point()
    )
    amount = col("point.amount")
    return (
        points.groupBy("entity_id", col("point.period").alias("period"))
        .agg(
            F.max(struct(*_STATEMENT_ORDER, amount)).alias("last"),
            count("*").alias("n_statements"),
            (F.min(amount) < F.max(amount)).alias("restated"),
        )
        .select(
            "entity_id",
            "period",
            "last.amount",
            "last.project_id",
            "n_statements",
            "restated",
        )
    )


def get_reported_fund_sizes(response_records: DataFrame) -> DataFrame:
    """Return the last reported value of three fund size metrics for each questionnaire.

    The metrics are the net asset value ``nav``, the ``holdings_total`` of a valid holdings grid,
    and the assets under management ``aum`` for the latest ``aum_period``.
    """
    table_data = col("table_data")
    metrics = {
        "nav": (
            col("text").startswith(NET_ASSET_VALUE),
            bind(json_as_text("value"), as_number),
        ),
        "holdings": (
            col("subsection_name") == HOLDINGS_SUBSECTION,
            _holdings_total(table_data),
        ),
        "aum": (has_response_type("type_aumtable"), _latest_point()),
    }
    has_metric = greatest(*(condition for condition, _ in metrics.values()))
    answers = flatten(
        filter_to_latest_export(response_records).filter(has_metric)
    ).withColumns(
        {name: when(condition, value) for name, (condition, value) in metrics.items()}
    )
    sort_key = struct("record_pos", "item_pos")
    agg_exprs = (last_non_null(name, sort_key).alias(name) for name in metrics)
    latest_metrics = answers.groupBy("project_id").agg(*agg_exprs)
    return latest_metrics.select(
        "project_id",
        "nav",
        col("holdings.total").alias("holdings_total"),
        col("aum.amount").alias("aum"),
        col("aum.period").alias("aum_period"),
    )


def _holdings_total(table_data: Column) -> Column:
    """Sum a valid grid's holdings into a struct whose ``total`` is null if no value is numeric."""

    def add_amount(acc: Column, row: Column) -> Column:
        amount = when(row["is_list"], as_number(row["amount"]))
        return coalesce(acc + amount, acc, amount).cast(_RUNNING_TOTAL_TYPE)

    grid_rows = extract_grid_rows(table_data, {"amount": HOLDING_HEADERS["amount"]})
    initial_value = lit(None).cast(_RUNNING_TOTAL_TYPE)
    return aggregate(
        grid_rows, initial_value, add_amount, lambda total: struct(total.alias("total"))
    )


def _latest_point() -> Column:
    def parse_point(point: Column, position: Column) -> Column:
        period = as_date(get_field_text(point, "period")).alias("period")
        amount = as_number(get_field_text(point, "amount")).alias("amount")
        return struct(period, position.alias("position"), amount)

    points = transform(as_list(parse_variant("value")), parse_point)
    return array_max(
        F.filter(
            points, lambda point: point.period.isNotNull() & point.amount.isNotNull()
        )
    )


def _valid_series_point() -> Column:
    is_complete = isnotnull("period") & isnotnull("amount")
    return when(
        is_complete,
        struct("period", col("amount").cast(NUMBER_DECIMAL_TYPE).alias("amount")),
    )
