"""Load one template's answers into a fund data model.

Tables are published in dependency order, so each references only earlier ones:

1. ``funds`` and ``assets``;
2. ``holdings``: a fund's holdings as reported in each questionnaire;
3. ``attributes``: the questions, as master data;
4. ``attribute_values``: typed answers, at fund or asset level.

Keys are derived from the data, so they are stable across loads. Funds are keyed by product,
attributes by question, and assets by a hash of their case-normalized name.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnull,
    lit,
    md5,
    struct,
    when,
)

from answerlake.functions.json_values import (
    AMOUNT_DECIMAL_TYPE,
    as_date,
    as_flag,
    as_number,
    get_field_text,
    normalize_label,
    json_as_text,
    parse_variant,
    trim_to_null,
)
from answerlake.model import EXPLAINED_TYPES, GRID_TYPES, NUMBER_TYPES
from answerlake.operators.answers import first_item_value, flatten, has_response_type
from answerlake.operators.funds import extract_holdings, get_latest_holdings_grids
from answerlake.operators.latest import (
    current_projects,
    get_current_responses,
    keep_last,
    last_non_null,
)
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.ordered import with_previous
from answerlake.operators.problems import (
    mark_problem,
    mark_missing_key,
    filter_valid_rows,
)
from answerlake.operators.projects import has_template
from answerlake.operators.questions import build_question_catalog
from answerlake.operators.responses import with_project_columns
from answerlake.operators.skew import skew_join, nullable_key_join
from answerlake.plans import defaults
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import Lake
from answerlake.sources.listings import current_products
from answerlake.storage import materialize

# This subsection repeats once per asset, and each repetition starts with the asset name question.
ASSET_SUBSECTION = "Asset detail"
ASSET_NAME_QUESTION = "Name of the asset"


@dataclass(frozen=True)
class FundModel:
    """The published tables of the fund data model."""

    funds: DataFrame
    assets: DataFrame
    holdings: DataFrame
    attributes: DataFrame
    attribute_values: DataFrame


def load_fund_asset_model(
    spark: SparkSession,
    data_dir: str,
    *,
    template: str | None = defaults.TEMPLATE,
    work_dir: str | None = None,
) -> DataFrame:
    """Load the completed questionnaires of one template into the fund data model.

    Returns the attribute values enriched with fund, asset and attribute names.
    """
    lake = Lake(spark, data_dir)
    projects = current_projects(lake.read("project_records")).filter(
        has_template(template)
    )
    model = load_fund_model(
        materialize(filter_not_null(projects, "completed_at").drop("custom_fields")),
        lake.read("response_records"),
        current_products(lake.read("product_listings")),
        Workspace(spark, work_dir),
    )
    # Most values are fund-level, so the asset_id join key is usually null.
    asset_names = model.assets.select("asset_id", "asset_name")
    values = nullable_key_join(model.attribute_values, asset_names, "asset_id")
    for dimension, join_key, name_column in (
        (model.funds, "fund_id", "fund_name"),
        (model.attributes, "attribute_id", "attribute_name"),
    ):
        values = skew_join(
            values, dimension.select(join_key, name_column), [join_key], "left"
        )
    name_columns = ("fund_name", "asset_name", "attribute_name")
    return values.select(*model.attribute_values.columns, *name_columns)


def load_fund_model(
    projects: DataFrame,
    response_records: DataFrame,
    products: DataFrame,
    workspace: Workspace,
) -> FundModel:
    """Publish the model for the given completed ``projects``.

    Projects without a fund, answers without a question, and asset-level answers without an asset
    name are quarantined.
    """
    project_columns = ["entity_id", "completed_at"]
    project_responses = with_project_columns(
        response_records, projects, project_columns, required=project_columns
    )
    responses = materialize(get_current_responses(project_responses))
    questions = materialize(build_question_catalog(responses))
    enriched_responses = _fill_question_metadata(responses, questions)
    grids = get_latest_holdings_grids(
        projects, enriched_responses.drop(*project_columns), per="project_id"
    )
    holdings = materialize(
        extract_holdings(grids).withColumn("asset_id", _asset_id("asset"))
    )
    records = materialize(_with_assets(enriched_responses))
    workspace.quarantine.add(mark_missing_key(projects, "entity_id"), records)
    valid_records = filter_valid_rows(records)
    return FundModel(
        funds=workspace.publish("funds", _build_funds(projects, products)),
        assets=workspace.publish("assets", _build_assets(holdings, valid_records)),
        holdings=workspace.publish("holdings", _build_holdings(holdings)),
        attributes=workspace.publish("attributes", _build_attributes(questions)),
        attribute_values=workspace.publish(
            "attribute_values", _build_attribute_values(valid_records)
        ),
    )


def _asset_id(name_column: str) -> Column:
    return md5(normalize_label(name_column))


def _fill_question_metadata(responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Fill null question text, subsection and response type from the question catalog.

    Otherwise an asset name record could be missed, and its answers assigned to the previous asset.
    """
    metadata_columns = ("text", "subsection_name", "response_type")
    question_defaults = questions.select(
        "question_id", struct(*metadata_columns).alias("usual")
    )
    fill_exprs = {
        col_name: coalesce(col_name, f"usual.{col_name}")
        for col_name in metadata_columns
    }
    return (
        skew_join(responses, question_defaults, ["question_id"], "left")
        .withColumns(fill_exprs)
        .drop("usual")
    )


def _with_assets(responses: DataFrame) -> DataFrame:
    """Forward-fill ``asset`` on asset-level records, and flag missing questions and asset names."""
    is_asset_level = equal_null("subsection_name", lit(ASSET_SUBSECTION))
    # Keep a blank name as an empty string so it still stops the previous asset's forward fill.
    asset_name = coalesce(json_as_text(first_item_value()), lit(""))
    asset_responses = responses.filter(is_asset_level).withColumn(
        "named", when(col("text").startswith(ASSET_NAME_QUESTION), asset_name)
    )
    # A record with a null sequence_id sorts after the record that precedes it in the export.
    with_sort_key = with_previous(
        asset_responses, ["project_id"], ["record_pos"], "sequence_id", "place"
    )
    with_sort_key = with_sort_key.withColumn("place", coalesce("sequence_id", "place"))
    with_asset = (
        with_previous(
            with_sort_key,
            ["project_id"],
            ["place", "record_pos"],
            "named",
            "named_before",
        )
        .withColumn("asset", trim_to_null(coalesce("named", "named_before")))
        .drop("place", "named", "named_before")
    )
    records = responses.filter(~is_asset_level).unionByName(
        with_asset, allowMissingColumns=True
    )
    records = mark_problem(
        records, isnull("question_id"), "missing_question", col("text")
    )
    records = mark_problem(
        records, is_asset_level & isnull("asset"), "unnamed_asset", col("text")
    )
    return records.withColumn("asset_id", _asset_id("asset"))


def _build_funds(projects: DataFrame, products: DataFrame) -> DataFrame:
    latest_projects = keep_last(
        filter_not_null(projects, "entity_id"), ["entity_id"], ["completed_at", "id"]
    )
    return latest_projects.join(products, "entity_id", "left").select(
        col("entity_id").alias("fund_id"),
        coalesce("name", "entity_name").alias("fund_name"),
        "firm_id",
        "asset_class",
        col("completed_at").alias("last_reported_at"),
    )


def _build_assets(holdings: DataFrame, records: DataFrame) -> DataFrame:
    asset_records = filter_not_null(records, "asset_id").select(
        "asset_id", "asset", "completed_at"
    )
    latest_value_exprs = (
        last_non_null(col_name, struct("completed_at", col_name)).alias(col_name)
        for col_name in ("asset", "sector", "region")
    )
    asset_references = holdings.unionByName(asset_records, allowMissingColumns=True)
    return (
        asset_references.groupBy("asset_id")
        .agg(*latest_value_exprs)
        .withColumnRenamed("asset", "asset_name")
    )


def _build_holdings(holdings: DataFrame) -> DataFrame:
    return holdings.select(
        col("entity_id").alias("fund_id"),
        "asset_id",
        "project_id",
        "row_pos",
        col("completed_at").alias("reported_at"),
        "amount",
        "stake",
    )


def _build_attributes(questions: DataFrame) -> DataFrame:
    level = when(col("subsection_name") == ASSET_SUBSECTION, "asset").otherwise("fund")
    return questions.select(
        col("question_id").alias("attribute_id"),
        col("text").alias("attribute_name"),
        level.alias("level"),
        "section_name",
        "subsection_name",
        "response_type",
    )


def _build_attribute_values(records: DataFrame) -> DataFrame:
    grid_data = when(has_response_type(*GRID_TYPES), col("table_data"))
    nested_answer = get_field_text(parse_variant("value"), "answer")
    answers = flatten(records).withColumns(
        {
            "value": coalesce(grid_data, json_as_text("value")),
            "answer": when(has_response_type(*EXPLAINED_TYPES), nested_answer),
        }
    )
    boolean_text = when(has_response_type("type_boolean"), col("value")).otherwise(
        col("answer")
    )
    return answers.select(
        col("entity_id").alias("fund_id"),
        "asset_id",
        col("question_id").alias("attribute_id"),
        "project_id",
        "record_pos",
        "item_pos",
        col("completed_at").alias("reported_at"),
        "value",
        when(has_response_type(*NUMBER_TYPES), as_number("value"))
        .cast(AMOUNT_DECIMAL_TYPE)
        .alias("value_number"),
        as_flag(boolean_text).alias("value_boolean"),
        when(has_response_type("type_date"), as_date("value")).alias("value_date"),
    )
