"""List firms, products and projects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from answerlake.functions.dates import DateRange, DateLike
from answerlake.functions.paths import RESPONSE_SUFFIX, extract_project_id
from answerlake.model import PROJECT_COLUMNS
from answerlake.operators.latest import current_projects
from answerlake.operators.projects import ProjectFilter, Statuses, has_template
from answerlake.plans import defaults
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import Lake
from answerlake.sources.listings import (
    FIRM_FIELDS,
    PRODUCT_FIELDS,
    current_firms,
    current_products,
    scan_listings,
)
from answerlake.sources.records import (
    LISTED_PROJECT_FIELDS,
    TIME,
    read_records,
    scan_records,
    with_further_fields,
)


def list_firms(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = tuple(FIRM_FIELDS),
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read all landed firm listings as one table, with the raw values of ``fields``."""
    listings = Lake(spark, data_dir).read("firm_listings")
    return Workspace(spark, work_dir, strict).quarantine.sift(
        scan_listings(listings, fields)
    )


def list_products(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = tuple(PRODUCT_FIELDS),
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read all landed product listings as one table, with the raw values of ``fields``."""
    listings = Lake(spark, data_dir).read("product_listings")
    return Workspace(spark, work_dir, strict).quarantine.sift(
        scan_listings(listings, fields)
    )


def list_projects(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike | None = defaults.START_DATE,
    end_date: DateLike | None = None,
    status: Statuses | None = "started,completed",
    date_type: str | None = "started_at",
    all_fields: bool = False,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List the projects in all extracted exports, filtered by date and status.

    Pass ``None`` to disable a filter. Projects listed more than once are not deduplicated.
    ``all_fields`` adds undeclared fields in the ``further_fields`` map column.
    """
    project_filter = ProjectFilter.of(start_date, end_date, status, date_type)
    lake = Lake(spark, data_dir)
    quarantine = Workspace(spark, work_dir, strict).quarantine
    fields = (
        with_further_fields(LISTED_PROJECT_FIELDS)
        if all_fields
        else LISTED_PROJECT_FIELDS
    )
    projects = quarantine.sift(scan_records(lake.project_lists(), fields))
    response_updates = None
    if project_filter.needs_responses:
        files = lake.files(RESPONSE_SUFFIX).withColumn(
            "project_id", extract_project_id(col("path"))
        )
        response_updates = read_records(files, {"updated_at": TIME})
    return project_filter.apply(projects, response_updates, within=["folder_id"]).drop(
        "path"
    )


def list_projects_by_template(
    spark: SparkSession,
    data_dir: str,
    *,
    template: str | None = defaults.TEMPLATE,
    start_date: DateLike | None = defaults.START_DATE,
    end_date: DateLike | None = defaults.END_DATE,
    status: Statuses | None = None,
    date_type: str | None = "completed_at",
) -> DataFrame:
    """List the current projects of one template, filtered by date and status.

    A ``template`` of ``None`` selects the projects without one. The current record is chosen
    before filtering, so an outdated state never matches.
    """
    project_filter = ProjectFilter.of(start_date, end_date, status, date_type)
    lake = Lake(spark, data_dir)
    projects = current_projects(lake.read("project_records")).filter(
        has_template(template)
    )
    responses = (
        lake.read("response_records") if project_filter.needs_responses else None
    )
    return project_filter.apply(projects, responses).select(
        *PROJECT_COLUMNS, "custom_fields", "export_id"
    )


def projects_updated_between(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike | None = defaults.START_DATE,
    end_date: DateLike | None = defaults.END_DATE,
) -> DataFrame:
    """List the current projects with a response updated within the date range, in any export."""
    project_filter = ProjectFilter.of(start_date, end_date, date_type="updated_at")
    lake = Lake(spark, data_dir)
    projects = current_projects(lake.read("project_records")).select(*PROJECT_COLUMNS)
    return project_filter.apply(projects, lake.read("response_records"))


def firm_coverage(
    spark: SparkSession, data_dir: str, *, as_of: DateLike | None = defaults.AS_OF
) -> DataFrame:
    """Count each firm's products that completed a questionnaire in the year up to ``as_of``.

    Projects are aggregated by product and products by firm before joining, so every join is
    one-to-one regardless of product or firm size.
    """
    in_last_year = DateRange.trailing(as_of).contains(col("completed_at"))
    lake = Lake(spark, data_dir)
    product_stats = (
        current_projects(lake.read("project_records"))
        .groupBy("entity_id")
        .agg(
            count("*").alias("n_projects"),
            bool_or(in_last_year).alias("is_covered"),
            F.max("completed_at").alias("last_completed_at"),
        )
    )
    firm_stats = (
        current_products(lake.read("product_listings"))
        .join(product_stats, "entity_id", "left")
        .groupBy("firm_id")
        .agg(
            count("*").alias("n_products"),
            F.sum("n_projects").alias("n_projects"),
            count_if("is_covered").alias("n_covered"),
            F.max("last_completed_at").alias("last_completed_at"),
        )
    )
    firms = current_firms(lake.read("firm_listings")).select("firm_id", "name")
    count_cols = ["n_products", "n_projects", "n_covered"]
    return firms.join(firm_stats, "firm_id", "left").fillna(0, count_cols)
