"""Parse API responses from the service's firm and product listing endpoints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from answerlake.operators.latest import keep_last
from answerlake.operators.nulls import filter_not_null
from answerlake.sources.records import ID, TEXT, Fields, read_records, scan_records

FIRM_FIELDS = {"id": ID, "name": TEXT, "region": TEXT}
PRODUCT_FIELDS = {"id": ID, "name": TEXT, "firm_id": ID, "asset_class": TEXT}


def scan_listings(listings: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each record's ``fields`` as strings, plus a flagged row per unreadable response."""
    api_responses = listings.withColumnRenamed("body", "content")
    records = scan_records(api_responses, dict.fromkeys(fields, TEXT))
    return records.select(
        "listing_id", "record_pos", "fetched_at", *fields, "problem", "evidence"
    )


def current_firms(listings: DataFrame) -> DataFrame:
    """Return the latest record for each firm: ``firm_id``, ``name`` and ``region``."""
    return _latest_listing_records(listings, FIRM_FIELDS).withColumnRenamed(
        "id", "firm_id"
    )


def current_products(listings: DataFrame) -> DataFrame:
    """Return the latest record for each product: ``entity_id``, name, firm and asset class."""
    return _latest_listing_records(listings, PRODUCT_FIELDS).withColumnRenamed(
        "id", "entity_id"
    )


def _latest_listing_records(listings: DataFrame, fields: Fields) -> DataFrame:
    records = read_records(listings.withColumnRenamed("body", "content"), fields)
    return keep_last(
        filter_not_null(records, "id"), ["id"], ["listing_id", "record_pos"]
    ).select(*fields)
