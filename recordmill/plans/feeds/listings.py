"""Clean and publish home listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordmill.functions.cleaning import nullify_negative, recode, strip_decimal_suffix
from recordmill.functions.parsing import build_column_parsers
from recordmill.operators.frames import with_columns_once
from recordmill.sources.landed import LandedFiles, open_landed
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

COLUMN_TYPES = {
    "id": "string",
    "property_id": "bigint",
    "property_type": "string",
    "status": "string",
    "current_price": "double",
    "list_price": "double",
    "close_price": "double",
    "bedrooms": "double",
    "bathrooms": "double",
    "square_feet": "double",
    "city": "string",
    "state": "string",
    "zipcode": "string",
    "list_date": "date",
    "close_date": "date",
    "days_on_market": "double",
    "latitude": "double",
    "longitude": "double",
    "is_public_record": "boolean",
}
NON_NEGATIVE_COLUMNS = (
    "current_price",
    "list_price",
    "close_price",
    "bedrooms",
    "square_feet",
    "days_on_market",
)

# Maps property type variants to their canonical values.
PROPERTY_TYPES = {
    "Multi-Family": "Multi Family",
    "Multi family": "Multi Family",
    "Multi Family,Townhouse": "Multi Family",
    "Co-Op": "Co-op",
    "Mobile": "Mobile/Manufactured",
    "Rentals": "Rental",
    "Commercial": "Non-Residential",
    "Condo|Co-op": "Condop",
}

LISTINGS = Table(
    "home_listings", "Homes for sale, typed and with unified property types."
)


def clean_listings(files: LandedFiles) -> DataFrame:
    """Parse listings into typed columns, normalize property types and drop rows without a valid `property_id`.

    Negative amounts are sentinels for unknown values and become null. A bedroom count of 1.5 is recoded to 1.
    """
    records = files.records(list(COLUMN_TYPES))
    recoded_columns = {
        "bedrooms": recode("bedrooms", {1.5: 1.0}),
        "property_type": recode("property_type", PROPERTY_TYPES),
    }
    return (
        with_columns_once(
            records.withColumn("property_id", strip_decimal_suffix("property_id")),
            **build_column_parsers(COLUMN_TYPES),
        )
        .dropna(subset="property_id")
        .withColumns({name: nullify_negative(name) for name in NON_NEGATIVE_COLUMNS})
        .withColumns(recoded_columns)
    )


def listings_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse and clean home listings, normalize their property types and publish them."""
    listings = clean_listings(open_landed(spark, data_dir, "listings"))
    return (warehouse or Warehouse.scratch(spark)).replace(LISTINGS, listings)
