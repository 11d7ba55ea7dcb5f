"""Schemas and key constraints for the retail tables.

Identifiers are strings with binary comparison. Dates are day numbers rather than calendar dates.
Amounts are in dollars, and discounts are normally negative. Keys are not enforced upstream, so any
input column may be null and any row may be duplicated.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by ``columns`` as nullable fields."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


LINES_SCHEMA = build_schema(
    household_key=TEXT,
    basket_id=TEXT,
    day=INT,
    product_id=TEXT,
    quantity=INT,
    sales_value=DOUBLE,
    store_id=TEXT,
    retail_disc=DOUBLE,
    trans_time=INT,
    week_no=INT,
    coupon_disc=DOUBLE,
    coupon_match_disc=DOUBLE,
)

FACT_SCHEMA = build_schema(
    *LINES_SCHEMA, campaign=TEXT, basket_with_disc=BOOLEAN, basket_with_camp=BOOLEAN
)

# The seven source datasets provided by the retailer.
DATASET_SCHEMAS = {
    "transaction_data": LINES_SCHEMA,
    "campaign_desc": build_schema(
        description=TEXT, campaign=TEXT, start_day=INT, end_day=INT
    ),
    "campaign_table": build_schema(description=TEXT, household_key=TEXT, campaign=TEXT),
    "coupon": build_schema(coupon_upc=TEXT, product_id=TEXT, campaign=TEXT),
    "coupon_redempt": build_schema(
        household_key=TEXT, day=INT, coupon_upc=TEXT, campaign=TEXT
    ),
    "hh_demographic": build_schema(
        age_desc=TEXT,
        marital_status_code=TEXT,
        income_desc=TEXT,
        homeowner_desc=TEXT,
        hh_comp_desc=TEXT,
        household_size_desc=TEXT,
        kid_category_desc=TEXT,
        household_key=TEXT,
    ),
    "product": build_schema(
        product_id=TEXT,
        manufacturer=TEXT,
        department=TEXT,
        brand=TEXT,
        commodity_desc=TEXT,
        sub_commodity_desc=TEXT,
        curr_size_of_product=TEXT,
    ),
}

# Ingestion formats for those datasets: downloads, unvalidated files, reloads and a streaming feed.
DELIVERY_SCHEMAS = {
    "source_files": build_schema(
        file_id=BIGINT,
        export_id=BIGINT,
        dataset=TEXT,
        file_path=TEXT,
        file_bytes=BinaryType(),
    ),
    "stage_files": build_schema(file_id=BIGINT, file_path=TEXT, file_text=TEXT),
    "refresh_batches": build_schema(
        batch_id=BIGINT, received_at=TimestampNTZType(), start_day=INT, end_day=INT
    ),
    "refresh_lines": build_schema(StructField("batch_id", BIGINT), *LINES_SCHEMA),
    "transaction_feed": build_schema(
        StructField("received_at", TimestampNTZType()), *LINES_SCHEMA
    ),
}

SCHEMAS = DATASET_SCHEMAS | DELIVERY_SCHEMAS


@dataclass(frozen=True)
class KeyRule:
    """A not-null and optional uniqueness constraint on a column of the published model."""

    column: str
    unique: bool = False


DIMENSION_RULES = {
    "campaign_desc": KeyRule("campaign", unique=True),
    "campaign_table": KeyRule("campaign"),
    "hh_demographic": KeyRule("household_key", unique=True),
    "product": KeyRule("product_id", unique=True),
}

KEY_RULES = {"transaction_data": KeyRule("day")} | DIMENSION_RULES
