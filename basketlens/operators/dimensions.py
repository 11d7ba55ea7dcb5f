"""Product, household and campaign dimension lookups that avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.joins import salted_join, splittable_join
from basketlens.operators.keys import drop_null_keys, one_row_per_key
from basketlens.session import get_task_count_for_rows

PRODUCT_SALT_BUCKETS = 4


def deduplicate_dimension(
    dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Return one row per key with the ``attributes`` of its first row in sort order.

    Columns after the last requested attribute cannot affect the result, so they are pruned.
    """
    columns = [name for name in dimension.columns if name != key]
    sort_columns = columns[: max(map(columns.index, attributes)) + 1]
    return one_row_per_key(dimension.select(key, *sort_columns), key).select(
        key, *attributes
    )


def with_product_attributes(
    df: DataFrame, product: DataFrame, *attributes: str
) -> DataFrame:
    """Add product attributes by ``product_id``; unknown and null products get nulls."""
    return splittable_join(
        df, deduplicate_dimension(product, "product_id", *attributes), "product_id"
    )


def get_basket_items(
    lines: DataFrame, product: DataFrame, *attributes: str
) -> DataFrame:
    """Return the ``basket_id`` and product attributes of each line that belongs to a basket.

    The narrow rows of a popular product compress so well that Spark's size-based skew detection
    can miss them. The join is therefore always salted, and the number of tasks is derived from
    the line count.
    """
    basket_items = lines.select("basket_id", "product_id").dropna(subset="basket_id")
    product_attributes = deduplicate_dimension(product, "product_id", *attributes)
    task_count = get_task_count_for_rows(lines.sparkSession, lines.count())
    return salted_join(
        basket_items,
        product_attributes,
        "product_id",
        ways=PRODUCT_SALT_BUCKETS,
        tasks=task_count,
    )


def with_demographics(
    df: DataFrame, hh_demographic: DataFrame, *attributes: str
) -> DataFrame:
    """Add demographics by ``household_key``; unknown and null households get nulls."""
    households = deduplicate_dimension(hh_demographic, "household_key", *attributes)
    return splittable_join(df, households, "household_key")


def get_campaign_types(campaign_desc: DataFrame) -> DataFrame:
    """Return one row per campaign with its minimum non-null ``description``."""
    valid_campaigns = drop_null_keys(campaign_desc, "campaign")
    return valid_campaigns.groupBy("campaign").agg(
        F.min("description").alias("description")
    )
