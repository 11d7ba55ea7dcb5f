"""Streaming campaign attribution for running promotions. The three campaign tables are static."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, explode, isnotnull, try_divide

from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.money import to_dollars, sum_cents
from basketlens.operators.attribution import Offers, matched_campaigns, split_by_coupon
from basketlens.operators.baskets import filter_basket_lines
from basketlens.operators.campaigns import count_targeted_households
from basketlens.operators.intervals import day_bounds_aggs
from basketlens.sources.storage import create_work_folder
from basketlens.sources.tables import Source, open_tables
from basketlens.streaming.runner import keep_current, open_stream, run

LINE_COLUMNS = [
    "household_key",
    "basket_id",
    "day",
    "product_id",
    "sales_value",
    "coupon_disc",
]

# Stateful streams run without adaptive query execution, so skewed keys are salted explicitly.
KEY_SALT_BUCKETS = 8


def _read_lines_and_offers(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, Offers]:
    lines = open_stream(spark, source, "transaction_data").select(*LINE_COLUMNS)
    return lines, Offers.from_tables(open_tables(spark, source)).stored()


def stream_attribute_lines(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Attribute each incoming coupon line to a campaign and append it to the output table.

    The stream is stateless, and the file sink's commit log guarantees exactly-once output.
    """
    root = root or create_work_folder(spark, "attributed-stream")
    lines, offers = _read_lines_and_offers(spark, source)
    attributed = offers.attribute(lines.filter(is_coupon_line()))
    table_path = f"{root}/table"
    run(
        spark,
        attributed.writeStream.format("parquet").option("path", table_path),
        root,
        every,
    )
    return spark.read.schema(attributed.schema).parquet(table_path)


def stream_basket_flags(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    every: str | None = None,
    key_parts: int = KEY_SALT_BUCKETS,
) -> DataFrame:
    """Upsert sales and flags per basket; a late line updates its basket's row.

    Household and product join keys are salted into ``key_parts`` buckets to mitigate skew.
    """
    lines, offers = _read_lines_and_offers(spark, source)
    with_coupon, without_coupon = split_by_coupon(filter_basket_lines(lines))
    baskets = (
        offers.salted(key_parts)
        .attribute(with_coupon)
        .unionByName(without_coupon, allowMissingColumns=True)
        .groupBy("basket_id")
        .agg(
            count("*").alias("line_count"),
            to_dollars(sum_cents()).alias("sales"),
            bool_or(is_coupon_line()).alias("basket_with_disc"),
            bool_or(isnotnull("campaign")).alias("basket_with_camp"),
        )
    )
    return keep_current(
        baskets, ["basket_id"], root or create_work_folder(spark, "baskets"), every
    )


def stream_campaign_responders(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    every: str | None = None,
    key_parts: int = KEY_SALT_BUCKETS,
) -> DataFrame:
    """Maintain an exact running count of distinct responding households per campaign.

    Streams do not support distinct counts, and a set of households per campaign would be one huge
    state row. Instead, responses are deduplicated by campaign and household and then counted.
    Household and product join keys are salted into ``key_parts`` buckets to mitigate skew.
    """
    lines, offers = _read_lines_and_offers(spark, source)
    matches = (
        offers.salted(key_parts)
        .match(lines.filter(is_coupon_line()))
        .select(explode(matched_campaigns()).alias("campaign"), "household_key", "day")
    )
    first_responses = matches.select("campaign", "household_key").dropDuplicates()
    counts = (
        matches.select("campaign", "day")
        .unionByName(first_responses, allowMissingColumns=True)
        .groupBy("campaign")
        .agg(
            count("household_key").alias("responders"),
            count("day").alias("matched_lines"),
            *day_bounds_aggs(),
        )
    )
    stored_counts = keep_current(
        counts, ["campaign"], root or create_work_folder(spark, "responders"), every
    )
    audience_sizes = count_targeted_households(
        open_tables(spark, source)["campaign_table"]
    )
    response_rate = try_divide("responders", "targeted").alias("response_rate")
    return stored_counts.join(audience_sizes, "campaign", "left").select(
        *stored_counts.columns, response_rate
    )
