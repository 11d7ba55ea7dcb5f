"""The dashboards' reports, made from the published model alone.

The fact already holds each line's campaign and basket flags, so nothing is matched again and no
coupon, stage or source table is read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, struct

from basketlens.analytics.attribution import attribution_coverage
from basketlens.analytics.campaigns import campaign_performance, campaign_top_products
from basketlens.analytics.redemptions import derived_redemptions
from basketlens.frames import create_local_df
from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.money import to_dollars, sum_cents
from basketlens.operators.attribution import Matches
from basketlens.operators.baskets import BASKET_FLAG_COLUMNS, filter_basket_lines
from basketlens.operators.campaigns import count_targeted_households
from basketlens.plans.publishing import (
    MODEL_SCHEMA,
    PublishRun,
    declare_model,
    open_model,
)
from basketlens.schemas import TEXT, build_schema
from basketlens.session import run_concurrently
from basketlens.sources.storage import materialize, replacing, create_work_folder
from basketlens.sources.tables import ModelTables, Source


def write_model_reports(
    spark: SparkSession, model_root: str, folder: str
) -> dict[str, DataFrame]:
    """Write the campaign and coupon reports of a model as Parquet tables under ``folder``.

    A model with any day that was published with one row per match is refused, since its sales
    would count twice. The fact is read twice: once for its coupon lines and once for its baskets.
    """
    model = open_model(spark, model_root)
    coupons = ModelTables(
        model, materialize(model.fact.filter(is_coupon_line()), "coupon-lines")
    )
    jobs = [
        campaign_performance,
        derived_redemptions,
        campaign_top_products,
        attribution_coverage,
    ]
    reports = {job.__name__: job(spark, coupons) for job in jobs}
    reports |= {
        "baskets_by_flags": _summarize_baskets_by_flags(model.fact),
        "overview": _build_overview(coupons),
    }

    def write(name: str) -> DataFrame:
        with replacing(spark, f"{folder}/{name}") as incoming:
            reports[name].write.parquet(incoming)
        return spark.read.schema(reports[name].schema).parquet(f"{folder}/{name}")

    return dict(zip(reports, run_concurrently(spark, write, reports)))


def reports_from_model(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    schema_name: str = MODEL_SCHEMA,
) -> DataFrame:
    """Publish ``source`` to ``prod`` under ``root``, and write the model's ``reports`` beside it.

    Returns the overview: each campaign's reach, lines, sales and best product, and a last row
    without a campaign for the coupon lines that have none.
    """
    root = root or create_work_folder(spark, "dashboards")
    PublishRun(spark, source, f"{root}/prod", matches=Matches.ONE).run()
    declare_model(spark, f"{root}/prod", schema_name)
    return write_model_reports(spark, f"{root}/prod", f"{root}/reports")["overview"]


def _summarize_baskets_by_flags(fact: DataFrame) -> DataFrame:
    """A basket whose days were published by different runs has a flag if any of its lines has."""
    flags = (bool_or(flag).alias(flag) for flag in BASKET_FLAG_COLUMNS)
    baskets = (
        filter_basket_lines(fact)
        .groupBy("basket_id")
        .agg(sum_cents().alias("sales"), *flags)
    )
    return (
        baskets.groupBy(*BASKET_FLAG_COLUMNS)
        .agg(count("*").alias("baskets"), to_dollars(F.sum("sales")).alias("sales"))
        .withColumn("avg_basket_value", col("sales") / col("baskets"))
    )


def _build_overview(coupons: ModelTables) -> DataFrame:
    lines = coupons.fact
    totals = lines.groupBy("campaign").agg(
        count("*").alias("line_count"),
        count_distinct("household_key").alias("households"),
        count_distinct("household_key", "day").alias("redemptions"),
        to_dollars(sum_cents()).alias("sales"),
    )
    leaders = (
        lines.dropna(subset="product_id")
        .groupBy("campaign", "product_id")
        .agg((-sum_cents()).alias("rank"))
        .groupBy("campaign")
        .agg(F.min(struct("rank", "product_id"))["product_id"].alias("top_product"))
    )
    no_campaign = create_local_df(
        lines.sparkSession, [(None,)], build_schema(campaign=TEXT)
    )
    overview = coupons["campaign_desc"].select("campaign").union(no_campaign)
    for figures in (
        count_targeted_households(coupons["campaign_table"]),
        totals,
        leaders,
    ):
        same = col("campaign").eqNullSafe(col("of"))
        overview = overview.join(
            figures.withColumnRenamed("campaign", "of"), same, "left"
        )
        overview = overview.drop("of")
    return overview.fillna(0)
