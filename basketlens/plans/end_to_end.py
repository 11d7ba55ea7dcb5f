"""End-to-end pipeline from downloaded files to the registered model tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from basketlens.functions.days import DayRange
from basketlens.functions.money import to_dollars, sum_cents
from basketlens.plans.landing import land_files
from basketlens.plans.publishing import MODEL_SCHEMA, PublishRun, declare_model
from basketlens.plans.staging import STAGE_SCHEMA, declare_stage, read_stage
from basketlens.sources.storage import create_work_folder
from basketlens.sources.tables import Source, open_tables


def files_to_model(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    days: DayRange | None = None,
    stage_schema: str = STAGE_SCHEMA,
    model_schema: str = MODEL_SCHEMA,
) -> DataFrame:
    """Land, register, clean, enrich and publish, using ``stage`` and ``prod`` zones in ``root``.

    Every line in ``days`` (all days by default) is published once. Returns the stored fact table's
    line count and sales per day and campaign, as control totals.
    """
    root = root or create_work_folder(spark, "lake")
    land_files(open_tables(spark, source)["source_files"], f"{root}/stage")
    declare_stage(spark, f"{root}/stage", stage_schema)
    PublishRun(spark, read_stage(spark, f"{root}/stage"), f"{root}/prod", days).run()
    fact = declare_model(spark, f"{root}/prod", model_schema)["transaction_data"]
    return fact.groupBy("day", "campaign").agg(
        count("*").alias("line_count"), to_dollars(sum_cents()).alias("sales")
    )
