"""Incremental updates to the published model: nightly deliveries and per-day corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from basketlens.frames import collect_bounded, create_local_df
from basketlens.functions.days import MAX_DAYS, DayRange, DaySet
from basketlens.functions.money import to_dollars, sum_cents
from basketlens.operators.attribution import Matches
from basketlens.operators.reloads import (
    get_latest_batch_per_day,
    filter_latest_batch_rows,
)
from basketlens.plans.publishing import MODEL_SCHEMA, PublishRun, declare_model
from basketlens.plans.staging import (
    STAGE_SCHEMA,
    declare_stage,
    read_stage,
    stage_delivery,
)
from basketlens.sources.range_folders import select_days
from basketlens.sources.storage import materialize, read_metadata, write_metadata
from basketlens.sources.tables import Source, PartitionedTables, open_tables

LOOKUP_TABLES = [
    "campaign_desc",
    "campaign_table",
    "coupon",
    "hh_demographic",
    "product",
]


def publish_delivery(
    spark: SparkSession,
    source: Source,
    delivery: str,
    stage_root: str,
    model_root: str,
    stage_schema: str = STAGE_SCHEMA,
    model_schema: str = MODEL_SCHEMA,
) -> DataFrame:
    """Run the nightly load: stage the purchase lines in ``source`` and republish affected days.

    Those days are rebuilt, one row per line, from all data staged for them so far; other period
    partitions are not scanned. The lines are staged under the name ``delivery``, so a rerun, even
    after an interruption, overwrites them instead of creating duplicates.

    Returns ``new_lines`` and the updated fact table totals for each delivered day. Lines with a
    null day are staged but not published, and are reported in the null-day row.
    """
    tables = open_tables(spark, source)
    staged_lines = stage_delivery(tables["transaction_data"], stage_root, delivery)
    declare_stage(spark, stage_root, stage_schema)
    daily_counts = staged_lines.groupBy("day").agg(count("*").alias("new_lines"))
    daily_count_rows = collect_bounded(daily_counts, MAX_DAYS, "days in one delivery")

    # Also republish days from earlier versions of this delivery, since this one may remove them.
    metadata_path = f"{stage_root}/reports/deliveries/{delivery}.json"
    affected_days = {
        *(day for day, _ in daily_count_rows),
        *(read_metadata(spark, metadata_path) or []),
    } - {None}
    write_metadata(spark, metadata_path, sorted(affected_days))
    days = DaySet.of(affected_days) if affected_days else None
    lines = read_stage(spark, stage_root)["transaction_data"] if days else staged_lines
    input_tables = PartitionedTables(
        {name: tables[name] for name in LOOKUP_TABLES}, transaction_data=lines
    )
    PublishRun(spark, input_tables, model_root, days, Matches.ONE).run()

    fact = declare_model(spark, model_root, model_schema)["transaction_data"]
    totals = (
        (select_days(fact, days) if days else fact.limit(0))
        .groupBy("day")
        .agg(
            count("*").alias("line_count"),
            count("campaign").alias("matched_lines"),
            to_dollars(sum_cents()).alias("sales"),
        )
    )
    summary = create_local_df(spark, daily_count_rows, daily_counts.schema).join(
        totals, "day", "left"
    )
    return materialize(summary.fillna(0, totals.columns[1:]), "delivery-receipt")


def publish_reloaded_days(
    spark: SparkSession,
    source: Source,
    model_root: str,
    days: DayRange,
    matches: Matches = Matches.EVERY,
    schema_name: str = MODEL_SCHEMA,
) -> DataFrame:
    """Republish ``days`` from each day's latest reload batch and return the registered fact table.

    Requested days that no batch covers are cleared. Days outside the range are unchanged.
    """
    tables = open_tables(spark, source)
    lines = filter_latest_batch_rows(
        tables["refresh_lines"], get_latest_batch_per_day(tables["refresh_batches"])
    )
    corrected_tables = {name: tables[name] for name in LOOKUP_TABLES} | {
        "transaction_data": lines
    }
    PublishRun(spark, corrected_tables, model_root, days, matches).run()
    return declare_model(spark, model_root, schema_name)["transaction_data"]
