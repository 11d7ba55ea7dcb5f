"""Streaming ingestion of purchase files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull

from basketlens.functions.money import to_dollars, sum_cents
from basketlens.plans.staging import stage_delivery
from basketlens.schemas import LINES_SCHEMA
from basketlens.sources.records import (
    get_valid_records,
    validate_records,
    rejected_records,
)
from basketlens.sources.storage import make_folder, create_work_folder
from basketlens.sources.tables import Source
from basketlens.streaming.runner import open_stream, run


def stream_ingest_files(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load valid purchase records into the staging zone ``root``, and quarantine invalid ones.

    Each micro-batch is staged as one delivery and has its own partition in ``quarantine`` and
    ``receipts``. A replay overwrites all three, so every file is counted exactly once. Returns
    the ``receipts`` audit table: accepted and rejected record counts and loaded sales per file.
    """
    root = root or create_work_folder(spark, "ingest")
    records = validate_records(open_stream(spark, source, "stage_files"), LINES_SCHEMA)

    def write_batch(checked: DataFrame, batch_id: int) -> None:
        checked.persist()
        try:
            stage_delivery(get_valid_records(checked), root, f"stream-{batch_id}")
            for name, transform in {
                "quarantine": rejected_records,
                "receipts": _summarize_files,
            }.items():
                transform(checked).write.parquet(
                    f"{root}/{name}/batch={batch_id}", mode="overwrite"
                )
        finally:
            checked.unpersist()

    receipts_path = make_folder(spark, f"{root}/receipts")
    run(spark, records.writeStream.foreachBatch(write_batch), root, every)
    schema = _summarize_files(records).schema
    return spark.read.schema(schema).parquet(receipts_path, recursiveFileLookup=True)


def _summarize_files(checked: DataFrame) -> DataFrame:
    is_accepted = isnull("reason")
    return checked.groupBy("file_id").agg(
        count_if(is_accepted).alias("accepted"),
        count_if(~is_accepted).alias("rejected"),
        to_dollars(sum_cents(where=is_accepted)).alias("sales"),
    )
