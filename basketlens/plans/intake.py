"""Ingestion and schema validation of raw landed purchase files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from basketlens.schemas import LINES_SCHEMA
from basketlens.sources.records import (
    get_valid_records,
    validate_records,
    rejected_records,
)
from basketlens.sources.storage import materialize, store, create_work_folder
from basketlens.sources.tables import Source, open_tables

log = logging.getLogger(__name__)


def csv_scan_typed(spark: SparkSession, source: Source) -> DataFrame:
    """Read the purchase records that match the schema, and log reject counts by reason.

    A file whose header has different or reordered columns is rejected entirely to avoid
    mislabelling its values. Use ``csv_rejects`` to save the rejected records.
    """
    files = open_tables(spark, source)["stage_files"]
    validated = materialize(validate_records(files, LINES_SCHEMA), "checked-records")
    rejects_by_reason = validated.dropna(subset="reason").groupBy("reason")
    for reason, record_count, file_count in rejects_by_reason.agg(
        count("*"), count_distinct("file_id")
    ).collect():
        log.warning(
            "Left out %d records of %d files: %s", record_count, file_count, reason
        )
    return get_valid_records(validated)


def csv_rejects(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Write the purchase records that fail schema validation to ``quarantine`` under ``root``.

    Returns the quarantined records as written, each with its reason and occurrence count.
    """
    quarantine_path = f"{root or create_work_folder(spark, 'intake')}/quarantine"
    rejected = rejected_records(
        validate_records(open_tables(spark, source)["stage_files"], LINES_SCHEMA)
    )
    return store(rejected, quarantine_path)
