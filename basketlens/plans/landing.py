"""Landing: load downloaded files into one CSV folder per dataset in the stage zone."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, struct, when

from basketlens.operators.joins import splittable_join
from basketlens.operators.profiles import profile_columns
from basketlens.plans.staging import stage_dataset, stage_folder
from basketlens.schemas import DATASET_SCHEMAS, LINES_SCHEMA
from basketlens.session import run_concurrently
from basketlens.sources.csv_files import to_string_schema, read_csv
from basketlens.sources.downloads import is_archive, unpack_files
from basketlens.sources.records import extract_fields_by_name, split_records
from basketlens.sources.storage import (
    exists,
    interim_tables,
    materialize,
    store,
    create_work_folder,
)
from basketlens.sources.tables import Source, open_tables

log = logging.getLogger(__name__)


def choose_files(chunks: DataFrame) -> DataFrame:
    """Select one readable file per export, preferring archives over plain files.

    A plain file alongside a readable archive may be stale. The lowest ``file_id`` breaks ties, and
    ``file_id`` and ``file_path`` are null when the export has no usable file.
    """
    preference = when(col("readable"), struct(~is_archive(), "file_id", "file_path"))
    exports = chunks.groupBy("dataset", "export_id").agg(
        F.min(preference).alias("best"),
        count_if(~col("readable")).alias("unreadable_files"),
    )
    return exports.select(
        "dataset", "export_id", "best.file_id", "best.file_path", "unreadable_files"
    )


def land_files(
    source_files: DataFrame, stage_root: str, partial: bool = False
) -> DataFrame:
    """Write each dataset's records to its stage folder, overwriting previously landed data.

    Columns are mapped by header name and values remain strings. The file selected for each export
    is saved to ``reports/exports`` under the stage root and returned. A dataset with no usable
    file is truncated with a warning, or left unchanged if the delivery is marked ``partial``.
    """
    known_files = source_files.filter(col("dataset").isin(*DATASET_SCHEMAS))
    with interim_tables(source_files.sparkSession):
        chunks = materialize(
            unpack_files(known_files), "unpacked", partition_by="dataset"
        )
        return _land_chunks(chunks, stage_root, partial)


def _land_chunks(chunks: DataFrame, stage_root: str, partial: bool) -> DataFrame:
    spark = chunks.sparkSession
    report_path = f"{stage_root}/reports/exports"
    exports = store(choose_files(chunks), report_path)
    if unusable_count := exports.filter(isnull("file_id")).count():
        log.warning(
            "%d exports have no usable file; see %s", unusable_count, report_path
        )
    selected_chunks = splittable_join(
        chunks, exports.select("file_id"), "file_id", how="left_semi"
    )
    usable_datasets = exports.dropna(subset="file_id").select("dataset").distinct()
    delivered_datasets = {row.dataset for row in usable_datasets.collect()}

    def land_dataset(dataset: str) -> None:
        if dataset not in delivered_datasets and exists(
            spark, stage_folder(stage_root, dataset)
        ):
            if partial:
                return
            log.warning(
                "The delivery has no usable file of %s, so it is emptied", dataset
            )
        records = split_records(selected_chunks.filter(col("dataset") == dataset))
        table = records.select(*extract_fields_by_name(DATASET_SCHEMAS[dataset].names))
        stage_dataset(table, stage_root, dataset)

    run_concurrently(spark, land_dataset, DATASET_SCHEMAS)
    return exports


def land_datasets(
    spark: SparkSession,
    source: Source,
    stage_root: str | None = None,
    partial: bool = False,
) -> DataFrame:
    """Land the seven datasets and return a profile of each column for verifying the delivery.

    A ``partial`` delivery leaves the datasets it does not include unchanged.
    """
    stage_root = stage_root or create_work_folder(spark, "stage")
    land_files(open_tables(spark, source)["source_files"], stage_root, partial)
    landed_tables = {
        dataset: read_csv(
            spark, stage_folder(stage_root, dataset), to_string_schema(schema)
        )
        for dataset, schema in DATASET_SCHEMAS.items()
    }
    return profile_columns(landed_tables).select(
        col("table_name").alias("dataset"),
        "column_name",
        "row_count",
        (col("row_count") - col("null_count")).alias("filled"),
        "distinct_values",
        "characters",
    )


def export_file_choices(spark: SparkSession, source: Source) -> DataFrame:
    """Show which file landing would use for each export, and which exports to download again."""
    return choose_files(unpack_files(open_tables(spark, source)["source_files"]))


def zip_csv_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read purchase lines as strings directly from the downloaded archives, without landing them.

    Unreadable archives are logged and skipped; ``export_file_choices`` counts them per export.
    """
    files = open_tables(spark, source)["source_files"]
    archives = files.filter((col("dataset") == "transaction_data") & is_archive())
    records = split_records(unpack_files(archives), "file_id", "member_name")
    return records.select(
        "file_id", "member_name", *extract_fields_by_name(LINES_SCHEMA.names)
    )
