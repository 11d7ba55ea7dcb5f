"""Parse and validate CSV records from DataFrames with one file per row in ``file_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from basketlens.functions.csv_text import (
    LINE_END_PATTERN,
    NUMBER_PATTERNS,
    parse_header,
    parse_as,
    split_fields,
)
from basketlens.schemas import TEXT
from basketlens.session import get_default_task_count

BLOCK_CHARACTERS = 1 << 16

# Match a file's first non-empty record, and a block of whole records of about BLOCK_CHARACTERS.
HEADER_PATTERN = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
BLOCK_PATTERN = rf"(?s).{{1,{BLOCK_CHARACTERS}}}+[^\n]*+\n?"


def read_text_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the files in ``folder`` as a ``stage_files`` table or stream."""
    path = col("_metadata.file_path")
    return reader.text(folder, wholetext=True).select(
        xxhash64(path).alias("file_id"),
        path.alias("file_path"),
        col("value").alias("file_text"),
    )


def split_records(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per non-empty data record, with ``header``, ``record_text`` and ``fields``.

    File sizes are highly skewed, so files are split into blocks of whole records and repartitioned
    across all tasks before parsing. Columns in ``keep_cols`` are passed through to each record.
    """
    body = regexp_replace("file_text", HEADER_PATTERN, "")
    block = explode(regexp_extract_all(body, lit(BLOCK_PATTERN), 0)).alias("block")
    blocks_df = (
        files_df.withColumn(
            "header", parse_header(regexp_extract("file_text", HEADER_PATTERN, 1))
        )
        .select(*keep_cols, "header", block)
        .repartition(get_default_task_count(files_df.sparkSession))
    )
    records_df = blocks_df.select(
        *keep_cols,
        "header",
        explode(split("block", LINE_END_PATTERN)).alias("record_text"),
    )
    non_empty_df = records_df.filter(col("record_text") != "")
    return non_empty_df.withColumn(
        "fields", _prevent_inlining(split_fields(col("record_text")))
    )


def _prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is not inlined into downstream filters."""
    return explode(array(expr))


def extract_fields_by_name(names: Sequence[str]) -> list[Column]:
    """Extract the named fields as strings, using their positions in each record's header."""
    indices = {name: array_position("header", name).cast("int") - 1 for name in names}
    return [
        parse_as(get("fields", index), TEXT).alias(name)
        for name, index in indices.items()
    ]


def validate_records(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record according to ``schema`` and tag invalid ones with a rejection reason.

    ``reason`` is null for valid records. Otherwise it is the first failed check: ``header`` (the
    header does not list the schema's columns in order), ``field_count`` or ``bad_number``. For
    ``bad_number``, ``bad_column`` names the first column that failed to parse. Only rejected
    records retain their ``record_text``.
    """
    raw_values = {name: get("fields", index) for index, name in enumerate(schema.names)}
    values = [
        parse_as(raw_values[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    parse_failures = [
        when(isnull(f"row.{field.name}") & (raw_values[field.name] != ""), field.name)
        for field in schema
        if field.dataType in NUMBER_PATTERNS
    ]
    reason = (
        when(col("header") != lit(schema.names), "header")
        .when(size("fields") != len(schema), "field_count")
        .when(isnotnull("first_unfit"), "bad_number")
    )
    return (
        split_records(files_df, "file_id")
        .withColumn("row", _prevent_inlining(struct(*values)))
        .withColumn(
            "first_unfit", _prevent_inlining(coalesce(*parse_failures, lit(None)))
        )
        .withColumn("reason", reason)
        .select(
            "file_id",
            "row.*",
            when(isnotnull("reason"), col("record_text")).alias("record_text"),
            "reason",
            when(col("reason") == "bad_number", col("first_unfit")).alias("bad_column"),
        )
    )


def get_valid_records(checked: DataFrame) -> DataFrame:
    """Return ``file_id`` and the typed columns of records that passed ``validate_records``."""
    return checked.filter(isnull("reason")).drop("record_text", "reason", "bad_column")


def rejected_records(checked: DataFrame) -> DataFrame:
    """Return ``validate_records`` failures, deduplicated per file with a ``copies`` count."""
    return (
        checked.filter(isnotnull("reason"))
        .groupBy("file_id", "record_text", "reason", "bad_column")
        .agg(count("*").alias("copies"))
    )
