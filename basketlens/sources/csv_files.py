"""Read and write CSV folders with a lossless round trip.

Null is written as an empty field and the empty string as ``""``. Quotes are escaped by doubling,
whitespace is preserved, and values may contain line breaks.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StringType, StructField, StructType

from basketlens.frames import with_default_settings
from basketlens.sources.storage import replacing

DIALECT = {"escape": '"', "lineSep": "\n"}

# Multiline CSV files are not splittable across tasks, so cap the records per file.
WRITE_OPTIONS = DIALECT | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "250000",
}

# Keep one writer open per output partition, up to this limit, to avoid sorting each task's rows.
PARTITION_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# The reader converts empty fields to ``nullValue`` and then every ``nullValue`` to null. A
# sentinel that never occurs in the data keeps quoted empty strings distinct from null.
READ_OPTIONS = DIALECT | {
    "nullValue": f"null-{uuid.uuid4().hex}",
    "multiLine": "true",
    "enforceSchema": "false",
    "recursiveFileLookup": "true",
}


def write_csv(
    df: DataFrame,
    folder: str,
    *,
    header: bool = True,
    replace: bool = False,
    partition_by: str | list[str] | None = None,
) -> None:
    """Write ``df`` as CSV files.

    Fails if the folder exists, unless ``replace`` is set. In that case the folder is replaced only
    after the new output has been fully written.
    """
    if replace:
        with replacing(df.sparkSession, folder) as staging_path:
            write_csv(df, staging_path, header=header, partition_by=partition_by)
    elif header and partition_by:
        with with_default_settings(df, PARTITION_SETTINGS) as out_df:
            out_df.write.save(
                folder, "csv", partitionBy=partition_by, header=True, **WRITE_OPTIONS
            )
    elif header:
        df.write.save(folder, "csv", header=True, **WRITE_OPTIONS)
    else:
        records_df = df.select(concat_ws(",", *map(_quote_field, df.schema)))
        records_df.write.save(folder, "text", partitionBy=partition_by, **WRITE_OPTIONS)


def _quote_field(field: StructField) -> Column:
    """Format a CSV field, quoting strings so a leading character isn't read as a byte order mark.

    The CSV writer's ``quoteAll`` option would quote nulls as well.
    """
    value = col(field.name).cast("string")
    if field.dataType == StringType():
        value = concat(lit('"'), F.replace(value, lit('"'), lit('""')), lit('"'))
    return coalesce(value, lit(""))


def read_csv(
    spark: SparkSession,
    folder: str | list[str],
    schema: StructType | None = None,
    *,
    header: bool = True,
) -> DataFrame:
    """Recursively read all CSV files under one or more folders into a single DataFrame.

    A header that does not match ``schema`` fails the read instead of mislabelling columns.
    Without a schema, column names come from the header and all values are strings. Without a
    header, the schema is applied by position.
    """
    return spark.read.options(header=header, **READ_OPTIONS).csv(folder, schema)


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names and every type set to string."""
    return StructType([StructField(name, StringType()) for name in schema.names])
