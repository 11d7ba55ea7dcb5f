"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader pads short records and accepts numbers such as ``1e3`` or ``+7``. Validating
input files requires each record exactly as written, so these expressions split and cast it instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType

LINE_END_PATTERN = r"\r?\n"

# Patterns for a quoted field (quotes are escaped by doubling) and the accepted numeric formats.
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
NUMBER_PATTERNS = {
    IntegerType(): r"\A-?[0-9]+\z",
    DoubleType(): r"\A-?[0-9]+(?:\.[0-9]+)?\z",
}

# Additional formats Spark uses when writing doubles: scientific notation, Infinity and NaN.
SPARK_DOUBLE_PATTERN = r"\A(?:-?[0-9]\.[0-9]+E-?[0-9]+|-?Infinity|NaN)\z"


def split_fields(record: Column) -> Column:
    """Split one record into an array of fields, unquoted but not trimmed."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner_text = substring(field, 2, length(field) - 2)
    unescaped = replace(inner_text, lit('""'), lit('"'))
    return when(field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(field)


def parse_header(header: Column) -> Column:
    """Parse a header record into lowercase column names, stripping any byte order mark."""
    return split_fields(lower(ltrim(header, lit("\N{BYTE ORDER MARK}"))))


def parse_as(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``. Empty fields and invalid numbers become null."""
    is_valid = (
        field.rlike(NUMBER_PATTERNS[data_type])
        if data_type in NUMBER_PATTERNS
        else field != ""
    )
    return when(is_valid, field.try_cast(data_type))


def parse_staged(field: Column, data_type: DataType) -> Column:
    """Like ``parse_as``, but for a staged field that is either raw input or written by Spark."""
    if data_type == DoubleType():
        spark_double = when(
            field.rlike(SPARK_DOUBLE_PATTERN), field.try_cast(data_type)
        )
        return coalesce(parse_as(field, data_type), spark_double)
    return parse_as(field, data_type) if data_type in NUMBER_PATTERNS else field
