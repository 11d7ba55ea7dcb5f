"""Purchase lines stored as CSV in folders named by day range: ``day1-day28_transactions.csv``.

In the stage zone and the model, each folder is further partitioned into four-week periods, such
as ``from_day=29``. A job on a few days then reads or rewrites only the relevant partitions.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, substring_index

from basketlens.functions.csv_text import parse_as
from basketlens.functions.days import DayRange, period_start
from basketlens.schemas import INT, TEXT
from basketlens.sources.csv_files import write_csv
from basketlens.sources.storage import exists, list_names, rename

FOLDER_NAME_PATTERN = re.compile(r"day(-?\d+)-day(-?\d+)_transactions\.csv")
PERIOD_COLUMN = "from_day"
PERIOD_DAYS = 28


def range_folder(days: DayRange) -> str:
    """Return the folder name for a day range."""
    return f"{days.label}_transactions.csv"


def write_ranges(df: DataFrame, root: str, range_days: int) -> None:
    """Write lines with a non-null day to consecutive day-range folders under a new ``root``.

    All ranges are written in a single pass, and the partition folders are renamed afterwards.
    """
    spark = df.sparkSession
    if exists(spark, root):
        raise FileExistsError(f"{root} already exists")
    dated_df = df.dropna(subset="day").withColumn(
        PERIOD_COLUMN, period_start(col("day"), range_days)
    )
    write_csv(dated_df, root, partition_by=PERIOD_COLUMN)
    for start_day in parse_period_starts(list_names(spark, root)):
        folder = range_folder(DayRange(start_day, start_day + range_days - 1))
        rename(spark, f"{root}/{PERIOD_COLUMN}={start_day}", f"{root}/{folder}")


def parse_period_starts(names: list[str]) -> list[int]:
    """Return the sorted start days of the period partitions in ``names``."""
    matches = (re.fullmatch(rf"{PERIOD_COLUMN}=(-?\d+)", name) for name in names)
    return sorted(int(match[1]) for match in matches if match)


def with_period(df: DataFrame) -> DataFrame:
    """Add the period partition column, derived from a numeric or string ``day``."""
    day = parse_as(col("day"), INT) if df.schema["day"].dataType == TEXT else col("day")
    return df.withColumn(PERIOD_COLUMN, period_start(day, PERIOD_DAYS))


def input_folder_name() -> Column:
    """Return the parent folder name of each row's input file."""
    return substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)


def select_days(df: DataFrame, days: DayRange | None) -> DataFrame:
    """Filter to ``days``, or to null days if None, pruning other period partitions.

    ``df`` must be a direct file scan. Files outside any period partition are always read.
    """
    start_day = substring_index(input_folder_name(), "=", -1).try_cast("long")
    in_period = (
        days.meets_period(start_day, PERIOD_DAYS) if days else start_day.isNull()
    )
    file_filter = in_period | ~input_folder_name().startswith(f"{PERIOD_COLUMN}=")
    return df.filter(file_filter & (days.holds() if days else isnull("day")))
