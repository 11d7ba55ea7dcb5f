"""Operations on closed day intervals, stored in the columns ``first_day`` and ``last_day``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, least, lit

from basketlens.functions.days import DayRange, day_sequence


def day_bounds_aggs() -> list[Column]:
    """Return aggregates for the minimum and maximum ``day``, as ``first_day`` and ``last_day``."""
    return [F.min("day").alias("first_day"), F.max("day").alias("last_day")]


def interval_bounds_aggs() -> list[Column]:
    """Return aggregates for the earliest ``first_day`` and latest ``last_day`` of a group."""
    return [F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")]


def get_day_range(df: DataFrame) -> DayRange | None:
    """Return the range from the minimum to the maximum ``day``, or None if no row has one."""
    first, last = df.agg(*day_bounds_aggs()).first()
    return None if first is None else DayRange(first, last)


def explode_days(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``day``."""
    days = day_sequence(col("first_day"), col("last_day"))
    return intervals.withColumn("day", explode(days)).drop("first_day", "last_day")


def clip(intervals: DataFrame, days: DayRange) -> DataFrame:
    """Clip intervals to ``days``, dropping those that do not overlap it."""
    overlapping = intervals.filter(
        (col("first_day") <= days.last) & (col("last_day") >= days.first)
    )
    return overlapping.withColumns(
        {
            "first_day": greatest("first_day", lit(days.first)),
            "last_day": least("last_day", lit(days.last)),
        }
    )


def sessionize_intervals(
    intervals: DataFrame, key: str, max_gap_days: int = 1
) -> DataFrame:
    """Group each key's intervals into sessions, numbered by ``spell_no``.

    An interval continues a session if it starts at most ``max_gap_days`` after the latest preceding
    end day; the default groups adjacent intervals. Each key's intervals are sorted in one task, so
    deduplicate them first.
    """
    key_window = Window.partitionBy(key).orderBy("first_day", "last_day")
    previous_max_end = F.max("last_day").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_opens", col("first_day").cast("long") - previous_max_end > max_gap_days
    )
    return flagged.withColumn("spell_no", count_if("_opens").over(key_window)).drop(
        "_opens"
    )
