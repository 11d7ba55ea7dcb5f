"""Resumable backfill that publishes historical data one day range at a time."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from basketlens.frames import collect_bounded
from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.days import MAX_DAYS, DayRange, period_start
from basketlens.functions.money import to_dollars, sum_cents
from basketlens.operators.attribution import Offers, split_by_coupon
from basketlens.operators.baskets import assemble_fact
from basketlens.schemas import FACT_SCHEMA, INT, build_schema
from basketlens.sources.storage import (
    make_folder,
    materialize,
    read_metadata,
    validate_folder_layout,
    create_work_folder,
    write_metadata,
)
from basketlens.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

RANGE_DAYS = 91


class Backfill:
    """Writes the fact table under ``root`` in ranges of ``range_days``, one row per purchase line.

    A range is marked complete only after its write succeeds. A restart skips completed ranges and
    overwrites any partial output. Basket flags are computed within each range.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        root: str,
        range_days: int = RANGE_DAYS,
    ) -> None:
        self.spark = spark
        self.tables = open_tables(spark, source)
        self.root = root
        self.range_days = range_days
        validate_folder_layout(spark, f"{root}/transactions", r"range_start=-?\d+")
        self._fix_range_length()

    def _fix_range_length(self) -> None:
        """Persist the range length and reject changes, which would overlap existing ranges."""
        path = f"{self.root}/progress/settings.json"
        settings = {"range_days": self.range_days}
        stored = read_metadata(self.spark, path)
        if stored is None:
            write_metadata(self.spark, path, settings)
        elif stored != settings:
            raise ValueError(
                f"{self.root} was begun with ranges of {stored['range_days']} days"
            )

    def range_folder(self, day_range: DayRange) -> str:
        """Return the partition path for a day range."""
        return f"{self.root}/transactions/range_start={day_range.first}"

    def _marker(self, day_range: DayRange) -> str:
        return f"{self.root}/progress/{day_range.label}.json"

    @cached_property
    def ranges(self) -> list[DayRange]:
        """The day ranges that contain purchase lines, in ascending order."""
        start = period_start(col("day"), self.range_days)
        starts = self.tables["transaction_data"].select(start).dropna().distinct()
        start_days = sorted(
            day for (day,) in collect_bounded(starts, MAX_DAYS, "day ranges")
        )
        return [DayRange(day, day + self.range_days - 1) for day in start_days]

    def pending(self) -> list[DayRange]:
        """Return the ranges that have no completion marker."""
        return [
            day_range
            for day_range in self.ranges
            if read_metadata(self.spark, self._marker(day_range)) is None
        ]

    @cached_property
    def _attributed(self) -> DataFrame:
        """The coupon lines from the first pending day onward, attributed once for all ranges."""
        with_coupon, _ = split_by_coupon(self.tables["transaction_data"])
        remaining = with_coupon.filter(col("day") >= self.pending()[0].first)
        return materialize(
            Offers.from_tables(self.tables).attribute(remaining), "attributed-lines"
        )

    def range_rows(self, day_range: DayRange) -> DataFrame:
        """Build the fact rows for a pending range."""
        _, without_coupon = split_by_coupon(
            self.tables["transaction_data"].filter(day_range.holds())
        )
        return assemble_fact(self._attributed.filter(day_range.holds()), without_coupon)

    def run(self, max_ranges: int | None = None) -> None:
        """Write the pending ranges in order, up to ``max_ranges`` per run."""
        for day_range in self.pending()[:max_ranges]:
            self.range_rows(day_range).write.parquet(
                self.range_folder(day_range), mode="overwrite"
            )
            write_metadata(self.spark, self._marker(day_range), {"status": "written"})
            log.info("Published %s", day_range.label)

    def fact(self) -> DataFrame:
        """Read the stored fact table, including the ``range_start`` partition column."""
        folder = f"{self.root}/transactions"
        make_folder(self.spark, folder)
        return self.spark.read.schema(
            build_schema(*FACT_SCHEMA, range_start=INT)
        ).parquet(folder)


def backfill(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    range_days: int = RANGE_DAYS,
) -> DataFrame:
    """Start or resume a backfill, and return the stored fact table's control totals per day."""
    job = Backfill(
        spark, source, root or create_work_folder(spark, "backfill"), range_days
    )
    job.run()
    return (
        job.fact()
        .groupBy("day", "range_start")
        .agg(
            count("*").alias("line_count"),
            count_if(is_coupon_line()).alias("coupon_lines"),
            count("campaign").alias("matched_lines"),
            to_dollars(sum_cents()).alias("sales"),
        )
    )
