"""Streaming end-of-day close that finalizes each trading day's totals."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, greatest, hour, lit

from basketlens.functions.coupons import line_total_aggs
from basketlens.functions.days import day_number
from basketlens.functions.money import to_cents, to_dollars, columns_to_dollars
from basketlens.schemas import BIGINT, DOUBLE, INT, SCHEMAS, TEXT, build_schema
from basketlens.sources.range_folders import PERIOD_DAYS
from basketlens.sources.storage import (
    make_folder,
    read_metadata,
    create_work_folder,
    write_metadata,
)
from basketlens.sources.tables import Source
from basketlens.streaming.arrivals import MicroBatchStore
from basketlens.streaming.runner import open_stream, run

BEFORE_ALL_DAYS = -(2**31) - 1
AFTER_ALL_DAYS = 2**31

STORE_DAY_SCHEMA = build_schema(
    day=INT, store_id=TEXT, line_count=BIGINT, coupon_lines=BIGINT
)
OPEN_BASKETS_SCHEMA = build_schema(*STORE_DAY_SCHEMA, basket_id=TEXT, sales=BIGINT)
CLOSED_DAYS_SCHEMA = build_schema(*STORE_DAY_SCHEMA, baskets=BIGINT, sales=DOUBLE)


def stream_close_days(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    every: str | None = None,
    closing_hour: int = 7,
    end_of_feed: bool = False,
) -> DataFrame:
    """Close each day at ``closing_hour`` the next morning, and save late lines for a reload.

    Once the feed passes a day's cutoff, that day's totals per store are appended to ``closed``
    under ``root``. Lines received after the cutoff, lines with a null day and lines processed
    after their day was closed are written unchanged to ``late``. With ``end_of_feed``, or without
    a ``root`` to resume from, all remaining open days are permanently closed when the stream ends.

    Returns both tables' totals per day and store, with provisional totals for open days.
    """
    state = DayClosingState(
        spark, root or create_work_folder(spark, "closed-days"), closing_hour
    )
    feed = open_stream(spark, source, "transaction_feed")
    run(spark, feed.writeStream.foreachBatch(state.enter), state.root, every)
    if end_of_feed or root is None:
        state.close_all()
    return state.totals()


@dataclass(frozen=True)
class DayClosingState:
    """Persistent state of the day-closing stream. Every operation is idempotent."""

    spark: SparkSession
    root: str
    closing_hour: int

    def enter(self, lines: DataFrame, batch_id: int) -> None:
        """Split a micro-batch into on-time and late lines, then close the days past their cutoff."""
        watermark = self._closed_through(batch_id - 1, "end")
        is_open = col("day") > greatest(self._last_closed_day(), lit(watermark))
        is_on_time = coalesce(is_open, lit(False))
        lines.filter(~is_on_time).write.parquet(
            f"{self.root}/late/batch={batch_id}", mode="overwrite"
        )
        baskets = (
            lines.filter(is_on_time)
            .groupBy("day", "store_id", "basket_id")
            .agg(*line_total_aggs())
        )
        self._arrivals.add(baskets, batch_id)

        next_watermark = greatest(F.max(self._last_closed_day()), lit(watermark))
        self._close(batch_id, watermark, lines.agg(next_watermark).first()[0])

    def close_all(self) -> None:
        """Close every day, so that any further line is late."""
        watermark = self._closed_through("latest", "end")
        if watermark < AFTER_ALL_DAYS:
            self._close("end", watermark, AFTER_ALL_DAYS)

    def totals(self) -> DataFrame:
        """Return totals per store for closed and open days, with late line counts and sales."""
        closed, late = (
            self.spark.read.schema(schema).parquet(
                make_folder(self.spark, f"{self.root}/{name}"), recursiveFileLookup=True
            )
            for name, schema in {
                "closed": CLOSED_DAYS_SCHEMA,
                "late": SCHEMAS["transaction_feed"],
            }.items()
        )
        open_totals = self._figures(
            self._closed_through("latest", "end"), AFTER_ALL_DAYS
        )
        on_time = closed.unionByName(open_totals).withColumn("sales", to_cents("sales"))
        late_sales = to_cents("sales_value").alias("late_sales")
        late = late.select("day", "store_id", lit(1).alias("late_lines"), late_sales)
        combined = on_time.unionByName(late, allowMissingColumns=True)
        sum_aggs = (
            coalesce(F.sum(name), lit(0)).alias(name) for name in combined.columns[2:]
        )
        totals = combined.groupBy("day", "store_id").agg(*sum_aggs)
        return totals.withColumns(columns_to_dollars("sales", "late_sales"))

    @property
    def _arrivals(self) -> MicroBatchStore:
        return MicroBatchStore(self.spark, f"{self.root}/arrivals", OPEN_BASKETS_SCHEMA)

    def _last_closed_day(self) -> Column:
        """Return an expression for the latest day whose cutoff was reached by ``received_at``."""
        before_cutoff = (hour("received_at") < self.closing_hour).cast("int")
        return day_number("received_at") - 1 - before_cutoff

    def _closed_through(self, *steps: int | str) -> int:
        markers = (
            read_metadata(self.spark, f"{self.root}/progress/{step}.json")
            for step in steps
        )
        return max(
            (marker["closed_through"] for marker in markers if marker),
            default=BEFORE_ALL_DAYS,
        )

    def _close(self, step: int | str, after_day: int, through_day: int) -> None:
        if through_day > after_day:
            daily_totals = self._figures(after_day, through_day)
            daily_totals.write.parquet(
                f"{self.root}/closed/batch={step}", mode="overwrite"
            )
        for name in (step, "latest"):
            write_metadata(
                self.spark,
                f"{self.root}/progress/{name}.json",
                {"closed_through": through_day},
            )

    def _figures(self, after_day: int, through_day: int) -> DataFrame:
        batch_store = self._arrivals
        periods = [
            start
            for start in batch_store.periods()
            if after_day - PERIOD_DAYS < start <= through_day
        ]
        return (
            batch_store.read(periods)
            .filter(col("day").between(after_day + 1, through_day))
            .groupBy("day", "store_id")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("coupon_lines").alias("coupon_lines"),
                count_distinct("basket_id").alias("baskets"),
                to_dollars(F.sum("sales")).alias("sales"),
            )
        )
