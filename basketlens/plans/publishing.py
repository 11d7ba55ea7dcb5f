"""Publish the staging tables as the five-table model that the dashboards read.

The model consists of a fact table (purchase lines with their campaign and basket flags) and four
dimension tables. The two coupon tables are omitted because the campaign column replaces them.
"""

import logging
import operator
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from basketlens.frames import union_all
from basketlens.functions.days import DayRange
from basketlens.operators.attribution import Matches, Offers
from basketlens.operators.baskets import enrich_lines
from basketlens.operators.intervals import get_day_range
from basketlens.operators.keys import apply_key_rule
from basketlens.quality.keys import report_key_problems
from basketlens.schemas import DATASET_SCHEMAS, DIMENSION_RULES, FACT_SCHEMA
from basketlens.session import run_concurrently
from basketlens.sources.catalog import register_tables, declared_name
from basketlens.sources.csv_files import read_csv, write_csv
from basketlens.sources.published_fact import PublishedFact, Run
from basketlens.sources.range_folders import select_days
from basketlens.sources.storage import (
    interim_tables,
    make_folder,
    materialize,
    read_metadata,
    create_work_folder,
    write_metadata,
)
from basketlens.sources.tables import (
    ModelTables,
    Source,
    Tables,
    PartitionedTables,
    read_lines_for_days,
    open_tables,
)

log = logging.getLogger(__name__)

MODEL_SCHEMA = "prod"
MODEL_TABLES = {"transaction_data": FACT_SCHEMA} | {
    name: DATASET_SCHEMAS[name] for name in DIMENSION_RULES
}
PROMOTION_DAYS = DayRange(500, 504)


class PublishError(RuntimeError):
    """Raised when some tables fail to publish. Successful writes are not rolled back."""


@dataclass(frozen=True)
class WriteAttempt:
    """The result of one table write attempt: ``written``, or ``failed`` with an error message."""

    status: str
    error: str | None = None


def model_folder(model_root: str, dataset: str) -> str:
    """Return the root folder of a published table."""
    return f"{model_root}/{declared_name(dataset)}"


def read_published(spark: SparkSession, model_root: str, dataset: str) -> DataFrame:
    """Read a published table from its files. The fact table spans all published day ranges."""
    if dataset == "transaction_data":
        return PublishedFact(spark, model_root).read()
    return read_csv(spark, model_folder(model_root, dataset), MODEL_TABLES[dataset])


def open_model(spark: SparkSession, model_root: str) -> ModelTables:
    """Open the published model as a source, so reports reuse its stored campaign attribution.

    Raises ``ValueError`` if any day has one row per match, since its sales would be double-counted.
    """
    fact = PublishedFact(spark, model_root)
    if multi_match_ranges := [
        run.days.label for run in fact.runs() if run.matches != Matches.ONE
    ]:
        raise ValueError(
            f"{', '.join(multi_match_ranges)} of {model_root} has one row per match; "
            "publish it with one row per line to report on it"
        )
    dimensions = {
        name: read_published(spark, model_root, name) for name in DIMENSION_RULES
    }
    return ModelTables(dimensions, fact.read())


def declare_model(
    spark: SparkSession, model_root: str, schema_name: str = MODEL_SCHEMA
) -> Tables:
    """Register the five published tables in the catalog. Idempotent."""
    PublishedFact(spark, model_root).finish_swap()
    folders = {dataset: model_folder(model_root, dataset) for dataset in MODEL_TABLES}
    return register_tables(spark, schema_name, MODEL_TABLES, folders)


class PublishRun:
    """One run of the publishing job over ``days``, which defaults to all days in the source.

    The run overwrites any data already published for those days. Its five writes are independent,
    and a failed write leaves its table unchanged. Write attempts, the multi-match policy and the
    number of lines dropped for a null day are recorded under ``runs``, so that a later process can
    retry only the failed writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        model_root: str,
        days: DayRange | None = None,
        matches: Matches = Matches.ONE,
    ) -> None:
        self.spark = spark
        self.tables = open_tables(spark, source)
        self.model_root = model_root
        self.days = days or get_day_range(self.tables["transaction_data"])
        self.matches = matches
        self.fact = PublishedFact(spark, model_root)
        self.fact.require_own_layout()

    def run(self) -> None:
        """Write all five tables and the key report; raise ``PublishError`` if any table failed."""
        write_metadata(self.spark, self._record("settings"), {"matches": self.matches})
        write_tasks = [partial(self._attempt, dataset, []) for dataset in MODEL_TABLES]
        run_concurrently(
            self.spark,
            operator.call,
            [*write_tasks, self._report_keys, self._report_undated],
        )
        self._require_written()

    def retry(self) -> None:
        """Retry only the last run's unfinished tables, using that run's multi-match policy."""
        settings = read_metadata(self.spark, self._record("settings"))
        if settings is None:
            raise PublishError(f"no run is recorded in {self._record('settings')}")
        self.matches = Matches(settings["matches"])
        write_tasks = [
            partial(self._attempt, name, self.attempts(name))
            for name in self.unfinished()
        ]
        run_concurrently(self.spark, operator.call, write_tasks)
        self._require_written()

    def attempts(self, dataset: str) -> list[WriteAttempt]:
        """Return a table's recorded write attempts since the last full run, oldest first."""
        return [
            WriteAttempt(**entry)
            for entry in read_metadata(self.spark, self._record(dataset)) or []
        ]

    def undated_lines(self) -> int | None:
        """Return the number of source lines that the last full run dropped for a null day."""
        return (read_metadata(self.spark, self._record("dropped_lines")) or {}).get(
            "null_day"
        )

    def unfinished(self) -> list[str]:
        """Return the tables whose last write failed, was interrupted or never started."""
        return [
            name
            for name in MODEL_TABLES
            if self.attempts(name)[-1:] != [WriteAttempt("written")]
        ]

    def summary(self) -> DataFrame:
        """Return ``first_status``, ``attempts`` and ``row_count`` per table for a finished run."""

        def summarize_table(dataset: str) -> DataFrame:
            attempts = self.attempts(dataset)
            return read_published(self.spark, self.model_root, dataset).agg(
                lit(declared_name(dataset)).alias("table_name"),
                lit(attempts[0].status).alias("first_status"),
                lit(len(attempts)).alias("attempts"),
                count("*").alias("row_count"),
            )

        return union_all(map(summarize_table, MODEL_TABLES))

    def _record(self, dataset: str) -> str:
        run_name = self.days.label if self.days else "no-days"
        return f"{self.model_root}/runs/{run_name}/{declared_name(dataset)}.json"

    def _attempt(self, dataset: str, previous_attempts: list[WriteAttempt]) -> None:
        def record_attempt(attempt: WriteAttempt) -> None:
            write_metadata(
                self.spark,
                self._record(dataset),
                list(map(asdict, [*previous_attempts, attempt])),
            )

        record_attempt(WriteAttempt("failed", "the run stopped during the write"))
        try:
            self._write(dataset)
        except Exception as error:
            log.exception("Could not publish %s", declared_name(dataset))
            record_attempt(
                WriteAttempt("failed", " ".join(str(error).splitlines()[:2]))
            )
        else:
            record_attempt(WriteAttempt("written"))

    def _write(self, dataset: str) -> None:
        folder = model_folder(self.model_root, dataset)
        if dataset in DIMENSION_RULES:
            cleaned = apply_key_rule(self.tables[dataset], DIMENSION_RULES[dataset])
            write_csv(cleaned, f"{folder}/{dataset}.csv", replace=True)
        elif self.days:
            offers = Offers.from_tables(self.tables, self.matches, self.days)
            with interim_tables(self.spark):
                lines = read_lines_for_days(self.tables, self.days)
                if isinstance(self.tables, PartitionedTables):
                    # The lines are read more than once, and CSV is slow to parse and validate.
                    lines = materialize(lines, "typed-lines")
                self.fact.replace(
                    enrich_lines(lines, offers), Run(self.days, self.matches)
                )
        else:
            make_folder(self.spark, folder)

    def _report_keys(self) -> None:
        report_key_problems(self.tables, DIMENSION_RULES, f"{self.model_root}/reports")

    def _report_undated(self) -> None:
        dropped_count = read_lines_for_days(self.tables, None).count()
        write_metadata(
            self.spark, self._record("dropped_lines"), {"null_day": dropped_count}
        )
        if dropped_count:
            log.warning("transactions loses %d lines with a null day", dropped_count)

    def _require_written(self) -> None:
        if failed_tables := self.unfinished():
            errors = (
                f"{declared_name(name)}: {self.attempts(name)[-1].error}"
                for name in failed_tables
            )
            raise PublishError("; ".join(errors))


def enrich_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per purchase line, with at most one campaign and the two basket flags."""
    tables = open_tables(spark, source)
    return enrich_lines(tables["transaction_data"], Offers.from_tables(tables))


def publish_model(
    spark: SparkSession,
    source: Source,
    model_root: str | None = None,
    days: DayRange | None = None,
    matches: Matches = Matches.EVERY,
) -> DataFrame:
    """Publish the model for ``days`` and return the stored fact table.

    Overwrites any data previously published for those days and leaves other days unchanged.
    By default a coupon line produces one row per match, so every matching campaign is credited.
    ``attribution_inflation`` measures the resulting double-counting of sales, and
    ``Matches.ONE`` avoids it.
    """
    model_root = model_root or create_work_folder(spark, "model")
    PublishRun(spark, source, model_root, days, matches).run()
    return read_published(spark, model_root, "transaction_data")


def publish_and_query_days(
    spark: SparkSession,
    source: Source,
    model_root: str | None = None,
    days: DayRange = PROMOTION_DAYS,
    matches: Matches = Matches.EVERY,
    schema_name: str = MODEL_SCHEMA,
) -> DataFrame:
    """Publish one promotion's days, register the model and query those days via the catalog."""
    model_root = model_root or create_work_folder(spark, "model")
    PublishRun(spark, source, model_root, days, matches).run()
    return select_days(
        declare_model(spark, model_root, schema_name)["transaction_data"], days
    )


def retry_publish(
    spark: SparkSession, source: Source, model_root: str, days: DayRange | None = None
) -> DataFrame:
    """Retry the unfinished writes of an earlier run for ``days`` and summarize all five tables."""
    publish_run = PublishRun(spark, source, model_root, days)
    publish_run.retry()
    return publish_run.summary()
