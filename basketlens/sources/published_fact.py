"""The model's fact table, stored as CSV. Any days can be republished without duplicating them.

Each run writes to a folder named after its day range, partitioned by period. Replacing days
rewrites only the affected partitions. New data goes to a staging folder first, so a failed write
leaves the table unchanged. Folders are then swapped according to a persisted plan, which the next
writer or reader resumes if it was interrupted. Nothing is deleted: replaced data is archived in
``_superseded``.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, lit, split

from basketlens.functions.days import DayRange, DaySet
from basketlens.schemas import FACT_SCHEMA
from basketlens.sources.csv_files import read_csv, write_csv
from basketlens.sources.range_folders import (
    FOLDER_NAME_PATTERN,
    PERIOD_COLUMN,
    PERIOD_DAYS,
    parse_period_starts,
    range_folder,
    with_period,
)
from basketlens.sources.storage import (
    SUPERSEDED_NAME,
    exists,
    incoming_folder,
    list_names,
    make_folder,
    read_metadata,
    rename,
    validate_folder_layout,
    write_metadata,
)


class Run(NamedTuple):
    """The days published by a run, and its policy for lines with multiple matches."""

    days: DayRange
    matches: str


@dataclass(frozen=True)
class PublishedFact:
    """The fact table of the model under ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    @property
    def folder(self) -> str:
        """The data folder, which contains all current rows and no staged or superseded ones."""
        return f"{self.root}/transactions"

    def require_own_layout(self) -> None:
        """Raise if another job wrote the fact table with an incompatible folder layout."""
        validate_folder_layout(self.spark, self.folder, FOLDER_NAME_PATTERN.pattern)

    def read(self) -> DataFrame:
        """Complete any pending swap, then read all published rows."""
        self.finish_swap()
        return read_csv(self.spark, self.folder, FACT_SCHEMA)

    def runs(self) -> list[Run]:
        """Return the runs that are still the latest for at least one day, oldest first."""
        _, plan = self._last_plan()
        return [
            Run(DaySet.of(day_list) if day_list else DayRange(first, last), matches)
            for first, last, day_list, matches in plan["runs"]
        ]

    def replace(self, df: DataFrame, run: Run) -> None:
        """Overwrite the run's days with ``df``, leaving all other days unchanged."""
        self.require_own_layout()
        self.finish_swap()
        periods = self._periods()
        affected = [path for path, days in periods.items() if run.days.overlaps(days)]
        to_merge = [
            f"{self.root}/{path}"
            for path in affected
            if not run.days.covers(periods[path])
        ]

        df = df.withColumn("owner", lit(range_folder(run.days)))
        if to_merge:
            owner = element_at(split("_metadata.file_path", "/"), -3)
            existing_df = read_csv(self.spark, to_merge, FACT_SCHEMA).withColumn(
                "owner", owner
            )
            df = df.unionByName(existing_df.filter(~run.days.holds()))
        with incoming_folder(self.spark, self.root) as staging:
            write_csv(
                with_period(df),
                f"{self.root}/{staging}",
                partition_by=["owner", PERIOD_COLUMN],
            )

        publish_moves = {
            f"{staging}/{owner}/{period}": f"transactions/{owner.removeprefix('owner=')}/{period}"
            for owner in list_names(self.spark, f"{self.root}/{staging}")
            if owner.startswith("owner=")
            for period in list_names(self.spark, f"{self.root}/{staging}/{owner}")
        }
        retained = {_parent_path(path) for path in periods.keys() - affected}
        to_archive = {
            path if _parent_path(path) in retained else _parent_path(path)
            for path in affected
        }
        runs = [*self._surviving(run.days), run]
        plan = {
            "runs": [
                (days.first, days.last, days.listed(), matches)
                for days, matches in runs
            ],
            "incoming": staging,
            "leaving": sorted(to_archive),
            "arriving": publish_moves,
        }
        write_metadata(self.spark, self._plan_path(self._last_plan()[0] + 1), plan)
        self.finish_swap()

    def finish_swap(self) -> None:
        """Apply the latest plan's pending moves. Archiving its staging folder marks it complete."""
        version, plan = self._last_plan()
        if not version or not exists(self.spark, f"{self.root}/{plan['incoming']}"):
            return
        archive = f"{SUPERSEDED_NAME}/{version:08d}"
        make_folder(self.spark, self.folder)
        moves = {path: f"{archive}/{path}" for path in plan["leaving"]}
        for path, new_path in (
            moves | plan["arriving"] | {plan["incoming"]: f"{archive}/_"}
        ).items():
            if not exists(self.spark, f"{self.root}/{new_path}"):
                rename(self.spark, f"{self.root}/{path}", f"{self.root}/{new_path}")

    def _periods(self) -> dict[str, DayRange]:
        """Map each period partition's path, relative to the root, to the days it may contain."""
        periods = {}
        for match in filter(
            None,
            map(FOLDER_NAME_PATTERN.fullmatch, list_names(self.spark, self.folder)),
        ):
            folder = f"{self.folder}/{match[0]}"
            validate_folder_layout(self.spark, folder, rf"{PERIOD_COLUMN}=-?\d+")
            for start in parse_period_starts(list_names(self.spark, folder)):
                first = max(start, int(match[1]))
                last = min(start + PERIOD_DAYS - 1, int(match[2]))
                periods[f"transactions/{match[0]}/{PERIOD_COLUMN}={start}"] = DayRange(
                    first, last
                )
        return periods

    def _surviving(self, replaced: DayRange) -> list[Run]:
        """Return the runs that are not fully superseded once ``replaced`` is republished."""
        covered_ranges, active_runs = replaced.stretches(), []
        for run in reversed(self.runs()):
            if not all(
                day_range.is_within(covered_ranges)
                for day_range in run.days.stretches()
            ):
                active_runs.insert(0, run)
                covered_ranges += run.days.stretches()
        return active_runs

    def _plan_path(self, version: int) -> str:
        return f"{self.root}/swaps/{version:08d}.json"

    def _last_plan(self) -> tuple[int, dict]:
        """Return ``(version, plan)`` for the latest fully written plan; version 0 if none."""
        for version in range(len(list_names(self.spark, f"{self.root}/swaps")), 0, -1):
            if plan := read_metadata(self.spark, self._plan_path(version)):
                return version, plan
        return 0, {"runs": []}


def _parent_path(path: str) -> str:
    return path.rpartition("/")[0]
