"""Incremental upserts of incoming loads into the fact table."""

from pyspark.sql import DataFrame

from airskill.jobs.checks import record_quality_results
from airskill.jobs.merge import upsert_observations, reprocess_quarantined_rows
from airskill.schemas import DIMENSIONS, FACT_COLUMNS
from airskill.sources.warehouse import Warehouse
from airskill.streaming.base import Clock, LandingZone, utc_now
from airskill.streaming.runs import DualFeedJob


class IncrementalRefresh(DualFeedJob):
    """Upserts both feeds into the fact table and records data quality results after every batch.

    The latest run takes precedence regardless of arrival order, so the job needs no watermark or streaming state.
    A batch rewrites only the day partitions it changes, and the checks re-read only those. Rows with unknown
    stations or indicators are quarantined and reprocessed once each time the dimensions are seeded.
    """

    name = "incremental_refresh"
    needs = DIMENSIONS

    def __init__(
        self,
        warehouse: Warehouse,
        landing: LandingZone | None = None,
        clock: Clock = utc_now,
    ):
        super().__init__(warehouse, landing)
        self.clock = clock
        self._dimension_files: set[str] | None = None

    def fold(self, observations: DataFrame, batch_label: str) -> None:
        now = self.clock()
        upsert_observations(self.warehouse, observations, now)
        record_quality_results(self.warehouse, now, batch_label)

    def settle(self) -> None:
        super().settle()
        current_files = {
            file
            for name in DIMENSIONS
            for file in self.warehouse.tables[name].read().inputFiles()
        }
        if current_files != self._dimension_files and reprocess_quarantined_rows(
            self.warehouse, now := self.clock()
        ):
            record_quality_results(self.warehouse, now)
        self._dimension_files = current_files

    def result(self) -> DataFrame:
        return self.warehouse.hourly_facts.read().select(FACT_COLUMNS)
