"""Streaming ingestion of measurement responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airskill.schemas import TABLE_SCHEMAS
from airskill.sources.responses import (
    OK,
    deduplicate_payloads,
    filter_valid_responses,
    validate_measurements,
    parse_measurements,
)
from airskill.sources.tables import NumericPartitioning, PartitionedTable
from airskill.sources.warehouse import Warehouse
from airskill.streaming.base import LandingZone, StreamJob

_READINGS_SCHEMA = (
    "payload_id bigint, position int, run_id bigint, station_id bigint, indicator_id bigint, "
    "measured_at timestamp, value double"
)


class PayloadIngest(StreamJob):
    """Appends readings from valid responses and quarantines invalid responses with a ``reason``.

    A payload may be redelivered at any time, so the deduplication state retains every payload id seen.
    """

    name = "payload_ingest"

    def __init__(self, warehouse: Warehouse, landing: LandingZone | None = None):
        super().__init__(warehouse, landing)
        self.readings = self._table("readings", _READINGS_SCHEMA)
        self.quarantine = self._table(
            "quarantine", f"{TABLE_SCHEMAS['measurement_payloads']}, reason string"
        )

    def _table(self, name: str, schema: str) -> PartitionedTable:
        """Return a table partitioned by batch id, so a replayed batch overwrites its own partition."""
        return PartitionedTable(
            self.spark,
            f"{self.folder}/{name}",
            f"{schema}, batch bigint",
            NumericPartitioning("batch"),
        )

    def stream(self) -> DataFrame:
        return validate_measurements(
            deduplicate_payloads(self.landing.stream("measurement_payloads"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(col("verdict") != OK).withColumnRenamed(
            "verdict", "reason"
        )
        for table, df in (
            (self.readings, parse_measurements(filter_valid_responses(batch_df))),
            (self.quarantine, invalid_df),
        ):
            table.replace_partitions(
                df.withColumn("batch", lit(batch_id)), [batch_id], rebalance=False
            )

    def result(self) -> DataFrame:
        return self.readings.read().drop("batch")
