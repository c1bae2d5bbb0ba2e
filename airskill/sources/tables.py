"""Plain Parquet tables with explicit schemas and atomic writes.

Between writes, any Parquet reader sees exactly the table's rows in its folder. The readers in this module always see
the last committed rows, even after an interrupted write; see :mod:`airskill.sources.folders` for the commit protocol.
A DataFrame references the files listed when it was created, so read the table again after a rewrite.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from airskill.functions.times import utc_date
from airskill.operators.relational import repartition_by_range
from airskill.session import create_literal_df
from airskill.sources import files
from airskill.sources.folders import (
    COMMITTED,
    INCOMING,
    SUCCESS_MARK,
    WriteScope,
    TableFolder,
)


@dataclass(frozen=True)
class DayPartitioning:
    """Partitioning by the UTC date of a timestamp column. Partition values are ISO strings, to support any year."""

    time_column: str
    name = "day"
    kind = "date"
    parse = staticmethod(str)

    def value(self) -> Column:
        return utc_date(self.time_column)


@dataclass(frozen=True)
class NumericPartitioning:
    """Partitioning by an integer column, such as a run or batch ID."""

    name: str
    kind = "bigint"
    parse = staticmethod(int)

    def value(self) -> Column:
        return col(self.name)


class Table(TableFolder):
    """A table stored as a folder of Parquet files. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def create(self) -> None:
        """Create the table's folder if it does not exist."""
        self.recover()
        self._refuse_if_lost()
        files.make_folder(self.spark, self.path)

    def scan(self) -> DataFrame:
        """Read the table, including any partition column."""
        return self._scan([""], self.schema)

    def read(self) -> DataFrame:
        """Read the columns declared in the table's schema."""
        return self.scan()

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._commit(self._write(WriteScope.NOTHING, self._writer(rows)))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        write_id = self._write(WriteScope.TABLE, self._writer(rows))
        if not files.has_content(
            self.spark, incoming_dir := self.side(INCOMING, write_id)
        ):
            files.create_file(self.spark, f"{incoming_dir}/{SUCCESS_MARK}")
        self._commit(write_id)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with ``transform(existing rows)`` without losing concurrent writes."""
        self.revise(lambda: self.replace(transform(self.read())))

    def _scan(self, subpaths: Sequence[str], schema: str) -> DataFrame:
        def read_paths(paths_by_root: dict[str, list[str]]) -> DataFrame:
            reader = self.spark.read.schema(schema)
            dfs = [
                reader.option("basePath", root).parquet(*paths)
                for root, paths in paths_by_root.items()
                if paths
            ]
            return (
                reduce(DataFrame.unionByName, dfs)
                if dfs
                else create_literal_df(self.spark, schema)
            )

        return self._look(subpaths, read_paths)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.fields
            )
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return self._conformed(rows).write

    def _write(self, scope: WriteScope, writer: DataFrameWriter | None) -> str:
        """Stage files outside the table's folder and return the write ID to commit."""
        write_id = self._new_write(scope)
        if writer is not None:
            writer.parquet(self.side(INCOMING, write_id))
        return write_id


class PartitionedTable(Table):
    """A large table partitioned by day, run or batch, so jobs read and rewrite only the partitions they need."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: DayPartitioning | NumericPartitioning,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.partitioning = partitioning
        self.sort_by = sort_by

    def partitions(self) -> list:
        """Return the values of all non-empty partitions in ascending order."""

        def list_partition_dirs(paths_by_root: dict[str, list[str]]) -> list[str]:
            folders = [path for paths in paths_by_root.values() for path in paths]
            return self._entries(self.path) if folders == [self.path] else folders

        return sorted(
            {
                self.partitioning.parse(folder.rpartition("=")[2])
                for folder in self._look([""], list_partition_dirs)
            }
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values of ``rows``, collecting only one value per partition."""
        partitions_df = (
            rows.select(self.partitioning.value().alias("value"))
            .distinct()
            .selectExpr("string(value)")
        )
        return sorted(
            self.partitioning.parse(value) for (value,) in partitions_df.collect()
        )

    def sizes(self, partitions: Collection) -> dict:
        """Return row counts for the given partitions, omitting empty ones. No data columns are read."""
        partition_column = self.partitioning.name
        counts_df = (
            self.scan(partitions)
            .groupBy(partition_column)
            .count()
            .withColumn(partition_column, col(partition_column).cast("string"))
        )
        return {
            self.partitioning.parse(partition): n_rows
            for partition, n_rows in counts_df.collect()
        }

    def scan(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table with its partition column. If ``partitions`` is given, list and read only those."""
        partition_column = self.partitioning.name
        partition_type = self.partitioning.kind
        schema = (
            self.schema
            if partition_column in self.fields.names
            else f"{self.schema}, {partition_column} {partition_type}"
        )
        return self._scan(
            [""] if partitions is None else sorted(set(map(self._part, partitions))),
            schema,
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        return self.scan(partitions).selectExpr(*self.fields.names)

    def replace_partitions(
        self, rows: DataFrame | None, partitions: Collection, rebalance: bool = True
    ) -> None:
        """Overwrite the given partitions with ``rows``, which must all belong to them. Pass None to truncate them.

        Rebalancing splits a large partition across tasks and writes a small one as a single file. It can be
        skipped for rows that were just shuffled and span few partitions.
        """
        if partitions:
            self._commit(self._write_partitions(rows, partitions, rebalance))

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        affected_partitions: Collection | None = None,
    ) -> list:
        """Overwrite the batch's partitions with ``merge_fn(existing rows, batch_df)`` and return the partition values.

        Pass ``affected_partitions`` if they are already known, to avoid an extra pass over the batch.
        """
        affected_partitions = (
            self.partitions_of(batch_df)
            if affected_partitions is None
            else sorted(affected_partitions)
        )
        if affected_partitions:
            self.revise(
                lambda: self.replace_partitions(
                    merge_fn(self.read(affected_partitions), batch_df),
                    affected_partitions,
                )
            )
        return affected_partitions

    def within(self, rows: DataFrame, partitions: Collection) -> DataFrame:
        """Filter ``rows`` to the given partitions."""
        return rows.filter(
            self.partitioning.value().isin(
                [lit(p).cast(self.partitioning.kind) for p in partitions]
            )
        )

    def _writer(self, rows: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        partition_column = self.partitioning.name
        output_df = self._conformed(rows).withColumn(
            partition_column, self.partitioning.value()
        )
        output_df = self._rebalanced(output_df) if rebalance else output_df
        return output_df.sortWithinPartitions(
            partition_column, *self.sort_by
        ).write.partitionBy(partition_column)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partitioning.name)

    def _write_partitions(
        self, rows: DataFrame | None, partitions: Collection, rebalance: bool = True
    ) -> str:
        write_id = self._write(
            WriteScope.PARTITIONS,
            None if rows is None else self._writer(rows, rebalance),
        )
        incoming_dir = self.side(INCOMING, write_id)
        target_subpaths = set(map(self._part, partitions))
        written_subpaths = set(self._entries(incoming_dir))
        if unexpected_subpaths := sorted(written_subpaths - target_subpaths):
            raise ValueError(
                f"rows for {self.path} lie outside the partitions to replace: {unexpected_subpaths}"
            )
        for subpath in target_subpaths - written_subpaths:
            files.make_folder(self.spark, incoming_dir + subpath)
        return write_id

    def _part(self, value: int | str) -> str:
        return f"/{self.partitioning.name}={value}"


class ChangeLoggedTable(PartitionedTable):
    """A day-partitioned table with a ``log`` of the partitions each write changed, for incremental processing.

    The log has ``change_id``, a write sequence number, and ``day``, which is null for a full overwrite. Log entries
    are committed by the same rename as the partitions they describe. The initial load is not logged as a change.
    """

    _ENTRIES = "_log"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        days: DayPartitioning,
        sort_by: Sequence[str],
        log: Table,
    ):
        super().__init__(spark, path, schema, days, sort_by)
        self.log = log

    def replace_days(
        self, rows: DataFrame, days: Collection[str], log_entries: Sequence[dict]
    ) -> None:
        """Like :meth:`replace_partitions`, but with explicit ``log_entries`` that can set fields besides ``day``.

        Rows are written without a shuffle, so they should already be range-partitioned by day, as upsert output is.
        """
        write_id = self._write_partitions(rows, days, rebalance=False)
        self._write_entries(write_id, log_entries)
        super()._commit(write_id)

    def changes_since(self, change_id: int) -> tuple[int, list[str] | None]:
        """Return the latest change ID and the days changed since ``change_id`` (None after a full overwrite)."""
        changes_df = self.log.read().filter(col("change_id") > change_id)
        change_id_by_day = dict(
            changes_df.groupBy(col("day").cast("string"))
            .agg(F.max("change_id"))
            .collect()
        )
        return max(change_id_by_day.values(), default=change_id), (
            None if None in change_id_by_day else sorted(change_id_by_day)
        )

    def sizes(self, partitions: Collection) -> dict:
        """Return row counts for the given days, skipping the scan for those whose last write logged ``n_facts``."""
        logged_counts = {}
        if self.log.is_written():
            day = col("day").cast("string")
            log_df = self.log.read().filter(day.isNull() | day.isin(list(partitions)))
            latest_by_day = dict(
                log_df.groupBy(day).agg(F.max(struct("change_id", "n_facts"))).collect()
            )
            last_overwrite_id, _ = latest_by_day.pop(None, (0, None))
            logged_counts = {
                partition: n_rows
                for partition, (change_id, n_rows) in latest_by_day.items()
                if n_rows and change_id > last_overwrite_id
            }
        days_to_scan = set(partitions) - set(logged_counts)
        return (
            logged_counts | super().sizes(days_to_scan)
            if days_to_scan
            else logged_counts
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return repartition_by_range(df, self.partitioning.name, *self.sort_by)

    def _commit(self, write_id: str) -> None:
        if not write_id.endswith(WriteScope.TABLE):
            days = (
                subpath.rpartition("=")[2]
                for subpath in self._entries(self.side(INCOMING, write_id))
            )
            self._write_entries(write_id, [{"day": day} for day in days])
        elif self.is_written():
            self._write_entries(write_id, [{"day": None}])
        super()._commit(write_id)

    def _write_entries(self, write_id: str, log_entries: Sequence[dict]) -> None:
        if log_entries:
            self.recover()
            last_change_id = (
                (self.log.read().agg(F.max("change_id")).first()[0] or 0)
                if self.log.is_written()
                else 0
            )
            entries_with_id = [
                {**entry, "change_id": last_change_id + 1} for entry in log_entries
            ]
            # Days are passed as strings; the writer casts them to dates.
            log_df = create_literal_df(
                self.spark,
                self.log.schema.replace("day date", "day string"),
                entries_with_id,
            )
            self.log._writer(log_df.coalesce(1)).parquet(
                f"{self.side(INCOMING, write_id)}/{self._ENTRIES}"
            )

    def _is_one_rename(self, incoming_dir: str, subpaths: Sequence[str]) -> bool:
        return super()._is_one_rename(incoming_dir, subpaths) and not files.exists(
            self.spark, f"{incoming_dir}/{self._ENTRIES}"
        )

    def _put_in_place(self, write_id: str) -> None:
        self.log.recover()
        for file in self._entries(
            log_dir := f"{self.side(COMMITTED, write_id)}/{self._ENTRIES}"
        ):
            self._rename(log_dir + file, self.log.path + file)
        super()._put_in_place(write_id)
