"""Import manually prepared historical data into the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airskill.jobs.merge import upsert_partitions
from airskill.operators import imports
from airskill.operators.facts import upsert_facts
from airskill.schemas import DIMENSIONS, FACT_KEY
from airskill.session import materialize
from airskill.sources.tables import Table
from airskill.sources.warehouse import Warehouse

_IMPORT_COLUMNS = ["row_id", *FACT_KEY, "value"]


def _quarantine_invalid_rows(quarantine: Table, invalid_df: DataFrame) -> None:
    """Append rows that are not yet quarantined. Row ids can repeat across files, so match on all import columns."""
    existing_df = quarantine.read()
    new_df = invalid_df.join(
        existing_df,
        [
            invalid_df[column].eqNullSafe(existing_df[column])
            for column in _IMPORT_COLUMNS
        ],
        "left_anti",
    )
    if not new_df.isEmpty():
        quarantine.append(new_df)


def import_facts(
    warehouse: Warehouse, import_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Insert valid new rows as facts with no source run, quarantine invalid rows, and report each row's outcome.

    Returns each ``row_id`` with its ``outcome`` (see :mod:`airskill.operators.imports`) and the ``stored_value``
    of its key after the import. All rows are validated before anything is written, and existing facts are never
    updated. The import is idempotent, even when rerun after an interruption.
    """
    warehouse.recover()
    warehouse.require(*DIMENSIONS)
    table = warehouse.hourly_facts
    dimensions = (warehouse.dim_station.read(), warehouse.dim_indicator.read())
    flagged_df = materialize(
        imports.flag_invalid_rows(import_df.select(_IMPORT_COLUMNS), *dimensions)
    )
    days = table.partitions_of(flagged_df.filter(col("outcome").isNull()))
    candidates_df = materialize(
        imports.with_is_stored(
            imports.deduplicate_imports(flagged_df), table.read(days)
        )
    )

    _quarantine_invalid_rows(
        warehouse.quarantined_imports, flagged_df.filter(col("outcome").isNotNull())
    )
    new_df = candidates_df.filter(~col("is_stored")).select(*FACT_KEY, "value")

    def insert_new_facts(existing_df: DataFrame) -> DataFrame:
        # A concurrent merge may have inserted some of these keys since they were checked.
        inserts_df = materialize(
            imports.join_facts(new_df, existing_df.select(FACT_KEY), "left_anti")
        )
        return upsert_facts(existing_df, inserts_df, with_change=True)

    if affected_days := table.partitions_of(new_df):
        upsert_partitions(warehouse, affected_days, insert_new_facts, as_of)
    return imports.classify_import_outcomes(flagged_df, candidates_df, table.read(days))
