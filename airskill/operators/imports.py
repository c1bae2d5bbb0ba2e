"""Validate and classify imported fact rows, whose only guarantee is a unique ``row_id``.

Each row is assigned the first ``outcome`` that applies:

``null_key``           a key column is null
``bad_type``           the observation type is not exactly ``measured`` or ``forecast``
``unknown_station``    the station is missing from the station dimension
``unknown_indicator``  the indicator is missing from the indicator dimension
``already_stored``     the key exists in the fact table, even if its value is null
``repeated``           a row with a lower ``row_id`` has the same key
``added``              the row is inserted as a new fact

The first four outcomes mark a row as invalid. The key's timestamp is truncated to the UTC hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from airskill.domain import FORECAST, MEASURED
from airskill.functions.numbers import clamp_noise
from airskill.functions.times import truncate_to_hour
from airskill.operators.constraints import AllowedValues, NotNull
from airskill.operators.facts import ADDED
from airskill.operators.relational import (
    repartition_by_keys,
    lookup_join,
    with_membership_flag,
)
from airskill.schemas import FACT_KEY

ALREADY_STORED = "already_stored"
DUPLICATE = "repeated"

_ROW_RULES = NotNull("null_key", FACT_KEY), AllowedValues(
    "bad_type", "observation_type", (MEASURED, FORECAST)
)


def flag_invalid_rows(
    imported: DataFrame, dim_station: DataFrame, dim_indicator: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column with the first validation failure, or null for valid rows."""
    flagged = with_membership_flag(
        imported, dim_station.select("station_id"), "station_known", "row_id"
    )
    flagged = with_membership_flag(
        flagged, dim_indicator.select("indicator_id"), "indicator_known", "row_id"
    )
    rule_errors = [when(rule.fails(), rule.name) for rule in _ROW_RULES]
    lookup_errors = [
        when(~col(f"{dim}_known"), f"unknown_{dim}") for dim in ("station", "indicator")
    ]
    return flagged.select(
        *imported.columns, coalesce(*rule_errors, *lookup_errors).alias("outcome")
    )


def _filter_valid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter(col("outcome").isNull()).withColumn(
        "ts_hour", truncate_to_hour("ts_hour")
    )


def deduplicate_imports(flagged: DataFrame) -> DataFrame:
    """Deduplicate valid rows by key, returning the count ``n_rows``, the ``first_row_id`` and that row's ``value``.

    Slightly negative measurements are clamped to zero, as in a regular load.
    """
    deduplicated = (
        repartition_by_keys(_filter_valid_rows(flagged), *FACT_KEY)
        .groupBy(*FACT_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            min_by("value", "row_id").alias("value"),
        )
    )
    value = when(
        col("observation_type") == MEASURED, clamp_noise(col("value"))
    ).otherwise(col("value"))
    return deduplicated.withColumn("value", value)


def join_facts(keys: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Sort-merge join a table with one row per fact key to ``facts``, using partitions of bounded size.

    Neither side is broadcast. Millions of facts can compress to files small enough to trigger an automatic broadcast.
    """
    n_rows = keys.count() + facts.count()
    keys, facts = (
        repartition_by_keys(side, *FACT_KEY, n_rows=n_rows) for side in (keys, facts)
    )
    return keys.join(facts.hint("merge"), FACT_KEY, how)


def with_is_stored(incoming: DataFrame, facts: DataFrame) -> DataFrame:
    """Add an ``is_stored`` flag indicating whether the key exists in ``facts``."""
    joined = join_facts(
        incoming, facts.select(*FACT_KEY, lit(True).alias("is_stored")), "left"
    )
    return joined.fillna(False, "is_stored")


def classify_import_outcomes(
    flagged: DataFrame, incoming: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the ``outcome`` of each ``row_id`` and, for valid rows, the key's ``stored_value`` in ``facts``.

    The first row of each key is classified directly from its entry in ``incoming``. Only rows with duplicate keys,
    which may be skewed, go through the lookup join.
    """
    keys = join_facts(
        incoming, facts.select(*FACT_KEY, col("value").alias("stored_value")), "left"
    )
    duplicates = lookup_join(
        _filter_valid_rows(flagged).select("row_id", *FACT_KEY),
        keys.filter("n_rows > 1"),
        FACT_KEY,
        "row_id",
    )

    def assign_outcome(df: DataFrame, id_column: str, default: str) -> DataFrame:
        return df.select(
            id_column,
            when(col("is_stored"), ALREADY_STORED).otherwise(default),
            "stored_value",
        )

    invalid = flagged.filter(col("outcome").isNotNull())
    return (
        invalid.select(
            "row_id", "outcome", lit(None).cast("double").alias("stored_value")
        )
        .union(assign_outcome(keys, "first_row_id", ADDED))
        .union(
            assign_outcome(
                duplicates.filter(col("row_id") != col("first_row_id")),
                "row_id",
                DUPLICATE,
            )
        )
    )
