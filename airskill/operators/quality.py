"""Data quality checks for the fact table, and reports on their history.

Every check returns one row of ``test_name``, ``status``, ``rows_checked``, ``rows_failing`` and ``details``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from airskill.domain import (
    FAILED,
    FRESHNESS_HOURS,
    MEASURED,
    MISSING_LABEL,
    STATUS_LABELS,
)
from airskill.functions.text import decode_labels
from airskill.functions.times import (
    as_utc,
    to_epoch_hour,
    timestamp_lit,
    utc_date,
    utc_to_local,
)
from airskill.operators.constraints import (
    AllowedValues,
    ForeignKey,
    NotNull,
    Rule,
    UniqueKey,
    check_constraints,
    check_status,
)
from airskill.operators.facts import flag_unknown_members
from airskill.operators.relational import keep_last, lookup_join, with_membership_flag
from airskill.operators.sequences import sort_into_blocks, with_next
from airskill.operators.series import select_series
from airskill.schemas import (
    ALLOWED_VALUES,
    FACT_COLUMNS,
    FACT_KEY,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
)
from airskill.session import materialize

NON_NEGATIVE_CHECK = "fact_no_negative_values"
UNIQUE_KEY_CHECK = "fact_pk_unique"
KNOWN_INDICATORS_CHECK = "fact_indicators_have_dim"
FRESHNESS_CHECK = "fact_measurements_recent"
STANDARD_CHECKS = (
    NON_NEGATIVE_CHECK,
    UNIQUE_KEY_CHECK,
    KNOWN_INDICATORS_CHECK,
    FRESHNESS_CHECK,
)

_HISTORY_ORDER = ["run_at", "test_id"]
_RESULT_COLUMNS = ("test_name", "status", "rows_checked", "rows_failing", "details")
_NON_NEGATIVE_MESSAGE = "A concentration cannot be negative."
_UNIQUE_KEY_MESSAGE = "One row is expected per {}."
_FOREIGN_KEY_MESSAGE = "Every {} needs a row in its dimension."


def _result_columns(
    name: str, n_checked: Column, n_failing: Column, details: Column | str
) -> list[Column]:
    n_checked, n_failing = (
        coalesce(count, lit(0)).cast("bigint") for count in (n_checked, n_failing)
    )
    values = lit(name), check_status(n_failing), n_checked, n_failing, lit(details)
    return [value.alias(column) for value, column in zip(values, _RESULT_COLUMNS)]


def _check_rule(df: DataFrame, rule: Rule, details: str) -> DataFrame:
    return (
        check_constraints(df, [rule])
        .withColumnRenamed("rule", "test_name")
        .withColumn("details", lit(details))
    )


def check_non_negative(facts: DataFrame, name: str = NON_NEGATIVE_CHECK) -> DataFrame:
    """Check that no value is negative. Null values are skipped."""
    return facts.agg(
        *_result_columns(
            name, F.count("value"), count_if(col("value") < 0), _NON_NEGATIVE_MESSAGE
        )
    )


def check_unique_key(
    facts: DataFrame,
    keys: Sequence[str] = tuple(FACT_KEY),
    name: str = UNIQUE_KEY_CHECK,
) -> DataFrame:
    """Check that the key is unique. Every row with a duplicated key counts as failing."""
    return _check_rule(
        facts, UniqueKey(name, keys), _UNIQUE_KEY_MESSAGE.format(", ".join(keys))
    )


def check_references(
    facts: DataFrame,
    dimension: DataFrame,
    key: str = "indicator_id",
    name: str = KNOWN_INDICATORS_CHECK,
) -> DataFrame:
    """Check referential integrity: every row's ``key`` must exist in the dimension."""
    return _check_rule(
        facts, ForeignKey(name, [key], dimension), _FOREIGN_KEY_MESSAGE.format(key)
    )


def is_fresh(
    latest_hour: Column, as_of: datetime, max_age_hours: int = FRESHNESS_HOURS
) -> Column:
    """Return whether ``latest_hour`` is at most ``max_age_hours`` old, or false if it is null."""
    return coalesce(
        latest_hour >= timestamp_lit(as_utc(as_of) - timedelta(hours=max_age_hours)),
        lit(False),
    )


def _freshness_result(
    name: str, latest_hour: Column, as_of: datetime, max_age_hours: int
) -> list[Column]:
    details = concat(
        lit(
            f"Measurements may be {max_age_hours} hours old at most. Newest hour in UTC: "
        ),
        coalesce(utc_to_local(latest_hour, "UTC").cast("string"), lit(MISSING_LABEL)),
    )
    return _result_columns(
        name,
        lit(1),
        (~is_fresh(latest_hour, as_of, max_age_hours)).cast("int"),
        details,
    )


def check_freshness(
    facts: DataFrame,
    as_of: datetime,
    max_age_hours: int = FRESHNESS_HOURS,
    name: str = FRESHNESS_CHECK,
) -> DataFrame:
    """Check that the network's latest measured hour, even with a null value, is recent. Fails if there is none."""
    measured = select_series(facts, observation_type=MEASURED)
    return measured.agg(
        *_freshness_result(name, F.max("ts_hour"), as_of, max_age_hours)
    )


def check_imports(
    imported: DataFrame,
    dim_station: DataFrame,
    dim_indicator: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Validate untrusted external fact rows against the standard checks and the constraints that merges enforce."""
    allowed_types = ALLOWED_VALUES["hourly_facts"]["observation_type"]
    checks = [
        check_non_negative(imported),
        check_unique_key(imported),
        check_references(imported, dim_indicator),
        check_freshness(imported, as_of),
        check_references(imported, dim_station, "station_id", "fact_stations_have_dim"),
        _check_rule(
            imported,
            NotNull("fact_key_filled", FACT_KEY),
            "No part of the key may be null.",
        ),
        _check_rule(
            imported,
            AllowedValues("fact_type_allowed", "observation_type", allowed_types),
            "The type is known.",
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def summarize_facts(facts: DataFrame) -> DataFrame:
    """Compute the statistics for the standard checks in one scan, per UTC ``day`` (as a string) and indicator.

    Each day of a series is pre-aggregated to counts and a bitmask of its hours before the shuffle. If the row count
    equals the number of set bits, its keys are unique; only the other days are grouped by key to count duplicates.
    """
    facts_with_day = facts.withColumn("day", utc_date("ts_hour"))
    group_keys = ["day", "indicator_id"]
    facts_with_hour = facts_with_day.withColumn("hour", to_epoch_hour("ts_hour"))
    daily_stats = facts_with_hour.groupBy(
        *group_keys, "station_id", "observation_type"
    ).agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        count_if(col("value") < 0).alias("n_negative"),
        F.max(when(col("observation_type") == MEASURED, col("ts_hour"))).alias(
            "newest_measured"
        ),
        bit_or(expr("shiftleft(1L, int(hour & 63))")).alias("present"),
    )
    sums = (
        F.sum(column).alias(column) for column in ("n_rows", "n_values", "n_negative")
    )
    may_have_duplicates = bool_or(col("n_rows") != bit_count("present")).alias(
        "suspect"
    )
    latest_measured = F.max("newest_measured").alias("newest_measured")
    summaries = materialize(
        daily_stats.groupBy(*group_keys).agg(
            *sums, latest_measured, may_have_duplicates
        )
    )
    if (suspect_groups := summaries.filter("suspect").select(group_keys)).isEmpty():
        summaries = summaries.withColumn("n_repeated", lit(0))
    else:
        key_counts = (
            lookup_join(facts_with_day, suspect_groups, group_keys, "ts_hour")
            .groupBy("day", *FACT_KEY)
            .count()
        )
        duplicate_counts = (
            key_counts.filter(col("count") > 1)
            .groupBy(*group_keys)
            .agg(F.sum("count").alias("n_repeated"))
        )
        summaries = summaries.join(duplicate_counts, group_keys, "left").fillna(
            0, "n_repeated"
        )
    return summaries.withColumn("day", col("day").cast("string")).drop("suspect")


def run_standard_checks(
    summaries: DataFrame, dim_indicator: DataFrame, as_of: datetime
) -> DataFrame:
    """Evaluate the four post-merge checks from the output of :func:`summarize_facts` and add ``run_at``."""
    n_rows = F.sum("n_rows")
    n_unknown = F.sum(when(~col("known"), col("n_rows")))
    results = [
        _result_columns(
            NON_NEGATIVE_CHECK,
            F.sum("n_values"),
            F.sum("n_negative"),
            _NON_NEGATIVE_MESSAGE,
        ),
        _result_columns(
            UNIQUE_KEY_CHECK,
            n_rows,
            F.sum("n_repeated"),
            _UNIQUE_KEY_MESSAGE.format(", ".join(FACT_KEY)),
        ),
        _result_columns(
            KNOWN_INDICATORS_CHECK,
            n_rows,
            n_unknown,
            _FOREIGN_KEY_MESSAGE.format("indicator_id"),
        ),
        _freshness_result(
            FRESHNESS_CHECK, F.max("newest_measured"), as_of, FRESHNESS_HOURS
        ),
    ]
    flagged = with_membership_flag(
        summaries, dim_indicator.select("indicator_id"), "known"
    )
    totals = flagged.agg(
        array(*(struct(*result) for result in results)).alias("results")
    )
    return totals.select(inline("results"), timestamp_lit(as_of).alias("run_at"))


def check_table_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate every table with a primary key against its declared keys, required columns and allowed values."""
    results = []
    for name, key in PRIMARY_KEYS.items():
        rules: list[Rule] = [
            NotNull("required_filled", [*key, *REQUIRED_COLUMNS[name]]),
            UniqueKey("key_unique", key),
        ]
        for column, values in ALLOWED_VALUES.get(name, {}).items():
            rules.append(AllowedValues(f"{column}_allowed", column, values))
        for column, parent_table in FOREIGN_KEYS.get(name, {}).items():
            rules.append(ForeignKey(f"{column}_known", [column], tables[parent_table]))
        results.append(
            check_constraints(tables[name], rules).select(
                lit(name).alias("table_name"), "*"
            )
        )
    return reduce(DataFrame.unionByName, results)


def find_invalid_facts(
    facts: DataFrame, dim_station: DataFrame, dim_indicator: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return facts with a negative value or unknown dimension key, with ``reasons`` and their run's start time."""
    is_negative = col("value") < 0
    invalid_facts = flag_unknown_members(facts, dim_station, dim_indicator).filter(
        is_negative | col("reason").isNotNull()
    )
    run_starts = runs.select(
        col("run_id").alias("source_run_id"), col("started_at").alias("run_started_at")
    )
    reasons = concat_ws(",", when(is_negative, "negative_value"), "reason")
    return invalid_facts.join(run_starts, "source_run_id", "left").select(
        *FACT_COLUMNS, reasons.alias("reasons"), "run_started_at"
    )


def latest_quality_results(history: DataFrame) -> DataFrame:
    """Return the latest result of each check, including checks that are no longer run."""
    return keep_last(history, ["test_name"], _HISTORY_ORDER)


def quality_summary(latest_results: DataFrame) -> DataFrame:
    """Return one row with the ``failed_checks`` count and an ``all_passed`` flag."""
    n_failed = count_if(col("status") == FAILED)
    return latest_results.agg(
        n_failed.alias("failed_checks"), (n_failed == 0).alias("all_passed")
    )


def quality_status(history: DataFrame) -> DataFrame:
    """Return the latest result of each check with its status label and the overall summary on every row."""
    latest = latest_quality_results(history)
    summary = quality_summary(latest).select(struct("*")).scalar()
    enriched = latest.withColumns(
        {"status_text": decode_labels(col("status"), STATUS_LABELS), "summary": summary}
    )
    return enriched.select(
        "test_name",
        "test_id",
        "run_at",
        "status",
        "status_text",
        "rows_checked",
        "rows_failing",
        "details",
        "summary.*",
    )


def quality_incidents(history: DataFrame) -> DataFrame:
    """Group a check's consecutive failures into incidents, with start time, severity and resolution time."""
    is_failed = col("status") == FAILED
    results = history.select("test_name", *_HISTORY_ORDER, "status", "rows_failing")
    sorted_results, ordering = sort_into_blocks(results, ["test_name"], _HISTORY_ORDER)
    failures = with_next(
        sorted_results, ordering, _HISTORY_ORDER, "recovery", where=~is_failed
    ).filter(is_failed)
    incidents = failures.groupBy("test_name", "recovery").agg(
        min_by("test_id", ordering.position).alias("first_test_id"),
        F.min("run_at").alias("started_at"),
        F.count("*").alias("n_failures"),
        F.max("rows_failing").alias("worst_rows_failing"),
    )
    return incidents.select(
        "first_test_id",
        "test_name",
        "started_at",
        "n_failures",
        "worst_rows_failing",
        col("recovery.run_at").alias("resolved_at"),
    )
