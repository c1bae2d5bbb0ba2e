"""Database-style integrity constraints. Parquet does not enforce them, so batches are validated before writing."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from airskill.domain import FAILED, PASSED
from airskill.operators.relational import with_membership_flag


@dataclass(frozen=True)
class NotNull:
    """A row fails if any of ``columns`` is null."""

    name: str
    columns: Sequence[str]

    def fails(self) -> Column:
        return reduce(or_, map(isnull, self.columns))


@dataclass(frozen=True)
class AllowedValues:
    """A row fails if ``column`` has a value outside ``values``. As in SQL, null passes."""

    name: str
    column: str
    values: Collection

    def fails(self) -> Column:
        return col(self.column).isNotNull() & ~col(self.column).isin(list(self.values))


@dataclass(frozen=True)
class UniqueKey:
    """All rows with a duplicate key in ``columns`` fail, including the first occurrence."""

    name: str
    columns: Sequence[str]


@dataclass(frozen=True)
class ForeignKey:
    """A row fails unless ``table`` has a row with the same values in ``columns``."""

    name: str
    columns: Sequence[str]
    table: DataFrame


Rule = NotNull | AllowedValues | UniqueKey | ForeignKey


def check_status(rows_failing: Column) -> Column:
    """Return ``passed`` if no rows fail, otherwise ``failed``."""
    return when(rows_failing == 0, PASSED).otherwise(FAILED)


def check_constraints(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``status``, ``rows_checked`` and ``rows_failing`` per ``rule``, optionally grouped by the ``by`` columns.

    Each unique key requires its own scan of the data; all other rules share a single scan.
    """
    result_dfs = [
        _check_unique_key(df, rule, by) for rule in rules if isinstance(rule, UniqueKey)
    ]
    if row_rules := [rule for rule in rules if not isinstance(rule, UniqueKey)]:
        result_dfs.append(_check_row_rules(df, row_rules, by))
    return reduce(DataFrame.unionByName, result_dfs)


def _check_unique_key(df: DataFrame, rule: UniqueKey, by: Sequence[str]) -> DataFrame:
    key_counts_df = df.groupBy(*dict.fromkeys([*by, *rule.columns])).count()
    return _aggregate_failures(key_counts_df, {rule.name: col("count") > 1}, by)


def _check_row_rules(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    """Evaluate row-level rules, pre-aggregating counts so that hot foreign keys do not skew the joins."""
    rules_by_flag = {f"flag_{index}": rule for index, rule in enumerate(rules)}
    foreign_keys = {
        flag: rule
        for flag, rule in rules_by_flag.items()
        if isinstance(rule, ForeignKey)
    }
    group_keys = dict.fromkeys(
        [*by, *(column for rule in foreign_keys.values() for column in rule.columns)]
    )
    flag_columns = [
        rule.fails().alias(flag)
        for flag, rule in rules_by_flag.items()
        if flag not in foreign_keys
    ]
    counts_df = df.groupBy(*group_keys, *flag_columns).count()
    for flag, rule in foreign_keys.items():
        counts_df = with_membership_flag(
            counts_df, rule.table.select(*rule.columns), flag
        )
    failure_conditions = {
        rule.name: ~col(flag) if flag in foreign_keys else col(flag)
        for flag, rule in rules_by_flag.items()
    }
    return _aggregate_failures(counts_df, failure_conditions, by)


def _aggregate_failures(
    counts_df: DataFrame, failure_conditions: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    totals_df = counts_df.groupBy(*by).agg(
        count_rows_where(lit(True)).alias("rows_checked"),
        map_from_arrays(
            lit(list(failure_conditions)),
            array(*map(count_rows_where, failure_conditions.values())),
        ).alias("failing"),
    )
    results_df = totals_df.select("*", explode("failing").alias("rule", "rows_failing"))
    status = check_status(col("rows_failing")).alias("status")
    return results_df.select(*by, "rule", status, "rows_checked", "rows_failing")
