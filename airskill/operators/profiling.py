"""Exact data profiling for arbitrary DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
)

from airskill.functions.text import quoted_col
from airskill.operators.sequences import number_rows


def value_counts(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Count each non-null value and assign a ``position`` by descending frequency, breaking ties by value."""
    counts = (
        df.filter(quoted_col(column).isNotNull())
        .groupBy(quoted_col(column).alias("member"))
        .agg(count("*").alias("n"))
    )
    return number_rows(counts, [desc("n"), "member"], "position").toDF(
        column, count_name, "position"
    )


def count_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``n_distinct``, the exact count of distinct non-null values."""
    return df.agg(count_distinct(quoted_col(column)).alias("n_distinct"))


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and exact row, non-null and distinct counts."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            count(quoted_col(name)).alias("n_filled"),
            count_distinct(quoted_col(name)).alias("n_distinct"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
