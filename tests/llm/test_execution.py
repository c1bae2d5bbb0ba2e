from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rpad, spark_partition_id

from airskill.llm import execution
from airskill.llm.execution import split_by_bloom_filter, salted_join
from tests.llm.corpora import large_table_planning

N_ROWS = 30_000


@pytest.fixture
def tables(spark, monkeypatch):
    """Return a skewed table, a lookup table with duplicate and missing keys, and the row count per key.

    Half of the skewed rows have key 0, a sixth have key 1, and some have a null key.
    """
    monkeypatch.setattr(execution, "ROWS_PER_SALT", 100)
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN 1 WHEN id % 5 > 0 THEN id END AS key"
    skewed_df = spark.range(N_ROWS).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 402).selectExpr("id % 400 AS key", "id AS value")
    return skewed_df, lookup_df, skewed_df.groupBy("key").agg(count("*").alias("n"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("salted_keys", [1, 100])
def test_salted_join_matches_unsalted_join(tables, monkeypatch, how, salted_keys):
    monkeypatch.setattr(execution, "SALTED_KEYS", salted_keys)
    skewed_df, lookup_df, key_counts_df = tables
    joined_df = salted_join(skewed_df, lookup_df, ["key"], key_counts_df, "id", how)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("repeated", [False, True])
def test_salted_join_distributes_hot_key_across_partitions(spark, tables, repeated):
    skewed_df, lookup_df, key_counts_df = tables
    skewed_df = (
        skewed_df.repartition(32, "id").withColumn("id", lit(0))
        if repeated
        else skewed_df
    )
    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], key_counts_df, "id", "left_semi"
    )
    with large_table_planning(spark):
        key_partitions = joined_df.select("key", spark_partition_id()).collect()
    partition_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert (
        partition_counts.total() == N_ROWS // 2
        and max(partition_counts.values()) < partition_counts.total() / 4
    )


@pytest.mark.parametrize(
    ("n_pages", "most_passing"), [(1, N_ROWS), (2048, N_ROWS // 3 + 10)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, monkeypatch, n_pages, most_passing
):
    monkeypatch.setattr(execution, "FILTER_PAGES", n_pages)
    input_df = spark.range(N_ROWS).selectExpr("nullif(id, 1) AS id")
    members_df = spark.range(0, N_ROWS, 3)
    matched_keys, unmatched_keys = (
        [key for (key,) in df.collect()]
        for df in split_by_bloom_filter(input_df, members_df, "id")
    )
    assert (
        set(range(0, N_ROWS, 3)) <= set(matched_keys)
        and len(matched_keys) <= most_passing
    )
    assert Counter(matched_keys + unmatched_keys) == Counter(
        [0, None, *range(2, N_ROWS)]
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    session = spark.newSession()
    texts_df = session.range(3000, numPartitions=1).select(
        rpad(col("id").cast("string"), 10_000, "x").alias("text")
    )
    # An Arrow slice shares its parent batch's buffer, so the buffer size measures the whole batch.
    buffer_sizes_df = execution.with_arrow_columns(
        texts_df,
        ["text"],
        lambda chunk: [[chunk.buffers()[2].size] * len(chunk)],
        "held long",
    )
    n_rows, max_buffer_bytes = buffer_sizes_df.agg(count("*"), F.max("held")).first()
    assert n_rows == 3000 and max_buffer_bytes < 2 * execution.SLICE_BYTES


def test_user_configured_arrow_batch_size_is_preserved(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "32m")
    execution.limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "32m"
