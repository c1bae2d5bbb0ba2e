"""Test operators that split large groups across tasks against plain Python reference results."""

import math
import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql.functions import ceil, col, floor, lit

from airskill.operators import quantiles, relational, sequences
from tests.building import table
from tests.comparing import assert_same_rows, collect_sorted_rows

SCHEMA = "key string, position int, value double"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)

    def random_value():
        return rng.choice(
            [
                None,
                0.0,
                -0.0,
                5.0,
                -rng.expovariate(1),
                rng.lognormvariate(0, 9),
                1 + rng.random() / 1e9,
            ]
        )

    sizes = {"hot": 900, "pair": 2, "single": 1, "few": 11}
    positions = {
        key: sorted(rng.sample(range(-999, 999), n)) for key, n in sizes.items()
    }
    rows_by_key = {
        key: [(position, random_value()) for position in positions[key]]
        for key in sizes
    }
    return rows_by_key | {"blank": [(1, None), (500, None)]}


@pytest.fixture(scope="module")
def rows(spark, groups):
    return table(
        spark, SCHEMA, [(key, *row) for key, group in groups.items() for row in group]
    ).repartition(5)


@pytest.fixture(params=["natural blocks", "sorted blocks"])
def ordered(request, spark, rows):
    if request.param == "natural blocks":
        yield rows, sequences.BlockOrdering(
            ["key"], col("position"), floor(col("position") / 7)
        )
    else:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        partitioned_df, ordering = sequences.sort_into_blocks(
            rows, ["key"], ["position"]
        )
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert (
            partitioned_df.filter("key = 'hot'")
            .select(ordering.block)
            .distinct()
            .count()
            > 4
        )
        yield partitioned_df, ordering


def test_lead_lag_and_row_number(groups, ordered):
    df, ordering = ordered
    df = sequences.with_next(
        df, ordering, ["position", "value"], "next", where=col("value") > 100
    )
    df = sequences.with_previous(df, ordering, ["position", "value"], "previous")
    df = sequences.with_row_number(df, ordering, "number")
    expected = [
        (
            key,
            position,
            i + 1,
            *(group[i - 1] if i else (None, None)),
            *next((row for row in group[i + 1 :] if (row[1] or 0) > 100), (None, None)),
        )
        for key, group in groups.items()
        for i, (position, _) in enumerate(group)
    ]
    assert_same_rows(
        collect_sorted_rows(df, "key", "position", "number", "previous.*", "next.*"),
        expected,
    )


def test_successors_cross_block_boundaries(groups, ordered):
    result = sequences.with_successor(*ordered, ["position", "value"], "next")
    expected = [
        (key, row[0], *successor)
        for key, group in groups.items()
        for row, successor in pairwise(group)
    ]
    assert_same_rows(collect_sorted_rows(result, "key", "position", "next.*"), expected)


def test_top_k_with_large_k_is_correct_after_partial_ranking(spark):
    top_k = relational.top_k_per_key(
        spark.range(300_000).withColumn("key", lit(1)), ["key"], ["id"], 1001
    )
    assert collect_sorted_rows(top_k, "id", "position") == [
        (n, n + 1) for n in range(1001)
    ]


def test_quartiles_and_medians_are_exact(groups, rows):
    values = {
        key: sorted(v for _, v in group if v is not None)
        for key, group in groups.items()
    }
    values = {key: group for key, group in values.items() if group}
    expected = [
        (key, v[math.ceil(len(v) / 4) - 1], v[math.ceil(len(v) * 3 / 4) - 1])
        for key, v in values.items()
    ]
    assert collect_sorted_rows(quantiles.quartiles(rows, ["key"], "value")) == sorted(
        expected
    )
    expected = [(key, statistics.median(v)) for key, v in values.items()]
    assert collect_sorted_rows(
        quantiles.medians(rows, ["key"], "value", "median")
    ) == sorted(expected)


def test_order_statistics_sort_oversized_bucket_across_tasks(groups, rows):
    ranks = {"upper_third": lambda n: ceil(n * 2 / 3), "highest": lambda n: n}
    values = sorted(value for _, value in groups["hot"] if value is not None)
    result = quantiles.order_statistics(
        rows.filter("key = 'hot'"), ["key"], "value", ranks, per_task=1
    )
    assert collect_sorted_rows(result) == [
        ("hot", len(values), values[math.ceil(len(values) * 2 / 3) - 1], values[-1])
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_when_lookup_is_too_large_to_broadcast(
    spark, rows, monkeypatch, how
):
    lookup = table(
        spark,
        "key string, label int",
        [("hot", 1), ("pair", 2), ("pair", 3), ("unused", 4)],
    )
    assert relational.fits_broadcast(lookup) and not relational.fits_broadcast(
        spark.range(10**9)
    )
    monkeypatch.setattr(relational, "fits_broadcast", lambda lookup: False)
    joined = relational.lookup_join(rows, lookup, ["key"], "position", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        rows.join(lookup, "key", how)
    )


def test_first_last_and_top_k_per_key(groups, rows):
    for deduplicate, index in ((relational.keep_first, 0), (relational.keep_last, -1)):
        assert_same_rows(
            collect_sorted_rows(deduplicate(rows, ["key"], ["position"])),
            [(k, *g[index]) for k, g in groups.items()],
        )
    top_k = relational.top_k_per_key(
        rows.withColumnRenamed("position", "place"), ["key"], ["place"], 3
    )
    assert_same_rows(
        collect_sorted_rows(top_k),
        [(k, *row, i + 1) for k, g in groups.items() for i, row in enumerate(g[:3])],
    )
