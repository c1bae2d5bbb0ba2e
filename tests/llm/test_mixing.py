from collections import Counter
from itertools import cycle
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from airskill.llm import mixing, queries
from airskill.llm.execution import read_table
from airskill.llm.mixing import (
    fit_subset_sum,
    compute_length_quotas,
    mix_sources,
    explode_copies,
    assign_cyclic_weights,
)
from tests.building import table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    large_table_planning,
    documents,
    values_by_doc_id,
    add_conflicting_columns,
)

WEIGHT_SCHEMA = "source string, weight double"


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 9), max_size=5),
    st.integers(0, 400),
)
def test_fit_subset_sum_finds_closest_reachable_sum(counts_by_length, budget):
    reachable_sums = {0}
    for length, count in counts_by_length.items():
        reachable_sums = {
            total + length * n for total in reachable_sums for n in range(count + 1)
        }
    selected_counts = fit_subset_sum(
        list(counts_by_length), list(counts_by_length.values()), budget
    )
    assert all(
        0 <= n <= count for n, count in zip(selected_counts, counts_by_length.values())
    )
    assert sum(
        n * length for n, length in zip(selected_counts, counts_by_length)
    ) == min(reachable_sums, key=lambda total: (abs(total - budget), total))


@pytest.mark.parametrize("share", [0.001, 0.37, 0.93])
@pytest.mark.parametrize("most", [3, 10**9])
def test_length_quotas_meet_large_budget_exactly_without_length_bias(share, most):
    lengths = np.arange(0, 3000)
    counts = np.random.default_rng(0).integers(1, most, 3000)
    budget = int(share * (lengths @ counts))
    quotas = compute_length_quotas(lengths, counts, budget, seed=0)
    assert (
        lengths @ quotas == budget and (0 <= quotas).all() and (quotas <= counts).all()
    )
    assert quotas[:1500].sum() / counts[:1500].sum() == pytest.approx(share, abs=0.03)


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [
            (1, "", None, source)
            for source in ("é", None, "b", "B", "", "b", "😀", "\uffff")
        ],
    )
    expected = {"": 5, "B": 2, "b": 1, "é": 5, "\uffff": 2, "😀": 1, None: 5}
    assert dict(collect_sorted_rows(assign_cyclic_weights(docs, (5, 2, 1)))) == expected


def test_source_mix_query_redistributes_excess_budget_and_meets_targets(
    spark, tmp_path
):
    # Of the 3,000-word budget, source a would get 1,154 but is capped at 200. The null source is then
    # capped at 1,200, and b and c split the remaining 1,600.
    lengths_by_source = {
        "a": [1, 9, 90],
        "b": [1, 2, 3, 4] * 60,
        "c": [7, 3] * 70,
        None: [600, 0],
    }
    targets = {"a": 200, "b": 3200 / 3, "c": 1600 / 3, None: 1200}
    rows = [
        ("w\t" * length or None, None, source)
        for source, lengths in lengths_by_source.items()
        for length in lengths
    ]
    documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sampled_word_counts = Counter()
    for row in queries.source_mix(spark, str(tmp_path)).collect():
        source = rows[row.doc_id][2]
        assert (row.source_size, row.target) == (
            sum(lengths_by_source[source]),
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_word_counts[source] += row.taken
    assert sampled_word_counts == {
        source: round(target) for source, target in targets.items()
    }


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    rng = Random(1)
    docs = documents(spark, ["w " * rng.choice([5, 5, 5, 8, 13]) for _ in range(3000)])
    weights_df = table(spark, WEIGHT_SCHEMA, [(None, 1.0)])
    baseline, repartitioned, reseeded = (
        values_by_doc_id(
            mix_sources(docs.repartition(n_partitions), weights_df, 0.4, seed=seed),
            "size",
            "n_copies",
        )
        for n_partitions, seed in ((1, 0), (7, 0), (1, 1))
    )
    assert baseline == repartitioned != reseeded
    assert sum(size * n_copies for size, n_copies in baseline) == round(
        0.4 * sum(size for size, _ in baseline)
    )


def test_selects_lowest_hashes_per_length_with_and_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "SLICE_BITS", 3)
    rng = Random(2)
    docs = documents(spark, ["w " * rng.choice([3, 4, 7]) for _ in range(2000)])
    docs = docs.withColumn("own_draw", xxhash64("doc_id", "text", lit(0)))
    weights_df = table(spark, WEIGHT_SCHEMA, [(None, 1.0)])
    mixed_rows = values_by_doc_id(
        mix_sources(docs, weights_df, 0.45), "size", "own_draw", "n_copies"
    )
    monkeypatch.setattr(mixing, "BROADCAST_LENGTHS", 1)
    with large_table_planning(spark):
        assert (
            values_by_doc_id(
                mix_sources(docs, weights_df, 0.45), "size", "own_draw", "n_copies"
            )
            == mixed_rows
        )
    assert sorted(mixed_rows) == sorted(
        mixed_rows, key=lambda row: (row[0], -row[2], row[1])
    )
    assert sum(size * n_copies for size, _, n_copies in mixed_rows) == round(
        0.45 * sum(size for size, *_ in mixed_rows)
    )


def test_texts_are_not_shuffled_when_auto_broadcast_is_disabled(spark):
    with large_table_planning(spark):
        mixed_df = mix_sources(
            documents(spark, ["a b", "c", "d e f"]),
            table(spark, WEIGHT_SCHEMA, [(None, 1.0)]),
            0.5,
        )
        assert (
            "Exchange hashpartitioning"
            not in mixed_df._jdf.queryExecution().executedPlan().toString()
        )


def test_source_mix_query_matches_reference_targets_on_sample_data(spark, sample_dir):
    rows = values_by_doc_id(
        read_table(spark, sample_dir, "documents"), "source", "text"
    )
    source_sizes = Counter()
    for source, text in rows:
        source_sizes[source] += len(text.encode().split())
    weights, targets = dict(zip(sorted(source_sizes), cycle((5, 2, 1)))), {}
    while weights:
        words_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2 * source_sizes[source]
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    report = values_by_doc_id(
        queries.source_mix(spark, sample_dir), "size", "source_size", "target", "taken"
    )
    sampled_word_counts = Counter()
    for (source, text), (size, source_size, target, n_sampled_words) in zip(
        rows, report, strict=True
    ):
        assert (size, source_size) == (len(text.encode().split()), source_sizes[source])
        assert target == pytest.approx(targets[source]) and n_sampled_words in (
            0,
            size,
            2 * size,
        )
        sampled_word_counts[source] += n_sampled_words
    assert dict(sampled_word_counts) == pytest.approx(targets, rel=0.002)


def test_quota_selects_subset_of_duplicate_rows_without_partition_skew(spark):
    docs = spark.range(0, 32_000, 1, 32).selectExpr(
        "1L AS doc_id", "'a b' AS text", "string(NULL) AS source"
    )
    with large_table_planning(spark):
        mixed_df = mix_sources(
            docs, table(spark, WEIGHT_SCHEMA, [(None, 1.0)]), 1.3, max_epochs=2
        )
        mixed_rows = mixed_df.select("n_copies", spark_partition_id()).collect()
    assert Counter(n_copies for n_copies, _ in mixed_rows) == {1: 22_400, 2: 9_600}
    assert (
        max(Counter(partition_id for _, partition_id in mixed_rows).values())
        < 32_000 / 3
    )


def test_handles_edge_case_rows_unweighted_sources_conflicting_columns_and_empty_input(
    spark,
):
    rows = [(1, "a b", None, "x")] * 3 + [(None, "a b", None, "x")]
    rows += [(2, "w " * 200_000, None, "y"), (3, None, None, "z")]
    docs = add_conflicting_columns(
        documents(spark, rows), "size", "group", "quota", "draw"
    )
    weights_df = table(spark, WEIGHT_SCHEMA, [("x", 1.0), ("z", 1.0), ("absent", 9.0)])
    mixed_df = explode_copies(
        mix_sources(docs, weights_df, volume=10 / 200_008, max_epochs=3)
    )
    assert collect_sorted_rows(mixed_df, "source", "epoch", "quota") == [
        ("x", 1, "clash")
    ] * 4 + [("x", 2, "clash")]
    assert mix_sources(
        docs.limit(0), assign_cyclic_weights(docs.limit(0), [1])
    ).isEmpty()
