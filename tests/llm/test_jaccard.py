from collections.abc import Callable, Iterable
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airskill.llm import jaccard
from airskill.llm.deviations import split_families
from airskill.llm.jaccard import (
    Similarity,
    Tile,
    count_spare_signatures,
    near_duplicate_components,
    find_similar_pairs,
)
from tests.building import table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    add_conflicting_columns,
    words,
)


def shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def links(shingle_sets: dict, threshold_percent: int) -> list[tuple]:
    pair_sizes = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, n_shared, n_union)
        for a, b, n_shared, n_union in pair_sizes
        if n_union and 100 * n_shared >= threshold_percent * n_union
    ]


@pytest.fixture(scope="module")
def texts():
    """Return exact duplicates, near-duplicates around the threshold, growing prefixes and texts sharing a passage."""
    rng, corpus = Random(1), list(EDGE_CASE_TEXTS)
    for n_words in (2, 9, 30, 66, 130):
        base_words = words(rng, n_words)
        for _ in range(16):
            edited_words = list(base_words)
            for _ in range(rng.randrange(n_words // 25 + 2)):
                pos = rng.randrange(len(edited_words) + 1)
                edited_words[pos : pos + rng.randrange(2)] = words(
                    rng, rng.randrange(3)
                )
            corpus.append(rng.choice([" ", "\n\t"]).join(edited_words).title())
    chain_words = words(rng, 150)
    shared_passage = random_sentence(rng, 60)
    corpus += [" ".join(chain_words[: int(20 * 1.1**step)]) for step in range(22)]
    corpus += [
        f"{shared_passage} {random_sentence(rng, rng.randrange(1, 25))}"
        for _ in range(30)
    ]
    return rng.sample(corpus, len(corpus))


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 300),
    st.sampled_from([0.3, 0.5, 0.8, 0.85, 1.0]),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_pairs_at_threshold_pass_signature_and_bitmap_filters(
    n_shared, threshold, left_fraction, seed
):
    similarity = Similarity.of(5, threshold)
    n_union = similarity.largest_partner(n_shared)
    hashes = np.random.default_rng(seed).integers(2**64, size=n_union, dtype=np.uint64)
    n_left_only = round(left_fraction * (n_union - n_shared))
    shingle_sets = np.sort(hashes[: n_left_only + n_shared]), np.sort(
        hashes[n_left_only:]
    )
    band = max(map(len, shingle_sets)).bit_length()
    assert np.count_nonzero(
        np.intersect1d(*map(similarity.signatures, shingle_sets)) % 32 == band
    ) > count_spare_signatures(band)
    tile = Tile(
        pa.table(
            {
                "label": [1, 2],
                "shingles": [shingle_set.tobytes() for shingle_set in shingle_sets],
            }
        ),
        similarity,
    )
    assert tile.all_links().tolist() == [[1, 2, n_shared, n_union]]


def test_bitmap_filter_prunes_texts_sharing_only_a_passage():
    rng, similarity = Random(2), Similarity.of(5, 0.8)
    shared_passage = random_sentence(rng, 120)
    shingle_sets = [
        similarity.shingles(
            f"{shared_passage} {random_sentence(rng, 60)}".encode()
        ).tobytes()
        for _ in range(50)
    ]
    assert (
        not Tile(pa.table({"label": range(50), "shingles": shingle_sets}), similarity)
        .candidates(0)
        .size
    )


def test_shared_boilerplate_produces_few_candidates(spark):
    rng = Random(3)
    boilerplate = random_sentence(rng, 100)
    docs = documents(
        spark,
        [
            f"{random_sentence(rng, rng.randrange(200, 500))} {boilerplate}"
            for _ in range(500)
        ],
    )
    sketches_df = jaccard._compute_sketches(docs, Similarity.of(5, 0.8))
    assert (
        jaccard._assign_families(
            sketches_df, jaccard._select_representatives(sketches_df)
        ).count()
        < 5
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_sets"), [(4, 85, 2048), (5, 80, 2)]
)
def test_connected_components_match_brute_force(
    spark, texts, width, percent, block_sets
):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    component_ids = list(shingle_sets)
    for a, b, *_ in links(shingle_sets, percent):
        merged_ids = {component_ids[a], component_ids[b]}
        component_ids = [
            min(merged_ids) if label in merged_ids else label for label in component_ids
        ]
    components_df = near_duplicate_components(
        documents(spark, texts), width, percent / 100, block_sets
    )
    assert collect_sorted_rows(components_df) == [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts):
    shingle_sets = [shingles(text, 5) for text in texts]
    pairs_df, membership_df = find_similar_pairs(documents(spark, texts), block_sets=4)
    assert collect_sorted_rows(pairs_df) == links(
        {shingle_sets.index(shingle_set): shingle_set for shingle_set in shingle_sets},
        80,
    )
    assert collect_sorted_rows(membership_df) == [
        (doc_id, shingle_sets.index(shingle_set))
        for doc_id, shingle_set in enumerate(shingle_sets)
        if shingle_set
    ]


def make_near_duplicate_texts(
    count: int,
    choose_positions: Callable[[Random], Iterable[int]],
    n_values: int,
    size: int = 200,
) -> list[str]:
    """Generate variants of a template, filling each position from ``choose_positions`` with one of ``n_values`` words."""
    rng, variants = Random(6), []
    for _ in range(count):
        replacements = {
            pos: f"value{rng.randrange(n_values)}" for pos in choose_positions(rng)
        }
        variants.append(
            " ".join(replacements.get(pos, f"word{pos}") for pos in range(size))
        )
    return variants


def make_single_family_tables(spark, texts: list[str], similarity: Similarity) -> tuple:
    member_rows = [(0, 8, doc_id, doc_id) for doc_id in range(len(texts))]
    shingle_rows = enumerate(
        similarity.shingles(text.encode()).tobytes() for text in texts
    )
    schemas = (
        "family long, band int, doc_id long, label long",
        "doc_id long, shingles binary",
    )
    return tuple(
        table(spark, *schema_and_rows)
        for schema_and_rows in zip(schemas, (member_rows, shingle_rows))
    )


def test_split_families_colocates_similar_pairs_with_at_most_one_late_member(spark):
    variants = make_near_duplicate_texts(
        300,
        lambda rng: rng.sample(range(0, 70, 5), rng.randrange(1, 5)),
        n_values=2,
        size=70,
    )
    texts = [text.rsplit(" ", doc_id % 7)[0] for doc_id, text in enumerate(variants)]
    similarity = Similarity.of(4, 0.85)
    late_flags = [{} for _ in texts]
    for row in split_families(
        *make_single_family_tables(spark, texts, similarity),
        similarity.shared,
        similarity.total,
    ).collect():
        late_flags[row.doc_id][row.family] = row.is_late
    similar_pairs = links(
        {doc_id: shingles(text, 4) for doc_id, text in enumerate(texts)}, 85
    )
    assert len(similar_pairs) > 200
    for a, b, *_ in similar_pairs:
        assert any(
            not (late_flags[a][family] and late_flags[b][family])
            for family in late_flags[a].keys() & late_flags[b].keys()
        )


def test_templated_docs_below_threshold_are_mostly_pruned_before_tiling(spark):
    texts = make_near_duplicate_texts(
        2000, lambda rng: (20, 60, 110, 170), n_values=50_000
    )
    similarity = Similarity.of(4, 0.85)
    blocks_df = jaccard._build_comparison_blocks(
        *make_single_family_tables(spark, texts, similarity), similarity, block_sets=50
    )
    # Without family splitting, each document would be compared against all 40 blocks, one tile per block.
    assert 0 < blocks_df.agg(F.sum(jaccard._n_tiles())).first()[0] < len(texts) / 2


def test_handles_duplicate_and_null_ids_skew_long_texts_and_conflicting_columns(spark):
    long_text = " ".join(map(str, range(150_000)))
    rows = [
        (None, "a b"),
        (-5, "a b"),
        (-5, "a b"),
        (2, "A  b"),
        (2, "c"),
        (3, "c"),
        (7, long_text),
        (8, f"x {long_text}"),
    ]
    skewed_rows = [
        (doc_id, f"{long_text[:300]} {doc_id}") for doc_id in range(100, 700)
    ]
    docs = add_conflicting_columns(
        documents(spark, rows + skewed_rows), "component_id", "signature", "shingles"
    )
    actual = collect_sorted_rows(
        near_duplicate_components(docs, block_sets=100), "doc_id", "component_id"
    )
    assert actual[:8] == [
        (None, None),
        (-5, -5),
        (-5, -5),
        (2, -5),
        (2, -5),
        (3, -5),
        (7, 7),
        (8, 7),
    ]
    assert actual[8:] == [(doc_id, 100) for doc_id, _ in skewed_rows]


def test_duplicate_rows_across_partitions_share_a_component(spark):
    text = random_sentence(Random(4), 90)
    rows = [(9, text)] * 400 + [(4, f"{text} end"), (5, random_sentence(Random(5), 90))]
    actual = collect_sorted_rows(
        near_duplicate_components(documents(spark, rows).repartition(16)),
        "doc_id",
        "component_id",
    )
    assert actual == [(4, 4), (5, 5)] + [(9, 4)] * 400


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_components(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_components(documents(spark, []), threshold=0)
