"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Candidate generation. Sets are bucketed into size bands, and each is hash-partitioned into more partitions
   than it can differ in from a similar set. Similar sets therefore share several partition signatures
   (Arasu et al., VLDB 2006), so each can drop its most frequent ones, which come from boilerplate. Sets that
   share any remaining signature form a candidate group, called a family. Most documents belong to no family
   and need no further processing.
2. Verification. The sets of each family and band are compared in tiles (block pairs) of bounded size. Each set
   gets a hashed bitmap, and the Hamming distance between two bitmaps gives an upper bound on the overlap
   (Sandes et al., 2020). Only pairs that pass this filter are intersected, as sorted arrays.

There are no false negatives, barring 64-bit shingle hash collisions. Exact duplicates are processed once. A large
family of near duplicates takes linear time, because sets already known to be connected are not compared. A family
whose members overlap heavily but stay below the threshold is split by :mod:`airskill.llm.deviations`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from airskill.llm.deviations import FAMILY_KEY, split_families
from airskill.llm.execution import (
    split_by_bloom_filter,
    salted_join,
    stored,
    to_utf8_bytes,
    with_arrow_columns,
)
from airskill.operators.components import connected_components
from airskill.operators.relational import keep_first, lookup_join

MAX_SETS_PER_BLOCK = 2048
MAX_SHINGLES_PER_BLOCK = 1 << 21
BITS_PER_SHINGLE = 4

_BAND_BITS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_spare_signatures(band: int) -> int:
    """Return how many signatures a set can safely drop in the band of sizes below ``2 ** band``."""
    return band // 3 + (1 << band) // 64


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold of ``shared / total`` over shingles of ``shingle_words`` consecutive words."""

    shingle_words: int
    shared: int
    total: int

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> "Similarity":
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        return cls(
            shingle_words,
            *Fraction(threshold).limit_denominator(10**6).as_integer_ratio(),
        )

    def holds(self, intersection, union):
        """Return whether the intersection and union sizes meet the threshold. Accepts scalars or arrays."""
        return intersection * self.total >= union * self.shared

    def largest_partner(self, size: int) -> int:
        return size * self.total // self.shared

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1].copy()
        for offset in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return the partition signatures of a set, with the band encoded in the lowest bits.

        Two similar sets share more than :func:`count_spare_signatures` signatures in the band of the larger set.
        Sets that differ in d shingles differ in at most d partitions, so their first d + k partitions in a common
        order have k in common. Larger partitions come first because their signatures are rarer.
        """
        size = len(shingles)
        band_signatures = [np.empty(0, np.uint64)]
        max_size = self.largest_partner(size)
        for band in range(size.bit_length(), max_size.bit_length() + 1) if size else ():
            n_common = count_spare_signatures(band) + 1
            n_partitions = max(
                8, (self.largest_partner(1 << band) - (1 << band) + n_common) * 5 // 4
            )
            partition_ids = ((shingles >> 32) * n_partitions >> 32).astype(np.intp)
            partition_hashes = (
                np.arange(n_partitions, dtype=np.uint64) * _HASH_MULTIPLIER
            )
            np.add.at(partition_hashes, partition_ids, shingles)
            prefix = np.argsort(
                -np.bincount(partition_ids, minlength=n_partitions), kind="stable"
            )[: max_size - size + n_common]
            band_signatures.append(partition_hashes[prefix] << _BAND_BITS | band)
        return np.concatenate(band_signatures).view(np.int64)


class Tile:
    """A batch of shingle sets from one size band, sorted by size, with a bitmap for each set."""

    def __init__(self, table: pa.Table, similarity: Similarity):
        sets = [
            np.frombuffer(data, np.uint64) for data in table["shingles"].to_pylist()
        ]
        order = np.argsort([len(shingles) for shingles in sets])
        self.similarity = similarity
        self.sets = [sets[row] for row in order]
        self.labels = table["label"].to_numpy()[order]
        self.sizes = np.array([len(shingles) for shingles in self.sets])
        n_bits = -(-int(self.sizes[-1]) * BITS_PER_SHINGLE // 64) * 64
        self.bitmaps = np.stack(
            [self._bitmap(shingles, n_bits) for shingles in self.sets]
        )

    @staticmethod
    def _bitmap(shingles: np.ndarray, n_bits: int) -> np.ndarray:
        """Build a bitmap in which each shingle toggles one bit, so shared shingles cancel out under XOR."""
        bit_counts = np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
        return np.packbits(bit_counts & 1).view(np.uint64)

    def candidates(self, row: int) -> np.ndarray:
        """Return later rows with a different label that pass the size and bitmap filters, nearest first."""
        end = self.sizes.searchsorted(
            self.similarity.largest_partner(self.sizes[row]), "right"
        )
        other_rows = (
            row + 1 + np.flatnonzero(self.labels[row + 1 : end] != self.labels[row])
        )
        hamming_distances = np.bitwise_count(
            self.bitmaps[other_rows] ^ self.bitmaps[row]
        ).sum(axis=1, dtype=np.int64)
        combined_sizes = self.sizes[other_rows] + self.sizes[row]
        max_overlap = (combined_sizes - hamming_distances) // 2
        is_candidate = self.similarity.holds(max_overlap, combined_sizes - max_overlap)
        return other_rows[is_candidate][np.argsort(hamming_distances[is_candidate])]

    def links(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield (lower label, higher label, intersection size, union size) for each similar pair.

        The caller may merge labels during iteration.
        """
        for row in range(len(self.sets) - 1):
            for candidate in self.candidates(row):
                if self.labels[row] != self.labels[candidate]:
                    left, right = self.sets[row], self.sets[candidate]
                    intersection = np.count_nonzero(
                        right.take(right.searchsorted(left), mode="clip") == left
                    )
                    if self.similarity.holds(
                        intersection, union := len(left) + len(right) - intersection
                    ):
                        yield *sorted(
                            self.labels[[row, candidate]]
                        ), intersection, union

    def all_links(self) -> np.ndarray:
        return np.array(list(self.links()), np.int64).reshape(-1, 4)

    def spanning_links(self) -> np.ndarray:
        """Return an edge from each label to the lowest label in its connected component, excluding self-loops."""
        original_labels = self.labels.copy()
        for low, high, _, _ in self.links():
            self.labels[self.labels == high] = low
        return np.column_stack([original_labels, self.labels])[
            original_labels != self.labels
        ]


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), "text")


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the size, fingerprint and signatures of each row's shingle set."""

    def sketch_batch(texts: pa.Array) -> list[list]:
        sets = [similarity.shingles(text) for text in to_utf8_bytes(texts)]
        return [
            list(map(func, sets))
            for func in (len, xxh3_128_digest, similarity.signatures)
        ]

    schema = "n_shingles long, fingerprint binary, signatures array<long>"
    return stored(
        with_arrow_columns(
            _select_id_and_text(docs), ["text"], sketch_batch, schema
        ).drop("text")
    )


def _filter_valid_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))


def _select_representatives(sketches: DataFrame) -> DataFrame:
    """Return the lowest id and the row count for each distinct shingle set."""
    groups = _filter_valid_sketches(sketches).groupBy("fingerprint")
    return stored(
        groups.agg(F.min("doc_id").alias("original_id"), count("*").alias("n"))
    )


def _map_to_representatives(
    sketches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``original_id`` for each row whose fingerprint is in ``representatives``."""
    fingerprints = _filter_valid_sketches(sketches).select("doc_id", "fingerprint")
    return salted_join(
        fingerprints, representatives, ["fingerprint"], representatives, "doc_id"
    ).select("doc_id", "original_id")


def _find_signature_leaders(sketches: DataFrame) -> DataFrame:
    """Return, per document and band, the ``leader`` (lowest id) of each shared signature that survives pruning.

    The most frequent signatures are pruned. The rarest signature that two similar sets share survives in both,
    because all their other shared signatures rank ahead of it. Rows are ranked within their input partition
    (``lot``), so a heavily repeated id does not cause skew.
    """
    valid_sketches = _filter_valid_sketches(sketches).select(
        "doc_id", "signatures", spark_partition_id().alias("lot")
    )
    postings = valid_sketches.select(
        "doc_id", "lot", explode("signatures").alias("signature")
    )
    leaders = postings.groupBy("signature").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    leaders = stored(leaders.filter(col("n") > 1))
    shared_postings = salted_join(postings, leaders, ["signature"], leaders, "doc_id")
    shared_postings = shared_postings.withColumn(
        "band", col("signature").bitwiseAND((1 << _BAND_BITS) - 1).cast("int")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id", "lot", "band").orderBy(desc("n"), "signature")
    )
    n_spare = lit([count_spare_signatures(band) for band in range(1 << _BAND_BITS)])[
        col("band")
    ]
    required_postings = shared_postings.withColumn(
        "needed", frequency_rank > n_spare
    ).filter("needed")
    return stored(required_postings.select("doc_id", "leader", "band").distinct())


def _assign_families(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return the family, band and family size of each representative that may be similar to another.

    A signature's family is the lowest leader of its own leader. This single pointer-jumping step groups near
    duplicates without transitively merging the whole corpus.
    """
    doc_leaders = _find_signature_leaders(sketches)
    min_leaders = (
        doc_leaders.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "home")
    )
    doc_leaders = doc_leaders.join(
        representatives.select(col("original_id").alias("doc_id")),
        "doc_id",
        "left_semi",
    )
    resolved_leaders = lookup_join(
        doc_leaders, min_leaders, ["leader"], "doc_id", "left"
    )
    members = stored(
        resolved_leaders.select(
            coalesce("home", "leader").alias("family"), "band", "doc_id"
        ).distinct()
    )
    family_sizes = (
        members.groupBy(*FAMILY_KEY)
        .agg(count("*").alias("n_members"))
        .filter(col("n_members") > 1)
    )
    return stored(lookup_join(members, family_sizes, FAMILY_KEY, "doc_id"))


def _build_shingle_sets(
    docs: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute the shingle sets of family members. Texts are re-read because they are smaller than all the sets."""

    def shingle_batch(texts: pa.Array) -> list[list[bytes]]:
        return [[similarity.shingles(text).tobytes() for text in to_utf8_bytes(texts)]]

    candidate_docs, _ = split_by_bloom_filter(
        _select_id_and_text(docs), members, "doc_id"
    )
    member_docs = candidate_docs.join(
        members.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
    )
    return stored(
        with_arrow_columns(member_docs, ["text"], shingle_batch, "shingles binary")
        .drop("text")
        .distinct()
    )


def _n_blocks(n_sets: Column, block_sets: int) -> Column:
    """Return the number of blocks needed for ``n_sets`` sets in the row's band."""
    block_capacity = floor(MAX_SHINGLES_PER_BLOCK / F.pow(2, "band"))
    return ceil(n_sets / least(greatest(block_capacity, lit(1)), lit(block_sets)))


def _assign_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    n_blocks = _n_blocks(col("n_members"), block_sets)
    block = pmod(xxhash64("doc_id"), n_blocks)
    return members.withColumns(
        {"label": col("doc_id"), "n_blocks": n_blocks, "block": block}
    )


def _n_tiles() -> Column:
    """Return a member's tile count when its family's first ``n_open`` blocks are paired with all its blocks."""
    return when(col("block") < col("n_open"), col("n_blocks")).otherwise(col("n_open"))


def _compare_blocks(
    blocks: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    find_edges: Callable,
    columns: list,
) -> DataFrame:
    """Pair each family's first ``n_open`` blocks with all its blocks and apply ``find_edges`` to each tile."""

    def compare_tile(table: pa.Table) -> pa.Table:
        return pa.table(list(find_edges(Tile(table, similarity)).T), columns)

    replicated = blocks.join(sets, "doc_id").withColumn(
        "partner", explode(sequence(lit(0), _n_tiles() - 1))
    )
    tile_key = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    tiles = replicated.select(*FAMILY_KEY, *tile_key, "label", "shingles").groupBy(
        *FAMILY_KEY, "low", "high"
    )
    return tiles.applyInArrow(
        compare_tile, ", ".join(f"{column} long" for column in columns)
    )


def _reassign_blocks_by_group(
    members: DataFrame, group_key: Column, block_sets: int
) -> DataFrame:
    """Reassign members to blocks, given that members with the same ``group_key`` need not be compared.

    Members outside the largest group fill the first ``n_open`` blocks. A family that fits in one block is not
    split, and a family whose members all have the same label is dropped.
    """
    members = stored(
        members.select(
            "origin", *FAMILY_KEY, "doc_id", "label", group_key.alias("camp")
        )
    )
    label_bounds = F.min("label").alias("lowest"), F.max("label").alias("highest")
    group_stats = members.groupBy(*FAMILY_KEY, "camp").agg(
        count("*").alias("n"), *label_bounds
    )
    family_stats = group_stats.groupBy(*FAMILY_KEY).agg(
        max_by("camp", struct("n", "camp")).alias("main"),
        _n_blocks(F.sum("n") - F.max("n"), block_sets).alias("n_open"),
        when(_n_blocks(F.sum("n"), block_sets) > 1, _n_blocks(F.max("n"), block_sets))
        .otherwise(0)
        .alias("n_main"),
        (F.min("lowest") < F.max("highest")).alias("is_divided"),
    )
    n_open = col("n_open")
    n_main = col("n_main")
    member_hash = xxhash64("doc_id", "band")
    in_main_group = col("camp").eqNullSafe(col("main")) & (n_main > 0)
    block = (
        when(in_main_group, n_open + pmod(member_hash, n_main))
        .otherwise(pmod(member_hash, n_open))
        .alias("block")
    )
    unresolved = lookup_join(
        members,
        family_stats.filter(col("is_divided") & (n_open > 0)),
        FAMILY_KEY,
        "doc_id",
    )
    return unresolved.select(
        "origin",
        *FAMILY_KEY,
        "doc_id",
        "label",
        block,
        "n_open",
        (n_open + n_main).alias("n_blocks"),
    )


def _build_comparison_blocks(
    members: DataFrame, sets: DataFrame, similarity: Similarity, block_sets: int
) -> DataFrame:
    """Assign blocks so that any two similar members of a family are compared, unless they share a ``label``.

    A family with several blocks outside its largest group would take quadratic time, so it is split if that
    sends fewer sets to tiles.
    """
    unsplit = stored(
        _reassign_blocks_by_group(
            members.withColumn("origin", col("family")), col("label"), block_sets
        )
    )
    oversized = unsplit.filter(col("n_open") > 1)
    if oversized.isEmpty():
        return unsplit
    subfamilies = split_families(oversized, sets, similarity.shared, similarity.total)
    split = _reassign_blocks_by_group(
        subfamilies, when(~col("is_late"), col("label")), block_sets
    )
    plans = stored(
        oversized.withColumn("is_split", lit(False)).union(
            split.withColumn("is_split", lit(True))
        )
    )
    split_savings = F.sum(when(col("is_split"), -_n_tiles()).otherwise(_n_tiles()))
    split_decisions = stored(
        plans.groupBy("origin", "band").agg((split_savings > 0).alias("is_split"))
    )
    selected_blocks = lookup_join(
        plans, split_decisions, split_decisions.columns, "doc_id"
    ).select(unsplit.columns)
    return unsplit.filter(col("n_open") == 1).union(selected_blocks)


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = MAX_SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the lowest id in the row's connected component of the similarity graph.

    Text is split on ASCII whitespace, with A-Z lowercased; a text with fewer than ``shingle_words`` words is a
    single shingle. ``threshold`` is inclusive. A null or blank text matches nothing. Rows with the same id are
    treated as one document, and a row with a null id has no component. Other columns are ignored, and empty
    input gives empty output. ``block_sets`` bounds the work per task and does not affect the result.
    """
    similarity = Similarity.of(shingle_words, threshold)
    sketches = _compute_sketches(docs, similarity)
    representatives = _select_representatives(sketches)
    members = _assign_families(sketches, representatives)
    sets = _build_shingle_sets(docs, members, similarity)
    blocks = _assign_blocks(members, block_sets)

    def find_spanning_edges(assigned_blocks: DataFrame) -> DataFrame:
        return _compare_blocks(
            assigned_blocks,
            sets,
            similarity,
            Tile.spanning_links,
            ["node", "component"],
        )

    # First pass: compare every block with its family's first block, which finds nearly all connections.
    exact_duplicates = _map_to_representatives(
        sketches, representatives.filter(col("n") > 1)
    )
    components = connected_components(
        find_spanning_edges(blocks.withColumn("n_open", lit(1))).union(exact_duplicates)
    )
    # Second pass: of the remaining pairs, only those with a member outside the largest component need comparing.
    pending = blocks.filter((col("n_blocks") > 2) & (col("block") > 0))
    if not pending.isEmpty():
        pending = pending.join(components.toDF("doc_id", "component"), "doc_id", "left")
        pending = pending.withColumn("label", coalesce("component", "doc_id"))
        components = connected_components(
            find_spanning_edges(
                _build_comparison_blocks(pending, sets, similarity, block_sets)
            ).union(components)
        )

    clustered = sketches.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return clustered.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep one row of ``docs``, with the lowest id, per component from :func:`near_duplicate_components`.

    Rows with the same id are treated as one document even if their texts differ, and the row with the lowest text
    hash is kept. All rows with a null id are kept. Columns are preserved regardless of their names, and empty
    input gives empty output. Only rows that might be dropped are shuffled.
    """
    duplicate_ids = components.groupBy("doc_id").agg(
        count("*").alias("n"), expr("any(doc_id > component_id) AS goes")
    )
    duplicate_ids = stored(
        duplicate_ids.filter("doc_id IS NOT NULL AND (goes OR n > 1)")
    )
    aliases = [
        name if name in ("doc_id", "text") else f"kept_{index}"
        for index, name in enumerate(docs.columns)
    ]
    candidate_docs, unique_docs = split_by_bloom_filter(
        docs.toDF(*aliases).dropna(subset="doc_id"), duplicate_ids, "doc_id"
    )
    deduplicated = keep_first(candidate_docs, ["doc_id"], xxhash64("text")).join(
        duplicate_ids.filter("goes"), "doc_id", "left_anti"
    )
    return (
        docs.filter(col("doc_id").isNull())
        .union(unique_docs)
        .union(deduplicated.select(aliases))
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = MAX_SETS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a mapping from each valid row to its set's ``original_id``.

    Pairs have the columns ``left_id`` < ``right_id``, ``n_shared`` and ``n_union``. The pair count is quadratic in
    the size of a near-duplicate cluster; :func:`near_duplicate_components` uses the same matching rules and
    avoids that cost.
    """
    similarity = Similarity.of(shingle_words, threshold)
    sketches = _compute_sketches(docs, similarity)
    representatives = _select_representatives(sketches)
    members = _assign_families(sketches, representatives)
    sets = _build_shingle_sets(docs, members, similarity)
    blocks = _assign_blocks(members, block_sets)
    assigned_blocks = blocks.filter(col("n_blocks") <= 2).withColumn(
        "n_open", col("n_blocks")
    )
    if not (large_families := blocks.filter(col("n_blocks") > 2)).isEmpty():
        assigned_blocks = assigned_blocks.unionByName(
            _build_comparison_blocks(large_families, sets, similarity, block_sets),
            allowMissingColumns=True,
        )
    pairs = _compare_blocks(
        assigned_blocks,
        sets,
        similarity,
        Tile.all_links,
        ["left_id", "right_id", "n_shared", "n_union"],
    )
    return pairs.distinct(), _map_to_representatives(sketches, representatives)
