"""Exact substring deduplication of a corpus, using bucket-pointer refinement of its suffixes.

Suffixes are sorted only deep enough to determine which share a fixed-length prefix, called a window. Several
window lengths can be handled in one refinement, which reaches the shorter lengths on the way to the longer ones.

1. A suffix's anchor is the minimizer (the q-gram with the smallest hash) of its shortest window, so equal windows
   have equal anchors. Consecutive suffixes with the same anchor are grouped into a segment, represented by hashes.
   Most anchors occur only once and are dropped.
2. Identical segments are counted before their bytes are shuffled. A segment that occurs more than once is a
   duplicate in its entirety.
3. The bytes of an anchor's distinct segments (its variants) are shuffled to one task. Their suffixes are bucketed by
   q-gram, and each bucket is split by the bucket pointers at later offsets (Schuermann and Stoye, 2007).

A skewed anchor with too many variants for one task, such as at the boundary of a very common passage, is split into
parts that are refined separately. Each part's windows are then deduplicated, repartitioned by window hash and
refined together with those of the other parts. Results are exact barring hash collisions.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    every,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from airskill.llm.execution import (
    iter_batch_slices,
    split_by_bloom_filter,
    salted_join,
    stored,
    to_utf8_bytes,
    with_arrow_columns,
)

SHARD_BYTES = 1 << 18
BUCKET_BYTES = 2 << 20

_TEXT_KEY = ["owner", "version"]
_VARIANT_KEY = ["anchor", "digest"]
_SHAPE_COLUMNS = ["size", "n_suffixes"]
_RANGE_COLUMNS = [*_VARIANT_KEY, "length", "low", "high"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CHUNK_SIZE = 1 << 18
_INITIAL_DEPTH = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_q_grams(data: bytes, min_bytes: int) -> tuple[np.ndarray, int]:
    """Return the hash of every q-gram in ``data``, and q itself (8, or up to a third of ``min_bytes``)."""
    hashes = (
        np.ndarray(len(data) - _INITIAL_DEPTH + 1, "<u8", data, strides=1)
        * _HASH_MULTIPLIER
    )
    q = _INITIAL_DEPTH
    while 6 * q <= min_bytes:
        mixed = hashes[:-q].copy()
        for shift in (32, 29):
            mixed ^= mixed >> shift
            mixed *= _HASH_MULTIPLIER
        mixed += hashes[q:]
        hashes, q = mixed, 2 * q
    return hashes, q


def _find_anchors(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor hash of each run of windows that share an anchor."""
    hashes, q = _hash_q_grams(data, min_bytes)
    # Store the position in the low bits so that ties resolve to the leftmost q-gram.
    minimizers = hashes & ~np.uint64(0xFFFFFFFF) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while (step := min(span, min_bytes - q + 1 - span)) > 0:
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    starts = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1]
    )
    return starts, hashes[minimizers[starts] & 0xFFFFFFFF].view(np.int64)


def split_into_segments(
    text: bytes, lengths: Sequence[int]
) -> dict[tuple[int, int, int, int], list[int]]:
    """Return the start offsets of a text's segments, keyed by ``(anchor, digest, size, n_suffixes)``.

    ``lengths`` must be ascending. Every suffix long enough for a window is among the first ``n_suffixes`` of exactly
    one segment, and that segment contains the bytes of all its windows.
    """
    segments = {}
    min_length = lengths[0]
    max_length = lengths[-1]
    for chunk_start in range(0, len(text) - min_length + 1, _CHUNK_SIZE):
        chunk = text[chunk_start : chunk_start + _CHUNK_SIZE + max_length - 1]
        starts, anchors = (
            array.tolist()
            for array in _find_anchors(
                chunk[: _CHUNK_SIZE + min_length - 1], min_length
            )
        )
        for anchor, start, end in zip(
            anchors,
            starts,
            [*starts[1:], min(_CHUNK_SIZE, len(chunk) - min_length + 1)],
        ):
            content = chunk[start : end + max_length - 1]
            digest = xxh3_64_intdigest(content) ^ (end - start)
            segments.setdefault(
                (anchor, digest - (1 << 63), len(content), end - start), []
            ).append(chunk_start + start)
    return segments


def _refine_buckets(
    suffixes: np.ndarray,
    keys: np.ndarray,
    depth: int,
    bytes_left: np.ndarray,
    lengths: Sequence[int],
) -> list:
    """Return the bucket pointers at each of ``lengths``, given ``keys`` that identify each suffix's first ``depth`` bytes.

    Suffixes are sorted into buckets by key. Each points to its bucket, or to 0 if the bucket is a singleton. The next
    key combines a suffix's updated pointer with the pointer at a later offset (prefix doubling).
    """
    pointers = np.zeros(len(bytes_left), np.int32)
    if not len(suffixes):
        return [pointers] * len(lengths)
    order = np.argsort(keys)
    keys = keys[order]
    is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    pointers[suffixes[order]] = np.cumsum(is_boundary[:-1], dtype=np.int32) * ~(
        is_boundary[:-1] & is_boundary[1:]
    )
    results = [pointers] if depth == lengths[0] else []
    if not (lengths := lengths[len(results) :]):
        return results
    offset = min(depth, lengths[0] - depth)
    is_shared = pointers > 0
    suffixes = np.flatnonzero(
        is_shared[:-offset]
        & is_shared[offset:]
        & (bytes_left[:-offset] >= depth + offset)
    )
    keys = pointers[suffixes].astype(np.int64) << 32 | pointers[suffixes + offset]
    del order, is_boundary, pointers, is_shared
    return results + _refine_buckets(
        suffixes, keys, depth + offset, bytes_left, lengths
    )


def find_repeated_ranges(
    segments: list[bytes], n_suffixes: Sequence[int], lengths: Sequence[int]
) -> np.ndarray:
    """Return the segment index, window length, start and end of each run of duplicate windows in ``segments``.

    Only the windows of each segment's first ``n_suffixes`` count, since later ones belong to the next segment.
    """
    sizes = np.array([len(segment) for segment in segments], np.int32)
    ends = np.cumsum(sizes, dtype=np.int32)
    bytes_left = np.repeat(ends, sizes) - np.arange(ends[-1], dtype=np.int32)
    owned_suffixes = np.flatnonzero(
        bytes_left > np.repeat(sizes - np.array(n_suffixes, np.int32), sizes)
    )
    hashes, q = _hash_q_grams(b"".join(segments), lengths[0])
    suffixes = np.flatnonzero(bytes_left >= q)
    ranges = []
    for length, pointers in zip(
        lengths, _refine_buckets(suffixes, hashes[suffixes], q, bytes_left, lengths)
    ):
        buckets = pointers[owned_suffixes]
        windows = owned_suffixes[(buckets > 0) & (np.bincount(buckets)[buckets] > 1)]
        first = windows[np.diff(windows, prepend=-2) > 1]
        last = windows[np.diff(windows, append=ends[-1]) > 1]
        segment_ids = ends.searchsorted(first, "right")
        offsets = (ends - sizes)[segment_ids]
        ranges.append(
            np.column_stack(
                [
                    segment_ids,
                    np.full(len(first), length),
                    first - offsets,
                    last - offsets + length,
                ]
            )
        )
    return np.concatenate(ranges)


def _find_shared_segments(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    column_names = [*_TEXT_KEY, *_VARIANT_KEY, *_SHAPE_COLUMNS, "starts"]
    arrow_schema = pa.schema(
        zip(column_names, [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.list_(pa.int32())])
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_batch_slices(batch)):
            rows = [
                (doc_id, text_hash, *segment, starts)
                for doc_id, text_hash, text in zip(
                    chunk[0].to_pylist(), chunk[1].to_pylist(), to_utf8_bytes(chunk[2])
                )
                for segment, starts in split_into_segments(text, lengths).items()
            ]
            if rows:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=arrow_schema
                )

    output_schema = "owner long, version long, anchor long, digest long, size int, n_suffixes int, starts array<int>"
    segments = stored(
        texts.select(*_TEXT_KEY, "bytes").mapInArrow(extract_segments, output_schema)
    )
    shared_anchors = stored(
        segments.groupBy("anchor")
        .agg(F.sum(size("starts")).alias("n"))
        .filter(col("n") > 1)
    )
    return stored(
        salted_join(
            segments, shared_anchors, ["anchor"], shared_anchors, "owner", "left_semi"
        )
    )


def _find_unresolved_variants(variants: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return all variants of anchors that have a variant occurring only once, with the ``n_parts`` each anchor needs."""
    aggregations = (
        count("*").alias("n"),
        F.sum("size").alias("n_bytes"),
        every("whole").alias("decided"),
    )
    anchor_stats = stored(
        variants.groupBy("anchor")
        .agg(*aggregations)
        .filter(~col("decided"))
        .drop("decided")
    )
    part_counts = anchor_stats.select(
        "anchor", ceil(col("n_bytes") / bucket_bytes).alias("n_parts")
    )
    return stored(
        salted_join(variants, part_counts, ["anchor"], anchor_stats, "digest")
    )


def _join_variant_content(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each variant to its ``content`` bytes and assign it to a ``part`` of its anchor."""
    locations = variants.select(*_VARIANT_KEY, *_SHAPE_COLUMNS, "n_parts", "place.*")
    source_texts, _ = split_by_bloom_filter(
        texts.select(*_TEXT_KEY, "bytes"), locations, "owner"
    )
    content = substring("bytes", col("start") + 1, col("size")).alias("content")
    joined = locations.join(
        source_texts.dropDuplicates(_TEXT_KEY).hint("merge"), _TEXT_KEY
    )
    return joined.select(
        *_VARIANT_KEY,
        *_SHAPE_COLUMNS,
        "n_parts",
        pmod("digest", "n_parts").alias("part"),
        content,
    )


def _find_ranges_within_groups(
    fragments: DataFrame, group_key: Column, lengths: Sequence[int]
) -> DataFrame:
    """Find repeated ranges in materialized variant ``fragments``, each starting at offset ``low`` in its variant.

    Fragments with the same ``group_key`` are guaranteed to be in the same shard.
    """

    def refine_shard(shard: pa.Table) -> pa.Table:
        ranges = find_repeated_ranges(
            shard["content"].to_pylist(), shard["n_suffixes"].to_numpy(), lengths
        )
        source_rows = shard.select([*_VARIANT_KEY, "low"]).take(ranges[:, 0])
        bounds = (
            ranges[:, column] + source_rows["low"].to_numpy() for column in (2, 3)
        )
        return pa.table(
            [source_rows["anchor"], source_rows["digest"], ranges[:, 1], *bounds],
            _RANGE_COLUMNS,
        )

    n_shards = (fragments.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES + 1
    shards = fragments.select(
        *_VARIANT_KEY,
        "low",
        "n_suffixes",
        "content",
        pmod(group_key, lit(n_shards)).alias("shard"),
    )
    return shards.groupBy("shard").applyInArrow(
        refine_shard, ", ".join(f"{name} long" for name in _RANGE_COLUMNS)
    )


def _find_ranges_across_parts(
    variants: DataFrame, lengths: Sequence[int]
) -> list[DataFrame]:
    """Find windows that occur in several parts of an anchor. Windows are deduplicated per part to avoid hot keys."""
    offsets = sequence(
        lit(0), least(col("n_suffixes") - 1, col("size") - col("length"))
    )
    eligible = variants.withColumn("length", explode(lit(lengths))).filter(
        "length <= size"
    )
    window_bytes = substring("content", col("low") + 1, col("length"))
    windows = eligible.withColumn("low", explode(offsets)).withColumn(
        "route", xxhash64(window_bytes)
    )
    deduplicated = windows.groupBy("anchor", "part", "length", "route").agg(
        F.min(struct("digest", "low")).alias("first")
    )
    n_parts = count("*").over(Window.partitionBy("anchor", "length", "route"))
    shared_windows = (
        deduplicated.withColumn("n", n_parts)
        .filter("n > 1")
        .select("anchor", "length", "route", "first.*")
    )
    fragments = stored(
        shared_windows.join(variants, _VARIANT_KEY).withColumns(
            {"content": window_bytes, "size": col("length")}
        )
    )
    fragments = fragments.withColumn("n_suffixes", lit(1))
    return [
        _find_ranges_within_groups(
            fragments.filter(col("length") == length), col("route"), [length]
        )
        for length in lengths
    ]


def _find_covered_ranges(
    texts: DataFrame, lengths: list[int], bucket_bytes: int
) -> DataFrame:
    """For each text with repeats, return the byte ranges covered by its shortest and longest duplicate windows.

    Ranges are packed as ``start << 32 | end``.
    """
    segments = _find_shared_segments(texts, lengths)
    first_location = F.min(struct(*_TEXT_KEY, col("starts")[0].alias("start"))).alias(
        "place"
    )
    variants = segments.groupBy(*_VARIANT_KEY, *_SHAPE_COLUMNS).agg(
        F.sum(size("starts")).alias("n"), first_location
    )
    variants = stored(variants).withColumn("whole", col("n") > 1)
    exact_duplicates = (
        variants.filter("whole")
        .withColumn("length", explode(lit(lengths)))
        .filter("length <= size")
    )
    unresolved = stored(
        _join_variant_content(_find_unresolved_variants(variants, bucket_bytes), texts)
    )
    range_dfs = [
        exact_duplicates.select(
            *_VARIANT_KEY, "length", lit(0).alias("low"), col("size").alias("high")
        ),
        _find_ranges_within_groups(
            unresolved.withColumn("low", lit(0)), xxhash64("anchor", "part"), lengths
        ),
    ]
    if not (skewed_variants := unresolved.filter("n_parts > 1")).isEmpty():
        range_dfs += _find_ranges_across_parts(skewed_variants, lengths)
    matches = salted_join(
        segments,
        stored(reduce(DataFrame.union, range_dfs)),
        _VARIANT_KEY,
        variants,
        "owner",
    )
    matches = matches.select(
        *_TEXT_KEY, "length", "low", "high", explode("starts").alias("start")
    )
    packed = shiftleft(col("start") + col("low"), 32) + col("start") + col("high")
    length_by_column = {"repeated": lengths[0], "removed": lengths[-1]}
    aggregations = (
        collect_set(when(col("length") == length, packed)).alias(name)
        for name, length in length_by_column.items()
    )
    return stored(matches.groupBy(*_TEXT_KEY).agg(*aggregations))


def _merge_ranges(ranges: list[int] | None) -> list[tuple[int, int]]:
    spans = []
    for start, end in (divmod(packed, 1 << 32) for packed in sorted(ranges or ())):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def _remove_ranges(
    text: bytes, removed: list[int] | None, repeated: list[int] | None
) -> tuple:
    """Return the text's size, its merged ``removed`` and ``repeated`` spans, and the bytes left after removal."""
    spans = _merge_ranges(removed)
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return (
        len(text),
        spans,
        _merge_ranges(repeated),
        b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    report_bytes: int | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    For each row, returns ``doc_id``, ``n_bytes``, the merged ``removed`` spans (UTF-8 offsets, end exclusive), the
    remaining ``bytes``, and those bytes decoded as ``text``, where a truncated character becomes U+FFFD. The
    ``repeated`` spans show what the lower threshold ``report_bytes`` would remove, and equal ``removed`` by default.

    All occurrences are removed, including overlapping ones and those in duplicate rows. Matches never cross row
    boundaries. Null text is treated as empty. Ids may be null or duplicated, other columns are ignored, and empty
    input gives empty output. ``bucket_bytes`` limits the data per anchor in a task and does not affect the result.
    """
    lengths = sorted({report_bytes or min_bytes, min_bytes})
    if lengths[0] < _INITIAL_DEPTH or lengths[-1] > min_bytes:
        raise ValueError(
            f"passages need at least {_INITIAL_DEPTH} bytes, and reported ones at most min_bytes"
        )
    doc_key = coalesce(col("doc_id").cast("long"), lit(0)).alias("owner")
    content = col("text").cast("binary").alias("bytes")
    texts = docs.select("doc_id", doc_key, xxhash64("text").alias("version"), content)
    covered_ranges = _find_covered_ranges(texts, lengths, bucket_bytes)
    candidates, unmatched = split_by_bloom_filter(texts, covered_ranges, "owner")
    annotated = candidates.join(
        covered_ranges.hint("shuffle_hash"), _TEXT_KEY, "left"
    ).unionByName(unmatched, allowMissingColumns=True)

    def clean_batch(
        contents: pa.Array, removed: pa.Array, repeated: pa.Array
    ) -> list[tuple]:
        return list(
            zip(
                *map(
                    _remove_ranges,
                    to_utf8_bytes(contents),
                    removed.to_pylist(),
                    repeated.to_pylist(),
                )
            )
        )

    output_schema = (
        f"n_bytes long, removed {_SPANS_TYPE}, repeated {_SPANS_TYPE}, bytes binary"
    )
    cleaned = with_arrow_columns(
        annotated.drop(*_TEXT_KEY),
        ["bytes", "removed", "repeated"],
        clean_batch,
        output_schema,
    )
    return cleaned.withColumn("text", make_valid_utf8(col("bytes").cast("string")))
