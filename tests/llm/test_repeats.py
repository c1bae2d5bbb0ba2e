import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airskill.llm import queries
from airskill.llm.repeats import (
    split_into_segments,
    remove_repeated_passages,
    find_repeated_ranges,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    values_by_doc_id,
    random_sentence,
    add_conflicting_columns,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"abababab", b"\0" * 9, b"abcdefgh"]), max_size=14
).map(b"".join)
LENGTHS_STRATEGY = st.sets(st.integers(8, 70), min_size=1, max_size=2).map(sorted)


def brute_force_repeat_masks(texts: list[bytes], window_size: int) -> list[bytearray]:
    """Return one mask per text, flagging every byte in a ``window_size``-byte substring that occurs more than once."""
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"\1" * window_size
    return masks


def remove_masked_bytes(text: bytes, mask: bytearray) -> bytes:
    return bytes(byte for byte, is_masked in zip(text, mask) if not is_masked)


def corpus(size: int) -> list[str | None]:
    """Build texts with shared passages just below, at and above ``size`` bytes, plus texts with internal repeats."""
    random = Random(size)
    texts = list(EDGE_CASE_TEXTS)
    for length in (size - 1, size, size + 1, 3 * size):
        passage = random_sentence(random, 2 * size)[:length]
        texts += [
            f"{random_sentence(random, 90)}<{passage}>{random_sentence(random, 70)}",
            f"[{passage}]{random_sentence(random, 5)}",
            passage,
        ]
    shared_text = random_sentence(random, size, "ru")
    duplicate_text = random_sentence(random, size, "de")
    for _ in range(40):
        start = random.randrange(2 * size)
        texts.append(
            random_sentence(random, 20)
            + shared_text[start : start + random.randrange(size)]
            + random_sentence(random, 9, "ru")
        )
    return [
        *texts,
        duplicate_text,
        duplicate_text,
        "x" * size,
        "y" * (size + 1),
        "ha " * size + "end",
        random_sentence(random, size // 3) * 2,
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(REPETITIVE_BYTES_STRATEGY, min_size=1, max_size=4), LENGTHS_STRATEGY)
def test_repeated_ranges_match_brute_force_at_every_length(texts, lengths):
    texts = [text.ljust(lengths[0], b"z") for text in texts]
    segments = [
        (text_index, start, text[start : start + size], n_suffixes)
        for text_index, text in enumerate(texts)
        for (_, _, size, n_suffixes), starts in split_into_segments(
            text, lengths
        ).items()
        for start in starts
    ]
    text_indices, starts, contents, n_suffixes = zip(*segments)
    masks = {length: [bytearray(len(text)) for text in texts] for length in lengths}
    for segment_index, length, low, high in find_repeated_ranges(
        contents, n_suffixes, lengths
    ):
        masks[length][text_indices[segment_index]][
            starts[segment_index] + low : starts[segment_index] + high
        ] = b"\1" * (high - low)
    assert masks == {
        length: brute_force_repeat_masks(texts, length) for length in lengths
    }


@settings(deadline=None, max_examples=200)
@given(REPETITIVE_BYTES_STRATEGY, REPETITIVE_BYTES_STRATEGY, LENGTHS_STRATEGY)
def test_every_window_is_in_one_segment_and_equal_windows_have_equal_anchors(
    first, second, lengths
):
    text = first + second + first + first
    window_size = lengths[0]
    anchors = {}
    window_starts = []
    for (anchor, *_, n_suffixes), segment_starts in split_into_segments(
        text, lengths
    ).items():
        for position in (
            start + offset for start in segment_starts for offset in range(n_suffixes)
        ):
            assert (
                anchors.setdefault(text[position : position + window_size], anchor)
                == anchor
            )
            window_starts.append(position)
    assert sorted(window_starts) == list(range(len(text) - window_size + 1))


def test_passage_dedup_matches_brute_force(spark, tmp_path):
    texts = corpus(400) + corpus(200)
    encoded = [(text or "").encode() for text in texts]
    expected = []
    for doc_id, (text, mask, short_repeat_mask) in enumerate(
        zip(
            encoded,
            brute_force_repeat_masks(encoded, 400),
            brute_force_repeat_masks(encoded, 200),
        )
    ):
        n_spans = sum(is_masked for is_masked, _ in groupby(mask))
        digest = hashlib.sha256(remove_masked_bytes(text, mask)).hexdigest()
        expected.append(
            (doc_id, len(text), sum(mask), n_spans, digest, sum(short_repeat_mask))
        )
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.passage_dedup(spark, str(tmp_path))) == expected


def test_split_anchor_buckets_match_brute_force(spark):
    texts = corpus(50)
    encoded = [(text or "").encode() for text in texts]
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts), 50, report_bytes=20, bucket_bytes=200
    )
    remaining_bytes, repeated_spans = zip(
        *values_by_doc_id(deduplicated_df, "bytes", "repeated")
    )
    assert remaining_bytes == tuple(
        map(remove_masked_bytes, encoded, brute_force_repeat_masks(encoded, 50))
    )
    assert [
        sum(end - start for start, end in spans) for spans in repeated_spans
    ] == list(map(sum, brute_force_repeat_masks(encoded, 20)))


def test_handles_duplicate_and_null_ids_split_characters_long_texts_and_conflicting_columns(
    spark,
):
    long_text = " ".join(map(str, range(100_000)))
    rows = [
        (1, "a repeated row"),
        (1, "a repeated row"),
        (2, "shared wording é"),
        (None, "shared wording è"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, (3, long_text), (4, long_text[262_100:262_200])]),
        "bytes",
        "removed",
        "owner",
    )
    assert values_by_doc_id(
        remove_repeated_passages(docs_df, 14), "removed", "text"
    ) == [
        ([(0, 14)], ""),
        ([(0, 14)], ""),
        ([(0, 16)], "\ufffd"),
        ([(262_100, 262_200)], long_text[:262_100] + long_text[262_200:]),
        ([(0, 100)], ""),
        ([(0, 16)], "\ufffd"),
    ]


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least"):
        remove_repeated_passages(documents(spark, []), 7)
