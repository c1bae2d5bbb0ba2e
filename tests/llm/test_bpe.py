import hashlib
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airskill.llm import queries
from airskill.llm.bpe import (
    Encoder,
    Vocabulary,
    decode_tokens,
    encode_texts,
    load_vocabulary,
    newer_unicode_char_class,
)
from tests.building import table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    values_by_doc_id,
    random_sentence,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(
        vocabulary.ranks,
        vocabulary.merges,
        vocabulary.pattern,
        newer_unicode_char_class(),
    )


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("ab e'sé😀=.1\n\t\x1c\x85\xa0"), min_size=1, max_size=5))
def test_encoding_matches_tiktoken_for_short_texts(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_encoding_matches_tiktoken_across_pretoken_lengths(encoder, expected_ids):
    rng = Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "=-", "thein")
        for length in range(1, 300)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_pretokenization_matches_tiktoken_across_code_points(encoder, expected_ids):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 64]
        )
        for start in range(0, len(code_points), 64)
    ]
    actual_ids = encoder.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual_ids)
        if ids != expected_ids(text)
    ] == []


def test_round_trip_report_matches_tiktoken_ids_and_original_bytes(
    spark, tmp_path, expected_ids
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 20_000,
        *(random_sentence(Random(2), 50_000, lang) for lang in SYLLABLES),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    token_id_lists = [expected_ids(text or "") for text in texts]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, str(tmp_path))) == [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(texts[doc_id] or ""),
        )
        for doc_id, ids in enumerate(token_id_lists)
    ]


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary):
    token_id_lists = [None, [], [64, None], [-1], [50_256], [2**31 - 1], [64, 65]]
    df = table(
        spark, "doc_id int, token_ids array<int>", enumerate(token_id_lists)
    ).coalesce(1)
    assert values_by_doc_id(decode_tokens(df, vocabulary), "decoded") == [
        None,
        b"",
        None,
        None,
        None,
        None,
        b"ab",
    ]


def test_round_trip_handles_duplicates_null_ids_column_conflicts_and_empty_input(
    spark, vocabulary
):
    docs = add_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]), "token_ids", "decoded"
    )
    round_tripped = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    assert values_by_doc_id(round_tripped, "token_ids", "decoded") == [
        ([64], b"a"),
        ([64], b"a"),
        ([], b""),
    ]
    assert decode_tokens(encode_texts(docs.limit(0), vocabulary), vocabulary).isEmpty()


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.from_ranks({b"a": 0})
