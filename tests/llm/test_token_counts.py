import json
import os
import sys
from operator import mul
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airskill.llm import queries
from airskill.llm.execution import read_table
from airskill.llm.token_counts import (
    PieceCounter,
    TokenizersCounter,
    count_tokens,
    split_at_pre_token_boundaries,
    load_piece_counter,
)
from airskill.session import register_pickle_by_value
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    large_table_planning,
    documents,
    values_by_doc_id,
    random_sentence,
    add_conflicting_columns,
)

register_pickle_by_value(__name__)

TOKENIZER_FILES = [queries.TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1f",
    "'",
    "'s",
    "ll",
    "a",
    "Σ",
    "à",
    "́",
    "7",
    "!",
    "<|",
]
TRICKY_TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "▁"]) | st.text(max_size=3),
    max_size=12,
).map("".join)


def reference_token_counts(
    texts: list[str | None], tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[int]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return list(
        map(
            len,
            tokenizer.encode_batch_fast(
                [text or "" for text in texts], add_special_tokens=False
            ),
        )
    )


def sum_piece_counts(counter: PieceCounter, texts: pa.Array) -> list[int]:
    rows = zip(*(column.to_pylist() for column in counter.frequencies(texts)))
    return [
        sum(map(mul, counter.n_pieces(pre_tokens), frequencies))
        for pre_tokens, frequencies in rows
    ]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def any_counter(request):
    return load_piece_counter(request.param)


@pytest.fixture(scope="module")
def counter():
    return load_piece_counter(queries.TOKENIZER_FILE)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.none() | TRICKY_TEXT_STRATEGY, min_size=1, max_size=4))
def test_frequency_weighted_piece_counts_match_tokenizer(any_counter, texts):
    expected = [any_counter.n_tokens(text or "") for text in texts]
    assert (
        sum_piece_counts(any_counter, pa.array(["cut off", *texts], pa.string())[1:])
        == expected
    )


def test_does_not_split_between_consecutive_whitespace_characters():
    spaces = [
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    ]
    words, row_indices = split_at_pre_token_boundaries(
        pa.array([f"{space}  b c" for space in spaces])
    )
    assert words.to_pylist() == [
        word for space in spaces for word in (f"{space}  b", " c")
    ]
    assert row_indices.tolist() == [i for i in range(len(spaces)) for _ in range(2)]


@pytest.mark.parametrize("n_common", [0, 5, 10_000])
def test_token_counts_are_independent_of_broadcast_size(spark, counter, n_common):
    random = Random(0)
    texts = [
        random_sentence(random, 60, lang) + " " + "-" * 90
        for lang in ("en", "de", "ru") * 10
    ] + EDGE_CASE_TEXTS
    texts += [
        "a <|endoftext|><|endoftext|>  b<|endoftext|",
        random_sentence(random, 100_000),
        "z" * 200_000,
        " " * 5000,
    ]
    with large_table_planning(spark):
        actual = values_by_doc_id(
            count_tokens(documents(spark, texts), counter, n_common),
            "n_bytes",
            "n_tokens",
        )
    assert actual == list(
        zip(
            (len((text or "").encode()) for text in texts),
            reference_token_counts(texts),
        )
    )


def test_each_distinct_pre_token_is_tokenized_once(spark, counter):
    n_tokenized = spark.sparkContext.accumulator(0)

    class SpyCounter(TokenizersCounter):
        def n_pieces(self, pre_tokens: list[str]) -> list[int]:
            n_tokenized.add(len(pre_tokens))
            return super().n_pieces(pre_tokens)

    docs_df = documents(
        spark, ["one two two, three", "one two three) two"] * 100
    ).repartition(8)
    assert set(
        values_by_doc_id(
            count_tokens(docs_df, SpyCounter(counter.definition)), "n_tokens"
        )
    ) == {5}
    assert n_tokenized.value == 5


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(
    spark, counter
):
    rows = [(1, "a b"), (1, "a b"), (1, "a b c", "en"), (None, "a"), (None, None)]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "N_Tokens", "row", "key", "pre_tokens", "kept_0"
    )
    counts_df = count_tokens(docs_df, counter)
    assert counts_df.columns == [
        *docs_df.drop("text", "N_Tokens").columns,
        "n_bytes",
        "n_tokens",
    ]
    expected = [(None, 0), (None, 1), (1, 2), (1, 2), (1, 3)]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens", "row", "kept_0") == [
        (*row, "clash", "clash") for row in expected
    ]
    assert count_tokens(docs_df.limit(0), counter).isEmpty()


def test_rejects_tokenizer_whose_tokens_cross_word_boundaries(counter, tmp_path):
    definition = json.loads(counter.definition)
    lstrip_tokens = [{**definition["added_tokens"][0], "lstrip": True}]
    prepend_normalizer = {"type": "Prepend", "prepend": "x"}
    for override in (
        {"pre_tokenizer": None},
        {"added_tokens": lstrip_tokens},
        {"normalizer": prepend_normalizer},
    ):
        (tmp_path / "other.json").write_text(json.dumps(definition | override))
        with pytest.raises(ValueError, match="each word on its own"):
            load_piece_counter("other.json", str(tmp_path))


def test_token_counts_report_matches_tokenizer_on_sample_data(spark, sample_dir):
    expected = reference_token_counts(
        values_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    )
    report_df = queries.token_counts(spark, sample_dir)
    assert (
        report_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert values_by_doc_id(report_df, "n_tokens", "over_limit") == [
        (count, count > 512) for count in expected
    ]
