"""Count tokens per document without encoding the documents.

A tokenizer splits text into pre-tokens (roughly words), then splits each pre-token into pieces independently.
A corpus has far fewer distinct pre-tokens than occurrences, so counting takes two passes:

1. Build a vocabulary of distinct pre-tokens. Each one is run through the tokenizer's model once, and only its
   piece count is kept.
2. Compute pre-token frequencies per document, join them to the piece counts and sum. A document's token IDs
   are never materialized.

The most frequent pre-tokens would be hot keys, so they are broadcast and joined map-side. Only the frequencies of
rare pre-tokens are stored and shuffled; storing all of them would take as much space as the texts.
"""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airskill.llm.execution import (
    iter_batch_slices,
    salted_join,
    stored,
    with_arrow_columns,
)

COMMON_PRE_TOKENS = 1 << 16
MAX_KEY_BYTES = 32

_SPACE_BYTE = 0x20
_DELIMITER_BYTES = b".,;:!?\n"
# Final UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LAST_BYTES = [*range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
_PROBE_TEXT = "It's  a probe, \n\n 12345 İ ΣΑΣ é\t«wide»  x  \r\nthe.end,of;a:line!and?more\nwords"


def split_at_pre_token_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries, returning the segments and the row index of each.

    Splits occur before a space that follows non-whitespace, and before any of ``_DELIMITER_BYTES`` that follows a
    letter. Missing a boundary is harmless, so it is enough to inspect single bytes.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    text_bytes = np.frombuffer(data, np.uint8)[: offsets[-1]]
    # Each bit flags one boundary type. A split requires the same bit to be set for the bytes on both sides.
    left_flags = (np.arange(256) > _SPACE_BYTE).astype(np.uint8)
    right_flags = np.zeros(256, np.uint8)
    left_flags[_UNICODE_SPACE_LAST_BYTES], left_flags[list(ascii_letters.encode())] = (
        0,
        3,
    )
    right_flags[_SPACE_BYTE], right_flags[list(_DELIMITER_BYTES)] = 1, 2
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = left_flags[text_bytes[:-1]] & right_flags[text_bytes[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(), len(boundaries) - 1, [None, pa.py_buffer(boundaries), data]
    )
    return words, offsets.searchsorted(boundaries[:-1], "right") - 1


@dataclass(frozen=True)
class PieceCounter(ABC):
    """A token counter that holds the contents of a tokenizer file and builds the tokenizer lazily on first use."""

    definition: bytes

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @abstractmethod
    def n_tokens(self, text: str) -> int:
        """Count tokens by running the tokenizer on the full text."""

    @abstractmethod
    def survives_cuts(self) -> bool:
        """Check that nothing in the tokenizer definition crosses a :func:`split_at_pre_token_boundaries` split."""

    def prepared(self, texts: pa.Array) -> pa.Array:
        """Return the texts with anything the tokenizer implicitly adds, such as a leading space."""
        return texts

    def pre_tokens(self, word: str) -> list[str]:
        """Split a word into the tokenizer's pre-tokens."""
        return [word]

    def n_pieces(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of tokens each pre-token produces when it occurs within a text."""
        return list(map(self.n_tokens, pre_tokens))

    def frequencies(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the distinct pre-tokens of each text and their occurrence counts.

        A purely alphabetic word is already a single pre-token. Every other distinct word is pre-tokenized once.
        """
        words, row_indices = split_at_pre_token_boundaries(self.prepared(texts))
        words = words.dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string())
        non_alpha_indices = np.flatnonzero(
            pc.invert(pc.match_substring_regex(distinct_words, r"^ ?\p{L}+\z"))
        )
        singletons = pa.ListArray.from_arrays(
            np.arange(len(distinct_words) + 1, dtype=np.int32), distinct_words
        )
        splits = pa.concat_arrays(
            [
                singletons,
                pa.array(
                    map(
                        self.pre_tokens,
                        distinct_words.take(non_alpha_indices).to_pylist(),
                    ),
                    singletons.type,
                ),
            ]
        )
        split_indices = np.arange(len(distinct_words))
        encoded_pre_tokens = splits.values.dictionary_encode()
        split_indices[non_alpha_indices] = np.arange(len(distinct_words), len(splits))
        ids_per_word = pa.ListArray.from_arrays(
            splits.offsets, encoded_pre_tokens.indices
        ).take(split_indices[words.indices.to_numpy()])
        pre_token_rows = np.repeat(
            row_indices, pc.list_value_length(ids_per_word).to_numpy()
        )
        packed_keys, counts = np.unique(
            pre_token_rows << 32 | ids_per_word.values.to_numpy(), return_counts=True
        )
        offsets = pa.array(
            (packed_keys >> 32).searchsorted(np.arange(len(texts) + 1)), pa.int32()
        )
        columns = encoded_pre_tokens.dictionary.take(
            packed_keys & 0xFFFFFFFF
        ), pa.array(counts, pa.int32())
        return tuple(pa.ListArray.from_arrays(offsets, values) for values in columns)


class TokenizersCounter(PieceCounter):
    """A counter for a ``tokenizers`` JSON file. Each special token string in a text counts as one token."""

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _special(self) -> re.Pattern:
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        return re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )

    def n_tokens(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def survives_cuts(self) -> bool:
        for token in self.tokenizer.get_added_tokens_decoder().values():
            is_context_dependent = token.lstrip or token.rstrip or token.single_word
            contains_delimiter = not {_SPACE_BYTE, *_DELIMITER_BYTES}.isdisjoint(
                token.content.encode()
            )
            if (
                is_context_dependent
                or contains_delimiter
                or (token.normalized and self.tokenizer.normalizer)
            ):
                return False
        return self.tokenizer.pre_tokenizer is not None

    def pre_tokens(self, word: str) -> list[str]:
        # A normalizer could shift the pre-token boundaries, so count the word as a whole.
        if self.tokenizer.normalizer:
            return [word]
        pre_tokens = []
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for index, part in enumerate(self._special.split(word)):
            starts = (
                [] if index % 2 else [start for _, (start, _) in pre_tokenize(part)[1:]]
            )
            pre_tokens += (
                part[start:end]
                for start, end in pairwise([0, *starts, len(part)])
                if part
            )
        return pre_tokens


class SentencePieceCounter(PieceCounter):
    """A counter for a SentencePiece model that prepends a space to each text. Special token strings are plain text."""

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    def n_tokens(self, text: str) -> int:
        return len(self.processor.encode(text))

    def survives_cuts(self) -> bool:
        pieces = [
            self.processor.id_to_piece(piece_id).replace("▁", " ")
            for piece_id in range(len(self.processor))
        ]
        return len(split_at_pre_token_boundaries(pa.array(pieces))[0]) == len(pieces)

    def prepared(self, texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )

    def n_pieces(self, pre_tokens: list[str]) -> list[int]:
        # Prepend a newline, which never merges with other pieces, so the pre-token gets no extra leading space.
        n_prefix_tokens = self.n_tokens("\n")
        return [
            self.n_tokens(f"\n{pre_token}") - n_prefix_tokens
            for pre_token in pre_tokens
        ]


def load_piece_counter(name: str, folder: str | None = None) -> PieceCounter:
    """Load a ``.json`` or ``.model`` tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``) on the driver.

    Raises ``ValueError`` if the tokenizer does not tokenize each word independently, which this method relies on.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        counter = (
            SentencePieceCounter if name.endswith(".model") else TokenizersCounter
        )(file.read())
    if counter.survives_cuts():
        (pre_tokens,), (counts,) = (
            column.to_pylist()
            for column in counter.frequencies(pa.array([_PROBE_TEXT]))
        )
        if np.dot(counter.n_pieces(pre_tokens), counts) == counter.n_tokens(
            _PROBE_TEXT
        ):
            return counter
    raise ValueError(f"the tokens of {name} are not those of each word on its own")


def _pre_token_key() -> Column:
    """Build a join key of at most ``MAX_KEY_BYTES``: the ``pre_token`` itself if short, otherwise its SHA-256."""
    pre_token_bytes = col("pre_token").cast("binary")
    return (
        when(length(pre_token_bytes) < MAX_KEY_BYTES, pre_token_bytes)
        .otherwise(unhex(sha2(pre_token_bytes, 256)))
        .alias("key")
    )


def _build_vocabulary(df: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return each distinct ``pre_token`` with its document frequency ``n`` and piece count ``n_pieces``."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_batch_slices(batch)):
            pre_tokens, _ = counter.frequencies(chunk[0])
            yield pa.record_batch(
                pc.value_counts(pre_tokens.values).flatten(), ["pre_token", "n"]
            )

    def count_pieces(pre_tokens: pa.Array) -> list[list[int]]:
        return [counter.n_pieces(pre_tokens.to_pylist())]

    partial_counts_df = df.select("text").mapInArrow(
        count_doc_frequencies, "pre_token string, n long"
    )
    doc_frequencies_df = partial_counts_df.groupBy("pre_token").agg(
        F.sum("n").alias("n")
    )
    return stored(
        with_arrow_columns(
            doc_frequencies_df, ["pre_token"], count_pieces, "n_pieces long"
        ),
        compression="zstd",
    )


def _sum_common_tokens(
    df: DataFrame, vocabulary_df: DataFrame, counter: PieceCounter, n_common: int
) -> DataFrame:
    """Compute each text's ``n_bytes``, ``n_tokens`` from common pre-tokens, and ``rare`` pre-tokens with counts in ``times``."""
    short_pre_tokens_df = vocabulary_df.filter(
        octet_length("pre_token") < MAX_KEY_BYTES
    )
    common_vocab = df.sparkSession.sparkContext.broadcast(
        short_pre_tokens_df.orderBy(desc("n"), "pre_token").limit(n_common).toArrow()
    )

    def sum_common(texts: pa.Array) -> tuple:
        pre_tokens, counts = counter.frequencies(texts)
        vocab_indices = pc.index_in(pre_tokens.values, common_vocab.value["pre_token"])
        token_counts = (
            common_vocab.value["n_pieces"].take(vocab_indices).fill_null(0).to_numpy()
            * counts.values.to_numpy()
        )
        rare_indices = np.flatnonzero(vocab_indices.is_null())
        offsets = counts.offsets.to_numpy()
        rare_offsets = pa.array(rare_indices.searchsorted(offsets), pa.int32())
        return (
            pc.binary_length(texts).fill_null(0),
            np.diff(np.concatenate([[0], token_counts.cumsum()])[offsets]),
            *(
                pa.ListArray.from_arrays(rare_offsets, column.values.take(rare_indices))
                for column in (pre_tokens, counts)
            ),
        )

    output_schema = "n_bytes long, n_tokens long, rare array<string>, times array<int>"
    return with_arrow_columns(df, ["text"], sum_common, output_schema).drop("text")


def _sum_rare_tokens(
    partial_counts_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Sum the token counts of rare pre-tokens per ``row``. Only pre-tokens too long to broadcast can be hot keys."""
    exploded_df = partial_counts_df.select(
        "row", inline(arrays_zip("rare", "times")).alias("pre_token", "times")
    )
    long_key_counts_df = vocabulary_df.filter(
        octet_length("pre_token") >= MAX_KEY_BYTES
    ).select(_pre_token_key(), "n")
    piece_counts_df = vocabulary_df.select(_pre_token_key(), "n_pieces")
    joined_df = salted_join(
        exploded_df.select("row", _pre_token_key(), "times"),
        piece_counts_df,
        ["key"],
        long_key_counts_df,
        "row",
    )
    return joined_df.groupBy("row").agg(
        F.sum(col("times") * col("n_pieces")).alias("n_rare")
    )


def count_tokens(
    docs: DataFrame, counter: PieceCounter, n_common: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Replace the ``text`` column with the full text's ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts match the tokenizer's output without BOS/EOS tokens, truncation or padding. Null or empty text gets 0 for
    both. Rows are counted independently, so null IDs and duplicate rows are allowed. Existing ``n_bytes`` and
    ``n_tokens`` columns are overwritten, other columns pass through, and empty input produces empty output. The
    ``n_common`` most frequent pre-tokens shorter than ``MAX_KEY_BYTES`` are broadcast, with ties broken by sort
    order; this affects performance only.
    """
    reserved_columns = ("text", "n_bytes", "n_tokens")
    aliases = [
        name.lower() if name.lower() in reserved_columns else f"kept_{index}"
        for index, name in enumerate(docs.columns)
    ]
    passthrough_columns = {
        alias: name
        for alias, name in zip(aliases, docs.columns)
        if alias not in reserved_columns
    }
    aliased_df = docs.toDF(*aliases).select(*passthrough_columns, "text")
    vocabulary_df = _build_vocabulary(aliased_df, counter)
    partial_counts_df = _sum_common_tokens(aliased_df, vocabulary_df, counter, n_common)
    # Materialize the row IDs so they stay stable across task retries.
    partial_counts_df = stored(
        partial_counts_df.withColumn("row", monotonically_increasing_id()),
        compression="zstd",
    )
    counts_df = partial_counts_df.join(
        _sum_rare_tokens(partial_counts_df, vocabulary_df).hint("shuffle_hash"),
        "row",
        "left",
    )
    n_tokens = col("n_tokens") + coalesce("n_rare", lit(0))
    return counts_df.select(*passthrough_columns, "n_bytes", n_tokens).toDF(
        *passthrough_columns.values(), *reserved_columns[1:]
    )
