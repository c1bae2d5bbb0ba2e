"""Byte-level BPE encoding and decoding with a given rank table.

Text is pre-tokenized into pieces with a regex. Within each piece, the lowest-ranked adjacent pair is merged until
no merge applies. A segment tree over the byte positions keeps the leftmost minimum rank at its root, and each merge
updates only the leaves of the merged pair and its predecessor, so a piece of n bytes takes O(n log n) time.
"""

import base64
import os
import sys
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from airskill.llm.execution import to_utf8_bytes, with_arrow_columns

# Standard pre-tokenization pattern for byte-level BPE: contractions, words, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Leaves are packed as rank << 32 | position, so the minimum is the leftmost pair with the lowest rank.
_POSITION_MASK = (1 << 32) - 1
_NO_RANK = (1 << 31) - 1
_NO_MERGE = _NO_RANK << 32
_SHORT_PIECE_LENGTH = 256
_LEAVES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token to its id (also its rank), and each packed pair ``left << 32 | right`` to its merged id."""

    ranks: dict[bytes, int]
    merges: dict[int, int]
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        return cls(ranks, merges, pattern)


def load_vocabulary(
    name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a vocabulary file (one base64 token and its rank per line) from ``directory``, default ``$TOKENIZER_DIR``.

    The file only needs to exist on the submitting machine.
    """
    return _read_vocabulary(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name), pattern
    )


@lru_cache(maxsize=4)
def _read_vocabulary(path: str, pattern: str) -> Vocabulary:
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    return Vocabulary.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def _sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@cache
def newer_unicode_char_class() -> str:
    """Build a character class of the letters and numbers that ``regex`` recognizes but Arrow and tiktoken do not.

    These characters come from a newer Unicode version than those libraries support.
    """
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode))))
    )
    code_points = np.array(
        [
            *map(
                ord,
                alnum_chars.filter(
                    pc.invert(pc.utf8_is_alnum(alnum_chars))
                ).to_pylist(),
            ),
            sys.maxunicode,
        ]
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


class Encoder:
    """Batch BPE encoder. Pieces are deduplicated within a batch, so each distinct piece is encoded once."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        merges: dict[int, int],
        pattern: str,
        newer_char_class: str,
    ):
        self.ranks = ranks
        self.merges = merges
        self.split = regex.compile(pattern).findall
        self.recent = newer_char_class
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pairs = pd.Index(np.fromiter(merges, np.int64))
        self.pair_ranks = np.array([*merges.values(), _NO_RANK])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        newer_char_mask = pc.match_substring_regex(texts, self.recent).to_pylist()
        text_pieces = [
            pa.array(
                self._split_recent(text) if has_newer_chars else self.split(text or ""),
                pa.large_string(),
            )
            for text, has_newer_chars in zip(texts.to_pylist(), newer_char_mask)
        ]
        pieces = pa.concat_arrays(text_pieces).dictionary_encode()
        encoded = self._encode_pieces(
            pieces.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        piece_tokens = encoded.take(pieces.indices)
        return pa.ListArray.from_arrays(
            piece_tokens.offsets.take(_sizes_to_offsets(list(map(len, text_pieces)))),
            piece_tokens.values,
        )

    def _split_recent(self, text: str) -> list[str]:
        """Pre-tokenize a text, treating characters in :func:`newer_unicode_char_class` as unassigned code points."""
        pieces = self.split(regex.sub(self.recent, chr(sys.maxunicode), text))
        return [
            text[start:end]
            for start, end in pairwise(_sizes_to_offsets(list(map(len, pieces))))
        ]

    def _encode_pieces(self, pieces: np.ndarray) -> pa.ListArray:
        sizes = np.fromiter(map(len, pieces), np.int64)
        vocab_ids = np.fromiter(
            (self.ranks.get(piece, -1) for piece in pieces), np.int64
        )
        offsets = _sizes_to_offsets(sizes)
        # Each token id is stored at the position of its first byte; its remaining positions hold -1.
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ids[np.repeat(vocab_ids >= 0, sizes)] = -1
        ids[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        for width in (
            1 << level for level in range(1, _SHORT_PIECE_LENGTH.bit_length())
        ):
            rows = np.flatnonzero(
                (vocab_ids < 0) & (sizes <= width) & (2 * sizes > width)
            )
            for batch_start in range(0, len(rows), _LEAVES_PER_BATCH // width):
                batch = rows[batch_start : batch_start + _LEAVES_PER_BATCH // width]
                mask = np.arange(width) < sizes[batch, None]
                positions = (offsets[batch, None] + np.arange(width))[mask]
                padded = np.full(mask.shape, -1)
                padded[mask] = ids[positions]
                ids[positions] = self.merge_side_by_side(padded)[mask]
        for row in np.flatnonzero((vocab_ids < 0) & (sizes > _SHORT_PIECE_LENGTH)):
            piece = ids[offsets[row] : offsets[row + 1]]
            piece[:] = self.merge_one(piece.tolist())
        is_token = ids >= 0
        return pa.ListArray.from_arrays(
            _sizes_to_offsets(is_token)[offsets], ids[is_token].astype(np.int32)
        )

    def merge_one(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to the byte ids of one piece. Positions merged into an earlier token are set to -1."""
        size, ids = len(ids), [*ids, -1]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def compute_leaf(pos: int) -> int:
            return (
                self.merges.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_RANK) << 32
                | pos
            )

        tree = [_NO_MERGE] * size + [compute_leaf(pos) for pos in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < _NO_MERGE:
            pos = tree[1] & _POSITION_MASK
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = tree[1] >> 32, -1
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for changed in (max(prev_pos[pos], 0), pos, removed_pos):
                node = size + changed
                min_value = compute_leaf(changed)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    min_value = min(min_value, tree[node ^ 1])
                    node >>= 1
        return ids[:size]

    def merge_side_by_side(self, padded: np.ndarray) -> np.ndarray:
        """Vectorized :meth:`merge_one` for short pieces, given as rows padded with -1 to a power-of-two width.

        Each piece has its own segment tree, and each iteration applies the next merge to every unfinished piece.
        """
        n_pieces, width = padded.shape
        ids = np.hstack([padded, np.full_like(padded, -1)])
        trees = np.full((n_pieces, 2 * width), _NO_MERGE)
        trees[:, width:] = self._ranks_of(
            ids[:, :width], ids[:, 1 : width + 1]
        ) << 32 | np.arange(width)
        for level in (width >> shift for shift in range(1, width.bit_length())):
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        ids = ids.ravel()
        trees = trees.ravel()
        offsets = np.arange(n_pieces) * 2 * width
        next_pos = np.arange(1, ids.size + 1)
        prev_pos = np.arange(-1, ids.size - 1)
        while len(offsets := offsets[trees[offsets + 1] < _NO_MERGE]):
            roots = trees[offsets + 1]
            pos = offsets + (roots & _POSITION_MASK)
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = roots >> 32, -1
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            changed = np.stack([np.maximum(prev_pos[pos], offsets), pos, removed_pos])
            trees[changed + width] = (
                self._ranks_of(ids[changed], ids[next_pos[changed]]) << 32
                | changed - offsets
            )
            nodes = changed - offsets + width
            for _ in range(1, width.bit_length()):
                min_values = np.minimum(
                    trees[offsets + nodes], trees[offsets + (nodes ^ 1)]
                )
                nodes >>= 1
                trees[offsets + nodes] = min_values
        return ids.reshape(n_pieces, -1)[:, :width]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[
            self.pairs.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)


class Decoder:
    """Batch BPE decoder. Gathers bytes from a single buffer of all vocabulary tokens concatenated."""

    def __init__(self, vocabulary: Vocabulary):
        id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
        self.unknown = max(id_to_token) + 1
        tokens = [id_to_token.get(rank, b"") for rank in range(self.unknown + 1)]
        self.spelling = np.frombuffer(b"".join(tokens), np.uint8)
        self.starts = _sizes_to_offsets(list(map(len, tokens))).astype(np.int32)

    def decode(self, id_lists: pa.ListArray) -> list[bytes | None]:
        """Decode each id list to bytes, or to None if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids < 0) | (ids > self.unknown), self.unknown, ids)
        sizes = self.starts[ids + 1] - self.starts[ids]
        byte_offsets = _sizes_to_offsets(sizes)
        list_offsets = _sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        shifts = (self.starts[ids] - byte_offsets[:-1]).astype(np.int32)
        data = self.spelling[
            np.repeat(shifts, sizes) + np.arange(byte_offsets[-1], dtype=np.int32)
        ].tobytes()
        valid = id_lists.is_valid().to_numpy(zero_copy_only=False) & (
            np.diff(_sizes_to_offsets(sizes == 0)[list_offsets]) == 0
        )
        return [
            data[start:end] if ok else None
            for start, end, ok in zip(
                byte_offsets[list_offsets], byte_offsets[list_offsets[1:]], valid
            )
        ]


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each row's full text, without special tokens.

    Null or empty texts yield no tokens, and duplicate rows are preserved. Pairs of equal rank merge leftmost first.
    With ``verify``, the ids are decoded in the same pass and ``lossless`` indicates whether the text round-trips.
    Existing columns with these names are overwritten, and empty input gives empty output.
    """
    sc = docs_df.sparkSession.sparkContext
    decoder = Decoder(vocabulary) if verify else None
    encoder_args = sc.broadcast(
        (
            vocabulary.ranks,
            vocabulary.merges,
            vocabulary.pattern,
            newer_unicode_char_class(),
        )
    )

    def encode_batch(texts: pa.Array) -> list:
        ids = Encoder(*encoder_args.value).encode(texts)
        return (
            [ids, list(map(eq, decoder.decode(ids), to_utf8_bytes(texts)))]
            if verify
            else [ids]
        )

    return with_arrow_columns(
        docs_df,
        ["text"],
        encode_batch,
        "token_ids array<int>" + (", lossless boolean" if verify else ""),
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null if the list is null or has a null or unknown id."""
    decoder = Decoder(vocabulary)
    return with_arrow_columns(
        df, ["token_ids"], lambda id_lists: [decoder.decode(id_lists)], "decoded binary"
    )
