"""Language identification with a small byte-level convolutional network.

Filters of several widths are convolved over a window of one-hot bytes and max-pooled, and a softmax layer
predicts the language (the architecture of Kim, 2014). Each text is split into fixed-length windows, which are
scored in batches and averaged, weighted by their number of non-padding bytes.

A softmax predicts a known language for any input, often with high confidence. To detect out-of-distribution text,
the model also records the byte 4-grams seen in training; many unseen 4-grams indicate an unknown language.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    desc,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from airskill.llm.execution import with_arrow_columns
from airskill.llm.learning import minimize_adam, softmax

UNDETERMINED = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
PASSAGE_CHARS = 4 * WINDOW_BYTES

_PADDING = b"\xff"
_BATCH_SIZE = 128
_NGRAM_HASH_BITS = 22
# Pseudocount of seen n-grams added to every text, because very short texts give little evidence.
_NOVELTY_SMOOTHING = 16


def _as_windows(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW_BYTES)


def _normalize_text(text: str) -> bytes:
    return f" {text.lower()} ".encode()


def _hash_ngrams(data: bytes) -> np.ndarray:
    """Return the hash of each byte 4-gram."""
    ngrams = np.ndarray(max(len(data) - 3, 0), "<u4", data, strides=1)
    return ngrams * np.uint32(0x9E3779B1) >> (32 - _NGRAM_HASH_BITS)


def _convolve(kernel: np.ndarray, byte_ids: np.ndarray) -> np.ndarray:
    """Return activations of shape (position, window, filter). On one-hot bytes, convolution is a sum of lookups."""
    n_positions = WINDOW_BYTES - len(kernel) + 1
    activations = kernel[0].take(byte_ids[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        activations += kernel[offset].take(
            byte_ids[offset : offset + n_positions], axis=0
        )
    return activations


@dataclass(frozen=True)
class ByteNetwork:
    """A CNN with one kernel of shape (offset, byte, filter) per width and a softmax layer over the pooled features.

    ``seen`` is a bitset of the :func:`_hash_ngrams` hashes that occurred in the training sample.
    """

    languages: tuple[str, ...]
    kernels: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: np.ndarray
    seen: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << (_NGRAM_HASH_BITS - 3), np.uint8)
    )

    @classmethod
    def untrained(
        cls, languages: Sequence[str], n_filters: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.05, shape).astype(np.float32)

        kernels = tuple(init_weights(width, 256, n_filters) for width in FILTER_WIDTHS)
        return cls(
            tuple(languages),
            kernels,
            init_weights(n_filters * len(kernels), len(languages)),
            init_weights(len(languages)),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        byte_ids = np.ascontiguousarray(windows.T, np.intp)
        pooled = np.hstack(
            [_convolve(kernel, byte_ids).max(axis=0) for kernel in self.kernels]
        )
        return softmax(pooled @ self.weights + self.bias)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of ``parameters``."""
        byte_ids = np.ascontiguousarray(windows.T, np.intp)
        rows = np.arange(len(windows))
        activations = [_convolve(kernel, byte_ids) for kernel in self.kernels]
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in activations])
        logit_grad = softmax(pooled @ self.weights + self.bias)
        logit_grad[rows, targets] -= 1
        logit_grad /= len(windows)
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads,
            activations,
            np.hsplit(logit_grad @ self.weights.T, len(kernel_grads)),
        ):
            max_positions = feature_map.argmax(axis=0)
            filter_ids = np.arange(kernel_grad.shape[2])
            for offset, offset_grad in enumerate(kernel_grad):
                np.add.at(
                    offset_grad,
                    (windows[rows[:, None], max_positions + offset], filter_ids),
                    pooled_grad,
                )
        return [*kernel_grads, pooled.T @ logit_grad, logit_grad.sum(axis=0)]

    def identify(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each full text and its probability."""
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        valid_rows = [
            row
            for row, text in enumerate(texts)
            if text and any(map(str.isalpha, text))
        ]
        if not valid_rows or not self.languages:
            return predictions, scores
        encoded = [_normalize_text(texts[row]) for row in valid_rows]
        window_counts = np.array([-(-len(data) // WINDOW_BYTES) for data in encoded])
        windows = _as_windows(
            b"".join(
                data.ljust(n * WINDOW_BYTES, _PADDING)
                for data, n in zip(encoded, window_counts)
            )
        )
        window_probs = np.vstack(
            [
                self.probabilities(windows[i : i + _BATCH_SIZE])
                for i in range(0, len(windows), _BATCH_SIZE)
            ]
        )
        window_lengths = (windows != _PADDING[0]).sum(axis=1, keepdims=True)
        for row, totals in zip(
            valid_rows,
            np.add.reduceat(
                window_probs * window_lengths, np.cumsum(window_counts) - window_counts
            ),
        ):
            predictions[row], scores[row] = (
                self.languages[totals.argmax()],
                totals.max() / totals.sum(),
            )
        return predictions, scores.round(4)

    def novelty(self, texts: Sequence[str | None]) -> list[float]:
        """Return the smoothed fraction of each full text's byte 4-grams that were not seen in training."""
        unseen = np.unpackbits(~self.seen)
        ngram_hashes = (_hash_ngrams(_normalize_text(text or "")) for text in texts)
        return [
            round(
                np.count_nonzero(unseen.take(hashes))
                / (len(hashes) + _NOVELTY_SMOOTHING),
                4,
            )
            for hashes in ngram_hashes
        ]


def sample_passages(labelled: DataFrame, max_passages: int) -> list[tuple[str, str]]:
    """Split texts into consecutive passages and sample up to ``max_passages`` (language, passage) pairs.

    Sampling is hash-based and stratified evenly by language. Within a language, every passage is equally likely.
    """
    n_passages = ceil(length("text") / PASSAGE_CHARS).cast("int").alias("n")
    valid_docs = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts = valid_docs.select(
        col("lang").cast("string"),
        "text",
        n_passages,
        xxhash64("doc_id", "text").alias("seed"),
    )
    counts = (
        texts.groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "lang")
        .limit(max_passages)
        .collect()
    )
    if not counts:
        return []
    count_by_lang = create_map(
        *(lit(value) for lang, count in counts for value in (lang, float(count)))
    )
    sample_rank = (
        pmod(xxhash64("seed", "number"), lit(1 << 52))
        / (1 << 52)
        * count_by_lang[col("lang")]
    )
    exploded = texts.withColumn("number", explode(sequence(lit(0), col("n") - 1)))
    passage = substring("text", col("number") * PASSAGE_CHARS + 1, PASSAGE_CHARS)
    sampled = exploded.filter(sample_rank < max_passages / len(counts)).select(
        "lang", passage, sample_rank.alias("place")
    )
    return sorted(
        {
            (lang, text)
            for lang, text, _ in sampled.orderBy("place").limit(max_passages).collect()
        }
    )


def train_language_model(
    labelled: DataFrame,
    max_passages: int = 16_000,
    steps: int = 400,
    n_filters: int = FILTERS_PER_WIDTH,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on ``text`` and ``lang``, using at most ``max_passages`` from :func:`sample_passages`.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages. If there
    are more languages than ``max_passages``, only the most frequent are sampled. The result does not depend on
    row order or partitioning.
    """
    sample = sample_passages(labelled, max_passages)
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(
        sorted({lang for lang, _ in sample}), n_filters, rng
    )
    targets = np.array([network.languages.index(lang) for lang, _ in sample])
    passages = [_normalize_text(text) for _, text in sample]
    network.seen[:] = np.packbits(
        np.bincount(_hash_ngrams(b"".join(passages)), minlength=1 << _NGRAM_HASH_BITS)
        > 0
    )
    passage_lengths = np.array([len(passage) for passage in passages])

    def compute_batch_gradients() -> list[np.ndarray]:
        rows = rng.integers(len(sample), size=_BATCH_SIZE)
        # Truncate some windows to match inference, where short texts and the last window of a text are padded.
        crop_lengths = np.minimum(
            rng.integers(4, 3 * WINDOW_BYTES, size=_BATCH_SIZE), WINDOW_BYTES
        )
        starts = rng.integers(np.maximum(passage_lengths[rows] - crop_lengths, 0) + 1)
        crops = (
            passages[row][start : start + n].ljust(WINDOW_BYTES, _PADDING)
            for row, start, n in zip(rows, starts, crop_lengths)
        )
        return network.gradients(_as_windows(b"".join(crops)), targets[rows])

    if sample:
        minimize_adam(network.parameters, compute_batch_gradients, steps, rate=0.03)
    return network


def identify_language(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add ``lang_pred``, its probability ``lang_score`` and ``lang_novelty``, scoring each row's full text independently.

    Novelty is near 0 for text that resembles the training sample and near 1 for an unseen script. Text that is
    null or has no letters gets ``und`` with score 0, as does all text if the model has no languages. Ties go to the
    language that sorts first. Duplicate rows are kept, existing columns with the output names are overwritten,
    and empty input gives empty output.
    """

    def predict_batch(texts: pa.Array) -> list:
        texts = texts.to_pylist()
        return [*model.identify(texts), model.novelty(texts)]

    return with_arrow_columns(
        docs,
        ["text"],
        predict_batch,
        "lang_pred string, lang_score double, lang_novelty double",
    )
