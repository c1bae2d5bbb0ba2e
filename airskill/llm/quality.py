"""Document quality filters: word and repetition counts, plus a content or boilerplate label for every line.

Lines are labelled jointly by a linear-chain conditional random field (CRF; Lafferty et al., 2001) with Viterbi
decoding, which distinguishes a short line within prose from one within a menu. A document is kept if it
passes the count-based rules and enough of its characters are in content lines.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, xxhash64

from airskill.llm.execution import to_utf8_bytes, with_arrow_columns
from airskill.llm.learning import minimize_adam

LINES_PER_SEQUENCE = 24

_SYMBOLS = b"#*$%&|<>"
_UNCOUNTED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_CHAR_CLASSES = (
    _SYMBOLS,
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
)
_SENTENCE_TERMINATORS = tuple(mark.encode() for mark in '.?!:"”»。')
_N_FEATURES = 8 + len(_CHAR_CLASSES)
_IS_REPEAT_INDEX = 1
_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<int>, content string"
)


class ParsedLines:
    """Line numbers, character counts and features of a text's non-blank lines, plus all of its words in order."""

    def __init__(self, text: bytes):
        self.numbers = []
        self.sizes = []
        self.words = []
        seen = set()
        feature_rows = []
        for line_number, line in enumerate(text.split(b"\n")):
            if not (words := line.split()):
                continue
            n_chars = max(len(line.translate(None, _UNCOUNTED_BYTES)), 1)
            char_features = (
                math.sqrt((len(line) - len(line.translate(None, char_class))) / n_chars)
                for char_class in _CHAR_CLASSES
            )
            log_unique_ratio = math.log(len(set(words)) / len(words))
            shape_features = (
                len(words) < 4,
                words[0][:1].islower(),
                words[-1].endswith(_SENTENCE_TERMINATORS),
            )
            length_features = (
                math.log(min(len(words), 200)) / 5,
                min(n_chars / len(words), 20) / 10,
            )
            feature_rows.append(
                (
                    1,
                    line in seen,
                    max(log_unique_ratio, -3),
                    *shape_features,
                    *length_features,
                    *char_features,
                )
            )
            seen.add(line)
            self.numbers.append(line_number)
            self.sizes.append(n_chars)
            self.words += words
        self.features = np.array(feature_rows, float).reshape(-1, _N_FEATURES)


def count_repeated_words(words: Sequence) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.__getitem__, trigrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


@dataclass(frozen=True)
class LineModel:
    """Linear-chain CRF with emission and transition weights. Label 0 is boilerplate and 1 is content."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return whether each line is content in the most likely labelling (Viterbi). Ties go to content."""
        if not len(features):
            return []
        (stay_boilerplate, to_content), (to_boilerplate, stay_content) = (
            self.transitions.tolist()
        )
        (boilerplate_score, content_score), *emissions = (
            features @ self.weights
        ).tolist()
        backpointers = []
        for boilerplate_emission, content_emission in emissions:
            backpointers.append(
                (
                    content_score + to_boilerplate
                    >= boilerplate_score + stay_boilerplate,
                    content_score + stay_content >= boilerplate_score + to_content,
                )
            )
            boilerplate_score, content_score = (
                max(
                    boilerplate_score + stay_boilerplate, content_score + to_boilerplate
                )
                + boilerplate_emission,
                max(boilerplate_score + to_content, content_score + stay_content)
                + content_emission,
            )
        labels = [content_score >= boilerplate_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the per-line negative log-likelihood for equal-length sequences (forward-backward)."""
        emissions = features @ self.weights
        one_hot = np.eye(2)[labels]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(1, emissions.shape[1]):
            forward[:, t] += np.logaddexp.reduce(
                forward[:, t - 1, :, None] + self.transitions, axis=1
            )
            next_scores = emissions[:, -t] + backward[:, -t]
            backward[:, -t - 1] = np.logaddexp.reduce(
                self.transitions + next_scores[:, None], axis=2
            )
        forward -= np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        transition_grads = np.exp(
            forward[:, :-1, :, None]
            + self.transitions
            + (emissions + backward)[:, 1:, None]
        )
        transition_grads -= one_hot[:, :-1, :, None] * one_hot[:, 1:, None]
        weight_grad = np.einsum(
            "stf,stl->fl", features, np.exp(forward + backward) - one_hot
        )
        return [
            weight_grad / labels.size,
            transition_grads.sum(axis=(0, 1)) / labels.size,
        ]

    def measure(self, text: bytes) -> tuple:
        """Return a text's counts, content share, boilerplate line numbers and content with those lines removed."""
        lines = ParsedLines(text)
        labels = self.decode(lines.features)
        n_chars = sum(lines.sizes)
        boilerplate_lines = {
            line_number
            for line_number, label in zip(lines.numbers, labels)
            if not label
        }
        return (
            len(lines.words),
            n_chars,
            len(text) - len(text.translate(None, _SYMBOLS)),
            int(lines.features[:, _IS_REPEAT_INDEX].sum()),
            count_repeated_words(lines.words),
            sum(size for size, label in zip(lines.sizes, labels) if label)
            / max(n_chars, 1),
            sorted(boilerplate_lines),
            b"\n".join(
                line
                for line_number, line in enumerate(text.split(b"\n"))
                if line_number not in boilerplate_lines
            ),
        )


def sample_line_sequences(
    docs: DataFrame, labels: DataFrame, max_sequences: int
) -> list[tuple[np.ndarray, bool]]:
    """Split labelled texts into sequences of consecutive lines and sample up to ``max_sequences`` (features, label) pairs."""

    def featurize(texts: pa.Array) -> list[list[list[bytes]]]:
        features = (ParsedLines(text).features for text in to_utf8_bytes(texts))
        return [
            [
                [
                    rows[i : i + LINES_PER_SEQUENCE].tobytes()
                    for i in range(0, len(rows), LINES_PER_SEQUENCE)
                ]
                for rows in features
            ]
        ]

    doc_labels = labels.select("doc_id", (col("quality") > 0).alias("good")).dropna()
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "good").limit(max_sequences)
    labelled_docs = docs.select("doc_id", "text").join(broadcast(doc_labels), "doc_id")
    sequences = with_arrow_columns(
        labelled_docs, ["text"], featurize, "runs array<binary>"
    ).select(explode("runs"), "good")
    sample = sequences.orderBy(xxhash64("col"), "good").limit(max_sequences).collect()
    return [
        (np.frombuffer(feature_bytes).reshape(-1, _N_FEATURES), is_good)
        for feature_bytes, is_good in sample
    ]


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_sequences: int = 2000,
    steps: int = 300,
    seed: int = 0,
) -> LineModel:
    """Train the CRF on up to ``max_sequences`` sequences from :func:`sample_line_sequences`.

    ``labels`` has ``doc_id`` and ``quality``. Lines in a document of quality 0 and duplicates of an earlier line are
    labelled boilerplate; all others are content. Training windows cross sequence boundaries so that the CRF learns
    label transitions. Unless the sample contains both classes, the model labels every line as content.
    """
    model = LineModel(np.zeros((_N_FEATURES, 2)), np.zeros((2, 2)))
    rng = np.random.default_rng(seed)
    sample = sample_line_sequences(docs, labels, max_sequences)
    if len({is_good for _, is_good in sample}) < 2:
        return model
    features = np.vstack([sequence for sequence, _ in sample])
    line_labels = np.concatenate(
        [(sequence[:, _IS_REPEAT_INDEX] == 0) & is_good for sequence, is_good in sample]
    ).astype(int)

    def compute_batch_gradients() -> list[np.ndarray]:
        batch_indices = (
            rng.integers(len(line_labels), size=(128, 1)) + np.arange(16)
        ) % len(line_labels)
        weight_grad, transition_grad = model.gradients(
            features[batch_indices], line_labels[batch_indices]
        )
        return [weight_grad + 1e-4 * model.weights, transition_grad]

    minimize_adam(
        [model.weights, model.transitions], compute_batch_gradients, steps, rate=0.15
    )
    return model


def score_quality(
    docs: DataFrame,
    model: LineModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add counts, ``content_share``, ``boilerplate_lines``, the boilerplate-free ``content`` and the filter flags.

    The counts are ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates
    of an earlier line) and ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` flags texts with too few
    words or too many repeated words, and ``kept`` requires passing those checks and having enough content. Each row
    is scored independently on its full text, so duplicate rows are kept; a null or empty text has no words and no
    content. Existing output columns are overwritten, and empty input gives empty output.
    """
    scored = with_arrow_columns(
        docs,
        ["text"],
        lambda texts: list(zip(*map(model.measure, to_utf8_bytes(texts)))),
        _OUTPUT_SCHEMA,
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("content_share") >= min_content_share),
        }
    )
