"""Random forests and gradient boosting, trained on a bounded sample and evaluated as column expressions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    concat,
    from_json,
    inline,
    lit,
    pmod,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from airskill.llm.spans import bind

WORD_BUCKETS = 1 << 13

_NUM_BINS = 32
_SUFFIX_LENGTH = 8
# Rarer words are encoded as 0. They would leak their own rows' labels and bias other words in the same hash bucket.
_MIN_WORD_COUNT = 10


def _array_literal(values: np.ndarray, element_type: str) -> Column:
    """Build an array expression that Catalyst constant-folds into a single literal, regardless of its size."""
    return split(lit(" ".join(map(str, values.ravel().tolist()))), " ").cast(
        f"array<{element_type}>"
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of complete binary trees whose leaf values are summed into a score.

    Each array row holds one tree. Node n (zero-based) has left child 2n + 1 and right child 2n + 2. The right child is
    taken when the feature exceeds the node's threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @property
    def depth(self) -> int:
        return self.features.shape[1].bit_length()

    def score(self, values: Column) -> Column:
        """Score an array of feature values. Trees are stored as literals, so the query plan does not grow with them."""
        n_trees, n_splits = self.features.shape

        def sum_trees(trees: Column) -> Column:
            def add_leaf_value(acc: Column, tree_index: Column) -> Column:
                def descend(node: Column, _: Column) -> Column:
                    split_index = tree_index * n_splits + node
                    exceeds_threshold = (
                        values[trees["features"][split_index]]
                        > trees["thresholds"][split_index]
                    )
                    return 2 * node + when(exceeds_threshold, 2).otherwise(1)

                leaf_index = (
                    aggregate(sequence(lit(1), lit(self.depth)), lit(0), descend)
                    - n_splits
                )
                return acc + trees["leaves"][tree_index * (n_splits + 1) + leaf_index]

            return aggregate(
                sequence(lit(0), lit(n_trees - 1)), lit(0.0), add_leaf_value
            )

        field_types = {"features": "int", "thresholds": "double", "leaves": "double"}
        return bind(
            struct(
                *(
                    _array_literal(getattr(self, name), field_types[name]).alias(name)
                    for name in field_types
                )
            ),
            sum_trees,
        )

    def score_sample(self, values: np.ndarray) -> np.ndarray:
        """Compute :meth:`score` in NumPy for each row of a training sample."""
        tree_indices = np.arange(len(self.leaves))
        row_indices = np.arange(len(values))[:, None]
        nodes = np.zeros((len(values), len(tree_indices)), int)
        for _ in range(self.depth):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[row_indices, self.features[tree_indices, nodes]]
                    > self.thresholds[tree_indices, nodes]
                )
            )
        return self.leaves[tree_indices, nodes - self.features.shape[1]].sum(axis=1)


class _TreeBuilder:
    """Grows trees level by level using feature histograms."""

    def __init__(self, values: np.ndarray, depth: int, seed: int):
        self.depth = depth
        self.random = np.random.default_rng(seed)
        self.edges = np.full((values.shape[1], _NUM_BINS), np.inf)
        for edges, column in zip(self.edges, values.T):
            unique_values = np.unique(column)
            midpoints = (unique_values[1:] + unique_values[:-1]) / 2
            split_points = midpoints[:: len(midpoints) // (_NUM_BINS - 1) + 1]
            edges[: len(split_points)] = split_points.round(6)
        self.bins = np.column_stack(
            [edges.searchsorted(column) for edges, column in zip(self.edges, values.T)]
        )

    def grow(
        self, targets: np.ndarray, weights: np.ndarray, max_features: int, ridge: float
    ) -> tuple[tuple, np.ndarray]:
        """Return a fitted tree and its per-row predictions. Each leaf value is ``sum(targets) / (sum(weights) + ridge)``."""
        n_rows, n_features = self.bins.shape
        nodes = np.zeros(n_rows, int)
        features = []
        thresholds = []
        for n_nodes in (1 << level for level in range(self.depth)):
            shape = n_nodes, n_features, _NUM_BINS
            histogram_indices = (
                (nodes[:, None] * n_features + np.arange(n_features)) * _NUM_BINS
                + self.bins
            ).ravel()
            left_sums, left_weights = (
                np.bincount(
                    histogram_indices, np.repeat(row_stats, n_features), np.prod(shape)
                )
                .reshape(shape)
                .cumsum(axis=2)
                for row_stats in (targets, weights)
            )
            right_sums = left_sums[..., -1:] - left_sums
            right_weights = left_weights[..., -1:] - left_weights
            gains = left_sums**2 / (left_weights + ridge) + right_sums**2 / (
                right_weights + ridge
            )
            # The last bin means no split; any other split must leave both children non-empty.
            gains[..., :-1][
                np.minimum(left_weights, right_weights)[..., :-1] < 1e-9
            ] = -np.inf
            gains[self.random.random(shape[:2]).argsort(axis=1) >= max_features] = (
                -np.inf
            )
            best_feature, best_bin = np.divmod(
                gains.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
            )
            features.append(best_feature)
            thresholds.append(self.edges[best_feature, best_bin])
            nodes = 2 * nodes + (
                self.bins[np.arange(n_rows), best_feature[nodes]] > best_bin[nodes]
            )
        leaves = np.bincount(nodes, targets, 1 << self.depth) / (
            np.bincount(nodes, weights, 1 << self.depth) + ridge
        )
        return (np.concatenate(features), np.concatenate(thresholds), leaves), leaves[
            nodes
        ]


def _build_ensemble(trees: Sequence[tuple], scale: float) -> TreeEnsemble:
    features, thresholds, leaves = map(np.stack, zip(*trees))
    return TreeEnsemble(features, thresholds, (leaves * scale).round(6))


def fit_forest(
    values: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, seed: int = 0
) -> TreeEnsemble:
    """Fit a random forest with bootstrap and feature sampling (Breiman, 2001). The score is the mean tree prediction."""
    builder = _TreeBuilder(values, depth, seed)
    trees = []
    for _ in range(n_trees):
        bootstrap_counts = np.bincount(
            builder.random.integers(len(labels), size=len(labels)),
            minlength=len(labels),
        )
        trees.append(
            builder.grow(
                bootstrap_counts * labels,
                bootstrap_counts,
                values.shape[1] // 3 + 1,
                ridge=1e-9,
            )[0]
        )
    return _build_ensemble(trees, 1 / n_trees)


def word_bucket(word: Column) -> Column:
    """Hash a word to a 1-based feature bucket, or 0 if missing. Long words are hashed by suffix, the head of a compound."""
    suffix = right(word, lit(_SUFFIX_LENGTH))
    return when(word != "", pmod(F.hash(suffix), lit(WORD_BUCKETS - 1)) + 1).otherwise(
        0
    )


@dataclass(frozen=True)
class WordForest:
    """A random forest whose last ``n_words`` input features are :func:`word_bucket` values, nearest word first.

    ``leanings`` holds each bucket's target encoding, from -1 (negative class) to 1 (true finding). The word features
    are replaced by the nearest word's encoding and the maximum and minimum encodings before the trees are applied.
    """

    forest: TreeEnsemble
    leanings: np.ndarray
    n_words: int

    def score(self, values: Column) -> Column:
        """Return the forest's score for an array of feature values."""

        def assemble_features(word_encodings: Column) -> Column:
            base_features = F.slice(values, 1, size(values) - self.n_words)
            return concat(
                base_features,
                array(
                    word_encodings[0],
                    array_max(word_encodings),
                    array_min(word_encodings),
                ),
            )

        bucket_encodings = _array_literal(self.leanings, "double")
        buckets = F.slice(values, -self.n_words, self.n_words)
        word_encodings = transform(
            buckets, lambda bucket: bucket_encodings[bucket.cast("int")]
        )
        return bind(bind(word_encodings, assemble_features), self.forest.score)


def _fit_target_encoding(buckets: np.ndarray, labels: np.ndarray) -> np.ndarray:
    label_sums = np.bincount(
        buckets.ravel(), np.repeat(2 * labels - 1, buckets.shape[1]), WORD_BUCKETS
    )
    label_sums[0], counts = 0, np.bincount(buckets.ravel(), minlength=WORD_BUCKETS)
    return np.divide(
        label_sums, counts, np.zeros(WORD_BUCKETS), where=counts >= _MIN_WORD_COUNT
    ).round(2)


def fit_word_forest(
    values: np.ndarray,
    labels: np.ndarray,
    n_words: int,
    n_trees: int,
    depth: int,
    seed: int = 0,
) -> WordForest:
    """Fit a target encoding for the word buckets, then a random forest on the encoded features."""
    buckets = values[:, -n_words:].astype(int)
    bucket_encodings = _fit_target_encoding(buckets, labels)
    word_encodings = bucket_encodings[buckets]
    features = np.column_stack(
        [
            values[:, :-n_words],
            word_encodings[:, 0],
            word_encodings.max(axis=1),
            word_encodings.min(axis=1),
        ]
    )
    return WordForest(
        fit_forest(features, labels, n_trees, depth, seed), bucket_encodings, n_words
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_gradient_boosting(
    values: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, rate: float = 0.3
) -> TreeEnsemble:
    """Fit boosted trees, each taking a Newton step on the logistic loss (Friedman, 2001). The score is the log-odds."""
    builder = _TreeBuilder(values, depth, seed=0)
    trees = []
    margins = np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        tree, updates = builder.grow(
            labels - probabilities,
            probabilities * (1 - probabilities),
            values.shape[1],
            ridge=1.0,
        )
        trees.append(tree)
        margins += rate * updates
    return _build_ensemble(trees, rate)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins (Platt, 1999), regularized towards 1 and 0."""
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian of the logistic loss, so that every step decreases the loss.
    inverse_hessian = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    coefficients = prior.copy()
    for _ in range(1000):
        coefficients -= inverse_hessian @ (
            design.T @ (sigmoid(design @ coefficients) - labels) + coefficients - prior
        )
    return float(coefficients[0]), float(coefficients[1])


def collect_sample(
    examples_df: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``features`` and ``label`` of up to ``max_examples`` rows, sampled in order of the ``draw`` hash."""
    rows = examples_df.orderBy("draw", "label").limit(max_examples).collect()
    if len({row.label for row in rows}) < 2:
        raise ValueError("training needs both true findings and look-alikes")
    return np.array([row.features for row in rows]), np.array(
        [row.label for row in rows], float
    )


def create_examples_df(spark: SparkSession, examples: Sequence[dict]) -> DataFrame:
    """Create a DataFrame of ``path``, ``text`` and ``findings`` from labelled examples without using a Python worker."""
    schema = "array<struct<path: string, text: string, findings: array<struct<start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(examples)), schema))
    )
