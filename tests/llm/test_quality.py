import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from airskill.llm.quality import (
    LineModel,
    ParsedLines,
    score_quality,
    sample_line_sequences,
    train_line_model,
)
from tests.building import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    values_by_doc_id,
    random_sentence,
    add_conflicting_columns,
    words,
)


def make_article_lines(random: Random, n_lines: int) -> list[str]:
    return [random_sentence(random, random.randint(1, 40)) for _ in range(n_lines)]


def make_boilerplate_lines(random: Random, n_lines: int) -> list[str]:
    """Generate synthetic boilerplate: navigation menus, all-caps text and symbol-heavy lines."""
    styles = [(" | ", str.lower), ("!! ", str.upper), ("$$$ ", str.lower)]
    return [
        convert_case(separator.join(words(random, 12)))
        for separator, convert_case in random.choices(styles, k=n_lines)
    ]


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)
    texts = [
        "\n".join(
            (make_article_lines if doc_id % 3 else make_boilerplate_lines)(random, 6)
        )
        for doc_id in range(150)
    ]
    labels = [(doc_id, min(doc_id % 3, 1)) for doc_id in range(152)] + [
        (None, 1),
        (5, None),
        (7, 1),
    ]
    return train_line_model(
        documents(spark, [*texts, None]),
        table(spark, "doc_id bigint, quality int", labels),
    )


def brute_force_path_scores(
    model: LineModel, features: np.ndarray
) -> dict[tuple, float]:
    scores = features @ model.weights
    return {
        path: scores[range(len(path)), path].sum()
        + sum(model.transitions[pair] for pair in pairwise(path))
        for path in product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("n_lines", range(1, 9))
def test_viterbi_finds_highest_scoring_path(n_lines):
    random = np.random.default_rng(n_lines)
    for _ in range(10):
        model = LineModel(*random.normal(size=(2, 2, 2)))
        features = random.normal(size=(n_lines, 2))
        scores = brute_force_path_scores(model, features)
        assert tuple(model.decode(features)) == max(scores, key=scores.get)


def test_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    labels = (1, 0, 0, 1)
    model = LineModel(*random.normal(size=(2, 2, 2)))
    features = random.normal(size=(4, 2))
    gradients = model.gradients(features[None], np.array([labels]))
    for (parameter, gradient), i in product(
        zip((model.weights, model.transitions), gradients), range(4)
    ):
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            parameter.flat[i] += step
            scores = brute_force_path_scores(model, features)
            losses.append(
                (np.logaddexp.reduce(list(scores.values())) - scores[labels]) / 4
            )
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            gradient.flat[i], abs=1e-6
        )


def test_quality_counts_match_brute_force(spark, model):
    random = Random(2)
    texts = EDGE_CASE_TEXTS + [
        "".join(random.choices("aabé😀#|   \n\n\r\xa0", k=size))
        for size in range(0, 600, 5)
    ]
    expected = []
    for text in (text or "" for text in texts):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        trigrams = [tokens[i : i + 3] for i in range(len(tokens) - 2)]
        repeated_positions = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for offset in range(3)
        }
        counts = (
            len("".join(tokens)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        expected.append(
            (
                len(tokens),
                *counts,
                len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
            )
        )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert (
        values_by_doc_id(score_quality(documents(spark, texts), model), *columns)
        == expected
    )


def test_flags_unseen_boilerplate_and_filters_by_content_share(spark, model):
    random = Random(3)
    body = [random_sentence(random, 30) for _ in range(8)]
    mostly_content = (
        make_boilerplate_lines(random, 2)
        + [""]
        + body
        + make_boilerplate_lines(random, 1)
    )
    mostly_boilerplate = make_boilerplate_lines(random, 30) + body[:2]
    texts = map(
        "\n".join,
        (
            mostly_content,
            mostly_boilerplate,
            make_article_lines(random, 8000),
            body[:1],
        ),
    )
    docs_df = documents(spark, texts)
    results = values_by_doc_id(
        score_quality(docs_df, model),
        "base_failed",
        "kept",
        "boilerplate_lines",
        "content",
    )
    assert [row[:2] for row in results] == [
        (False, True),
        (False, False),
        (False, True),
        (True, False),
    ]
    assert results[0][2:] == ([0, 1, 11], "\n".join(["", *body]))


def test_training_sample_can_cover_every_line_of_long_document(spark):
    text = "\n".join(
        make_boilerplate_lines(Random(5), 2)
        + make_article_lines(Random(5), 300)
        + make_boilerplate_lines(Random(6), 2)
    )
    docs_df = documents(spark, [text])
    labels_df = table(spark, "doc_id bigint, quality int", [(0, 1)])
    sampled_features = np.vstack(
        [features for features, _ in sample_line_sequences(docs_df, labels_df, 100)]
    )
    assert sorted(sampled_features.tolist()) == sorted(
        ParsedLines(text.encode()).features.tolist()
    )
    assert len(sample_line_sequences(docs_df, labels_df, 3)) == 3


def test_handles_duplicates_nulls_conflicting_columns_and_empty_input(spark, model):
    boilerplate = "\n".join(make_boilerplate_lines(Random(4), 9))
    docs_df = add_conflicting_columns(
        documents(spark, [(1, boilerplate), (1, boilerplate), (None, None)]),
        "kept",
        "n_words",
        "quality",
    )
    assert (
        values_by_doc_id(
            score_quality(docs_df, model), "kept", "content_share", "content"
        )
        == [(False, 0.0, "")] * 3
    )
    untrained_model = train_line_model(
        docs_df, table(spark, "doc_id bigint, quality int")
    )
    assert values_by_doc_id(
        score_quality(docs_df, untrained_model), "content_share"
    ) == [1.0, 1.0, 0.0]
    assert score_quality(docs_df.limit(0), model).isEmpty()
