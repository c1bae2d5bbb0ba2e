import zlib
from random import Random

import numpy as np
import pytest

from airskill.llm import queries
from airskill.llm.language import (
    WINDOW_BYTES,
    ByteNetwork,
    identify_language,
    sample_passages,
    train_language_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    values_by_doc_id,
    random_sentence,
    add_conflicting_columns,
)


def make_labelled_rows(seed: int, rows_per_language: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (doc_id, random_sentence(rng, 15, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * rows_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (900, "12 !", "yy"), (901, "unlabelled", None)]
    return train_language_model(
        documents(spark, make_labelled_rows(1, 40) + invalid_rows), steps=80
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteNetwork.untrained("abc", 2, rng)
    kernels = tuple(kernel.astype(float) for kernel in initial_network.kernels)
    network = ByteNetwork(
        "abc", kernels, initial_network.weights.astype(float), np.zeros(3)
    )
    windows = rng.integers(256, size=(5, WINDOW_BYTES), dtype=np.uint8)
    targets = np.array([0, 1, 2, 1, 0])
    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, targets)
    ):
        max_grad_index = np.abs(gradient).argmax()
        losses = []
        for delta in (1e-7, -2e-7, 1e-7):
            parameter.flat[max_grad_index] += delta
            losses.append(
                -np.log(network.probabilities(windows)[range(5), targets]).mean()
            )
        assert (losses[0] - losses[1]) / 2e-7 == pytest.approx(
            gradient.flat[max_grad_index], rel=1e-4
        )


def test_score_matches_reference_convolution_over_one_hot_bytes(model):
    text = random_sentence(Random(6), 12, "en") + random_sentence(Random(6), 14, "de")
    text_bytes = f" {text.lower()} ".encode()
    weighted_probs = 0
    for window in (
        text_bytes[start : start + WINDOW_BYTES]
        for start in range(0, len(text_bytes), WINDOW_BYTES)
    ):
        one_hot = np.eye(256)[list(window.ljust(WINDOW_BYTES, b"\xff"))]
        pooled = [
            max(
                (one_hot[start : start + len(kernel)] * kernel[..., channel]).sum()
                for start in range(WINDOW_BYTES - len(kernel) + 1)
            )
            for kernel in model.kernels
            for channel in range(kernel.shape[2])
        ]
        exp_logits = np.exp(pooled @ model.weights + model.bias)
        weighted_probs += exp_logits / exp_logits.sum() * len(window) / len(text_bytes)
    (predicted_lang,), (score,) = model.identify([text])
    assert (predicted_lang, score) == (
        model.languages[weighted_probs.argmax()],
        pytest.approx(weighted_probs.max(), abs=1e-4),
    )


def test_ties_are_broken_by_language_sort_order(model):
    uniform_model = ByteNetwork(
        model.languages, model.kernels, model.weights * 0, model.bias * 0
    )
    assert uniform_model.identify(["стно"])[0] == ["de"]


def test_sample_passages_covers_long_text_and_respects_limit(spark):
    docs = documents(
        spark, [(1, text := f"First {random_sentence(Random(7), 5000)} last", "en")]
    )
    passages = sorted(
        (passage for _, passage in sample_passages(docs, 1000)), key=text.index
    )
    assert "".join(passages) == text and len(sample_passages(docs, 20)) <= 20


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == ("de", "en", "ru")
    held_out_docs = documents(spark, make_labelled_rows(2, 30))
    predictions = values_by_doc_id(
        identify_language(held_out_docs, model), "lang", "lang_pred", "lang_score"
    )
    assert all(
        lang == predicted_lang and 0.7 < score <= 1
        for lang, predicted_lang, score in predictions
    )


def test_long_text_is_classified_by_dominant_language(model):
    rng = Random(3)
    (predicted_lang,), (score,) = model.identify(
        [
            random_sentence(rng, 20_000, "en")
            + random_sentence(rng, 60_000, "de").upper()
        ]
    )
    assert predicted_lang == "de" and 0.6 < score < 0.9


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ½ _ 😀"),
        (3, "стно"),
        (3, "стно"),
        (None, "ungkeit", "en"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "lang_pred")
    predictions = values_by_doc_id(
        identify_language(docs, model), "lang_pred", "lang_score"
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [predicted_lang for predicted_lang, _ in predictions[3:]] == [
        "ru",
        "ru",
        "de",
    ]
    untrained_model = train_language_model(docs.limit(0))
    assert set(
        values_by_doc_id(identify_language(docs, untrained_model), "lang_pred")
    ) == {"und"}
    assert identify_language(docs.limit(0), model).isEmpty()


def test_training_does_not_depend_on_partitioning(spark):
    docs = documents(spark, make_labelled_rows(4, 30))
    first_model, second_model = (
        train_language_model(docs.repartition(n_partitions), max_passages=30, steps=3)
        for n_partitions in (1, 5)
    )
    assert np.array_equal(first_model.weights, second_model.weights)


def test_language_id_query_excludes_held_out_rows_from_training(spark, tmp_path):
    rows = make_labelled_rows(5, 40)
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, *_ in rows]
    relabelled_rows = [
        (doc_id, text, "leak" if is_held_out else lang)
        for (doc_id, text, lang), is_held_out in zip(rows, held_out_mask)
    ]
    documents(spark, relabelled_rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = values_by_doc_id(
        queries.language_id(spark, str(tmp_path)), "held_out", "lang_pred"
    )
    assert report == [
        (is_held_out, lang) for (*_, lang), is_held_out in zip(rows, held_out_mask)
    ]
