import base64
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from airskill.llm.execution import read_table
from tests.llm.corpora import (
    documents,
    values_by_doc_id,
    random_sentence,
    add_conflicting_columns,
)

EDGE_CASE_ROWS = [
    (1, None),
    (1, None),
    (2, ""),
    (3, ""),
    (4, "a"),
    (4, "a"),
    (5, "b"),
    (5, "c"),
    (None, "a"),
    (None, "a"),
]
UNKNOWN_LANGUAGE_TEXTS = [
    "اللغة العربية هي أكثر اللغات السامية تحدثا وإحدى أكثر اللغات انتشارا في العالم",
    "Сегодня в городе тепло, и люди гуляют по набережной до позднего вечера.",
    "Hyvää huomenta, tänään järvellä on kylmä tuuli ja lapset hiihtävät metsässä koulun jälkeen.",
    "今天天气很好，我们一起去公园散步，然后在湖边吃午饭。",
    base64.b64encode(Random(0).randbytes(150)).decode(),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and each stage's materialized output for a corpus with edge cases and conflicting columns."""
    rng = Random(1)
    output_dir = tmp_path_factory.mktemp("stages")
    rows = [
        (doc_id, random_sentence(rng, 80, lang), lang, f"s{doc_id % 3}", 0)
        for doc_id, lang in enumerate(["en", "de"] * 20)
    ]
    rows += [
        rows[0],
        (40, rows[1][1], None, None),
        (41, rows[2][1] + " thing", "en", "s0"),
        (42, None, "en", "s0"),
        (43, "12 34 !", "en", "s0"),
        # This email address is fake.
        (44, "Thing on ann@example.org there wher.", None, None),
        (45, random_sentence(rng, 30_000), "en", "s1", 0),
        (None, random_sentence(rng, 80), "en", "s0", 0),
    ]
    stage_dfs = {
        "input": add_conflicting_columns(
            documents(spark, rows),
            "lang_pred",
            "component_id",
            "redacted",
            "size",
            "epoch",
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, [*stage_dfs.values()][-1], str(output_dir)).write.parquet(
            f"{output_dir}/{name}"
        )
        stage_dfs[name] = spark.read.parquet(f"{output_dir}/{name}")
    return stage_dfs


def test_intermediate_stages_preserve_schema_and_passthrough_values(stages):
    for docs in [*stages.values()][:-1]:
        assert docs.dtypes == stages["input"].dtypes
        assert set(values_by_doc_id(docs, "lang_pred", "redacted", "size", "a.b")) == {
            ("clash",) * 4
        }


def test_drops_texts_with_undetermined_language_then_deduplicates(stages):
    assert values_by_doc_id(stages["language_id"], "doc_id") == [
        0,
        *range(42),
        44,
        45,
        None,
    ]
    assert values_by_doc_id(stages["jaccard_join"], "doc_id") == [
        *range(40),
        44,
        45,
        None,
    ]


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["Some words.", None, "12 34 !", "ß"])
    assert values_by_doc_id(
        corpus_pipeline.filter_known_languages(spark, docs, ""), "doc_id"
    ) == [0, 3]


def test_pii_stage_modifies_only_texts_containing_pii(stages):
    before, after = (
        values_by_doc_id(stages[name], "text", "n_chars")
        for name in ("jaccard_join", "pii")
    )
    assert [new for old, new in zip(before, after, strict=True) if old != new] == [
        ("Thing on [EMAIL] there wher.", 28)
    ]


def test_source_mix_upsamples_small_sources_and_bpe_encodes_every_row(stages):
    mixed_ids = values_by_doc_id(stages["source_mix"], "doc_id")
    assert Counter(mixed_ids)[0] == 2 and Counter(mixed_ids)[45] == 1
    assert values_by_doc_id(stages["bpe"], "doc_id", "lossless") == [
        (doc_id, True) for doc_id in mixed_ids
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_language_filter_drops_unknown_languages_and_noise_but_retains_sample_docs(
    spark, sample_dir
):
    sample_docs = read_table(spark, sample_dir, "documents")
    unknown_language_docs = documents(
        spark, [(-i, text) for i, text in enumerate(UNKNOWN_LANGUAGE_TEXTS, 1)]
    )
    retained_ids = set(
        values_by_doc_id(
            corpus_pipeline.filter_known_languages(
                spark, sample_docs.union(unknown_language_docs), ""
            ),
            "doc_id",
        )
    )
    high_quality_df = read_table(spark, sample_dir, "labels").filter("quality = 1")
    assert (
        min(retained_ids) >= 0
        and retained_ids >= set(values_by_doc_id(high_quality_df, "doc_id"))
        and len(retained_ids) > 0.99 * sample_docs.count()
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("jaccard_join", [1, 2, 3, 4, 5, None, None]),
        ("pii", [1, 1, 2, 3, 4, 4, 5, 5, None, None]),
        ("bpe", [1, 1, 2, 3, 4, 4, 5, 5, None, None]),
    ],
)
def test_individual_stage_handles_null_empty_and_duplicate_rows(spark, name, ids):
    assert (
        values_by_doc_id(
            dict(corpus_pipeline.STAGES)[name](
                spark, documents(spark, EDGE_CASE_ROWS), ""
            ),
            "doc_id",
        )
        == ids
    )


def test_source_mix_stage_handles_null_empty_and_duplicate_rows(spark):
    texts = values_by_doc_id(
        corpus_pipeline.resample_by_source_weights(
            spark, documents(spark, EDGE_CASE_ROWS), ""
        ),
        "text",
    )
    assert Counter(map(bool, texts)) == {True: 9, False: 4}
