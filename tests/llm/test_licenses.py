import re
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from airskill.llm import queries
from airskill.llm.license_templates import TEMPLATES
from airskill.llm.licenses import (
    LicenseMatcher,
    Match,
    SuffixAutomaton,
    chain_matches,
    scan_licenses,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    values_by_doc_id,
    add_conflicting_columns,
)

NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MATCHER = LicenseMatcher(TEMPLATES, min_match=3, max_gap=12)


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=4),
    st.text("abcd", max_size=25),
)
def test_maximal_matches_agree_with_brute_force(sequences, text):
    expected = {}
    for sequence_index, sequence in enumerate(sequences):
        for start in range(len(text)):
            for offset in range(len(sequence)):
                char_pairs = zip(text[start:] + "<", sequence[offset:] + ">")
                length = next(i for i, (a, b) in enumerate(char_pairs) if a != b)
                if length >= 2 and not (
                    start and offset and text[start - 1] == sequence[offset - 1]
                ):
                    expected.setdefault(sequence_index, []).append(
                        (start, offset, length)
                    )
    assert SuffixAutomaton(sequences).maximal_matches(text, 2) == expected


def test_chain_matches_allows_small_gaps_counts_overlaps_once_and_enforces_order():
    assert chain_matches([Match(0, 0, 4), Match(6, 3, 5)], max_gap=2) == [(0, 11, 8)]
    assert chain_matches([Match(0, 0, 4), Match(7, 4, 5)], max_gap=2) == [
        (0, 4, 4),
        (7, 12, 5),
    ]
    assert chain_matches([Match(0, 5, 4), Match(4, 0, 5)], max_gap=2) == [
        (0, 4, 4),
        (4, 9, 5),
    ]


def test_matcher_distinguishes_similar_licenses_despite_edits():
    for label, text, min_coverage in TEMPLATES:
        if min_coverage < 1:
            words = text.split()
            edited_text = " ".join(
                ["Preamble", *words[:3], "(made-up insertion)", *words[4:], "Epilogue"]
            )
            _, labels, _, spans = MATCHER.scan(edited_text.upper().encode())
            assert labels == [label]
            assert any(
                span.start == 1 and min_coverage <= span.coverage < 1 for span in spans
            )
            assert MATCHER.scan(" ".join(words[8:16]).encode())[1] == []


def test_license_scan_query_counts_all_base_notices(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *NOTICES,
        "UNDER the\nMIT",
        "license",
        "cc",
        "cc_by-NC",
        "é",
        "2.0",
        "apache licenſe",
    ]
    texts = EDGE_CASE_TEXTS + [
        rng.choice([" ", ", ", ""]).join(rng.choices(fragments, k=9)) for _ in range(80)
    ]
    texts += ["cc by nc " * 30_000, *(template.text for template in TEMPLATES)]
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for start in range(len(words))
            for notice, label in NOTICES.items()
            if words[start : start + len(notice.split())] == notice.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted_rows(
            queries.license_scan(spark, str(tmp_path)).drop("labels", "score")
        )
        == expected
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, "All rights reserved.")] * 2 + [(None, None)]),
        "N_WORDS",
        "licenses",
    )
    actual = values_by_doc_id(
        scan_licenses(docs), "n_words", "licenses", "license_score", "a.b"
    )
    assert actual == [(3, ["all-rights-reserved"], 1.0, "clash")] * 2 + [
        (0, [], 0.0, "clash")
    ]
    assert scan_licenses(docs.limit(0)).isEmpty()
