"""Test PII detection and redaction. All addresses and numbers in this file are fake."""

import re
from random import Random

import pytest

from airskill.llm.pii import redact_pii, train_default_pii_model
from airskill.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    add_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a@b.c",
    "_d@e.f",
    "@",
    ".",
    "10.0.255.001",
    "1.2.3.256",
    "4111 1111-1111 1111",
    "378282246310005",
    "+",
    "+1 (",
    "555) 010-9999",
    "00000000000000",
    " ",
    "  ",
    "-",
    "7",
    "é😀",
    "\ufeff",
    "\n",
    "x",
]
EXPECTED_REDACTIONS = {
    "\ufeff😀 ann@example.org, +1 (555) 010-9999.\ufeff": "\ufeff😀 [EMAIL], [PHONE].\ufeff",
    "1.2.3.4@example.org is one span": "[EMAIL] is one span",
    "Write to ann [at] example [dot] org soon": "Write to [EMAIL] soon",
    "Please call 5550109999 today": "Please call [PHONE] today",
    "Call 415 555 0132 or 415 555 0199": "Call [PHONE] or [PHONE]",
    "Call 5550109999 about order 5550109998 and 5550109997": "Call [PHONE] about order 5550109998 and 5550109997",
    "We are at (555) 210-9999 all day": "We are at [PHONE] all day",
    "Her SSN is 219-09-9999.": "Her SSN is [SSN].",
    "Pay to DE89 3704 0044 0532 0130 00 by May": "Pay to [IBAN] by May",
    "She was born on 1984-03-12 in town": "She was born on [BIRTH_DATE] in town",
    "My credit card 4111 1111 1111 1112 has a typo": "My credit card [CARD] has a typo",
    "Seen from 2001:db8::8a2e:7334 once": "Seen from [IP] once",
}
PII_FREE_TEXTS = [
    "Your order 5550109999 is late",
    "Published 1984-03-12 at 12:30:45",
    "It is 4111111111111112",
    "1.2.3.999",
]
LONG_TEXT_SPAN_COUNTS = {
    "1" * 300_000: 0,
    "x" * 300_000 + "@": 0,
    "a@b" + ".c" * 100_000: 1,
    "é 10.0.0.1 " * 5_000: 5_000,
}
FUZZ_TEXTS = ["".join(Random(seed).choices(FRAGMENTS, k=12)) for seed in range(400)]
HELD_OUT_EXAMPLES = generate_synthetic_examples(400, seed=1)


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_valid_spans(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def scanned(spark):
    """Return redaction results keyed by text, from one scan of all test texts with conflicting columns and null IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EXPECTED_REDACTIONS,
        *PII_FREE_TEXTS,
        *LONG_TEXT_SPAN_COUNTS,
        *FUZZ_TEXTS,
        random_sentence(Random(1), 500),
        *(row["text"] for row in HELD_OUT_EXAMPLES),
    ]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]),
        "pii_spans",
        "redacted",
        "start",
        "x",
    )
    rows = redact_pii(docs.repartition(4), train_default_pii_model(spark)).collect()
    assert len(rows) == len(texts)
    return {row.text: row for row in rows}


def test_verified_spans_equal_valid_reference_pattern_matches(scanned):
    for text in (*EDGE_CASE_TEXTS, *EXPECTED_REDACTIONS, *FUZZ_TEXTS):
        assert [
            (span.kind, span.start, span.end)
            for span in scanned[text].pii_spans
            if span.verified
        ] == find_valid_spans(text)


def test_redaction_removes_exactly_the_detected_spans(scanned):
    for text in FUZZ_TEXTS:
        redacted_positions = {
            pos
            for span in scanned[text].pii_spans
            for pos in range(span.start, span.end)
        }
        remaining_text = "".join(
            character
            for pos, character in enumerate(text)
            if pos not in redacted_positions
        )
        assert re.sub(r"\[[A-Z_]+]", "", scanned[text].redacted) == remaining_text


def test_redacts_pii_detected_by_format_and_context(scanned):
    assert {
        text: scanned[text].redacted for text in EXPECTED_REDACTIONS
    } == EXPECTED_REDACTIONS


def test_pii_free_and_edge_case_texts_are_unchanged(scanned):
    for text in (*PII_FREE_TEXTS, *EDGE_CASE_TEXTS, random_sentence(Random(1), 500)):
        assert (scanned[text].pii_spans, scanned[text].redacted) == ([], text)


def test_handles_long_texts_and_many_spans(scanned):
    assert [len(scanned[text].pii_spans) for text in LONG_TEXT_SPAN_COUNTS] == list(
        LONG_TEXT_SPAN_COUNTS.values()
    )
    assert scanned["é 10.0.0.1 " * 5_000].redacted == "é [IP] " * 5_000


def test_held_out_accuracy_meets_threshold(scanned):
    is_correct = [
        bool(scanned[row["text"]].pii_spans) == bool(row["findings"])
        for row in HELD_OUT_EXAMPLES
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_handles_empty_input(spark):
    assert redact_pii(documents(spark, []), train_default_pii_model(spark)).isEmpty()
