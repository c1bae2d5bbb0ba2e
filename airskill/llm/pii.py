"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

High-recall regexes generate overlapping candidate spans. Gradient-boosted trees score each from its format and
context, the score is calibrated on held-out examples, and a per-kind threshold selects what is redacted. An email
address, IPv4 address, card number or international phone number that passes validation is marked ``verified``
and always redacted. All processing is row-local, so the corpus is scanned once and never shuffled.
"""

from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    concat,
    conv,
    exp,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from airskill.llm.pii_examples import NEGATIVE_CUES, CUES, generate_synthetic_examples
from airskill.llm.spans import (
    CandidateGenerator,
    count_chars,
    featurize_candidates,
    label_candidates,
    contains_keyword,
    span_sort_key,
    find_candidates,
    redact,
    drop_covered_spans,
)
from airskill.llm.trees import (
    TreeEnsemble,
    collect_sample,
    create_examples_df,
    fit_gradient_boosting,
    fit_calibration,
    sigmoid,
)

_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT) )"
_OBFUSCATED_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\.)"

# Possessive quantifiers and lookbehinds avoid stack overflows and quadratic time on long runs of digits or letters.
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9]){12,}+"),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]{5,}[0-9]"),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![0-9])\(?[0-9]{2,5}\)?[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    ),
    CandidateGenerator(
        "ssn", _DIGIT, r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", _DIGIT, r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "birth_date",
        _DIGIT,
        r"(?<![0-9])(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})(?![0-9])",
    ),
    CandidateGenerator(
        "email",
        r"[\[(](?:at|AT)| dot | DOT ",
        rf"(?<![\w.])[\w.]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))
# Kinds of the first four generators, for which validation alone confirms a match.
VERIFIED_KINDS = KINDS[:4]

_ALL_CUES = [cue for cues in (*CUES.values(), NEGATIVE_CUES) for cue in cues]


def _candidate_kind(candidate: Column) -> Column:
    return lit([generator.kind for generator in GENERATORS])[candidate["generator"]]


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_well_formed(kind: Column, value: Column) -> Column:
    """Validate a candidate value against the format or checksum rule for its kind."""
    digits = regexp_replace(value, "[^0-9]+", "")
    ipv4 = r"(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"
    ipv6 = "(?:[^:]+:){7}[^:]+|[^:]{4}(?::[^:]+)*::[^:]+(?::[^:]+)*"
    return (
        when(kind == "email", ~value.rlike(" (?:at|AT) [^ ]+$"))
        .when(kind == "ip", value.rlike(f"^(?:{ipv4}|{ipv6})$"))
        .when(
            kind == "card",
            when(length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .when(kind == "ssn", value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"))
        .when(kind == "iban", _passes_mod_97(value))
        .otherwise(value.rlike("^(?:19|20)..-|[./](?:19|20)..$"))
    )


def _extract_features(candidate: Column) -> list[Column]:
    """Return the kind index and validation result, followed by the candidate's format and context features."""
    kind = _candidate_kind(candidate)
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    # Prefer the nearest words. If they contain no cue, fall back to the last cue before the preceding list values.
    from_last_cue = regexp_replace(
        candidate["lead"], rf"(?isU)^.*(?=\b(?:{'|'.join(_ALL_CUES)})\b)", ""
    )
    context = when(contains_keyword(before, _ALL_CUES), before).otherwise(from_last_cue)
    has_cue = coalesce(
        *(when(kind == name, contains_keyword(context, CUES[name])) for name in KINDS)
    )
    return [
        array_position(lit(list(KINDS)), kind) - 1,
        _is_well_formed(kind, value),
        candidate["generator"],
        length(value),
        *(
            count_chars(value, char_class)
            for char_class in ("0-9", "A-Za-z", " ", ".", r"\-", r"(\[")
        ),
        has_cue,
        contains_keyword(context, NEGATIVE_CUES),
        contains_keyword(left(after, lit(12)), NEGATIVE_CUES),
        before.rlike(r"(?:[\w#$€£]|[0-9][ .,/-])\z"),
        after.rlike(r"^(?:[\w%]|[ .,/-][0-9])"),
    ]


@cache
def _extract_candidates() -> Column:
    return featurize_candidates(
        find_candidates(col("text"), GENERATORS), _extract_features
    )


@dataclass(frozen=True)
class PiiModel:
    """Gradient-boosted trees with linear calibration of their score and a redaction threshold per kind."""

    trees: TreeEnsemble
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    def probability(self, features: Column) -> Column:
        return 1 / (
            1 + exp(-(self.trees.score(features) * self.slope + self.intercept))
        )


def _find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold on held-out candidates. Ties go to the one nearest the Bayes-optimal value."""
    bayes_threshold = 1 / (1 + false_negative_cost)

    def compute_cost(threshold: float) -> tuple[float, float]:
        errors = np.where(
            probabilities >= threshold, 1 - labels, false_negative_cost * labels
        )
        return errors.sum(), abs(threshold - bayes_threshold)

    return min(
        [bayes_threshold, *(step / 20 for step in range(2, 19))], key=compute_cost
    )


def train_pii_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 40,
    depth: int = 4,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Train on up to ``max_examples`` candidates from rows with ``text`` and true ``findings`` (``start``, ``end``).

    A quarter of the candidates is held out to calibrate the score and tune the thresholds, with a missed span
    costing ``false_negative_cost`` times as much as a false positive.
    """
    features, labels = collect_sample(
        label_candidates(labelled, _extract_candidates()), max_examples
    )
    held_out = np.arange(len(labels)) % 4 == 3
    trees = fit_gradient_boosting(
        features[~held_out], labels[~held_out], n_trees, depth
    )
    margins, labels, kinds = (
        trees.score_sample(features[held_out]),
        labels[held_out],
        features[held_out, 0],
    )
    slope, intercept = fit_calibration(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = (
        _find_min_cost_threshold(
            probabilities[kinds == k], labels[kinds == k], false_negative_cost
        )
        for k in range(len(KINDS))
    )
    return PiiModel(trees, slope, intercept, tuple(thresholds))


@lru_cache(maxsize=1)
def train_default_pii_model(spark: SparkSession) -> PiiModel:
    """Train a model on synthetic examples, for use until a corpus has its own labelled findings."""
    return train_pii_model(create_examples_df(spark, generate_synthetic_examples()))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans`` and the ``redacted`` text, in which each span is replaced by its ``[KIND]``.

    Spans have ``start`` and ``end`` (code points, end exclusive), ``kind``, ``probability`` and ``verified``.
    They are sorted by start, with ties in ``GENERATORS`` order; unverified spans covered by earlier ones are
    dropped. Each row is scored independently on its full text, so duplicate rows are kept. A null or empty text
    has no spans and is unchanged. Existing output columns are overwritten, and empty input gives empty output.
    """

    def score_candidate(candidate: Column) -> Column:
        features = candidate["features"]
        return struct(
            *span_sort_key(candidate),
            model.probability(features).alias("probability"),
            lit(list(model.thresholds))[features[0].cast("int")].alias("threshold"),
            ((candidate["generator"] < len(VERIFIED_KINDS)) & (features[1] > 0)).alias(
                "verified"
            ),
        )

    def to_output_span(span: Column) -> Column:
        start, end, *rest = (
            span[name].alias(name)
            for name in ("start", "end", "probability", "verified")
        )
        return struct(start, end, _candidate_kind(span).alias("kind"), *rest)

    scored = transform(_extract_candidates(), score_candidate)
    selected = sort_array(
        F.filter(scored, lambda s: s["verified"] | (s["probability"] >= s["threshold"]))
    )
    spans = transform(
        drop_covered_spans(selected, lambda span: span["verified"]), to_output_span
    )
    return docs.withColumn("pii_spans", spans).withColumn(
        "redacted", redact(col("text"), col("pii_spans"))
    )
