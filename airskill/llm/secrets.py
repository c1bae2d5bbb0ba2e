"""Detect keys, tokens and passwords using only built-in Spark functions.

High-recall regexes match every long token, assigned value and word that mixes letters and digits as a candidate.
Most candidates are checksums, identifiers or placeholders, which a random forest filters out based on length,
character class transitions, dictionary word coverage, file path and context words. The words that indicate a
secret are learnt from labelled findings, in any language. Each row is processed independently, so the corpus
is scanned once with no shuffle.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
)

from airskill.llm import secret_examples as words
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
    WordForest,
    collect_sample,
    create_examples_df,
    fit_word_forest,
    word_bucket,
)

CONTEXT_WORDS = 5

_KEY_BEGINS, _KEY_ENDS = (
    f"-----{marker} [A-Z0-9 ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----"
    for marker in ("BEGIN", "END")
)
# Match through the END marker, including any headers or escapes. For a truncated key, match the base64 that remains.
_KEY_BODY = rf"(?:(?:[^-]++|-(?!----))*+{_KEY_ENDS}|[A-Za-z0-9+/=\s\\]*+)"
# Long lookbehinds are slow, so check the preceding character and the value's length first.
_ASSIGNED_VALUE_START = (
    r"""(?<=[:=> \t"'])(?=[^\s"',;&>][^\s"',;&]{7})(?<=(?:[:=]|=>)[ \t]{0,16}["']?)"""
)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_LONG_TOKEN = f"{_TOKEN_CHARACTER}{{20,}}+"
_MIXED_ALPHANUMERIC_TOKEN = (
    r"(?=[^\s0-9]{0,18}+[0-9])(?=[^\sA-Za-z]{0,18}+[A-Za-z])[A-Za-z0-9!#$%*+^_-]{8,19}+"
)

CANDIDATE_GENERATORS = (
    CandidateGenerator("private_key", "-----", _KEY_BEGINS + _KEY_BODY),
    CandidateGenerator(
        "password", "[:=]", r"(?<=:)(?<=://[^\s:/@]{1,32}:)[^\s@/]{4,}+(?=@)"
    ),
    CandidateGenerator(
        "credential", "[:=]", _ASSIGNED_VALUE_START + r"""(?!//)[^\s"',;&]++"""
    ),
    CandidateGenerator("credential", "</", r"(?<=>)[^\s<>]{8,}+(?=</)"),
    CandidateGenerator(
        "credential",
        "--",
        r"""(?<=[ "'])(?=[^\s"'-][^\s"']{7})(?<=--[\w-]{2,24} ["']?)[^\s"']++""",
    ),
    CandidateGenerator(
        "credential",
        "[0-9]",
        r"""(?<=[ \t"'`])"""
        + _MIXED_ALPHANUMERIC_TOKEN
        + r"""(?=[.,;)]?(?:[\s"'`]|$))""",
    ),
    CandidateGenerator(
        "token",
        "",
        rf"(?<!{_TOKEN_CHARACTER}){_LONG_TOKEN}(?:\.{_LONG_TOKEN})*+={{0,2}}",
    ),
)


def _extract_features(candidate: Column, path: Column) -> list[Column]:
    value = candidate["value"]
    after = candidate["after"]
    before = substring_index(candidate["before"], "\n", -1)
    length = F.length(value)
    dictionary_pattern = "|".join(sorted(words.DICTIONARY, key=len, reverse=True))
    normalized_before = lower(regexp_replace(before, "(?<=[a-z])(?=[A-Z])", " "))
    words_before = regexp_extract_all(normalized_before, lit(r"\p{L}+"), 0)
    return [
        candidate["generator"],
        length,
        *(
            count_chars(value, char_class) / length
            for char_class in ("0-9", "a-z", "A-Z", "0-9a-fA-F", r"_/.\-")
        ),
        regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) / length,
        regexp_count(value, lit(r"(.)(?=\1)")) / length,
        1 - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        value.rlike(f"^(?:{'|'.join(words.KEY_PREFIXES)}|{_KEY_BEGINS})"),
        value.rlike(r"^[$<{%]|[(\[]"),
        contains_keyword(path, words.SENSITIVE_PATH_WORDS),
        contains_keyword(path, words.NON_SENSITIVE_PATH_WORDS),
        before.rlike(r"""(?:[:=>]|--[\w-]+)[ \t]*["']?\z"""),
        *(
            word_bucket(try_element_at(words_before, lit(-offset)))
            for offset in range(1, CONTEXT_WORDS + 1)
        ),
        word_bucket(lower(regexp_extract(after, r"^[^\p{L}\n]*+(\p{L}+)", 1))),
    ]


def _find_secret_candidates(path_column: str | None) -> Column:
    path = (
        coalesce(col(path_column).cast("string"), lit("")) if path_column else lit("")
    )
    return featurize_candidates(
        find_candidates(col("text"), CANDIDATE_GENERATORS),
        lambda candidate: _extract_features(candidate, path),
    )


def train_secret_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 24,
    depth: int = 7,
    seed: int = 0,
) -> WordForest:
    """Train on up to ``max_examples`` candidates from rows with ``path``, ``text`` and ground-truth ``findings``.

    Each finding has a ``start`` and an ``end``. All other candidates in these texts are negative examples.
    """
    examples_df = label_candidates(labelled_df, _find_secret_candidates("path"))
    return fit_word_forest(
        *collect_sample(examples_df, max_examples),
        CONTEXT_WORDS + 1,
        n_trees,
        depth,
        seed,
    )


@lru_cache(maxsize=1)
def train_default_secret_model(spark: SparkSession) -> WordForest:
    """Train a model on synthetic examples, for use until a corpus has labelled findings of its own."""
    return train_secret_model(
        create_examples_df(spark, words.generate_synthetic_examples())
    )


def scan_secrets(
    docs: DataFrame,
    model: WordForest,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``secrets`` column of the candidates that score at least ``threshold``, and the ``redacted`` text.

    Each secret has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``probability``. Secrets are sorted
    by start, then in ``CANDIDATE_GENERATORS`` order, and any fully covered by earlier ones are dropped. Each row is
    scored independently on its full text and path, so duplicate rows are preserved. Null or empty text has no secrets
    and is left unchanged, and a null path is treated as empty. Existing ``secrets`` and ``redacted`` columns are
    overwritten, and empty input produces empty output.
    """

    def score_candidate(candidate: Column) -> Column:
        return struct(
            *span_sort_key(candidate),
            F.round(model.score(candidate["features"]), 4).alias("probability"),
        )

    def to_finding(span: Column) -> Column:
        start, end, probability = (
            span[name].alias(name) for name in ("start", "end", "probability")
        )
        kind = lit([generator.kind for generator in CANDIDATE_GENERATORS])[
            span["generator"]
        ]
        return struct(start, end, kind.alias("kind"), probability)

    scored_spans = transform(_find_secret_candidates(path_column), score_candidate)
    selected_spans = drop_covered_spans(
        sort_array(
            F.filter(scored_spans, lambda span: span["probability"] >= threshold)
        )
    )
    scanned_df = docs.withColumn("secrets", transform(selected_spans, to_finding))
    return scanned_df.withColumn("redacted", redact(col("text"), col("secrets")))
