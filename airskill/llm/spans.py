"""Column expressions that match, locate and redact text spans, evaluated per row and entirely in the JVM."""

from collections.abc import Callable, Collection, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    flatten,
    get,
    greatest,
    inline_outer,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    split,
    sqrt,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

CONTEXT_CHARS = 40
LIST_MATCHES = 4


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` that yields candidates, run only on texts that match the cheaper ``hint`` prefilter."""

    kind: str
    hint: str
    pattern: str


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array using ``combine``, with an initial value of 0.

    Appending to an array copies it, so the values are processed in blocks of size O(sqrt(n)).
    """

    def append_total(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    def scan_in_blocks(values: Column) -> Column:
        size = F.size(values)
        block_size = (sqrt(size) * 4 + 1).cast("int")

        def scan_block(offset: Column) -> Column:
            initial = aggregate(F.slice(values, 1, offset), lit(0), combine)
            return F.slice(
                aggregate(
                    F.slice(values, offset + 1, block_size),
                    array(initial),
                    append_total,
                ),
                2,
                block_size,
            )

        return flatten(transform(sequence(lit(0), size, block_size), scan_block))

    return bind(values, scan_in_blocks)


def _locate_matches(found: Column) -> Column:
    """Build one generator's candidates, computing offsets as cumulative lengths of the matches and the gaps between them."""
    values, gaps = found["values"], found["gaps"]

    def get_leading_context(index: Column) -> Column:
        preceding_gaps = (
            right(get(gaps, index - lag), lit(CONTEXT_CHARS))
            for lag in range(LIST_MATCHES, -1, -1)
        )
        return right(concat_ws(" ", *preceding_gaps), lit(CONTEXT_CHARS))

    def build_candidate(end: Column, index: Column) -> Column:
        return struct(
            (end - length(values[index])).alias("start"),
            found["generator"].alias("generator"),
            end.alias("end"),
            values[index].alias("value"),
            right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            get_leading_context(index).alias("lead"),
        )

    segment_lengths = transform(
        values, lambda value, index: length(gaps[index]) + length(value)
    )
    return transform(running(segment_lengths, lambda a, b: a + b), build_candidate)


def find_candidates(text: Column, generators: Sequence[CandidateGenerator]) -> Column:
    """Find the leftmost non-overlapping matches of each generator. Null text has no matches.

    Each candidate has ``start`` and ``end`` in code points, the ``generator`` index, the matched ``value`` and the
    context ``before`` and ``after`` it, up to the same generator's adjacent match. ``lead`` is the preceding text with
    the last ``LIST_MATCHES`` matches removed, so that values in a list share the words that introduce the list.
    """

    def extract_matches(generator_index: int, generator: CandidateGenerator) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = when(F.size(values) > 0, split(text, generator.pattern))
            return struct(
                lit(generator_index).alias("generator"),
                values.alias("values"),
                gaps.alias("gaps"),
            )

        return bind(regexp_extract_all(text, lit(generator.pattern), 0), with_gaps)

    matches_by_hint = [
        when(
            text.rlike(hint), array(*(extract_matches(*entry) for entry in group))
        ).otherwise(array())
        for hint, group in groupby(enumerate(generators), lambda entry: entry[1].hint)
    ]
    return flatten(
        transform(
            F.filter(
                concat(*matches_by_hint), lambda found: F.size(found["values"]) > 0
            ),
            _locate_matches,
        )
    )


def featurize_candidates(
    candidates: Column, extract_features: Callable[[Column], Sequence[Column]]
) -> Column:
    """Map each candidate to its ``start``, ``generator``, ``end`` and a ``features`` array of doubles."""

    def featurize(candidate: Column) -> Column:
        features = array(
            *(feature.cast("double") for feature in extract_features(candidate))
        )
        return struct(*span_sort_key(candidate), features.alias("features"))

    return transform(candidates, featurize)


def span_sort_key(candidate: Column) -> list[Column]:
    """Return the fields used to sort spans."""
    return [candidate[name].alias(name) for name in ("start", "generator", "end")]


def count_chars(value: Column, char_class: str) -> Column:
    """Count the characters of ``value`` that belong to a regex character class such as ``0-9``."""
    return length(regexp_replace(value, f"[^{char_class}]+", ""))


def contains_keyword(text: Column, keywords: Collection[str]) -> Column:
    """Check case-insensitively whether ``text`` has any of the lowercase ``keywords`` as a word or identifier component."""
    normalized_text = lower(regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " "))
    return normalized_text.rlike(rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")


def label_candidates(df: DataFrame, candidates: Column) -> DataFrame:
    """Return one row per featurized candidate with its ``features``, a ``label`` and a ``draw`` hash for sampling.

    The label is true if the candidate's span exactly matches one of the row's ``findings``.
    """

    def matches_candidate(finding: Column) -> Column:
        return (finding["start"] == col("start")) & (finding["end"] == col("end"))

    candidates_df = df.select("text", "findings", inline_outer(candidates)).filter(
        col("start").isNotNull()
    )
    label = coalesce(exists("findings", matches_candidate), lit(False))
    return candidates_df.select(
        "features",
        label.alias("label"),
        xxhash64("text", "start", "generator").alias("draw"),
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans preceding each span, followed by the overall maximum."""
    return concat(array(lit(0)), running(spans["end"], lambda a, b: greatest(a, b)))


def drop_covered_spans(
    spans: Column, always_keep: Callable[[Column], Column] = lambda span: lit(False)
) -> Column:
    """Keep spans that end after all earlier spans or satisfy ``always_keep``. The input must be sorted by ``start``."""

    def filter_spans(spans: Column) -> Column:
        return bind(
            _running_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: always_keep(s) | (s["end"] > max_ends[i])
            ),
        )

    return bind(
        spans,
        lambda spans: when(F.size(spans) > 1, filter_spans(spans)).otherwise(spans),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a ``[KIND]`` marker.

    Spans must be sorted by ``start``. Overlapping spans are merged and use the marker of the first.
    """

    def replace_spans(precomputed: Column) -> Column:
        max_ends = precomputed["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            slice_bytes = substring(
                precomputed["wide"], 4 * start + 1, 4 * (end - start)
            )
            return decode(concat(unhex(lit("0000FEFF")), slice_bytes), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            marker = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[index],
                concat(slice_text(max_ends[index], span["start"]), marker),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), tail)

    # UTF-32 is fixed-width, so the text can be sliced by byte offset without scanning from the start.
    precomputed = struct(
        encode(make_valid_utf8(text), "UTF-32").alias("wide"),
        _running_max_ends(spans).alias("reach"),
    )
    return when(F.size(spans) > 0, bind(precomputed, replace_spans)).otherwise(text)
