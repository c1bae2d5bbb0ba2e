"""License detection using a generalized suffix automaton over tokenized license templates.

A single pass through the automaton gives a text's matching statistics: the longest word sequence ending at each
position that occurs in any template. Sufficiently long matches are then chained into spans, preserving their
order in both text and template. The cost per word does not grow with the number of templates.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from airskill.llm.execution import to_utf8_bytes, with_arrow_columns
from airskill.llm.license_templates import TEMPLATES, LicenseTemplate

_OUTPUT_SCHEMA = (
    "n_words long, licenses array<string>, license_score double, "
    "license_spans array<struct<start: long, end: long, label: string, template: int, coverage: double>>"
)
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


class Match(NamedTuple):
    """An exact match of ``length`` words at ``start`` in a text and at ``offset`` in a template."""

    start: int
    offset: int
    length: int


class Span(NamedTuple):
    """The word range ``start`` to ``end`` (exclusive) of a text, matching the fraction ``coverage`` of a template."""

    start: int
    end: int
    label: str
    template: int
    coverage: float


class SuffixAutomaton:
    """A generalized suffix automaton that recognizes every substring of the token sequences (Blumer et al., 1987)."""

    def __init__(self, sequences: Sequence[Sequence]):
        self.moves = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)
        self.endings = [[] for _ in self.moves]
        for sequence_id, sequence in enumerate(sequences):
            for end, state, _ in self.matching_statistics(sequence):
                while state:
                    self.endings[state].append((sequence_id, end))
                    state = self.link[state]

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _extend(self, state: int, token) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def matching_statistics(
        self, tokens: Iterable, min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for the longest match ending at each position, if at least ``min_length`` long."""
        transitions = self.moves
        vocabulary = self.moves[0]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = self.link[state]
                length = self.longest[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield end, state, length

    def maximal_matches(
        self, tokens: Iterable, min_length: int
    ) -> dict[int, list[Match]]:
        """Return each sequence's matches that cannot be extended in either direction, sorted by start position."""
        match_lengths = {}
        for end, state, length in self.matching_statistics(tokens, min_length):
            length_by_occurrence = {}
            while length >= min_length:
                for occurrence in self.endings[state]:
                    length_by_occurrence.setdefault(occurrence, length)
                state = self.link[state]
                length = self.longest[state]
            for (sequence_id, template_end), length in length_by_occurrence.items():
                match_lengths[sequence_id, end - length, template_end - length] = length
        matches = defaultdict(list)
        for (sequence_id, start, offset), length in sorted(match_lengths.items()):
            matches[sequence_id].append(Match(start, offset, length))
        return matches


def chain_matches(matches: Sequence[Match], max_gap: int) -> list[tuple[int, int, int]]:
    """Return (start, end, template words covered) for the best chain from each start position.

    Consecutive matches in a chain must advance in both text and template, and be at most ``max_gap``
    words apart in the text.
    """
    active_chains, best_by_start = [], {}
    for match in matches:
        active_chains = [
            chain
            for chain in active_chains
            if match.start - chain[0].start - chain[0].length <= max_gap
        ]
        covered, start = match.length, match.start
        for prev_match, prev_covered, prev_start in active_chains:
            advance = min(
                match.start - prev_match.start, match.offset - prev_match.offset
            )
            gain = min(match.length, advance + match.length - prev_match.length)
            if advance > 0 and gain > 0 and prev_covered + gain > covered:
                covered, start = prev_covered + gain, prev_start
        active_chains.append((match, covered, start))
        best_by_start[start] = max(
            best_by_start.get(start, (0, 0)), (covered, match.start + match.length)
        )
    return [(start, end, covered) for start, (covered, end) in best_by_start.items()]


class LicenseMatcher:
    """Matches text against license templates with a suffix automaton and converts the matches into spans."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_match: int, max_gap: int
    ):
        sequences = [_tokenize(template.text.encode()) for template in templates]
        if min_match < 1 or not all(sequences):
            raise ValueError("matches and templates need at least one word")
        self.templates = templates
        self.sizes = [len(words) for words in sequences]
        self.max_gap = max_gap
        self.min_match = min([min_match, *self.sizes])
        self.automaton = SuffixAutomaton(sequences)

    def scan(self, text: bytes) -> tuple[int, list[str], float, list[Span]]:
        """Return the word count, license labels, highest coverage and matched spans of a text."""
        words = _tokenize(text)
        exact_spans = []
        fuzzy_spans = []
        for template_id, matches in self.automaton.maximal_matches(
            words, self.min_match
        ).items():
            (label, _, min_coverage), size = (
                self.templates[template_id],
                self.sizes[template_id],
            )
            if min_coverage >= 1:
                exact_spans += [
                    Span(m.start, m.start + size, label, template_id, 1.0)
                    for m in matches
                    if m.length == size
                ]
                continue
            for start, end, covered in chain_matches(matches, self.max_gap):
                if covered / size >= min_coverage:
                    fuzzy_spans.append(
                        Span(start, end, label, template_id, covered / size)
                    )
        spans = sorted(exact_spans + self._best_fits(fuzzy_spans))
        score = max((span.coverage for span in spans), default=0.0)
        return len(words), sorted({span.label for span in spans}), score, spans

    def _best_fits(self, spans: list[Span]) -> list[Span]:
        """Keep only the best-scoring of overlapping spans, since related licenses share most of their wording."""
        best_spans = []
        for span in sorted(spans):
            if not best_spans or span.start >= best_spans[-1].end:
                best_spans.append(span)
            elif self._fit(span) > self._fit(best_spans[-1]):
                best_spans[-1] = span
        return best_spans

    def _fit(self, span: Span) -> float:
        """Score a span as the number of matched template words minus the number of unmatched ones."""
        return (2 * span.coverage - 1) * self.sizes[span.template]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 3,
    max_gap: int = 12,
) -> DataFrame:
    """Add ``n_words``, ``license_spans``, ``licenses`` (sorted, distinct) and ``license_score`` (highest coverage).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are indexed from 0.
    A span refers to its template by index in ``templates``. Each row's full text is scanned independently, so
    duplicate rows are kept; a null or empty text has no words, no spans and score 0. Ties between overlapping spans
    go to the first. Existing columns with the output names are overwritten, and empty input gives empty output.
    """
    matcher = LicenseMatcher(templates, min_match, max_gap)
    return with_arrow_columns(
        docs,
        ["text"],
        lambda texts: list(zip(*map(matcher.scan, to_utf8_bytes(texts)))),
        _OUTPUT_SCHEMA,
    )
