"""Licence scanning with a generalised suffix automaton of all licence templates.

A single pass through the automaton gives the longest template match ending at each word of a text.
A licence *name* is detected when it is a suffix of such a match. A licence *notice* is detected by
chaining long matches in template order and checking that the chain covers enough of the template.
This makes notice detection tolerant of comment markers, filled-in placeholders and small edits.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapwatch.llm.batches import map_texts, with_struct_fields
from tapwatch.llm.license_templates import NAMES, NOTICES
from tapwatch.llm.suffix_automaton import SuffixAutomaton

Templates = Sequence[tuple[str, str]]
_RESULT_SCHEMA = "n_words long, licenses array<struct<start: long, end: long, label: string, template: int, coverage: double>>"
_NORMALISATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)


class LicenseMatch(NamedTuple):
    """A match over the word range ``[start, end)``, with the fraction of the template it covers."""

    start: int
    end: int
    label: str
    template: int
    coverage: float


class _MatchChain(NamedTuple):
    """Chained matches covering ``covered`` words in text range ``[start, end)``, ending at template offset ``reach``."""

    covered: int
    start: int
    end: int
    reach: int


def tokenize_words(text: str) -> list[bytes]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A to Z."""
    return text.encode().translate(_NORMALISATION_TABLE).split()


class LicenseScanner:
    """Detects licence names and notices, given as ``(label, text)`` pairs and indexed in order, names first.

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words, in both
    the text and the template. A chain must cover at least ``min_coverage`` of a notice.
    """

    def __init__(
        self,
        names: Templates = NAMES,
        notices: Templates = NOTICES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.5,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._labels = [label for label, _ in (*names, *notices)]
        self._automaton = automaton = SuffixAutomaton(
            tokenize_words(text) for _, text in (*names, *notices)
        )
        self._sizes = [len(states) for states in automaton.prefix_states]
        if (
            0 in self._sizes
            or min(self._sizes[len(names) :], default=min_match) < min_match
        ):
            raise ValueError(f"a name needs a word, and a notice {min_match} words")
        self._shortest = min([min_match, *self._sizes])

        # Index by state: the names that are suffixes of its longest match, and the notice offsets of its seeds.
        self._names = [[] for _ in automaton.lengths]
        self._seeds = defaultdict(list)
        for template_id, states in enumerate(automaton.prefix_states):
            if template_id < len(names):
                self._names[automaton.suffix_state(states[-1], len(states))].append(
                    template_id
                )
                continue
            for template_end in range(min_match, len(states) + 1):
                self._seeds[
                    automaton.suffix_state(states[template_end - 1], min_match)
                ].append((template_id, template_end))
        for state in sorted(
            range(1, len(automaton.lengths)), key=automaton.lengths.__getitem__
        ):
            self._names[state] += self._names[automaton.links[state]]

    def scan(self, text: str) -> tuple[int, list[LicenseMatch]]:
        """Return the word count of a text and its licence matches, sorted by position."""
        words, name_matches = tokenize_words(text), []
        spans_by_template = defaultdict(list)
        active_spans = {}
        for end, length, state in self._automaton.matching_statistics(
            words, self._shortest
        ):
            for template_id in self._names[state]:
                if self._sizes[template_id] <= length:
                    name_matches.append(
                        LicenseMatch(
                            end - self._sizes[template_id],
                            end,
                            self._labels[template_id],
                            template_id,
                            1.0,
                        )
                    )
            if length >= self._min_match:
                previous_spans, active_spans = active_spans, {}
                for template_id, template_end in self._seeds.get(
                    self._automaton.suffix_state(state, self._min_match), ()
                ):
                    span = previous_spans.get((template_id, end - 1, template_end - 1))
                    if span is None:
                        spans_by_template[template_id].append(
                            span := [end - self._min_match, end, template_end]
                        )
                    span[1:] = end, template_end
                    active_spans[template_id, end, template_end] = span
        notice_matches = [
            match
            for template_id, spans in spans_by_template.items()
            for match in self._chained(template_id, spans)
        ]
        return len(words), sorted(name_matches + self._best_fitting(notice_matches))

    def _chained(
        self, template_id: int, spans: list[list[int]]
    ) -> Iterator[LicenseMatch]:
        """Yield the best chain ending at each span if it meets the minimum coverage. Spans must be sorted by start."""
        active_chains = []
        for start, end, template_end in spans:
            active_chains = [
                chain for chain in active_chains if start - chain.end <= self._max_gap
            ]
            candidates = [_MatchChain(end - start, start, end, template_end)]
            for chain in active_chains:
                gain = min(end - start, end - chain.end, template_end - chain.reach)
                if (
                    gain > 0
                    and template_end - (end - start) - chain.reach <= self._max_gap
                ):
                    candidates.append(
                        _MatchChain(
                            chain.covered + gain, chain.start, end, template_end
                        )
                    )
            active_chains.append(best := max(candidates))
            if (
                coverage := best.covered / self._sizes[template_id]
            ) >= self._min_coverage:
                yield LicenseMatch(
                    best.start,
                    best.end,
                    self._labels[template_id],
                    template_id,
                    coverage,
                )

    def _best_fitting(self, notices: list[LicenseMatch]) -> list[LicenseMatch]:
        """Resolve overlapping matches, e.g. from related licences, ranking by covered minus missing words."""
        is_covered = bytearray(max((notice.end for notice in notices), default=0))
        selected = []
        for notice in sorted(
            notices, key=lambda n: ((1 - 2 * n.coverage) * self._sizes[n.template], n)
        ):
            if 1 not in is_covered[notice.start : notice.end]:
                is_covered[notice.start : notice.end] = b"\1" * (
                    notice.end - notice.start
                )
                selected.append(notice)
        return selected


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the matches in ``text`` sorted by zero-based word offset.

    Every occurrence of a name is reported, including overlapping ones. Ties between notices at the
    same position go to the first label in sort order. Null or empty text has no words and no matches,
    and long text is never truncated. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through, including nulls; existing columns with
    the output names are overwritten.
    """
    return with_struct_fields(
        docs, map_texts(col("text"), (scanner or LicenseScanner()).scan, _RESULT_SCHEMA)
    )
