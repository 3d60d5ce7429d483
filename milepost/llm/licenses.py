"""Detect licence notices and phrases in texts.

A single suffix automaton indexes the words of all templates. Each text is streamed through it once to find the spans it
shares with any template. Long matches that occur in the same order in both the text and a template are chained, so a
notice is still recognised when names are filled in, words changed or clauses omitted.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milepost.llm.arrays import to_byte_buffer
from milepost.llm.batches import annotate
from milepost.llm.columns import text_or_empty
from milepost.llm.license_templates import TEMPLATES, LicenseTemplate
from milepost.llm.suffix_automaton import SuffixAutomaton
from milepost.llm.tokens import mark_run_starts, split_tokens

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IS_WORD_BYTE = bytes(bool(_WORD.match(bytes([byte]))) for byte in range(256))

_OUTPUT_SCHEMA = """n_words LONG, licenses ARRAY<STRUCT<
    start: INT, end: INT, template: INT, label: STRING, coverage: DOUBLE, covered: ARRAY<STRUCT<start: INT, end: INT>>
>>"""


class Match(NamedTuple):
    start: int
    template_start: int
    length: int


class Finding(NamedTuple):
    start: int
    end: int
    template: int
    label: str
    coverage: float
    covered: list[tuple[int, int]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 30,
    min_coverage: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, replacing any existing columns with these names. Does not shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each finding has ``start`` and
    exclusive ``end`` word offsets, its ``template`` index and ``label``, the ``covered`` word spans of the template, and
    the fraction of the template matched as ``coverage``. Every occurrence of a phrase is reported, including overlapping
    ones. Other templates need matches of at least ``min_match`` words, at most ``max_gap`` words apart, that together
    reach ``min_coverage``. Those matching the same passage are ranked by matched words, coverage, then template order.

    Null and empty texts have no words and no findings. Long texts are not truncated, and duplicate rows get the same
    result. Empty input returns an empty result.
    """
    scanner = LicenseScanner(templates, min_match, max_gap, min_coverage)
    return annotate(
        docs, text_or_empty(text_column), lambda: scanner.scan, _OUTPUT_SCHEMA
    )


class LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        template_words = [
            _WORD.findall(template.text.encode().lower()) for template in templates
        ]
        if min_match < 1 or not all(template_words):
            raise ValueError("matches and templates need at least one word")
        word_to_id = {
            word: word_id
            for word_id, word in enumerate(sorted(set().union(*template_words)))
        }
        self._known_words = pa.array(list(word_to_id), pa.string())
        self._automaton = SuffixAutomaton(
            [[word_to_id[word] for word in words] for words in template_words]
        )
        self._templates = list(templates)
        self._sizes = list(map(len, template_words))
        self._needed = [
            size if template.phrase else min(size, min_match)
            for template, size in zip(templates, self._sizes)
        ]
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Finding]]]:
        data, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
        is_word_byte = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
        words = split_tokens(
            data, text_offsets, mark_run_starts(is_word_byte), is_word_byte
        )
        tokens = (
            pc.index_in(words.vocabulary, self._known_words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )

        # An out-of-vocabulary word resets the automaton, so only runs of known words need to be scanned.
        boundaries = np.union1d(
            np.flatnonzero(mark_run_starts(tokens >= 0)), words.offsets
        )
        min_length = min(self._needed, default=1)
        runs = np.flatnonzero(
            (tokens[boundaries[:-1]] >= 0) & (np.diff(boundaries) >= min_length)
        )
        starts = boundaries[runs]
        stops = boundaries[runs + 1]
        text_ids = np.searchsorted(words.offsets, starts, "right") - 1
        matches = [defaultdict(list) for _ in range(len(texts))]
        for text_id, run_offset, start, stop in np.array(
            [text_ids, starts - words.offsets[text_ids], starts, stops]
        ).T.tolist():
            run = tokens[start:stop].tolist()
            for (
                template_id,
                match_start,
                template_start,
                length,
            ) in self._automaton.maximal_matches(run, min_length):
                if length >= self._needed[template_id]:
                    matches[text_id][template_id].append(
                        Match(run_offset + match_start, template_start, length)
                    )
        return np.diff(words.offsets), [
            self._findings(text_matches) for text_matches in matches
        ]

    def _findings(self, matches_by_template: dict[int, list[Match]]) -> list[Finding]:
        findings, candidates = [], []
        for template_id, matches in matches_by_template.items():
            template = self._templates[template_id]
            for chain in (
                ([match] for match in matches)
                if template.phrase
                else _chain_matches(sorted(matches), self._max_gap)
            ):
                n_matched = sum(match.length for match in chain)
                covered = [
                    (match.template_start, match.template_start + match.length)
                    for match in chain
                ]
                end = chain[-1].start + chain[-1].length
                finding = Finding(
                    chain[0].start,
                    end,
                    template_id,
                    template.label,
                    n_matched / self._sizes[template_id],
                    covered,
                )
                if template.phrase:
                    findings.append(finding)
                elif finding.coverage >= self._min_coverage:
                    candidates.append(
                        (-n_matched, -finding.coverage, template_id, finding, chain)
                    )

        used_positions = set()
        for *_, finding, chain in sorted(candidates):
            positions = {
                position
                for match in chain
                for position in range(match.start, match.start + match.length)
            }
            if 2 * len(positions & used_positions) < len(positions):
                used_positions |= positions
                findings.append(finding)
        return sorted(findings)


def _chain_matches(matches: list[Match], max_gap: int) -> Iterator[list[Match]]:
    """Partition matches, sorted by start, into chains that advance in both text and template, extracting the chains that
    cover the most words first. A match that overlaps its predecessor has its leading words trimmed.
    """
    max_lookback = max_gap + max(match.length for match in matches)
    scores, backpointers = [], []
    for index, match in enumerate(matches):
        best_score = match.length
        backpointer = (None, match)
        for prev_index in reversed(range(index)):
            start, template_start, length = matches[prev_index]
            if start < match.start - max_lookback:
                break
            gaps = (
                match.start - start - length,
                match.template_start - template_start - length,
            )
            overlap = max(0, -min(gaps))
            trimmed = Match(
                match.start + overlap,
                match.template_start + overlap,
                match.length - overlap,
            )
            if (
                max(gaps) <= max_gap
                and trimmed.length > 0
                and scores[prev_index] + trimmed.length > best_score
            ):
                best_score = scores[prev_index] + trimmed.length
                backpointer = (prev_index, trimmed)
        scores.append(best_score)
        backpointers.append(backpointer)

    visited = set()
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index is not None and index not in visited:
            visited.add(index)
            index, match = backpointers[index]
            chain.append(match)
        if chain:
            yield chain[::-1]
