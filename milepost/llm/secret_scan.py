"""Detect credentials in text using only built-in Spark functions.

Three regex rules match common credential formats. In addition, any long run of a single character class is a candidate,
and is reported if one of its windows has entropy close to that of random characters, unless it matches the allow-list.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.columns import (
    let,
    extract_match_spans,
    text_or_empty,
    with_struct_fields,
)


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` where ``window`` consecutive characters reach ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=20, min_bits=3.0),
    CharacterClass("entropy_upper", ascii_uppercase + digits, window=20, min_bits=3.5),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=24, min_bits=4.0
    ),
)

# Candidates containing a match for any of these Java regexes are not reported.
ALLOW_LIST = (
    # Plain numbers, and identifiers or paths that are made of words and short numbers.
    r"^[0-9]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[_/+-]|v?[0-9]{1,8}+(?![A-Za-z0-9]))++$",
    # UUIDs and package manager checksums.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    # Placeholder values commonly used in documentation.
    r"(?i:example|placeholder|changeme|dummy|redacted|xxxxxx|abcdefgh|01234567|12345678|qwertyui)",
)

_ASSIGNED_VALUE = "[A-Za-z0-9+/_.=-]+"
_ASSIGNMENT = f"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?({_ASSIGNED_VALUE})"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"
RULE_KINDS = ("assign", "access", "hex")

# Entropy terms are summed as fixed-point integers at this scale, so the sliding window accumulates no rounding error.
_UNITS_PER_BIT = 1 << 32


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    with_keywords: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``secrets`` column without a shuffle.

    Each finding has a ``start`` and exclusive ``end`` in code points, a ``kind`` and an ``entropy`` (null for the regex
    rules). Findings are sorted by start, with ties broken by the order of ``RULE_KINDS`` and then ``classes``. An
    assignment's span covers only its value, or the full match if ``with_keywords`` is set. The allow-list does not
    apply to the regex rules. Null and empty texts have no findings, long texts are not truncated, and duplicate rows
    get the same findings. Empty input returns an empty DataFrame.
    """

    def scan_text(text: Column) -> Column:
        assignments = _find_assignments(text, with_keywords)
        rule_matches = [
            assignments,
            _extract_with_prefilter(text, ["AKIA"], _ACCESS_KEY),
            extract_match_spans(text, _HEX),
        ]
        groups = [
            _findings(matches, rank, RULE_KINDS[rank])
            for rank, matches in enumerate(rule_matches)
        ]
        groups += [
            _find_high_entropy_strings(text, rank, char_class, allow_list)
            for rank, char_class in enumerate(classes, len(groups))
        ]
        return F.transform(
            F.sort_array(F.concat(*groups)), lambda finding: finding.dropFields("rank")
        )

    return with_struct_fields(
        docs, F.struct(let(text_or_empty(text_column), scan_text).alias("secrets"))
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``window`` characters.

    Given character counts c, a window's entropy is log2(window) - sum(c log2 c) / window. Each step updates two counts,
    and so only two terms of the sum. The candidate must use only ``alphabet`` and be at least one window long.
    """
    terms = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    deltas = F.lit(
        [after - before for before, after in zip(terms, terms[1:], strict=False)]
    ).cast("array<long>")

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"),
            total.cast("long").alias("total"),
            min_total.cast("long").alias("least"),
        )

    def compute_min_sum(symbols: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            # No symbol is evicted until the first window is full, and partial windows are excluded from the minimum.
            incoming, counts = symbols[index], acc["counts"]
            outgoing = F.coalesce(F.get(symbols, index - window), F.lit(-1))
            decrement = F.when(outgoing >= 0, deltas[counts[outgoing] - 1]).otherwise(0)
            total = acc["total"] + F.when(
                incoming != outgoing, deltas[counts[incoming]] - decrement
            ).otherwise(0)
            min_total = F.when(outgoing >= 0, F.least(acc["least"], acc["total"]))
            return let(
                F.array(incoming, outgoing),
                lambda in_out: build_state(
                    update_counts(counts, in_out), total, min_total
                ),
            )

        def update_counts(counts: Column, in_out: Column) -> Column:
            return F.transform(
                counts,
                lambda n, i: n
                + (i == in_out[0]).cast("int")
                - (i == in_out[1]).cast("int"),
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0), F.lit(None)
        )
        indexes = F.sequence(F.lit(0), F.size(symbols) - 1)
        return F.aggregate(
            indexes,
            initial_state,
            slide_window,
            lambda acc: F.least(acc["least"], acc["total"]),
        )

    symbols = F.transform(
        F.split(candidate, ""),
        lambda character: F.instr(F.lit(alphabet), character) - 1,
    )
    return math.log2(window) - let(symbols, compute_min_sum) / float(
        window * _UNITS_PER_BIT
    )


def _find_assignments(text: Column, with_keywords: bool) -> Column:
    def to_secret_span(match: Column) -> Column:
        value = F.regexp_extract(match["value"], _ASSIGNMENT, 1)
        span = (
            match
            if with_keywords
            else match.withField("start", match["end"] - F.length(value))
        )
        return F.when(F.length(value) >= _MIN_ASSIGNED_LENGTH, span)

    return F.array_compact(
        F.transform(
            _extract_with_prefilter(text, [":", "="], _ASSIGNMENT), to_secret_span
        )
    )


def _extract_with_prefilter(
    text: Column, substrings: Sequence[str], pattern: str
) -> Column:
    """Extract regex matches after a much cheaper substring check. Every match must contain one of ``substrings``."""
    has_substring = F.exists(
        F.lit(list(substrings)), lambda substring: text.contains(substring)
    )
    return F.when(has_substring, extract_match_spans(text, pattern)).otherwise(
        F.array()
    )


def _find_high_entropy_strings(
    text: Column, rank: int, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    candidates = extract_match_spans(
        text, f"{_regex_character_class(char_class.alphabet)}{{{char_class.window},}}"
    )
    if allow_list:
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike("|".join(allow_list))
        )
    scored = _findings(candidates, rank, char_class.kind, char_class)
    return F.filter(scored, lambda finding: finding["entropy"] >= char_class.min_bits)


def _findings(
    matches: Column, rank: int, kind: str, char_class: CharacterClass | None = None
) -> Column:
    def build_finding(match: Column) -> Column:
        entropy = (
            max_window_entropy(match["value"], char_class.alphabet, char_class.window)
            if char_class
            else F.lit(None)
        )
        fields = {
            "start": match["start"],
            "rank": F.lit(rank),
            "end": match["end"],
            "kind": F.lit(kind),
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()),
            entropy.cast("double").alias("entropy"),
        )

    return F.transform(matches, build_finding)


def _regex_character_class(alphabet: str) -> str:
    return (
        "["
        + "".join(
            character if character.isalnum() else "\\" + character
            for character in alphabet
        )
        + "]"
    )
