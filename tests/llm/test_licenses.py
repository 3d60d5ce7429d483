import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import plans
from milepost.llm.license_templates import NOTICES, LicenseTemplate
from milepost.llm.licenses import scan_licenses
from milepost.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_values_by_doc_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
    write_corpus,
)
from tests.support import collect_sorted

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def run_license_scan(spark, texts, **options):
    return get_values_by_doc_id(
        scan_licenses(create_documents_df(spark, texts), **options), "licenses"
    )


def base_columns(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=10), max_size=4),
    st.text("abcd", max_size=16),
    st.integers(1, 3),
)
def test_suffix_automaton_matches_brute_force(sequences, text, min_length):
    automaton = SuffixAutomaton(sequences)
    assert [length for _, length in automaton.matching_statistics(text)] == [
        max(
            [
                stop - start
                for start in range(stop)
                if any(text[start:stop] in seq for seq in sequences)
            ],
            default=0,
        )
        for stop in range(1, len(text) + 1)
    ]
    expected = []
    for seq_id, sequence in enumerate(sequences):
        for text_pos, seq_pos in (
            (text_pos, seq_pos)
            for text_pos in range(len(text))
            for seq_pos in range(len(sequence))
        ):
            char_matches = [
                a == b
                for a, b in zip(text[text_pos:], sequence[seq_pos:], strict=False)
            ]
            length = [*char_matches, False].index(False)
            if length >= min_length and not (
                text_pos and seq_pos and text[text_pos - 1] == sequence[seq_pos - 1]
            ):
                expected.append((seq_id, text_pos, seq_pos, length))
    assert sorted(automaton.maximal_matches(text, min_length)) == expected


def test_distinguishes_similar_license_notices(spark):
    actual = run_license_scan(
        spark,
        [f"{generate_text(1, 20)}\n/* {notice} */" for notice in NOTICES.values()],
    )
    assert [
        {(match["label"], match["coverage"]) for match in matches} for matches in actual
    ] == [{(label, 1)} for label in NOTICES]


def test_chains_matches_across_edits_into_covered_spans(spark):
    words = [f"w{i}" for i in range(40)]
    edited = [
        "intro",
        *words[:10],
        "changed",
        *words[11:20],
        "three",
        "more",
        "words",
        *words[20:25],
        *words[30:],
    ]
    with_large_gap = [*words[:15], *["filler"] * 31, *words[15:30]]
    texts = map(" ".join, [edited, with_large_gap, words[:19], words[25:] + words[:15]])
    actual = run_license_scan(
        spark, list(texts), templates=[LicenseTemplate("own", " ".join(words))]
    )
    covered = [
        {"start": start, "end": end}
        for start, end in ((0, 10), (11, 20), (20, 25), (30, 40))
    ]
    expected = {
        "start": 1,
        "end": len(edited),
        "template": 0,
        "label": "own",
        "coverage": 0.85,
        "covered": covered,
    }
    assert actual == [[expected], [], [], []]


def test_finds_all_notices_in_long_text(spark):
    text = (
        f"{NOTICES['mit']} {NOTICES['isc']} " * 300
        + f"{generate_text(2, 450_000)} {NOTICES['gpl-2']}"
    )
    assert [match["label"] for match in run_license_scan(spark, [text])[0]] == [
        "mit",
        "isc",
    ] * 300 + ["gpl-2"]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(create_documents_df(spark, []), [LicenseTemplate("none", "...")])


def test_plan_finds_all_base_phrase_occurrences_and_adds_labels(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        *LICENSE_PHRASES,
        "CC_BY-NC",
        "cc by",
        "under the",
        "Apache",
        "version 2.0",
        "éunder",
        "mit licenseé",
        "nc",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice(" -\n").join(rng.choices(fragments, k=8)) for _ in range(500)),
    ]
    texts += [
        *NOTICES.values(),
        *(row["text"] for row in read_sample_rows("documents")),
        "CC BY-NC. All rights reserved.",
    ]
    data_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in enumerate(texts)]
    )
    rows = collect_sorted(plans.license_findings(spark, data_dir))
    assert [row[1:6] for row in rows] == list(map(base_columns, texts))
    assert all(
        {"", *row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        for row in rows
    )
    assert rows[0][6:] == ("", 0.0) and rows[-1][6:] == (
        "all-rights-reserved,cc-by-nc",
        1.0,
    )
