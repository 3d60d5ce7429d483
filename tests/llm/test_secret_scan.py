"""All credentials in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from milepost.llm import plans
from milepost.llm.secret_scan import RULE_KINDS, find_secrets, max_window_entropy
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_values_by_doc_id,
    create_documents_df,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    write_corpus,
)

RANDOM_KEY = "q8Zr3LxT0vBn5KdW7sYh2MfJ9cGa4PeU"
RULES = [
    (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("(AKIA[A-Z0-9]+)", 18),
    ("([0-9a-f]+)", 16),
]


def reference_rule_scan(text, with_keywords):
    spans = [
        (match.start(0 if with_keywords else 1), rule_index, match.end())
        for rule_index, (pattern, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        f"{RULE_KINDS[rule_index]}:{start}:{end}"
        for start, rule_index, end in sorted(spans)
    ]


def reference_entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def run_secret_scan(spark, texts, **options):
    findings_by_doc = get_values_by_doc_id(
        find_secrets(create_documents_df(spark, texts), **options), "secrets"
    )
    return [
        [
            (finding["kind"], texts[i][finding["start"] : finding["end"]])
            for finding in findings
        ]
        for i, findings in enumerate(findings_by_doc)
    ]


@pytest.mark.parametrize("window", [1, 5, 20])
def test_max_window_entropy_matches_reference(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)], k=window + extra))
        for extra in range(60)
    ]
    actual = get_values_by_doc_id(
        create_documents_df(spark, texts).withColumn(
            "bits", max_window_entropy(F.col("text"), "abcdefgh", window)
        ),
        "bits",
    )
    expected = [
        max(
            reference_entropy(text[i : i + window])
            for i in range(len(text) - window + 1)
        )
        for text in texts
    ]
    assert actual == pytest.approx(expected, abs=1e-8)


def test_entropy_scan_detects_secrets_missed_by_rules(spark):
    padded = "A" * 200 + RANDOM_KEY + "A" * 200
    upper_hex = "9F3C07B1E5D82A46C0FB7391"
    findings = run_secret_scan(
        spark, [f"🙂 use {RANDOM_KEY}.", padded, upper_hex, "MZXW6YTBOI2GK3DQN5RS"]
    )
    assert findings[:2] == [
        [("entropy_base64", RANDOM_KEY)],
        [("entropy_base64", padded)],
    ]
    assert findings[2][0] == ("entropy_hex", upper_hex)
    assert findings[3] == [("entropy_upper", "MZXW6YTBOI2GK3DQN5RS")]


def test_detects_most_random_keys(spark):
    rng = random.Random(1)
    keys = ["".join(rng.choices(ascii_letters + digits, k=32)) for _ in range(300)]
    assert sum(map(bool, run_secret_scan(spark, keys))) >= 294


def test_allow_list_suppresses_entropy_findings_but_not_rule_findings(spark):
    benign_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/v2/quick-brown_fox/jumps/2024/lazy",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        f"sha512-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert not any(run_secret_scan(spark, benign_texts)) and all(
        run_secret_scan(spark, benign_texts, allow_list=())
    )
    assert run_secret_scan(spark, [f"token={RANDOM_KEY}"], allow_list=["^q8Z"]) == [
        [("assign", RANDOM_KEY)]
    ]


@pytest.mark.parametrize("with_keywords", [False, True])
def test_plan_matches_reference_without_python_udfs_or_shuffle(
    spark, tmp_path, capsys, with_keywords
):
    rng = random.Random(5)
    fragments = [
        "Token",
        "API_key",
        "apikey",
        "passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "🙂é",
        "\n",
        "A1B2C3D",
    ]
    fragments += ["0123abcd", "abc", "x_y.z"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    texts += [f"secret={'x' * n} AKIA{'B' * (n + 2)} {'f' * (n + 4)}" for n in (11, 12)]
    texts += [
        generate_text(1, 100_000) + " é 0123456789abcdef" * 20_000,
        *(row["text"] for row in read_sample_rows("documents")),
    ]
    data_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in enumerate(texts)]
    )
    result = plans.secret_findings(spark, data_dir, with_keywords)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(result, capsys)
    )
    for text, row in zip(texts, sorted(result.collect()), strict=True):
        expected = reference_rule_scan(text, with_keywords)
        assert [
            span for span in row.spans.split(",") if span.startswith(RULE_KINDS)
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in expected) for kind in RULE_KINDS
        ]
