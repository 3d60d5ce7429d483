import random
import re
from itertools import combinations

import numpy as np
import pytest

from milepost.llm import plans
from milepost.llm.decontamination import Benchmark
from milepost.llm.seeds import SeedFamily
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    get_values_by_doc_id,
    create_documents_df,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted, create_df

BENCHMARK_ITEM = (
    "one two three four five six seven eight nine ten eleven twelve thirteen"
)


def make_benchmark(spark, texts, **options):
    return Benchmark(
        create_df(spark, TABLE_SCHEMAS["benchmark"], enumerate(texts)), **options
    )


def substitute_words(positions):
    return " ".join(
        "other" if i in positions else word
        for i, word in enumerate(BENCHMARK_ITEM.split())
    )


def has_overlap(text, item):
    """Return whether 10 of 13 consecutive words match at any alignment, or the text contains a whole item of 8+ words."""
    if len(item.split()) >= 8 and f" {item} " in f" {text} ":
        return True
    match_matrix = np.array(text.split())[:, None] == np.array(item.split())
    diagonals = (
        match_matrix.diagonal(offset)
        for offset in range(1 - match_matrix.shape[0], match_matrix.shape[1])
    )
    return any(
        diagonal[i : i + 13].sum() >= 10
        for diagonal in diagonals
        for i in range(len(diagonal) - 9)
    )


def test_tolerates_three_substitutions_but_not_four(spark):
    substitutions = [
        positions for count in (0, 3, 4) for positions in combinations(range(13), count)
    ]
    texts = [
        f"before it {substitute_words(positions)} and after"
        for positions in substitutions
    ]
    actual = get_values_by_doc_id(
        make_benchmark(spark, [BENCHMARK_ITEM]).report(
            create_documents_df(spark, texts)
        ),
        "contaminated",
    )
    assert actual == [len(positions) <= 3 for positions in substitutions]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SeedFamily(masks=("111111",))
    with pytest.raises(ValueError, match="no mask fits"):
        SeedFamily(shortest_item=6)


def test_eight_and_nine_word_items_require_exact_match(spark):
    items = [" ".join(f"w{length}x{i}" for i in range(length)) for length in (7, 8, 9)]
    altered = [
        items[1].replace("x2", "other"),
        items[2].rpartition(" ")[0],
        items[2].partition(" ")[2],
    ]
    texts = [
        *(
            f"{generate_text(1, 20)} {passage} {generate_text(2, 20)}"
            for passage in items + altered
        ),
        items[1],
    ]
    overlaps_df = make_benchmark(spark, items).overlaps(
        create_documents_df(spark, texts)
    )
    assert collect_sorted(overlaps_df) == [
        (1, 1, 20, 27, 8),
        (2, 2, 20, 28, 9),
        (6, 1, 0, 7, 8),
    ]


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_overlapping_pairs_match_brute_force(strained_spark, filter_bytes):
    rng = random.Random(1)
    items, texts = (
        [" ".join(rng.choices("abcd", k=rng.randint(5, 45))) for _ in range(n)]
        for n in (12, 80)
    )
    expected = [
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if has_overlap(text, item)
    ]
    overlaps_df = make_benchmark(
        strained_spark, items, filter_bytes=filter_bytes
    ).overlaps(create_documents_df(strained_spark, texts))
    assert (
        sorted(set(collect_sorted(overlaps_df, "doc_id", "item_id"))) == expected
        and 5 < len(expected) < 200
    )


def test_locates_overlaps_ignoring_case_and_punctuation(spark):
    long_text = generate_text(1, 450_000)
    chinese = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    texts = [
        f"“{BENCHMARK_ITEM.upper().replace(' ', ', ')}”",
        f"{BENCHMARK_ITEM} {long_text} {substitute_words({1, 5})}",
        f"问：{chinese}。",
    ]
    overlaps_df = make_benchmark(
        spark, [BENCHMARK_ITEM, chinese, BENCHMARK_ITEM.title()]
    ).overlaps(create_documents_df(spark, texts))
    assert collect_sorted(overlaps_df) == [
        (0, 0, 0, 12, 13),
        (1, 0, 0, 12, 13),
        (1, 0, 450_013, 450_025, 11),
        (2, 1, 1, 16, 16),
    ]


def test_merges_continuous_repeats_of_an_item_into_one_span(spark):
    overlaps_df = make_benchmark(spark, ["la " * 30]).overlaps(
        create_documents_df(spark, ["la " * 50_000])
    )
    assert collect_sorted(overlaps_df) == [(0, 0, 0, 49_999, 50_000)]


def test_no_matches_in_short_or_null_texts_or_across_documents(spark):
    words = BENCHMARK_ITEM.split()
    texts = [
        None,
        "",
        "two words",
        " ".join(words[:7]),
        " ".join(words[7:]),
        " ".join(words[:9]),
    ]
    report_df = make_benchmark(spark, [None, "", "two words", BENCHMARK_ITEM]).report(
        create_documents_df(spark, texts, partitions=1)
    )
    assert collect_sorted(report_df) == [
        (doc_id, False, 0, None, None, None, None) for doc_id in range(len(texts))
    ]


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(either_spark):
    clean_rows = [
        (1, "clean", "a"),
        (1, "clean", "a"),
        (None, "clean", None),
        *((2, text, "a") for text in EDGE_CASE_TEXTS),
    ]
    contaminated_rows = [
        (1, BENCHMARK_ITEM, "a"),
        (None, BENCHMARK_ITEM, "b"),
        *[(3, substitute_words({4}), "c")] * 100,
    ]
    docs_df = create_df(
        either_spark,
        "doc_id LONG, text STRING, contaminated STRING",
        contaminated_rows + clean_rows,
    )
    assert_same_rows(
        make_benchmark(either_spark, [BENCHMARK_ITEM])
        .drop_contaminated(docs_df)
        .collect(),
        clean_rows,
    )


def test_plan_flags_only_documents_sharing_a_10_gram_with_benchmark(spark):
    def extract_ngrams(row):
        words = re.findall(r"[^\W_]+", row["text"].lower())
        return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}

    benchmark_ngrams = set().union(*map(extract_ngrams, read_sample_rows("benchmark")))
    expected = sorted(
        (row["doc_id"], bool(extract_ngrams(row) & benchmark_ngrams))
        for row in read_sample_rows("documents")
    )
    assert (
        collect_sorted(
            plans.benchmark_contamination(spark, get_sample_dir()),
            "doc_id",
            "contaminated",
        )
        == expected
    )
    assert any(contaminated for _, contaminated in expected)
