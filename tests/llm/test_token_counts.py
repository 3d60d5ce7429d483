import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm import plans
from milepost.llm.pre_tokens import PreTokenizer, byte_level_alphabet
from milepost.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted, create_df

SPECIAL_TOKEN = "<|endoftext|>"
FRAGMENTS = [
    *" \n\t\xa0　'ast1!é<|",
    "re",
    "ll",
    "ve",
    "  ",
    SPECIAL_TOKEN,
    SPECIAL_TOKEN[:5],
    SPECIAL_TOKEN[5:],
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return plans.resolve_tokenizer_path(plans.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def splitter():
    return PreTokenizer([SPECIAL_TOKEN])


def get_expected_counts(tokenizer, doc_id, text):
    return (
        doc_id,
        len((text or "").encode()),
        len(tokenizer.encode(text or "", add_special_tokens=False)),
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pre_tokenization_matches_reference_tokenizer(splitter, library, texts):
    def iter_expected_tokens(text):
        for part in text.split(SPECIAL_TOKEN):
            yield from (
                part[start:stop]
                for _, (start, stop) in library.pre_tokenizer.pre_tokenize_str(part)
            )
            yield SPECIAL_TOKEN

    tokens = splitter.split(pa.array(texts))
    actual = tokens.vocabulary.take(tokens.codes).to_pylist()
    for text, start, stop in zip(
        texts, tokens.offsets, tokens.offsets[1:], strict=False
    ):
        assert actual[start:stop] == list(iter_expected_tokens(text))[:-1]


def test_special_token_is_not_matched_across_text_boundaries(splitter):
    assert splitter.split(pa.array(["<|end", "oftext|>"])).vocabulary.to_pylist() == [
        "<|",
        "end",
        "oftext",
        "|>",
    ]


def test_byte_level_alphabet_matches_reference_tokenizer(library):
    assert set(byte_level_alphabet()) == set(library.pre_tokenizer.alphabet())


@pytest.mark.parametrize("frequent", [0, 50, 1 << 18])
def test_counts_do_not_depend_on_which_pre_tokens_are_shuffled(
    spark, tokenizer_file, library, frequent
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 450_000),
        f"a{SPECIAL_TOKEN}{SPECIAL_TOKEN} b {SPECIAL_TOKEN}",
    ]
    expected = [get_expected_counts(library, *row) for row in enumerate(texts)]
    assert (
        collect_sorted(
            count_tokens(create_documents_df(spark, texts), tokenizer_file, frequent)
        )
        == expected
    )


def test_duplicate_rows_and_duplicate_or_null_ids_are_counted_separately(
    strained_spark, tokenizer_file, library
):
    rows = [(1, "same text")] * 3 + [
        (1, "another text"),
        (None, "no id"),
        (None, "nor here"),
        (2, None),
    ] * 2
    docs_df = create_df(strained_spark, "key LONG, id STRING", rows).repartition(2)
    counts_df = count_tokens(
        docs_df, tokenizer_file, frequent=2, id_column="key", text_column="id"
    )
    assert_same_rows(
        counts_df.collect(), [get_expected_counts(library, *row) for row in rows]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, ["a"]),
            plans.resolve_tokenizer_path("word_bpe_49k.json"),
        )


def test_plan_counts_match_reference_tokenizer(spark, library):
    expected = [
        get_expected_counts(library, row["doc_id"], row["text"])
        for row in read_sample_rows("documents")
    ]
    assert collect_sorted(
        plans.document_token_counts(spark, get_sample_dir())
    ) == sorted((*row, row[2] > 1024) for row in expected)
