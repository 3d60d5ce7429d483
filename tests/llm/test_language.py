import zlib

import numpy as np
import pytest

from milepost.llm import plans
from milepost.llm.language import fit_language_model, identify_languages
from tests.llm.support import (
    get_values_by_doc_id,
    create_documents_df,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import collect_sorted, create_df

# Synthetic languages. Some syllables are shared, so a text of one or two words can be ambiguous.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to",
    "bb": "ka lo mi nu vü wé xa yo",
    "cc": "да ни ко ра ше",
}


def fit_language_classifier(spark, rows, **options):
    return fit_language_model(
        create_df(spark, "text STRING, lang STRING", rows), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    counts = {"aa": 600, "bb": 100, "cc": 10}
    return fit_language_classifier(
        spark,
        [
            (generate_text(n, 60, SYLLABLES[lang]), lang)
            for lang in counts
            for n in range(counts[lang])
        ],
    )


def test_identifies_rare_and_common_languages(spark, model):
    expected = list(SYLLABLES) * 30
    texts = [
        generate_text(1000 + i, 15, SYLLABLES[lang]).upper()
        for i, lang in enumerate(expected)
    ]
    rows = sorted(
        identify_languages(create_documents_df(spark, texts), model).collect()
    )
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        (lang, False) for lang in expected
    ]


def test_scores_are_calibrated_and_low_confidence_texts_rejected(spark, model):
    labels = ["aa", "bb"] * 1000
    texts = [
        generate_text(2000 + i, 2, SYLLABLES[lang]) for i, lang in enumerate(labels)
    ]
    rows = sorted(
        identify_languages(create_documents_df(spark, texts), model).collect()
    )
    correct = np.array(
        [row.lang_pred == lang for row, lang in zip(rows, labels, strict=True)]
    )
    rejected = np.array([row.rejected for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(
        correct.mean(), abs=0.05
    )
    assert correct[rejected].mean() < 0.8 and correct[~rejected].mean() > max(
        0.95, correct.mean()
    )


def test_rejects_script_unseen_in_training(spark, model):
    texts = [generate_text(seed, 40, "αν το με ρι σο κα λυ") for seed in range(20)]
    assert all(
        get_values_by_doc_id(
            identify_languages(create_documents_df(spark, texts), model), "rejected"
        )
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        create_documents_df(spark, [None, "", " \n", "123 ½ ٣", "🙂 !? ́"]), model
    )
    assert set(collect_sorted(predictions_df, "lang_pred", "score", "rejected")) == {
        ("und", 0.0, True)
    }


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{generate_text(1, 100_000, SYLLABLES['aa'])} {generate_text(2, 400_000, SYLLABLES['bb'])}"
    assert get_values_by_doc_id(
        identify_languages(create_documents_df(spark, [text]), model), "lang_pred"
    ) == ["bb"]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([("kalo", None), (None, "aa"), ("42", "bb")], "und"),
        ([("mi nu", "aa")] * 3, "aa"),
        ([("kalo", "aa"), ("дани", "cc")], "aa"),
        ([("kalo" * 200_000, "aa"), ("дани" * 100_000, "cc")], "aa"),
    ],
)
def test_handles_small_or_empty_training_set(spark, rows, expected):
    assert get_values_by_doc_id(
        identify_languages(
            create_documents_df(spark, ["kalo"]), fit_language_classifier(spark, rows)
        ),
        "lang_pred",
    ) == [expected]


def test_plan_is_accurate_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = plans.document_languages(spark, get_sample_dir()).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
