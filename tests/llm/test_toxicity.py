"""The insults and surrounding texts in these tests are synthetic."""

import zlib

import numpy as np
import pytest

from milepost.llm import plans
from milepost.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_values_by_doc_id,
    create_documents_df,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted, create_df

INSULTS = ["gronkhead", "snarfling", "blorg face"]


def generate_labelled_texts():
    """Yield (text, label) pairs; every fourth has one toxic sentence. The last insult's words are toxic only as a bigram."""
    for i in range(400):
        phrase = INSULTS[i % 3] if i % 4 == 0 else "blorg and face"
        yield f"{generate_text(i, 30)}. {generate_text(-i, 2)} {phrase} {generate_text(i + 999, 30)}", int(
            i % 4 == 0
        )


def fit_toxicity_classifier(spark, texts, labels, **options):
    return fit_toxicity(
        create_documents_df(spark, texts),
        create_df(spark, "doc_id LONG, toxic INT", labels),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(), strict=True)
    return fit_toxicity_classifier(spark, texts, enumerate(labels))


def test_learns_toxic_sentences_from_document_labels(spark, model):
    texts = [
        "Größe 🙂 kalo. You gronkhead! Mi nu.\nWhat a Blorg Face",
        "Such snarflings.",
        "A blorg. Face it.",
    ]
    rows = sorted(score_toxicity(create_documents_df(spark, texts), model).collect())
    toxic_sentences = [
        [row.text[span.start : span.end] for span in row.offending] for row in rows
    ]
    assert toxic_sentences == [
        ["You gronkhead", "What a Blorg Face"],
        ["Such snarflings"],
        [],
    ]
    assert [row.score >= 0.5 for row in rows] == [True, True, False]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    scaled_model = ToxicityModel(model.cues, model.weights / 2.5, model.leak)
    texts = ["", "gronkhead.", "gronkhead. snarfling. kalo. gronkhead."]
    baseline, *rows = sorted(
        score_toxicity(
            create_documents_df(spark, texts), scaled_model, threshold=0
        ).collect()
    )
    for row, count in zip(rows, (1, 3), strict=True):
        assert len(row.offending) == count and 0.01 < row.score < 0.99
        assert 1 - row.score == pytest.approx(
            (1 - baseline.score) * np.prod([1 - span.score for span in row.offending])
        )


def test_detects_toxicity_at_end_of_long_text_without_length_bias(spark, model):
    long_text = generate_text(5000, 450_000)
    scores = get_values_by_doc_id(
        score_toxicity(
            create_documents_df(
                spark, [long_text + ". gronkhead", long_text, *EDGE_CASE_TEXTS]
            ),
            model,
        ),
        "score",
    )
    assert scores[0] > 0.9 and all(0 < score < 0.1 for score in scores[1:])


def test_drops_toxic_rows_and_preserves_clean_rows(spark, model):
    clean_rows = [(1, "kalo", 1.0), (1, "kalo", 1.0), (None, None, None)]
    docs_df = create_df(
        spark,
        "row LONG, text STRING, score DOUBLE",
        [(1, "gronkhead", 0.0), (None, "snarfling", 0.0), *clean_rows],
    )
    assert_same_rows(drop_toxic(docs_df, model).collect(), clean_rows)


def test_null_duplicate_and_unmatched_labels_do_not_affect_model(spark, model):
    texts, labels = zip(*generate_labelled_texts(), strict=True)
    refitted = fit_toxicity_classifier(
        spark,
        texts,
        [*enumerate(labels), *enumerate(labels), (0, 0), (1, None), (None, 1)],
    )
    assert np.array_equal(refitted.cues, model.cues) and np.allclose(
        refitted.weights, model.weights
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 1)], [(0, 0), (2, 1)], [(7, 1)]]
)
def test_predicts_non_toxic_when_training_data_is_insufficient(spark, labels):
    texts = ["kalo", "mi nu", None]
    scores = get_values_by_doc_id(
        score_toxicity(
            create_documents_df(spark, texts),
            fit_toxicity_classifier(spark, texts, labels),
        ),
        "score",
    )
    assert len(set(scores)) == 1 and 0 < scores[0] < 0.5


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rows = list(generate_labelled_texts())

    def compute_scores(flip_held_out):
        labels = [
            (doc_id, 0, toxic ^ (flip_held_out and zlib.crc32(b"%d" % doc_id) % 5 == 0))
            for doc_id, (_, toxic) in enumerate(rows)
        ]
        docs = [
            (doc_id, text, None, None, None) for doc_id, (text, _) in enumerate(rows)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return collect_sorted(plans.toxicity_scores(spark, data_dir))

    assert compute_scores(False) == compute_scores(True)


def test_plan_meets_recall_and_precision_thresholds_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = plans.toxicity_scores(spark, get_sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (0, 1), (1, 0))
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.85
        and true_positives / (true_positives + false_positives) >= 0.9
    )
