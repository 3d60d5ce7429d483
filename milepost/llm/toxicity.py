"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its unigrams, stems and bigrams. The document score is the noisy-OR of the
sentence scores and a *leak* term, which models toxicity not explained by any sentence. Labels are document-level only,
but fitting the noisy-OR lets the model attribute toxicity to sentences. A sentence with no learned features scores
exactly zero, so length alone never makes a document toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    slice_by_size,
    sum_by_group,
    to_list_array,
    offsets_to_group_ids,
    records,
)
from milepost.llm.batches import CHUNK_SIZE, annotate
from milepost.llm.columns import text_or_empty
from milepost.llm.sampling import bounded_sample
from milepost.llm.sentences import Sentences
from milepost.llm.tokens import CharClasses, mark_run_starts, prose_class

# Fixed intercept (log-odds) of the sentence-level model.
_BIAS = -4.0
# Minimum likelihood-ratio statistic for selecting a feature that is overrepresented in toxic documents.
_MIN_EVIDENCE = 6.0
_MAX_FEATURES = 1 << 15
# Cap the leak term so that it cannot reject a text on its own.
_FIRST_LEAK, _MAX_LEAK = 0.02, 0.25
_L1, _L2, _STEPS, _RATE = 0.6, 0.01, 200, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """``cues`` are feature hashes with positive ``weights``; ``leak`` is the baseline hazard of every text."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 24 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` untruncated labelled documents totalling at most ``max_bytes``.

    Label rows with a null id or label are ignored, and a document with several labels is toxic if any is true. Texts
    are deduplicated. If either class is missing, no features are selected and all texts get the same low score.
    """
    doc_labels = (
        labels.groupBy(F.col(id_column).alias("value"))
        .agg(F.max(F.col(label_column).cast("boolean")).alias("label"))
        .dropna()
    )
    # Sample the ids first so that a broadcast join can fetch the texts without a shuffle.
    label_sample = bounded_sample(doc_labels, F.lit(8), max_documents, max_bytes)
    ids = docs.sparkSession.createDataFrame(
        label_sample.select(["value", "label"]), doc_labels.schema
    ).toDF("id", "label")
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("value")
    )
    sample = bounded_sample(
        texts.join(F.broadcast(ids), "id"),
        F.octet_length("value"),
        max_documents,
        max_bytes,
    )

    class_weights = dict(
        zip(
            label_sample["label"].to_pylist(),
            label_sample["weight"].to_pylist(),
            strict=True,
        )
    )
    is_toxic = sample["label"].to_pylist()
    sample_weights = sample["weight"].to_numpy() * [
        class_weights[label] for label in is_toxic
    ]
    return train(
        sample["value"].combine_chunks(), np.array(is_toxic, bool), sample_weights
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add each document's ``score`` from 0 to 1 and its ``offending`` sentences, without a shuffle.

    A sentence is flagged if it reaches ``threshold``, or if its document does and it has the highest score in that
    document, including ties. Its span runs from its first word to its last, as ``start`` and exclusive ``end`` in code
    points. Null texts and texts without words get only the leak score. Long texts are not truncated, duplicate rows
    get the same score, and existing columns with the output names are overwritten. Empty input gives empty output.
    """

    def build_scorer():
        char_classes = CharClasses(prose_class)
        return lambda texts: _score_sentences(
            Sentences(texts, char_classes), model, threshold
        )

    output_schema = (
        "score DOUBLE, offending ARRAY<STRUCT<start: INT, end: INT, score: DOUBLE>>"
    )
    return annotate(docs, text_or_empty(text_column), build_scorer, output_schema)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    nested = docs.select(F.struct("*").alias("row"))
    scored = score_toxicity(nested, model, threshold, f"row.{text_column}")
    return scored.filter(F.col("score") < threshold).select("row.*")


def train(
    texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> ToxicityModel:
    """Fit a model on in-memory texts; ``sample_weights`` is the number of documents each text represents."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), _FIRST_LEAK)
    features = _select_features(texts.filter(is_toxic), texts.filter(~is_toxic))

    doc_ids = []
    sentence_ids = []
    feature_ids = []
    sentence_offset = 0
    for doc_offset, sentences in _iter_sentence_chunks(texts):
        matched_sentences, matched_features = sentences.occurrences(features)
        matched_sentences, inverse_indices = np.unique(
            matched_sentences, return_inverse=True
        )
        doc_ids.append(
            offsets_to_group_ids(sentences.offsets)[matched_sentences] + doc_offset
        )
        sentence_ids.append(inverse_indices + sentence_offset)
        feature_ids.append(matched_features)
        sentence_offset += len(matched_sentences)
    index_arrays = map(np.concatenate, (doc_ids, sentence_ids, feature_ids))
    weights, leak = _fit_noisy_or(
        *index_arrays,
        len(features),
        is_toxic,
        sample_weights / sample_weights[is_toxic].mean(),
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def _iter_sentence_chunks(texts: pa.Array) -> Iterator[tuple[int, Sentences]]:
    char_classes = CharClasses(prose_class)
    for chunk in slice_by_size(pc.binary_length(texts).to_numpy() + 1, CHUNK_SIZE // 2):
        yield chunk.start, Sentences(texts[chunk], char_classes)


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return -log(1 - p) for each sentence probability p. Summing hazards is equivalent to a noisy-OR."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _score_sentences(
    sentences: Sentences, model: ToxicityModel, threshold: float
) -> tuple[np.ndarray, pa.Array]:
    doc_ids = offsets_to_group_ids(sentences.offsets)
    matched_sentences, matched_features = sentences.occurrences(model.cues)
    hazards = _hazard(
        np.bincount(matched_sentences, model.weights[matched_features], len(doc_ids))
    )
    sentence_scores = -np.expm1(-hazards)
    doc_scores = -np.expm1(-model.leak - sum_by_group(hazards, sentences.offsets))

    max_scores = np.zeros(len(doc_scores))
    np.maximum.at(max_scores, doc_ids, sentence_scores)
    effective_thresholds = np.where(
        doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
    )
    offending = np.flatnonzero(
        (sentence_scores > 0) & (sentence_scores >= effective_thresholds[doc_ids])
    )
    starts, ends = sentences.spans(offending)
    spans = records(start=starts, end=ends, score=sentence_scores[offending])
    return doc_scores, to_list_array(
        spans, np.searchsorted(offending, sentences.offsets)
    )


def _select_features(toxic_texts: pa.Array, clean_texts: pa.Array) -> np.ndarray:
    """Select the features that are overrepresented in toxic texts, using a likelihood-ratio test (G-test)."""
    features, toxic_counts, toxic_total = _count_repeated_features(toxic_texts)
    clean_counts = np.zeros_like(toxic_counts)
    clean_total = 0
    for _, sentences in _iter_sentence_chunks(clean_texts):
        hashes = np.sort(sentences.document_features())
        clean_counts += np.searchsorted(hashes, features, "right") - np.searchsorted(
            hashes, features
        )
        clean_total += len(hashes)
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    rate = toxic_counts / (toxic_counts + clean_counts)
    g_stat = 2 * (
        toxic_counts * np.log(rate / base_rate)
        + clean_counts * np.log(np.maximum(1 - rate, 1e-12) / (1 - base_rate))
    )
    candidates = np.flatnonzero((rate > base_rate) & (g_stat >= _MIN_EVIDENCE))
    return features[
        candidates[np.argsort(-g_stat[candidates], kind="stable")[:_MAX_FEATURES]]
    ]


def _count_repeated_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the features found in multiple texts, their document frequencies, and the feature count over all texts."""
    hashes = np.concatenate(
        [sentences.document_features() for _, sentences in _iter_sentence_chunks(texts)]
    )
    hashes.sort()
    features = hashes[
        ~mark_run_starts(hashes) & np.append(mark_run_starts(hashes), True)[1:]
    ]
    return (
        features,
        np.searchsorted(hashes, features, "right") - np.searchsorted(hashes, features),
        len(hashes),
    )


def _fit_noisy_or(
    doc_ids: np.ndarray,
    sentence_ids: np.ndarray,
    feature_ids: np.ndarray,
    n_features: int,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Maximise the penalised likelihood of the document labels with Adam, keeping the weights non-negative.

    Feature ``feature_ids[i]`` occurs in sentence ``sentence_ids[i]``, and sentence ``s`` in document ``doc_ids[s]``.
    The last model parameter is the log of the leak. Features that only co-occur with stronger ones shrink to zero.
    """
    parameters = np.append(np.ones(n_features), np.log(_FIRST_LEAK))
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    for step in range(1, _STEPS + 1):
        weights = parameters[:-1]
        leak = np.exp(parameters[-1])
        weight_sums = np.bincount(sentence_ids, weights[feature_ids], len(doc_ids))
        hazards = leak + np.bincount(doc_ids, _hazard(weight_sums), len(is_toxic))
        doc_grad = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1
        )
        sentence_grad = doc_grad[doc_ids] / (1 + np.exp(-_BIAS - weight_sums))
        feature_grad = (
            np.bincount(feature_ids, sentence_grad[sentence_ids], n_features)
            + _L1
            + _L2 * weights
        )
        gradient = np.append(feature_grad, doc_grad.sum() * leak)

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters -= (
            _RATE
            * (1 - step / (_STEPS + 1))
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        )
        parameters = np.append(
            np.maximum(parameters[:-1], 0), min(parameters[-1], np.log(_MAX_LEAK))
        )
    return parameters[:-1], float(np.exp(parameters[-1]))
