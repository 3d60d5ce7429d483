"""Language identification from averaged subword embeddings (Joulin et al., 2017).

The character n-grams of a text's words are hashed into an embedding table. Their mean embedding feeds a linear softmax
classifier, and both are trained by stochastic gradient descent. Probabilities are then calibrated on held-out examples
by temperature scaling, so that a probability threshold bounds the error rate of the accepted predictions.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    slice_by_size,
    to_byte_buffer,
    sum_by_group,
    sizes_to_offsets,
    offsets_to_group_ids,
    spread,
)
from milepost.llm.batches import annotate
from milepost.llm.columns import text_or_empty
from milepost.llm.sampling import bounded_sample
from milepost.llm.tokens import (
    CharClasses,
    SubstringHasher,
    prose_class,
    tokenize_prose,
)

UNDETERMINED = "und"

_NGRAM_LENGTHS = np.array([2, 3, 4])
# Each n-gram gets only a small fraction of a passage's gradient, so the embeddings use a higher learning rate.
_EMBEDDING_RATE, _OUTPUT_RATE = 10.0, 0.1
# Train on passages of 2 to 128 words: whole documents are too easy for the model to generalise to short texts.
_PASSAGE_WORDS_LOG2 = (1, 7)
# Longer words, as in scripts without spaces, are randomly cropped to this many n-grams when sampling passages.
_NGRAMS_PER_WORD = 96
_PASSAGES_PER_TEXT, _MIN_PASSAGES = 40, 5_000
_CALIBRATION_SHARE = 0.15
_CALIBRATION_PASSAGES = 2_000
_WORDS_AT_ONCE, _ROWS_AT_ONCE = 1 << 14, 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def probabilities(self, hidden: np.ndarray) -> np.ndarray:
        return _softmax((hidden @ self.output).astype(np.float64) / self.temperature)


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 6 << 20,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``max_documents`` whole documents totalling at most ``max_bytes``, with both limits split
    equally across languages. Rows without a language or without letters are ignored, and duplicates count once.
    """
    examples = docs.select(
        F.col(label_column).cast("string").alias("label"),
        text_or_empty(text_column).alias("value"),
    )
    sample = bounded_sample(
        examples.dropna(), F.octet_length("value"), max_documents, max_bytes
    )
    return train(
        sample["value"].combine_chunks(), np.array(sample["label"].to_pylist(), object)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_probability: float = 0.9,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language as ``lang_pred``, its probability as ``score``, and a ``rejected`` flag for scores
    below ``min_probability``, replacing any existing columns with these names. Does not shuffle.

    Null texts, texts without letters, and all texts if the model has no languages, get ``und`` with score 0 and are
    rejected. Ties go to the language that sorts first. Long texts are not truncated, and duplicate rows get the same
    result. Empty input returns an empty result.
    """

    def make_predictor():
        extractor = _SubwordExtractor(len(model.embeddings))
        return lambda texts: _predict(extractor.read(texts), model, min_probability)

    return annotate(
        docs,
        text_or_empty(text_column),
        make_predictor,
        "lang_pred STRING, score DOUBLE, rejected BOOLEAN",
    )


@dataclass(frozen=True)
class _Subwords:
    """Subword features for a batch of texts. Text ``t`` has the words ``codes[offsets[t]:offsets[t + 1]]``, and word
    ``w`` has the embedding indices ``buckets[bucket_offsets[w]:bucket_offsets[w + 1]]``.
    """

    codes: np.ndarray
    offsets: np.ndarray
    buckets: np.ndarray
    bucket_offsets: np.ndarray
    has_letter: np.ndarray

    def averages(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean embedding of each text. N-gram sums are computed once per distinct word."""
        word_sums = _sum_rows_by_group(embeddings, self.buckets, self.bucket_offsets)
        ngram_counts = np.maximum(
            sum_by_group(np.diff(self.bucket_offsets)[self.codes], self.offsets), 1
        )
        return (
            _sum_rows_by_group(word_sums, self.codes, self.offsets)
            / ngram_counts[:, None]
        )

    def passages(
        self, text_ids: np.ndarray, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Yield the n-gram buckets of one random passage from each of the given texts."""
        word_counts = np.diff(self.offsets)[text_ids]
        lengths = np.minimum(
            word_counts, 2 ** rng.uniform(*_PASSAGE_WORDS_LOG2, len(text_ids))
        ).astype(np.int64)
        starts = self.offsets[text_ids] + rng.integers(0, word_counts - lengths + 1)
        for batch in slice_by_size(lengths, _WORDS_AT_ONCE):
            codes = self.codes[spread(starts[batch], starts[batch] + lengths[batch])[1]]
            ngram_starts = self.bucket_offsets[codes]
            ngram_ends = self.bucket_offsets[codes + 1]
            ngram_starts = rng.integers(
                ngram_starts,
                np.maximum(ngram_starts, ngram_ends - _NGRAMS_PER_WORD),
                endpoint=True,
            )
            word_indices, positions = spread(
                ngram_starts, np.minimum(ngram_ends, ngram_starts + _NGRAMS_PER_WORD)
            )
            yield from np.split(
                self.buckets[positions],
                np.searchsorted(word_indices, np.cumsum(lengths[batch])[:-1]),
            )


def _sum_rows_by_group(
    table: np.ndarray, row_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute ``sum_by_group`` over ``table[row_indices]`` in batches to bound memory use."""
    sums = np.zeros((len(offsets) - 1, table.shape[1]), table.dtype)
    for start in range(0, len(row_indices), _ROWS_AT_ONCE):
        stop = min(start + _ROWS_AT_ONCE, len(row_indices))
        first_group = np.searchsorted(offsets, start, "right") - 1
        end_group = np.searchsorted(offsets, stop)
        batch_offsets = offsets[first_group : end_group + 1].clip(start, stop) - start
        sums[first_group:end_group] += sum_by_group(
            table.take(row_indices[start:stop], 0), batch_offsets
        )
    return sums


class _SubwordExtractor:
    def __init__(self, n_buckets: int):
        self._n_buckets = n_buckets
        self._classes = CharClasses(prose_class)
        self._letters = CharClasses(str.isalpha)

    def read(self, texts: pa.Array) -> _Subwords:
        data, text_offsets = to_byte_buffer(texts)
        words = tokenize_prose(data, text_offsets, self._classes.of(data))
        padded = pc.binary_join_element_wise("<", words.vocabulary, ">", "")
        batches = [
            self._grams(padded[i : i + _WORDS_AT_ONCE])
            for i in range(0, len(padded) + 1, _WORDS_AT_ONCE)
        ]
        buckets, sizes = map(np.concatenate, zip(*batches, strict=True))
        has_letter = sum_by_group(self._letters.of(data).view(bool), text_offsets)
        return _Subwords(
            words.codes, words.offsets, buckets, sizes_to_offsets(sizes), has_letter
        )

    def _grams(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hasher = SubstringHasher(words)
        word_indices = offsets_to_group_ids(hasher.offsets)
        remaining_lengths = hasher.offsets[word_indices + 1] - np.arange(
            len(word_indices)
        )
        starts, length_indices = np.nonzero(
            remaining_lengths[:, None] >= _NGRAM_LENGTHS
        )
        buckets = (
            hasher.hashes(starts, starts + _NGRAM_LENGTHS[length_indices]) >> 32
        ) * np.uint64(self._n_buckets) >> 32
        return buckets.astype(np.int32), np.bincount(
            word_indices[starts], minlength=len(words)
        )


def _predict(
    subwords: _Subwords, model: LanguageModel, min_probability: float
) -> tuple:
    if not model.languages:
        return (
            [UNDETERMINED] * len(subwords.has_letter),
            np.zeros(len(subwords.has_letter)),
            np.ones_like(subwords.has_letter),
        )
    probabilities = model.probabilities(subwords.averages(model.embeddings))
    predictions = np.where(
        subwords.has_letter, probabilities.argmax(axis=1), len(model.languages)
    )
    scores = probabilities.max(axis=1) * subwords.has_letter
    rejected = (scores < min_probability) | ~subwords.has_letter
    return (
        pa.array([*model.languages, UNDETERMINED]).take(predictions),
        scores,
        rejected,
    )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    n_buckets: int = 1 << 16,
    dimensions: int = 16,
    max_steps: int = 40_000,
) -> LanguageModel:
    """Fit a model on in-memory texts."""
    rng = np.random.default_rng(0)
    subwords = _SubwordExtractor(n_buckets).read(texts)
    languages = sorted(set(labels[subwords.has_letter]))
    embeddings = rng.uniform(-0.1, 0.1, (n_buckets, dimensions)).astype(np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    model = LanguageModel(languages, embeddings, output)
    if len(languages) < 2:
        return model

    ids_by_language = [
        np.flatnonzero(subwords.has_letter & (labels == language))
        for language in languages
    ]
    held_out_ids, train_ids = zip(
        *(
            np.split(ids, [int(_CALIBRATION_SHARE * len(ids))])
            for ids in ids_by_language
        ),
        strict=True,
    )
    steps = min(max(_PASSAGES_PER_TEXT * len(texts), _MIN_PASSAGES), max_steps)
    sampled_ids, targets = _draw_balanced_sample(train_ids, steps, rng)
    for step, (buckets, target) in enumerate(
        zip(subwords.passages(sampled_ids, rng), targets, strict=True)
    ):
        rows = embeddings.take(buckets, 0)
        hidden = np.full(len(rows), 1 / len(rows), np.float32) @ rows
        error = _softmax(hidden @ output)
        error[target] -= 1
        lr_decay = 1 - step / steps
        np.subtract.at(
            embeddings,
            buckets,
            _clip_norm(output @ error) * (lr_decay * _EMBEDDING_RATE / len(rows)),
        )
        output -= np.outer(_clip_norm(hidden), error) * (lr_decay * _OUTPUT_RATE)

    sampled_ids, targets = _draw_balanced_sample(
        held_out_ids, _CALIBRATION_PASSAGES, rng
    )
    hidden = np.array(
        [
            embeddings.take(buckets, 0).mean(axis=0)
            for buckets in subwords.passages(sampled_ids, rng)
        ]
    )
    return _calibrate(model, hidden, targets) if len(targets) else model


def _draw_balanced_sample(
    ids_by_language: tuple[np.ndarray, ...], count: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return about ``count`` shuffled text ids and their labels, sampled equally from each language with examples."""
    samples = [
        rng.choice(ids, count // len(ids_by_language) + 1 if len(ids) else 0)
        for ids in ids_by_language
    ]
    targets = np.repeat(np.arange(len(samples)), list(map(len, samples)))
    order = rng.permutation(len(targets))
    return np.concatenate(samples)[order], targets[order]


def _calibrate(
    model: LanguageModel, hidden: np.ndarray, targets: np.ndarray
) -> LanguageModel:
    """Return the model with the temperature that minimises log loss on the held-out passages."""

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(hidden)[np.arange(len(targets)), targets] + 1e-12
        ).mean()

    return min(
        (
            replace(model, temperature=float(value))
            for value in np.geomspace(0.5, 8, 25)
        ),
        key=log_loss,
    )


def _clip_norm(vector: np.ndarray) -> np.ndarray:
    """Clip the L2 norm to 1, so that conflicting labels cannot make gradient descent diverge."""
    return vector / max(float(vector @ vector) ** 0.5, 1.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
