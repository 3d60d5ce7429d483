"""Binary vector codes for multi-index hashing, learned by iterative quantisation (ITQ; Gong and Lazebnik, 2011)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_TABLES = 64
_BITS_PER_ROTATION, _ITERATIONS = 64, 20
_MIN_CODE_BITS = 128
_MIN_KEY_BITS = 8
_MAX_KEY_BITS = 31
_ROWS_PER_BUCKET = 128
_PROBES = 4096


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as the sign bits of ``(unit vector - mean) @ projection``. The first ``tables`` substrings of
    ``key_bits`` bits each key one hash table. Codes that share a key and are within Hamming distance ``radius`` are
    candidate pairs."""

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of 64-bit words."""
        signs = (
            fold_to_dimensions(vectors, len(self.mean)) - self.mean
        ) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(codes.view(np.uint8), axis=1)[
            :, : self.tables * self.key_bits
        ]
        return bits.reshape(len(codes), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits, dtype=np.int32)
        )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def fold_to_dimensions(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Return unit vectors of size ``dimensions``. Shorter inputs are zero-padded; longer ones are wrapped and summed."""
    padded = np.pad(
        rescale_vectors(vectors), ((0, 0), (0, -vectors.shape[1] % dimensions))
    )
    return _l2_normalise(padded.reshape(len(vectors), -1, dimensions).sum(axis=1))


def fit_quantiser(
    sample: np.ndarray, num_vectors: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser on a ``sample`` of unit vectors, sized for an index of ``num_vectors`` vectors.

    The key length is chosen to keep buckets small. Tables are then added until a fraction ``recall`` of synthetic pairs
    with cosine similarity exactly ``threshold`` collide in some table; more similar pairs collide more often. If
    ``MAX_TABLES`` is not enough, the keys are shortened, which increases runtime but never reduces recall.
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    rotations = _generate_rotations(sample - mean, rng)
    anchors, neighbours = (
        vectors - mean for vectors in _sample_pairs_at_cosine(threshold, sample, rng)
    )
    projection = np.zeros((len(mean), 0))
    bit_diffs = np.zeros((_PROBES, 0), bool)

    target_key_bits = min(
        max(math.ceil(math.log2(num_vectors / _ROWS_PER_BUCKET + 1)), _MIN_KEY_BITS),
        _MAX_KEY_BITS,
    )
    for key_bits, num_tables in (
        (bits, n)
        for bits in range(target_key_bits, -1, -1)
        for n in range(1, MAX_TABLES + 1)
    ):
        code_bits = max(_MIN_CODE_BITS, 64 * math.ceil(key_bits * num_tables / 64))
        while projection.shape[1] < code_bits:
            rotation = next(rotations)
            projection = np.hstack([projection, rotation])
            bit_diffs = np.hstack(
                [bit_diffs, (anchors @ rotation > 0) != (neighbours @ rotation > 0)]
            )
        is_missed = (
            bit_diffs[:, : key_bits * num_tables]
            .reshape(_PROBES, num_tables, key_bits)
            .any(axis=2)
            .all(axis=1)
        )
        if max(half.mean() for half in np.split(is_missed, 2)) <= 1 - recall:
            break
    radius = bit_diffs[:, :code_bits].sum(axis=1).max()
    return Quantiser(mean, projection[:, :code_bits], key_bits, num_tables, int(radius))


def fit_itq_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that moves centred points towards the vertices of a hypercube, which balances their sign bits.

    Alternates between taking the signs and solving the orthogonal Procrustes problem for them.
    """
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1], points.shape[1])))[
        0
    ].astype(points.dtype)
    for _ in range(_ITERATIONS):
        # The small regularisation term keeps the rotation unchanged along zero-variance directions.
        left, _, right = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-3 * rotation
        )
        rotation = left @ right
    return rotation


def _generate_rotations(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield independent ITQ rotations. Each gives at most one bit per dimension, so longer codes concatenate several."""
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]
    points = (centred @ principal_axes).astype(np.float32)
    while True:
        yield principal_axes @ fit_itq_rotation(points, rng)


def _sample_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with synthetic neighbours at the given cosine similarity. Offsets are isotropic for the
    first half of the pairs and follow the data distribution for the second."""
    anchors, targets, origins = sample[rng.integers(len(sample), size=(3, _PROBES))]
    directions = 1e-6 * rng.normal(size=anchors.shape)
    directions[_PROBES // 2 :] += (targets - origins)[_PROBES // 2 :]
    directions -= anchors * (anchors * directions).sum(axis=1, keepdims=True)
    return anchors, _l2_normalise(
        cosine * anchors + math.sqrt(1 - cosine**2) * _l2_normalise(directions)
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
