"""Dense cores of the largest clusters of near-duplicate vectors."""

import math
from dataclasses import dataclass

import numpy as np

from milepost.llm.quantiser import fold_to_dimensions

NO_CORE, MAX_CORES = 0, 256
_MIN_SIGHTINGS, _SEEDS = 3, 1024
# Margin that stops rounding error from putting the similarity of two core members below the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Cores:
    """Assigns a vector to the first core (1-based) whose centroid has cosine similarity >= ``min_cosine`` with it."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def in_sample(cls, sample: np.ndarray, threshold: float) -> "Cores":
        """Find cluster cores in a sample of unit vectors. Any two members of a core meet the cosine ``threshold``."""
        centroids, unassigned = np.zeros((0, sample.shape[1])), np.ones(
            len(sample), bool
        )
        for seed in (
            seed for seed in range(min(_SEEDS, len(sample))) if unassigned[seed]
        ):
            in_cluster = unassigned & (sample @ sample[seed] >= threshold)
            if in_cluster.sum() >= _MIN_SIGHTINGS and len(centroids) < MAX_CORES:
                centroids = np.vstack(
                    [
                        centroids,
                        fold_to_dimensions(
                            sample[in_cluster].mean(axis=0, keepdims=True),
                            sample.shape[1],
                        ),
                    ]
                )
                unassigned &= ~in_cluster
        return cls(centroids, math.cos(math.acos(threshold) / 2) + _EPSILON)

    def holding(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's core id, or ``NO_CORE`` if it belongs to none."""
        if not len(self.centres) or vectors.shape[1] != self.centres.shape[1]:
            return np.full(len(vectors), NO_CORE)
        in_core = (
            fold_to_dimensions(vectors, vectors.shape[1]) @ self.centres.T
            >= self.min_cosine
        )
        return np.where(in_core.any(axis=1), in_core.argmax(axis=1) + 1, NO_CORE)
