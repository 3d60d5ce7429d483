"""Single-machine reference implementations used to verify the distributed algorithms."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np


def is_point_in_polygon(point, vertices):
    y, x = point
    edges = [
        (y1, x1, y2, x2)
        for (y1, x1), (y2, x2) in pairwise([*vertices, vertices[0]])
        if (y1 > y) != (y2 > y)
    ]
    return (
        sum(x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x for y1, x1, y2, x2 in edges) % 2
        == 1
    )


def page_rank(weights, iterations, damping=0.85):
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def shortest_path_costs(edge_costs, origins):
    min_costs = dict.fromkeys(origins, 0.0)
    while True:
        candidates = [
            (min_costs[source] + cost, target)
            for (source, target), cost in edge_costs.items()
            if source in min_costs
        ]
        updates = {
            target: total
            for total, target in sorted(candidates, reverse=True)
            if total < min_costs.get(target, math.inf)
        }
        if not updates:
            return min_costs
        min_costs |= updates


def douglas_peucker(polyline, tolerance):
    """Return the indexes of the points retained by Douglas-Peucker simplification."""
    points = [complex(*point) for point in polyline]

    def distance_to_segment(point, start, end):
        projection = ((point - start) / (end - start)).real if end != start else 0
        return abs(point - start - max(0, min(1, projection)) * (end - start))

    retained_indexes = {0, len(points) - 1}
    segments = [(0, len(points) - 1)]
    while segments:
        first, last = segments.pop()
        distances = {
            n: distance_to_segment(points[n], points[first], points[last])
            for n in range(first + 1, last)
        }
        farthest = max(distances, key=distances.get, default=None)
        if farthest is not None and distances[farthest] > tolerance:
            retained_indexes.add(farthest)
            segments += [(first, farthest), (farthest, last)]
    return sorted(retained_indexes)


def k_means(points, initial_centroids, iterations, reach):
    """Return each cluster's final centroid and size; ties go to the centroid that is listed first."""
    centroids, clusters = np.array(initial_centroids, dtype=float), {}
    for _ in range(iterations):
        clusters = {}
        for point in points:
            distances = np.hypot(*(centroids - point).T)
            if distances.min() <= reach:
                clusters.setdefault(distances.argmin(), []).append(point)
        for cluster_id, members in clusters.items():
            centroids[cluster_id] = np.mean(members, axis=0)
    return [
        (*centroid, len(clusters.get(cluster_id, [])))
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]


def area_under_roc(scores_and_labels):
    """Return ROC AUC from (score, label) pairs: the probability that a positive outscores a negative, ties counting half."""
    positives, negatives = (
        np.sort([score for score, label in scores_and_labels if label is target])
        for target in (True, False)
    )
    return (
        (
            np.searchsorted(negatives, positives, "left")
            + np.searchsorted(negatives, positives, "right")
        ).mean()
        / 2
        / len(negatives)
    )
