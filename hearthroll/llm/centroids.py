"""In-memory part of the vector index: balanced centroids and a graph for nearest-centroid search.

Maximum inner product search is reduced to nearest-neighbour search by adding a dimension that gives all stored vectors
the same norm and is zero for queries (Bachrach et al., 2014). All points and centroids lie on the unit sphere.
"""

import math
from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 16
BEAM_WIDTH = 16
REFINEMENT_ITERATIONS = 6
OCCLUSION_FACTOR = 0.5


def transform_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale stored vectors by their maximum norm and append a component that gives each unit length."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    ).astype(np.float32)


def transform_queries(queries: np.ndarray) -> np.ndarray:
    """L2-normalize query vectors and append a zero component."""
    return np.pad(_l2_normalize(queries), ((0, 0), (0, 1)))


def paired_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance for each point-centroid pair, clamped above zero so that ratios are defined."""
    return np.sqrt(
        np.maximum(2 - 2 * np.einsum("...d,...d->...", points, centroids), 1e-6)
    )


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, nearest first."""
    k, results = min(k, len(centroids)), []
    for block in np.array_split(points, 1 + len(points) * len(centroids) // 2_000_000):
        neg_similarity = -block @ centroids.T
        top_k = (
            neg_similarity.argmin(axis=1)[:, None]
            if k == 1
            else np.argpartition(neg_similarity, k - 1, axis=1)[:, :k]
        )
        results.append(
            np.take_along_axis(
                top_k,
                np.take_along_axis(neg_similarity, top_k, axis=1).argsort(axis=1),
                axis=1,
            )
        )
    return np.vstack(results)


@dataclass(frozen=True)
class CentroidGraph:
    """A k-nearest-neighbour graph over centroids, with long-range links to keep it connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_clusters: int) -> "CentroidGraph":
        """Fit up to ``n_clusters`` clusters of roughly equal size and build the graph over their centroids."""
        n_clusters = max(min(n_clusters, len(points)), 1)
        centroids = _l2_normalize(
            np.array(
                _fit_balanced_centroids(points, n_clusters, np.random.default_rng(0))
            )
        )
        for _ in range(REFINEMENT_ITERATIONS):
            labels = find_nearest_centroids(points, centroids).ravel()
            centroids = _l2_normalize(
                centroids
                + np.array(
                    [np.bincount(labels, column, n_clusters) for column in points.T]
                ).T
            )
        return cls.of(centroids)

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build the graph from existing centroids."""
        long_range_links = (
            np.arange(len(centroids))[:, None]
            + 2 ** np.arange(len(centroids).bit_length())
        ) % len(centroids)
        return cls(
            centroids,
            np.hstack(
                [
                    find_nearest_centroids(centroids, centroids, GRAPH_DEGREE + 1),
                    long_range_links,
                ]
            ),
        )

    def post(
        self, points: np.ndarray, replicas: int, boundary_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign points to posting lists, returning the flattened centroid indices and their count per point.

        Each point is assigned to its nearest centroid and to others within ``boundary_ratio`` times that distance, up
        to ``replicas`` in total. The relative neighbourhood rule prunes a candidate whose distance to an already
        assigned centroid is at most `OCCLUSION_FACTOR` times its distance to the point, since queries probe the two
        together.
        """
        candidates = find_nearest_centroids(points, self.centroids, replicas)
        centroids = [self.centroids[indices] for indices in candidates.T]
        distances = np.column_stack(
            [paired_distances(points, rank_centroids) for rank_centroids in centroids]
        )
        is_assigned = distances <= max(boundary_ratio, 1) * distances[:, :1]
        for rank, rank_centroids in enumerate(centroids):
            for prior_rank in range(rank):
                is_occluded = (
                    paired_distances(centroids[prior_rank], rank_centroids)
                    <= OCCLUSION_FACTOR * distances[:, rank]
                )
                is_assigned[:, rank] &= ~(is_assigned[:, prior_rank] & is_occluded)
        return candidates[is_assigned], is_assigned.sum(axis=1)

    def select(
        self,
        points: np.ndarray,
        ratio: float,
        sizes: np.ndarray,
        needed: np.ndarray,
        known_distances: np.ndarray,
    ) -> np.ndarray:
        """Return each point's distance to the centroids selected for probing, and infinity for all others.

        A centroid is selected if it is within ``ratio`` times the nearest-centroid distance, or the point's entry in
        ``known_distances`` if that is smaller. More are added, nearest first, until their total ``sizes`` reach
        ``needed``. A batched beam search over all points expands the selected centroids and the next best candidates.
        """
        n_centroids = len(self.centroids)
        distances = np.full((len(points), n_centroids), np.inf, np.float32)
        visited, expanded = np.zeros((2, *distances.shape), bool)
        visited[:, :: math.isqrt(n_centroids)] = True
        while True:
            point_idx, centroid_idx = np.nonzero(visited & np.isinf(distances))
            distances[point_idx, centroid_idx] = paired_distances(
                points[point_idx], self.centroids[centroid_idx]
            )
            order = distances.argsort(axis=1)
            sorted_distances = np.take_along_axis(distances, order, axis=1)
            n_in_range = (
                sorted_distances
                <= ratio * np.minimum(sorted_distances[:, 0], known_distances)[:, None]
            ).sum(axis=1)
            n_probes = np.maximum(
                n_in_range,
                (sizes[order].cumsum(axis=1) - sizes[order] < needed[:, None]).sum(
                    axis=1
                ),
            )
            ranks = np.empty_like(order)
            np.put_along_axis(ranks, order, np.arange(n_centroids), axis=1)
            point_idx, centroid_idx = np.nonzero(
                visited & ~expanded & (ranks < n_probes[:, None] + BEAM_WIDTH)
            )
            if not len(point_idx):
                return np.where(ranks < n_probes[:, None], distances, np.inf)
            expanded[point_idx, centroid_idx] = visited[
                point_idx[:, None], self.links[centroid_idx]
            ] = True


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run balanced bisecting k-means, splitting points in proportion to the number of clusters on each side."""
    if n_clusters == 1:
        return [points.mean(axis=0)]
    split_idx = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(5):
        lower, upper = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    return _fit_balanced_centroids(
        lower, n_clusters // 2, rng
    ) + _fit_balanced_centroids(upper, n_clusters - n_clusters // 2, rng)
