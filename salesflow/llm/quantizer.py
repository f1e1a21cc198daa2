"""Inverted file index with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from typing import NamedTuple

import numpy as np

_CODEBOOK_SIZE = 256
_ITERATIONS = 8
_POINTS_PER_CODE = 32
_DISTANCES_PER_BATCH = 2**22
# Added to squared distances so that float32 rounding never excludes a true neighbour.
_ROUNDING_TOLERANCE = 1e-4


class ProductQuantizer(NamedTuple):
    """IVF-PQ model with a centroid per inverted list and a codebook per residual subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, lists: int, subspaces: int) -> "ProductQuantizer":
        """Train on unit vectors, padding their dimension to a multiple of ``subspaces``."""
        points = _pad_or_truncate(points, -(-points.shape[1] // subspaces) * subspaces)
        centroids = _k_means(points, lists)
        sample = points[: _CODEBOOK_SIZE * _POINTS_PER_CODE]
        residuals = np.hsplit(
            sample - centroids[_find_nearest_centroids(sample, centroids)], subspaces
        )
        return cls(
            centroids,
            np.stack([_k_means(subvector, _CODEBOOK_SIZE) for subvector in residuals]),
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Truncate or pad vectors to the index dimension; pairwise distances never increase."""
        return _pad_or_truncate(vectors, self.centres.shape[1])

    def rows_per_step(self) -> int:
        """Return a batch size small enough for the distance matrix to fit in memory."""
        return max(
            1, _DISTANCES_PER_BATCH // max(len(self.centres), self.centres.shape[1])
        )

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, PQ codes and reconstruction error."""
        list_ids = _find_nearest_centroids(points, self.centres)
        residuals = points - self.centres[list_ids]
        subvectors = np.hsplit(residuals, len(self.codebooks))
        codes = [
            _find_nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        reconstructed = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        errors = np.linalg.norm(residuals - reconstructed, axis=1)
        return list_ids, np.column_stack(codes).astype(np.uint8), errors

    def probes(
        self, points: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of the inverted lists to probe for each point.

        A list is probed if the point is within ``radius / 2`` of the boundary between that list
        and its own. This is sufficient: if two points within ``radius`` lie on opposite sides of a
        boundary, at least one is that close to it, and so probes the other's list.
        """
        distances = _squared_distances(points, self.centres)
        margins = distances - np.take_along_axis(distances, list_ids[:, None], axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres)
            + _ROUNDING_TOLERANCE
        )
        return margins <= radius * centroid_distances + _ROUNDING_TOLERANCE

    def candidates(
        self,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a mask of the (member of ``list_id``, query) pairs that may be within ``radius``.

        Distances are summed from each query's lookup table of codeword distances. By the triangle
        inequality, they exceed the true distances by at most the member's reconstruction error.
        """
        subvectors = np.hsplit(queries - self.centres[list_id], len(self.codebooks))
        estimates = np.zeros((len(codes), len(queries)), np.float32)
        for subvector, codebook, code in zip(subvectors, self.codebooks, codes.T):
            estimates += _squared_distances(codebook, subvector)[code]
        return estimates <= (radius + errors[:, None]) ** 2 + _ROUNDING_TOLERANCE


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    truncated = vectors[:, :dim].astype(np.float32)
    return np.pad(truncated, ((0, 0), (0, dim - truncated.shape[1])))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left @ (-2 * right.T) + (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, 1 + len(points) * len(centroids) // _DISTANCES_PER_BATCH
    )
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(points)[:n_clusters]
    for _ in range(_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids = np.where(sizes > 0, sums / sizes.clip(1), centroids).astype(
            np.float32
        )
    return centroids
