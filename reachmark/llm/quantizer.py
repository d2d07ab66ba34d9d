"""An inverted file index with product quantisation (IVF-PQ; Jegou, Douze and Schmid, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 8
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ProductQuantizer:
    """Unit-norm ``centroids``, one per inverted list, and a codebook per residual subspace.

    A residual is a unit vector minus its list's centroid scaled by ``pull``.
    """

    centroids: np.ndarray
    pull: float
    codebooks: np.ndarray

    @classmethod
    def fitted(
        cls, sample: np.ndarray, n_lists: int, n_subspaces: int
    ) -> "ProductQuantizer":
        """Fit by k-means on shuffled unit vectors. ``n_subspaces`` must divide their dimension."""
        centroids = _kmeans(sample, n_lists)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-30)
        assigned_centroids = centroids[_nearest_centroids(sample, centroids)]
        scale = float((sample * assigned_centroids).sum(axis=1).mean())
        subvectors = np.split(sample - scale * assigned_centroids, n_subspaces, axis=1)
        return cls(
            centroids,
            scale,
            np.stack([_kmeans(sub, _CODEBOOK_SIZE) for sub in subvectors]),
        )

    def probes(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest inverted list and a mask of the lists to probe.

        A list is probed if its boundary with the nearest list is within ``margin`` of the vector.
        """
        scores = vectors @ self.centroids.T
        list_ids = scores.argmax(axis=1)
        centroid_dists = np.sqrt(
            np.maximum(2 - 2 * self.centroids[list_ids] @ self.centroids.T, 0)
        )
        return (
            list_ids,
            scores.max(axis=1, keepdims=True) - scores <= margin * centroid_dists,
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and L2 reconstruction error."""
        subvectors = self._residual_parts(vectors, list_ids)
        codes = [
            _nearest_centroids(sub, codebook)
            for sub, codebook in zip(subvectors, self.codebooks)
        ]
        errors = [
            sub - codebook[code]
            for sub, codebook, code in zip(subvectors, self.codebooks, codes)
        ]
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            np.hstack(errors), axis=1
        )

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Look up squared distances from a list's PQ codes (rows) to exact queries (columns)."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for sub, codebook, code in zip(
            self._residual_parts(queries, list_id), self.codebooks, codes.T
        ):
            unique_codes, inverse = np.unique(code, return_inverse=True)
            distances += _squared_distances(
                codebook[unique_codes], sub.astype(np.float32)
            )[inverse]
        return distances

    def _residual_parts(
        self, vectors: np.ndarray, list_ids: np.ndarray | int
    ) -> list[np.ndarray]:
        return np.split(
            vectors - self.pull * self.centroids[list_ids], len(self.codebooks), axis=1
        )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(
        points.astype(np.float32), math.ceil(len(points) / _ROW_BATCH_SIZE)
    )
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first points. Empty clusters keep their centroids."""
    centroids = points[:n_clusters].astype(np.float32)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
