"""An inverted multi-index: each half of a vector has its own codebook, and each pair of codes identifies a cell."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_KMEANS_ITERATIONS = 10
_BATCH_ROWS = 1024


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow. Zero rows stay zero."""
    scaled = rescale_rows(vectors)
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row losslessly by a power of two, so that its squared values stay in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between every row of `left` and every row of `right`."""
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )


def _centroid_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm, which does not affect ranking."""
    return (codebook * codebook).sum(axis=1) - 2 * points @ codebook.T


def _nearest_centroids(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [_centroid_distances(batch, codebook).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, codebook)
        sums = np.zeros_like(codebook)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        codebook = np.where(sizes > 0, sums / np.maximum(sizes, 1), codebook)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """Cell `i * codes + j` holds the unit vectors whose halves are nearest to `first[i]` and `second[j]`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codebook_size: int) -> "MultiIndex":
        rng = np.random.default_rng(0)
        halves = np.array_split(l2_normalize(sample), 2, axis=1)
        return cls(
            *(
                _fit_kmeans(half, min(codebook_size, len(sample)), rng)
                for half in halves
            )
        )

    @property
    def codes(self) -> int:
        return len(self.first)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        left, right = self._halves(vectors)
        return _nearest_centroids(left, self.first) * self.codes + _nearest_centroids(
            right, self.second
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's next nearest cell at each step, using a vectorized multi-sequence algorithm.

        Both codebooks are sorted by distance. For each first code, the frontier holds the nearest second code not yet
        paired with it, and each step takes the lowest-cost pair.
        """
        left, right = self._halves(vectors)
        first_dist = _centroid_distances(left, self.first)
        second_dist = _centroid_distances(right, self.second)
        first_codes = first_dist.argsort(axis=1, kind="stable")
        second_codes = second_dist.argsort(axis=1, kind="stable")
        first_dist = np.sort(first_dist)
        second_dist = np.pad(
            np.sort(second_dist), ((0, 0), (0, 1)), constant_values=np.inf
        )
        rows = np.arange(len(vectors))
        frontier = np.zeros(first_dist.shape, int)
        costs = first_dist + second_dist[:, :1]
        for step in range(self.codes**2):
            i = costs[:, : step + 1].argmin(axis=1)
            j = frontier[rows, i]
            yield first_codes[rows, i] * self.codes + second_codes[rows, j]
            frontier[rows, i] = j + 1
            costs[rows, i] = first_dist[rows, i] + second_dist[rows, j + 1]

    def nearest_cells(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """Return one row per vector with its `depth` nearest cells, starting with its own."""
        batches = np.split(vectors, range(_BATCH_ROWS, len(vectors), _BATCH_ROWS))
        return np.concatenate(
            [
                np.column_stack(list(islice(self.traverse(batch), depth)))
                for batch in batches
            ]
        )

    def depth_for_recall(
        self, sample: np.ndarray, similarity: float, recall: float
    ) -> int:
        """Estimate how many cells to probe to reach `recall` for neighbors at exactly this cosine `similarity`.

        Neighbors are simulated by rotating sample vectors by that angle in random directions, which is the worst case.
        """
        rng = np.random.default_rng(0)
        queries = l2_normalize(sample[rng.integers(len(sample), size=2 * _BATCH_ROWS)])
        orthogonal = rng.standard_normal(queries.shape)
        orthogonal = l2_normalize(
            orthogonal - queries * (orthogonal * queries).sum(axis=1, keepdims=True)
        )
        neighbor_cells = self.cells(
            similarity * queries + np.sqrt(1 - similarity**2) * orthogonal
        )
        hits = 0
        for depth, cells in enumerate(self.traverse(queries), start=1):
            hits += np.count_nonzero(cells == neighbor_cells)
            if hits >= recall * len(queries):
                return depth
        return self.codes**2

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Normalize vectors and split them in half, first zero-padding or folding them to the fitted dimension."""
        dim = self.first.shape[1] + self.second.shape[1]
        padded = np.pad(rescale_rows(vectors), ((0, 0), (0, -vectors.shape[1] % dim)))
        return np.array_split(
            l2_normalize(padded.reshape(len(vectors), -1, dim).sum(axis=1)), 2, axis=1
        )
