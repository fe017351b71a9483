"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import pickle
from collections.abc import Iterator

import numpy as np

KMEANS_PASSES = 10
# Unit vectors equal to this many decimals are deduplicated: their cosines differ by little more than rounding error.
DIRECTION_DECIMALS = 6


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _spherical_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit centroids of the non-empty clusters and each point's cluster label."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(KMEANS_PASSES):
        sums = np.eye(k)[(points @ centroids.T).argmax(axis=1)].T @ points
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])
    nonempty_clusters, labels = np.unique(
        (points @ centroids.T).argmax(axis=1), return_inverse=True
    )
    return centroids[nonempty_clusters], labels


class KMeansTree:
    """A k-means tree rooted at node 0. Leaves are numbered depth first, so adjacent leaves hold similar vectors."""

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ):
        """Recursively split a non-empty sample until each leaf has at most ``leaf_size`` distinct directions."""
        rng = np.random.default_rng(seed)
        self.children: dict[int, tuple[range, np.ndarray]] = {}
        self.leaf_numbers: dict[int, int] = {}
        sample = np.unique(normalize_rows(sample), axis=0)
        _, unique_indices = np.unique(
            sample.round(DIRECTION_DECIMALS), axis=0, return_index=True
        )
        stack, n_nodes = [(0, sample[unique_indices])], 1
        while stack:
            node, points = stack.pop()
            centroids, labels = _spherical_kmeans(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            if len(centroids) == 1:
                self.leaf_numbers[node] = len(self.leaf_numbers)
                continue
            self.children[node] = range(n_nodes, n_nodes + len(centroids)), centroids
            stack += [
                (n_nodes + child, points[labels == child])
                for child in range(len(centroids))
            ]
            n_nodes += len(centroids)

    def to_bytes(self) -> bytes:
        """Serialize only the node data, because workers receive the class by value and cannot import it by name."""
        return pickle.dumps((self.children, self.leaf_numbers))

    @classmethod
    def from_bytes(cls, data: bytes) -> "KMeansTree":
        tree = cls.__new__(cls)
        tree.children, tree.leaf_numbers = pickle.loads(data)
        return tree

    @property
    def n_leaves(self) -> int:
        return len(self.leaf_numbers)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        points = normalize_rows(vectors)
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node in self.leaf_numbers:
                leaves[indices] = self.leaf_numbers[node]
                continue
            children, centroids = self.children[node]
            labels = (points[indices] @ centroids.T).argmax(axis=1)
            stack += [
                (children[child], indices[labels == child])
                for child in np.unique(labels)
            ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield every leaf and its centroid's cosine similarity to a unit query vector, in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue. The next descent
        starts from the queued node with the nearest centroid, regardless of depth.
        """
        queue = [(0.0, 0)]
        while queue:
            priority, node = heapq.heappop(queue)
            while node in self.children:
                children, centroids = self.children[node]
                (priority, node), *siblings = sorted(
                    zip((-(centroids @ query)).tolist(), children, strict=True)
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield self.leaf_numbers[node], -priority
