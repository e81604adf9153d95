"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, TPAMI 2014)."""

import heapq
from collections.abc import Iterator

import numpy as np

_LLOYD_STEPS = 10
_OPTIMISM_FACTOR = 1.5


class KMeansTree:
    """Hierarchical clustering of a sample. Depth-first numbering gives nearby leaves adjacent ids."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_rows: int):
        self.n_leaves = 0
        self._centroids: list[np.ndarray] = []
        self._margins: list[np.ndarray] = []
        self._children: list[list[int]] = []
        self._root, _ = self._grow(
            sample, branching, leaf_rows, np.random.default_rng(0)
        )

    def _grow(
        self,
        vectors: np.ndarray,
        branching: int,
        leaf_rows: int,
        rng: np.random.Generator,
    ) -> tuple[int, np.ndarray]:
        """Build a subtree and return its node id (``~leaf_id`` for a leaf) and its leaf centroids."""
        centroids = (
            _k_means(vectors, branching, rng)
            if len(vectors) > leaf_rows
            else vectors[:1]
        )
        if len(centroids) == 1:
            self.n_leaves += 1
            return ~(self.n_leaves - 1), vectors.mean(axis=0, keepdims=True)
        labels = _nearest_centroid(vectors, centroids)
        clusters = (vectors[labels == label] for label in range(len(centroids)))
        children, leaf_centroids = zip(
            *(self._grow(cluster, branching, leaf_rows, rng) for cluster in clusters)
        )
        self._centroids.append(centroids)
        self._children.append(list(children))
        # A subtree's best leaf outscores its centroid by a margin that grows with the leaves' spread.
        self._margins.append(
            _OPTIMISM_FACTOR
            * np.sqrt([subtree.var(axis=0).mean() for subtree in leaf_centroids])
        )
        return len(self._children) - 1, np.concatenate(leaf_centroids)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at each level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaf_ids[indices] = ~node
            elif len(indices):
                labels = _nearest_centroid(vectors[indices], self._centroids[node])
                for label, child in enumerate(self._children[node]):
                    stack.append((child, indices[labels == label]))
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf ids, prioritizing the largest estimated inner product with ``query``."""
        norm = np.linalg.norm(query)
        queue = [(0.0, self._root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            scores = self._centroids[node] @ query + norm * self._margins[node]
            for score, child in zip(scores.tolist(), self._children[node]):
                heapq.heappush(queue, (-score, child))


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit up to ``k`` centroids with Lloyd's algorithm, dropping empty clusters."""
    centroids = np.unique(vectors[rng.choice(len(vectors), k)], axis=0)
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroid(vectors, centroids)
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids[np.unique(_nearest_centroid(vectors, centroids))]
