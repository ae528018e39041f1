"""An isolation forest (Liu, Ting and Zhou, 2008) trained only on inliers.

Random splits isolate outliers in fewer steps than inliers. A point outside a node's observed range
could have been isolated at that node had it been in the training sample. Path lengths are expected
values that account for this probability, so they keep decreasing with distance from that range.
"""

import numpy as np

# Differences well below this threshold are negligible, even for a zero-variance feature.
_RESOLUTION = 0.05

_POINTS_PER_BATCH = 1024


class IsolationForest:
    """Random trees fitted on subsamples of ``points``, each stored in a binary heap layout."""

    def __init__(
        self,
        points: np.ndarray,
        num_trees: int = 100,
        sample_size: int = 256,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        self._depth = max(sample_size - 1, 1).bit_length()
        self._usual_length = max(_average_path_length(sample_size), 1.0)
        shape = (num_trees, 2 ** (self._depth + 1))
        self._is_inner = np.zeros(shape, bool)
        self._feature = np.zeros(shape, np.intp)
        self._low, self._high, self._split, self._rest = np.zeros((4, *shape))
        for tree in range(num_trees):
            self._grow(tree, 1, rng.choice(points, sample_size, replace=False), rng)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score: about 0.5 or less for inliers, up to 1 otherwise."""
        batches = np.array_split(points, len(points) // _POINTS_PER_BATCH + 1)
        return 2.0 ** (
            -np.concatenate(list(map(self._mean_paths, batches))) / self._usual_length
        )

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        idx = tree, node
        if (len(points) < 2 and node > 1) or node >= 2**self._depth:
            self._rest[idx] = _average_path_length(len(points))
            return
        self._is_inner[idx], self._feature[idx] = True, rng.integers(points.shape[1])
        values = points[:, self._feature[idx]]
        self._low[idx], self._high[idx] = values.min(), values.max()
        self._split[idx] = rng.uniform(self._low[idx], self._high[idx])
        self._grow(tree, 2 * node, points[values <= self._split[idx]], rng)
        self._grow(tree, 2 * node + 1, points[values > self._split[idx]], rng)

    def _mean_paths(self, points: np.ndarray) -> np.ndarray:
        num_trees, nodes_per_tree = self._rest.shape
        node = np.ones((len(points), num_trees), np.intp)
        path_length = np.zeros(node.shape)
        reach_prob = np.ones(node.shape)
        for _ in range(self._depth + 1):
            idx = np.arange(num_trees) * nodes_per_tree + node
            is_inner = self._is_inner.take(idx)
            low = self._low.take(idx)
            high = self._high.take(idx)
            path_length += reach_prob * (is_inner + self._rest.take(idx))
            value = np.take_along_axis(points, self._feature.take(idx), axis=1)
            extended_range = np.maximum(high, value) - np.minimum(low, value)
            reach_prob *= (
                is_inner * (high - low + _RESOLUTION) / (extended_range + _RESOLUTION)
            )
            node = 2 * node + (value > self._split.take(idx))
        return path_length.mean(axis=1)


def _average_path_length(num_points: int) -> float:
    """Return the expected number of random splits to isolate one of ``num_points`` points."""
    return 2 * sum(1 / size for size in range(2, num_points + 1))
