"""An isolation forest (Liu, Ting and Zhou, 2008) for ratio features between 0 and 1.

Random splits isolate outliers in fewer steps than inliers. Each split is sampled from the node's full bounds rather
than the range of its training points, so values not seen in training can also be isolated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_TREES = 100
SAMPLES_PER_TREE = 256
MAX_DEPTH = 10


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row. The root is node 1, and node n has children 2n and 2n + 1."""

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(cls, points: np.ndarray, seed: int) -> IsolationForest:
        rng = np.random.default_rng(seed)
        sample_size = min(SAMPLES_PER_TREE, len(points))
        trees = [
            _build_tree(
                points[rng.choice(len(points), sample_size, replace=False)], rng
            )
            for _ in range(NUM_TREES)
        ]
        return cls(
            *map(np.array, zip(*trees)),
            max(float(_average_path_length(np.array(sample_size))), 1.0),
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. Points with shorter isolation paths score higher."""
        total_length = np.zeros(len(points))
        rows = np.arange(len(points))
        for features, splits, path_lengths in zip(
            self.features, self.splits, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(MAX_DEPTH):
                nodes = 2 * nodes + (points[rows, features[nodes]] > splits[nodes])
            total_length += path_lengths[nodes - (1 << MAX_DEPTH)]
        return 2 ** (-total_length / len(self.splits) / self.usual_length)


def _build_tree(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one tree level by level. Path length stops increasing once a node has at most one training point."""
    features = np.zeros(1 << MAX_DEPTH, np.uint8)
    splits = np.zeros(1 << MAX_DEPTH, np.float32)
    low = np.zeros((1, points.shape[1]))
    high = np.ones((1, points.shape[1]))
    point_nodes = np.zeros(len(points), np.int64)
    depths = np.zeros(1)
    for width in (1 << level for level in range(MAX_DEPTH)):
        nodes = np.arange(width)
        feature = features[width : 2 * width] = rng.integers(
            points.shape[1], size=width
        )
        split = splits[width : 2 * width] = rng.uniform(
            low[nodes, feature], high[nodes, feature]
        ).astype(np.float32)
        depths = np.repeat(depths + (np.bincount(point_nodes, minlength=width) > 1), 2)
        point_nodes = 2 * point_nodes + (
            points[np.arange(len(points)), feature[point_nodes]] > split[point_nodes]
        )
        low = np.repeat(low, 2, axis=0)
        high = np.repeat(high, 2, axis=0)
        high[2 * nodes, feature] = low[2 * nodes + 1, feature] = split
    return (
        features,
        splits,
        (
            depths
            + _average_path_length(np.bincount(point_nodes, minlength=1 << MAX_DEPTH))
        ).astype(np.float32),
    )


def _average_path_length(n_samples: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of `n_samples` points."""
    n_others = np.maximum(n_samples - 1, 1)
    return np.where(
        n_samples > 2,
        2 * (np.log(n_others) + np.euler_gamma - n_others / (n_others + 1)),
        n_samples == 2,
    )
