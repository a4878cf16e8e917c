"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

Includes two refinements from Guha et al. (2016). First, split features are sampled in proportion to
their range, so a rare but tiny deviation counts for less than a large one; features should
therefore share the same scale. Second, a point outside a node's bounding box is isolated there with
the probability that a random split would separate it, so anomalies unseen in training are detected.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as arrays indexed by (tree, node). The root is 1; n has children 2n, 2n + 1.

    `steps` is each node's contribution to the path length: 1 for a split, and for a leaf the
    expected number of further splits needed to isolate its points. Nodes below a leaf contribute 0.
    """

    features: np.ndarray
    splits: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    steps: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        num_trees: int = 100,
        max_samples: int = 64,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit the forest. Small subsamples keep clustered anomalies from masking each other."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        last_level_start = 1 << max(sample_size - 1, 1).bit_length()
        features = np.zeros((num_trees, 2 * last_level_start), np.int64)
        splits, steps = np.zeros((2, *features.shape))
        lows, highs = np.zeros((2, *features.shape, points.shape[1]), np.float32)
        for tree in range(num_trees if sample_size else 0):
            stack = [(1, rng.choice(points, sample_size, replace=False))]
            while stack:
                node, samples = stack.pop()
                lows[tree, node], highs[tree, node] = low, high = samples.min(
                    0
                ), samples.max(0)
                ranges = high - low
                if node >= last_level_start or not ranges.any():
                    steps[tree, node] = _expected_depth(len(samples))
                    continue
                feature = rng.choice(len(ranges), p=ranges / ranges.sum())
                split = rng.uniform(low[feature], np.nextafter(high[feature], -np.inf))
                features[tree, node], splits[tree, node], steps[tree, node] = (
                    feature,
                    split,
                    1,
                )
                right_mask = samples[:, feature] > split
                stack += [
                    (2 * node, samples[~right_mask]),
                    (2 * node + 1, samples[right_mask]),
                ]
        return cls(
            features, splits, lows, highs, steps, max(_expected_depth(sample_size), 1.0)
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: up to about 0.5 for inliers, higher for outliers."""
        batches = np.array_split(points, len(points) // 256 + 1)
        return 2 ** -(
            np.concatenate([*map(self._path_lengths, batches)]) / self.usual_length
        )

    def _path_lengths(self, points: np.ndarray) -> np.ndarray:
        num_trees, nodes_per_tree = self.splits.shape
        tree_ids = np.arange(num_trees)
        point_ids = np.arange(len(points))[:, None]
        values = points.astype(np.float32)[:, None]
        range_sums = (self.highs - self.lows).sum(axis=2)
        nodes = np.ones((len(points), num_trees), np.int64)
        lengths = np.zeros(nodes.shape)
        p_reached = np.ones(nodes.shape)
        for _ in range(nodes_per_tree.bit_length() - 1):
            idx = tree_ids, nodes
            distance = np.abs(
                values - np.clip(values, self.lows[idx], self.highs[idx])
            ).sum(axis=2)
            p_isolated = distance / (distance + range_sums[idx] + 1e-30)
            steps = self.steps[idx]
            lengths += p_reached * (
                p_isolated * np.minimum(steps, 1) + (1 - p_isolated) * steps
            )
            p_reached *= 1 - p_isolated
            nodes = 2 * nodes + (
                points[point_ids, self.features[idx]] > self.splits[idx]
            )
        return lengths.mean(axis=1)


def _expected_depth(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of `size` points."""
    return sum(2 / n for n in range(2, size + 1))
