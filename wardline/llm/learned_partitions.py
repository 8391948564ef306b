"""Learn a partition of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's nearest-neighbour graph is split into balanced partitions with a small edge cut, and a
small neural network is trained to predict which partitions contain a vector's neighbours.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np

from wardline.llm.arrays import softmax

MAX_IMBALANCE = 1.05
REFINEMENT_ITERATIONS = 6
HIDDEN_UNITS = 128
BATCH_ROWS = 256
TRAINING_STEPS = 1_200
LEARNING_RATE = 0.01


def _bisect(points: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign points to equal-sized partitions by recursive bisection along the first principal component."""
    labels = np.zeros(len(points), dtype=np.int64)
    if num_partitions > 1:
        centred = points - points.mean(axis=0)
        direction = centred[np.abs(centred).sum(axis=1).argmax()]
        for _ in range(8):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) or 1
        half = num_partitions // 2
        left, right = np.split(
            np.argsort(centred @ direction, kind="stable"),
            [len(points) * half // num_partitions],
        )
        labels[left], labels[right] = _bisect(points[left], half), half + _bisect(
            points[right], num_partitions - half
        )
    return labels


def partition_graph(
    points: np.ndarray, edges: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Return each node's partition, using size-constrained label propagation.

    ``edges`` has one row of source nodes and one row of target nodes.
    """
    labels = _bisect(points, num_partitions)
    sizes = np.bincount(labels, minlength=num_partitions)
    mean_size = len(points) / num_partitions
    sources, targets = np.hstack([edges, edges[::-1]])
    adjacency = np.split(
        targets[np.argsort(sources)],
        np.cumsum(np.bincount(sources, minlength=len(points)))[:-1],
    )
    for _ in range(REFINEMENT_ITERATIONS):
        for node, neighbours in enumerate(adjacency):
            votes = np.bincount(labels[neighbours], minlength=num_partitions)
            current = labels[node]
            best = (votes * (sizes < math.ceil(mean_size * MAX_IMBALANCE))).argmax()
            if (
                votes[best] > votes[current]
                and sizes[best] < mean_size * MAX_IMBALANCE
                and sizes[current] > mean_size / MAX_IMBALANCE
            ):
                labels[node] = best
                sizes[current] -= 1
                sizes[best] += 1
    return labels


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that predicts partitions from standardised vectors."""

    centre: np.ndarray
    scale: float
    layers: list[np.ndarray]

    @property
    def parts(self) -> int:
        return len(self.layers[-1])

    def log_odds(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log-probability of each partition for each vector."""
        logits = _forward(_standardise(vectors, self.centre, self.scale), self.layers)[
            1
        ]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), self.centre, self.scale, *self.layers)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Router:
        centre, scale, *layers = np.load(io.BytesIO(data)).values()
        return cls(centre, float(scale), layers)


def _standardise(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    return ((vectors - centre) / scale).clip(-100, 100)


def _forward(
    points: np.ndarray, layers: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(points @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _train(points: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
    """Minimise the cross-entropy loss using Adam with linear learning rate decay."""
    rng = np.random.default_rng(0)
    layers = []
    for fan_in, fan_out in (
        (points.shape[1], HIDDEN_UNITS),
        (HIDDEN_UNITS, targets.shape[1]),
    ):
        layers += [rng.normal(0, fan_in**-0.5, (fan_in, fan_out)), np.zeros(fan_out)]
    first_moments = [0.0] * len(layers)
    second_moments = [0.0] * len(layers)
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.integers(len(points), size=min(BATCH_ROWS, len(points)))
        hidden, logits = _forward(points[batch], layers)
        grad_logits = (softmax(logits) - targets[batch]) / len(batch)
        grad_hidden = grad_logits @ layers[2].T * (hidden > 0)
        gradients = [
            points[batch].T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for i, gradient in enumerate(gradients):
            first_moments[i] = 0.9 * first_moments[i] + 0.1 * gradient
            second_moments[i] = 0.999 * second_moments[i] + 0.001 * gradient**2
            layers[i] -= (
                step_size * first_moments[i] / (np.sqrt(second_moments[i]) + 1e-8)
            )
    return layers


def fit_router(sample: np.ndarray, edges: np.ndarray, num_partitions: int) -> Router:
    """Partition the sample's neighbour graph and train a router to predict each point's and its neighbours' partitions."""
    centre = np.median(sample, axis=0)
    scale = float(np.median(np.abs(sample - centre).mean(axis=1))) or 1.0
    points = _standardise(sample, centre, scale)
    labels = partition_graph(points, edges, num_partitions)
    targets = np.eye(num_partitions, dtype=np.float32)[labels]
    np.add.at(targets, (edges[0], labels[edges[1]]), 1)
    return Router(
        centre, scale, _train(points, targets / targets.sum(axis=1, keepdims=True))
    )
