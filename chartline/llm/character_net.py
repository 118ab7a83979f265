"""A small convolutional network over characters, in numpy."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

#: Printable ASCII characters have codes of their own; all others share one.
_SYMBOLS = 97
_DEPTH, _WIDTH, _FILTERS = 8, 5, 24


def encode(windows: list[str], length: int) -> np.ndarray:
    """Symbol codes of windows of ``length`` characters."""
    points = np.array(windows, f"<U{length}").view(np.uint32).reshape(len(windows), length).astype(np.int64)
    return np.where(points == 0, 0, np.where((points >= 32) & (points < 127), points - 31, _SYMBOLS - 1))


class CharacterNet:
    """Scores windows of text: embedding, convolution, maxima of each part, logistic output.

    The parts are what stands before a candidate, the candidate itself and what follows, and
    ``borders`` are where the later ones start. ``scale`` and ``shift`` calibrate the score to a probability.
    """

    def __init__(self, borders: tuple[int, ...], seed: int = 3) -> None:
        chance = np.random.default_rng(seed)
        self.cuts = [border - _WIDTH // 2 for border in borders]
        self.weights = {
            "embed": chance.normal(0, 0.5, (_SYMBOLS, _DEPTH)),
            "filters": chance.normal(0, 0.3, (_WIDTH * _DEPTH, _FILTERS)),
            "level": np.zeros(_FILTERS),
            "out": chance.normal(0, 0.2, (len(borders) + 1) * _FILTERS),
            "bias": np.zeros(1),
        }
        self.scale, self.shift = 1.0, 0.0

    def _forward(self, codes: np.ndarray) -> tuple:
        w, count = self.weights, codes.shape[1] - _WIDTH + 1
        places = np.arange(count)[:, None] + np.arange(_WIDTH)
        patches = w["embed"][codes[:, places]].reshape(len(codes), count, -1)
        active = np.maximum(patches @ w["filters"] + w["level"], 0)
        tops = np.stack([active[:, a:b].argmax(1) + a for a, b in pairwise([0, *self.cuts, count])], 1)
        pooled = np.take_along_axis(active, tops, 1)
        return pooled.reshape(len(codes), -1) @ w["out"] + w["bias"][0], pooled, tops, places

    def flat(self) -> np.ndarray:
        """All weights in one array."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        """Take the weights from an array like that of :meth:`flat`."""
        ends = np.cumsum([values.size for values in self.weights.values()])
        parts = np.split(flat, ends[:-1])
        self.weights = {k: part.reshape(v.shape) for (k, v), part in zip(self.weights.items(), parts, strict=True)}

    def fit(self, codes: np.ndarray, labels: np.ndarray, share: float, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        """Minimise the logistic loss by Adam. ``share`` of all rows, here and elsewhere, have the label 1; both labels weigh
        the same in total."""
        w, chance, step = self.weights, np.random.default_rng(4), 0
        weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
        first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for _ in range(epochs):
            order = chance.permutation(len(codes))
            for low in range(0, len(order), batch):
                rows = order[low : low + batch]
                logit, pooled, tops, places = self._forward(codes[rows])
                error = weight[rows] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[rows]) / len(rows)
                back = error[:, None, None] * w["out"].reshape(-1, _FILTERS) * (pooled > 0)
                symbols = codes[rows][np.arange(len(rows))[:, None, None, None], places[tops]]
                patches = w["embed"][symbols].reshape(len(rows), len(self.cuts) + 1, _FILTERS, -1)
                slope = {
                    "out": pooled.reshape(len(rows), -1).T @ error,
                    "bias": np.array([error.sum()]),
                    "level": back.sum((0, 1)),
                    "filters": np.einsum("bhfp,bhf->pf", patches, back),
                }
                inner = np.einsum("bhf,pf->bhfp", back, w["filters"]).reshape(*symbols.shape, _DEPTH)
                symbols, inner = symbols.ravel(), inner.reshape(-1, _DEPTH)
                slope["embed"] = np.stack([np.bincount(symbols, part, _SYMBOLS) for part in inner.T], 1)
                step += 1
                for k, g in slope.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> None:
        """Fit the logistic curve from score to probability; ``counts`` rows not trained on have each score and label."""
        ones, zeros = (labels * counts).sum(), ((1 - labels) * counts).sum()
        target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
        for _ in range(200):
            error = (self.calibrated(scores) - target) * counts / counts.sum()
            self.scale -= 0.05 * (error * scores).sum()
            self.shift -= 0.05 * error.sum()

    def calibrated(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * scores + self.shift, -30, 30)))

    def scores(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._forward(codes[low : low + 1024])[0] for low in range(0, len(codes), 1024)]
        return np.concatenate([*parts, np.zeros(0)])

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return self.calibrated(self.scores(codes))
