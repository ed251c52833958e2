"""A linear-chain conditional random field with two labels.

Small enough to be trained in one process on a bounded labelled sample; tasks
then decode with the fitted weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

Features = Iterable[str]


@dataclass
class ChainModel:
    """Scores of label 1 against 0: per feature, and for each step from label i to j."""

    weights: dict[str, float]
    steps: np.ndarray

    def score(self, features: Features) -> float:
        get = self.weights.get
        return sum(get(f, 0.0) for f in features)

    def best_labels(self, scores: Sequence[float]) -> list[int]:
        """The most likely labels of one sequence (Viterbi)."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        off = on = 0.0
        back = []
        for i, score in enumerate(scores):
            if i:
                from_off, from_on = (off >= on + s10 - s00), (off + s01 > on + s11)
                back.append((0 if from_off else 1, 0 if from_on else 1))
                off, on = max(off + s00, on + s10), max(off + s01, on + s11)
            on += score
        labels = [int(on > off)] if len(scores) else []
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def marginals(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 at each place of padded sequences (forward-backward), and expected steps."""
    rows, width = scores.shape
    on = np.exp(np.clip(scores, -30, 30))
    moves = np.exp(steps)
    inside = np.arange(width) < lengths[:, None]
    ahead = np.empty((width, rows, 2))
    state = np.full((rows, 2), 0.5)
    for t in range(width):
        state = state @ moves if t else state
        state = state * np.stack([np.ones(rows), np.where(inside[:, t], on[:, t], 1)], axis=1)
        state /= state.sum(axis=1, keepdims=True)
        ahead[t] = state
    found, counts, behind = np.zeros((rows, width)), np.zeros((2, 2)), np.ones((rows, 2))
    for t in range(width - 1, -1, -1):
        both = ahead[t] * behind
        found[:, t] = both[:, 1] / both.sum(axis=1)
        if t:
            told = behind * np.stack([np.ones(rows), on[:, t]], axis=1)
            pairs = ahead[t - 1][:, :, None] * moves * told[:, None, :]
            counts += (pairs / pairs.sum(axis=(1, 2), keepdims=True))[inside[:, t]].sum(axis=0)
            earlier = told @ moves.T
            behind = np.where(inside[:, t, None], earlier / earlier.sum(axis=1, keepdims=True), 1.0)
    return np.where(inside, found, 0.0), counts


def train(sequences: list[list[Features]], labels: list[list[int]], rounds: int = 120, rate: float = 0.2,
          penalty: float = 0.02) -> ChainModel:
    """Fit by gradient ascent on the conditional likelihood of all sequences, with a penalty on weights."""
    index: dict[str, int] = {}
    lengths = np.array([len(s) for s in sequences])
    width = int(lengths.max())
    place, feature = [], []
    for row, sequence in enumerate(sequences):
        for t, features in enumerate(sequence):
            for f in features:
                place.append(row * width + t)
                feature.append(index.setdefault(f, len(index)))
    place, feature = np.array(place), np.array(feature)
    truth, true_steps = np.zeros((len(sequences), width)), np.zeros((2, 2))
    for row, told in enumerate(labels):
        truth[row, :len(told)] = told
        np.add.at(true_steps, (told[:-1], told[1:]), 1)
    values = np.zeros(len(index) + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for n in range(1, rounds + 1):
        scores = np.bincount(place, values[:-4][feature], truth.size).reshape(truth.shape)
        found, steps = marginals(scores, lengths, values[-4:].reshape(2, 2))
        slope = np.concatenate([np.bincount(feature, (truth - found).ravel()[place], len(index)),
                                (true_steps - steps).ravel()]) - penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += rate * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    weights = {f: float(values[i]) for f, i in index.items() if abs(values[i]) > 1e-3}
    return ChainModel(weights, values[-4:].reshape(2, 2).copy())
