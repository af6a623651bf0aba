"""A linear-chain conditional random field that labels lines good or bad.

Each line has a score from its own features and those of the lines around it;
neighbouring labels interact through a 2 x 2 table. Marginals come from the
forward-backward recursion, run over all texts of a batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from courtside.llm.line_features import Lines

BAD, GOOD = 0, 1


def with_neighbours(lines: Lines) -> np.ndarray:
    """Own features, those of the line before and after (zero at the ends), end markers and a constant."""
    x, n = lines.values, len(lines.values)
    starts, ends = np.zeros(n, bool), np.zeros(n, bool)
    some = np.diff(lines.first) > 0
    starts[lines.first[:-1][some]] = True
    ends[lines.first[1:][some] - 1] = True
    before, after = np.roll(x, 1, 0), np.roll(x, -1, 0)
    before[starts] = 0
    after[ends] = 0
    return np.concatenate((x, before, after, starts[:, None], ends[:, None], np.ones((n, 1))), 1)


@dataclass
class LineField:
    """Weights of the good label, and the score of each pair of neighbouring labels."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Probability of good per line, expected label pairs, and the sum of log partition values."""
        n = len(x)
        local = np.zeros((n, 2))
        local[:, GOOD] = x @ self.weights
        peak = local.max(1, keepdims=True)
        local = np.exp(local - peak)
        step = np.exp(self.pairs)
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        starts, counts = first[:-1][order], counts[order]
        forward, scale, backward = np.zeros((n, 2)), np.ones(n), np.ones((n, 2))
        longest = int(counts[0]) if len(counts) else 0
        active = np.searchsorted(-counts, -np.arange(longest), side="left")
        for t in range(longest):
            at = starts[: active[t]] + t
            value = local[at] if t == 0 else (forward[at - 1] @ step) * local[at]
            scale[at] = value.sum(1)
            forward[at] = value / scale[at][:, None]
        for t in range(longest - 2, -1, -1):
            at = starts[: active[t + 1]] + t
            backward[at] = (backward[at + 1] * local[at + 1]) @ step.T / scale[at + 1][:, None]
        both = forward * backward
        linked = np.ones(n, bool)
        linked[first[:-1][np.diff(first) > 0]] = False
        at = np.flatnonzero(linked)
        right = local[at] * backward[at] / scale[at][:, None]
        expected = (forward[at - 1].T @ right) * step
        return both[:, GOOD] / np.maximum(both.sum(1), 1e-300), expected, float(np.log(scale).sum() + peak.sum())


def _minimise(start: np.ndarray, value_and_slope, steps: int, memory: int = 8) -> np.ndarray:
    """Limited-memory quasi-Newton descent with backtracking."""
    at = start
    value, slope = value_and_slope(at)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, saved = slope.copy(), []
        for s, y in reversed(moves):
            a = (s @ direction) / (s @ y)
            saved.append(a)
            direction -= a * y
        if moves:
            s, y = moves[-1]
            direction *= (s @ y) / (y @ y)
        for (s, y), a in zip(moves, reversed(saved)):
            direction += s * (a - (y @ direction) / (s @ y))
        size = 1.0 if moves else 1 / max(1.0, float(np.abs(slope).sum()))
        while True:
            new = at - size * direction
            new_value, new_slope = value_and_slope(new)
            if new_value <= value - 1e-4 * size * (slope @ direction) or size < 1e-8:
                break
            size /= 2
        s, y = new - at, new_slope - slope
        if value - new_value < 1e-6 * abs(value):
            return new if new_value < value else at
        if s @ y > 1e-12:
            moves = [*moves[1 - memory :], (s, y)]
        at, value, slope = new, new_value, new_slope
    return at


def fit(x: np.ndarray, first: np.ndarray, labels: np.ndarray, start: LineField | None = None, penalty: float = 0.5, steps: int = 60) -> LineField:
    """The field under which the given line labels are likeliest, with a quadratic penalty."""
    width = x.shape[1]
    linked = np.ones(len(x), bool)
    linked[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(linked)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at - 1], labels[at]), 1)

    def value_and_slope(theta: np.ndarray) -> tuple[float, np.ndarray]:
        field = LineField(theta[:width], theta[width:].reshape(2, 2))
        good, expected, partition = field.marginals(x, first)
        score = (x @ field.weights) @ labels + (seen * field.pairs).sum()
        slope = np.concatenate((x.T @ (good - labels), (expected - seen).ravel())) + penalty * theta
        return partition - score + penalty * (theta @ theta) / 2, slope

    theta = np.zeros(width + 4) if start is None else np.concatenate((start.weights, start.pairs.ravel()))
    theta = _minimise(theta, value_and_slope, steps)
    return LineField(theta[:width], theta[width:].reshape(2, 2))


def fit_from_texts(lines: Lines, text_labels: np.ndarray, rounds: int = 3) -> LineField:
    """Learns line labels from text labels alone.

    Lines of good texts are good. A bad text has some bad line; which of its
    lines are bad is settled by turns with the fit, from all of them at first.
    """
    x, counts = with_neighbours(lines), np.diff(lines.first)
    of_text = np.repeat(np.arange(len(counts)), counts)
    bad_text = text_labels[of_text] == BAD
    labels = np.where(bad_text, BAD, GOOD)
    field = None
    for turn in range(rounds):
        field = fit(x, lines.first, labels, field)
        if turn == rounds - 1:
            break
        good = field.marginals(x, lines.first)[0]
        worst = np.full(len(counts), np.inf)
        np.minimum.at(worst, of_text, good)
        labels = np.where(bad_text & ((good < 0.5) | (good <= worst[of_text])), BAD, GOOD)
    return field


def quality(field: LineField, lines: Lines) -> np.ndarray:
    """Length-weighted share of good lines per text; not a number for texts without lines."""
    good = field.marginals(with_neighbours(lines), lines.first)[0]
    sums = np.concatenate(([0.0], np.cumsum(good * lines.lengths)))
    total = np.concatenate(([0.0], np.cumsum(lines.lengths)))
    with np.errstate(invalid="ignore"):
        return (sums[lines.first[1:]] - sums[lines.first[:-1]]) / (total[lines.first[1:]] - total[lines.first[:-1]])
