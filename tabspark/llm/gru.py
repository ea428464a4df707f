"""A gated recurrent layer in NumPy, for many sequences side by side.

Arrays have units first and sequences last, so that every step works on long contiguous rows.
Inputs are symbols; the input weights are a table with one column for each symbol.
"""

from __future__ import annotations

import numpy as np


def squash(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class Gru:
    def __init__(self, rng: np.random.Generator, symbols: int, units: int):
        self.units = units
        self.table = (rng.standard_normal((3 * units, symbols)) * 0.3).astype(np.float32)
        self.loop = (rng.standard_normal((3 * units, units)) / np.sqrt(units)).astype(np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.table, self.loop]

    def run(self, symbols: np.ndarray, state: np.ndarray, notes: list | None = None) -> np.ndarray:
        """States after each of the steps: ``symbols`` is (steps, sequences), the result (steps, units, sequences).

        ``notes`` receives what ``learn`` needs.
        """
        u = self.units
        out = np.empty((len(symbols), *state.shape), np.float32)
        given = np.empty((3 * u, state.shape[1]), np.float32) if notes is None else None
        for t, now in enumerate(symbols):
            given = np.take(self.table, now, axis=1, out=given, mode="clip")
            looped = self.loop @ state
            gates = squash(given[: 2 * u] + looped[: 2 * u])
            keep, reset = gates[:u], gates[u:]
            new = np.tanh(given[2 * u:] + reset * looped[2 * u:])
            if notes is not None:
                notes.append((now, state, keep, reset, new, looped[2 * u:]))
            state = np.add(new, keep * (state - new), out=out[t])
        return out

    def learn(self, notes: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights by going back through time; ``slopes`` are those of the states."""
        u = self.units
        by_symbol, by_loop = np.zeros((self.table.shape[1], 3 * u), np.float32), np.zeros_like(self.loop)
        after = np.zeros_like(slopes[0])
        for (now, before, keep, reset, new, looped), slope in zip(reversed(notes), slopes[::-1]):
            after = after + slope
            d_new = after * (1 - keep) * (1 - new * new)
            d_keep = after * (before - new) * keep * (1 - keep)
            d_reset = d_new * looped * reset * (1 - reset)
            np.add.at(by_symbol, now, np.concatenate([d_keep, d_reset, d_new]).T)
            d_loop = np.concatenate([d_keep, d_reset, d_new * reset])
            by_loop += d_loop @ before.T
            after = after * keep + self.loop.T @ d_loop
        return [by_symbol.T, by_loop]


class Adam:
    """Changes weights in place by their gradients."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def update(self, slopes: list[np.ndarray], rate: float = 1.0) -> None:
        self.step += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in slopes))
        for w, m, s, g in zip(self.weights, self.mean, self.square, slopes):
            g = g / max(1.0, norm)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.99**self.step)) + 1e-8)


def softmax(x: np.ndarray, axis: int) -> np.ndarray:
    x = np.exp(x - x.max(axis, keepdims=True))
    return x / x.sum(axis, keepdims=True)
