"""Interpolated modified Kneser-Ney probabilities of n-grams over a small alphabet."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Model(NamedTuple):
    """N-grams are integers: ``bits`` bits a symbol, the last symbol lowest."""

    codes: np.ndarray  #: sorted n-grams of the highest order that were seen
    seen: np.ndarray  #: their probabilities
    backoff: np.ndarray  #: by context: the weight of the lower order
    lower: np.ndarray  #: by shorter n-gram: its probability, seen or not

    def unseen(self, codes: np.ndarray, bits: int) -> np.ndarray:
        return self.backoff[codes >> bits] * self.lower[codes & (len(self.lower) - 1)]


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off an n-gram seen once, twice, and more often."""
    n = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(float)
    y = n[0] / max(1.0, n[0] + 2 * n[1])
    raw = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else 0.5 * k for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.1), 0.95 * k) for k, d in enumerate(raw, 1))])


def _level(codes: np.ndarray, counts: np.ndarray, lower: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    context = codes >> bits
    off = _discounts(counts)[np.minimum(counts, 3)]
    total, taken = (np.bincount(context, x, len(lower)) for x in (counts, off))
    backoff = np.where(total > 0, taken / np.maximum(total, 1), 1.0)
    return (counts - off) / total[context] + backoff[context] * lower[codes & (len(lower) - 1)], backoff


def fit(codes: np.ndarray, counts: np.ndarray, bits: int, order: int) -> Model:
    """The model of sorted distinct n-grams and how often each was seen.

    Lower orders count in how many contexts an n-gram continues, not how often it occurs. Their
    tables hold every possible n-gram, so an unseen one of the highest order costs one step back.
    """
    levels = [(codes, counts)]
    for k in range(order - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] & ((1 << bits * k) - 1), return_counts=True))
    size = 1 << bits
    lower = np.full(1, 1.0)
    for k, (own, n) in enumerate(reversed(levels)):
        if k == 0:
            probability = (np.bincount(own, n, size) + 0.5) / (n.sum() + 0.5 * size)
        else:
            seen, backoff = _level(own, n, lower, bits)
            if k == order - 1:
                return Model(own, seen, backoff, lower)
            probability = np.repeat(backoff, size) * np.tile(lower, size)
            probability[own] = seen
        lower = probability
    return Model(codes, lower[codes], np.ones(1), lower)
