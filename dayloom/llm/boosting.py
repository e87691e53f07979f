"""Gradient-boosted trees with monotonic constraints, kept as flat numpy arrays.

Every tree is complete to a fixed depth, so node ``i`` has children ``2i+1`` and
``2i+2`` and a forest is three matrices: feature, threshold and leaf value. Scoring
walks all rows down all trees at once, one level per numpy step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def margin(self, x: np.ndarray, block: int = 4096) -> np.ndarray:
        """Log-odds of the positive class for each row of ``x``."""
        trees, inner = self.feature.shape
        depth = (inner + 1).bit_length() - 1
        out = np.full(len(x), self.bias)
        tree = np.arange(trees)
        for at in range(0, len(x), block):
            part = x[at:at + block]
            row = np.arange(len(part))[:, None]
            node = np.zeros((len(part), trees), np.int64)
            for _ in range(depth):
                right = part[row, self.feature[tree, node]] > self.threshold[tree, node]
                node = 2 * node + 1 + right
            out[at:at + block] += self.value[tree, node - inner].sum(1)
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -500, 500)))


def fit_forest(
    x: np.ndarray,
    y: np.ndarray,
    direction: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    l2: float = 1.0,
    least_weight: float = 2.0,
) -> Forest:
    """Fit labels ``y`` (0 or 1) on features ``x`` by logistic loss.

    ``direction`` holds +1, -1 or 0 per feature: the score may only rise with the
    feature, only fall, or do either. A split that breaks its direction is not
    taken, and the children of a constrained split are bounded by the middle of
    their two values, so the constraint also holds across deeper splits. With
    one class only (or no rows) the forest is a constant.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    forest = Forest(
        np.zeros((trees, inner), np.int64),
        np.full((trees, inner), np.inf),
        np.zeros((trees, leaves)),
        float(np.log(share / (1 - share))),
    )
    if len(np.unique(y)) < 2:
        return forest
    n, f = x.shape
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
    slot = binned + np.arange(f) * bins
    score = np.full(n, forest.bias)

    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.full(2 * leaves - 1, -np.inf), np.full(2 * leaves - 1, np.inf)
        for level in range(depth):
            begin, width = 2**level - 1, 2**level
            key = ((node - begin)[:, None] * f * bins + slot).ravel()
            g, h = (
                np.bincount(key, np.repeat(v, f), width * f * bins)
                .reshape(width, f, bins).cumsum(2)
                for v in (gradient, weight)
            )
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            lo, hi = (b[begin:begin + width, None, None] for b in (low, high))
            left = np.clip(g / (h + l2), lo, hi)
            right = np.clip((g_all - g) / (h_all - h + l2), lo, hi)

            def worth(v, gs, hs):
                return gs * v - 0.5 * (hs + l2) * v * v

            whole = np.clip(g_all / (h_all + l2), lo, hi)
            gain = (worth(left, g, h) + worth(right, g_all - g, h_all - h)
                    - worth(whole, g_all, h_all))
            real = np.arange(bins) < np.array([len(c) for c in cuts])[:, None]
            fair = (right - left) * direction[:, None] >= 0
            heavy = (h >= least_weight) & (h_all - h >= least_weight)
            gain = np.where(real & fair & heavy, gain, 0).reshape(width, -1)
            for i, best in enumerate(gain.argmax(1)):
                here = begin + i
                a, b = 2 * here + 1, 2 * here + 2
                low[[a, b]], high[[a, b]] = low[here], high[here]
                if gain[i, best] <= 1e-9:
                    continue  # threshold stays infinite: every row goes left
                column, cut = divmod(int(best), bins)
                forest.feature[t, here] = column
                forest.threshold[t, here] = cuts[column][cut]
                middle = (left[i, column, cut] + right[i, column, cut]) / 2
                if direction[column] > 0:
                    high[a] = low[b] = middle
                elif direction[column] < 0:
                    low[a] = high[b] = middle
            chosen = forest.feature[t, node], forest.threshold[t, node]
            node = 2 * node + 1 + (x[np.arange(n), chosen[0]] > chosen[1])
        leaf = node - inner
        value = np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + l2)
        forest.value[t] = rate * np.clip(value, low[inner:], high[inner:])
        score += forest.value[t, leaf]
    return forest
