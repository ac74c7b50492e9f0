"""A linear-chain conditional random field with two tags, neutral and toxic."""

from __future__ import annotations

import numpy as np
import xxhash

#: Buckets that word features are hashed into, and words of one chain.
BUCKETS, CHAIN = 1 << 20, 64
#: Score of the places after a text's last word, which are neutral.
PAD = -30.0


def word_features(word: str) -> list[int]:
    """Buckets of a word and of its first seven, five and four letters, without case."""
    word = word.lower()
    return [xxhash.xxh32_intdigest(f"{n} {word[:n]}") % BUCKETS for n in (99, 7, 5, 4)]


def chains(scores: np.ndarray) -> np.ndarray:
    """Word scores in rows of ``CHAIN`` words, the last one padded."""
    out = np.full(-(-len(scores) // CHAIN) * CHAIN, PAD, np.float32)
    out[:len(scores)] = scores
    return out.reshape(-1, CHAIN)


def marginals(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each word's probability to be toxic, and the expected tag changes.

    ``scores`` has a row for each chain; ``steps`` holds the scores of going
    from one tag to another.
    """
    weight = np.stack([np.ones_like(scores), np.exp(np.clip(scores, PAD, -PAD))], axis=2).astype(np.float64)
    move, length = np.exp(steps), scores.shape[1]
    ahead, behind = np.empty_like(weight), np.empty_like(weight)
    for t in range(length):
        ahead[:, t] = weight[:, t] * (ahead[:, t - 1] @ move if t else 1)
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    behind[:, -1] = 0.5
    for t in range(length - 1, 0, -1):
        behind[:, t - 1] = (weight[:, t] * behind[:, t]) @ move.T
        behind[:, t - 1] /= behind[:, t - 1].sum(axis=1, keepdims=True)
    both = ahead * behind
    pairs = ahead[:, :-1, :, None] * move * (weight * behind)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return both[:, :, 1] / both.sum(axis=2), pairs.sum(axis=(0, 1))


def fit(features: np.ndarray, tags: np.ndarray, rows: np.ndarray, turns: int = 6, rate: float = 0.5,
        batch: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and step scores from tagged chains, by AdaGrad on the log-likelihood.

    ``rows`` holds the chains as numbers of words; ``features`` and ``tags`` say
    what each word is. The feature -1 marks padding. Words whose features were
    never seen keep the neutral start score.
    """
    weights, steps = np.zeros(BUCKETS + 1), np.zeros((2, 2))
    weights[-1] = -4.0  # the bias
    seen, seen_steps = np.full(BUCKETS + 1, 1e-2), np.full((2, 2), 1.0)
    order = np.random.default_rng(0)
    for _ in range(turns):
        for at in np.array_split(order.permutation(len(rows)), -(-len(rows) // batch) or 1):
            own, y = features[rows[at]], tags[rows[at]]
            real = own[:, :, 0] >= 0
            found, moves = marginals(np.where(real, weights[own].sum(axis=2) + weights[-1], PAD), steps)
            error = np.where(real, found - y, 0.0)
            slope = np.bincount(own[real].ravel(), np.repeat(error[real], own.shape[2]), BUCKETS + 1)
            slope[-1] = error.sum()
            seen += slope ** 2
            weights -= rate * slope / np.sqrt(seen)
            true = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
            slope = (moves - true) / max(1, len(at))
            seen_steps += slope ** 2
            steps -= rate * slope / np.sqrt(seen_steps)
    return weights.astype(np.float32), steps
