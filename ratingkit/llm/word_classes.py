"""Brown word classes by exchange, and the class-to-class steps of a language model.

Everything here works on counts of neighbouring units, a square table whose side
is bounded by the caller, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np

#: Count added to every word, the unseen one of each class included.
ADDED = 0.1


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int = 64, rounds: int = 10) -> np.ndarray:
    """The class of each unit, from how often unit ``a`` stands before unit ``b`` (``pairs[a, b]``).

    Starts with the most frequent units dealt over the classes in turn. Each unit in
    order of frequency then moves to the class that raises the likelihood of the
    corpus under class bigrams most, until none moves or ``rounds`` have passed.
    """
    pairs = pairs.astype(float)
    seen = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-seen, kind="stable")
    own = np.empty(len(pairs), np.int64)
    own[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member
    steps = member.T @ after
    for _ in range(rounds):
        moved = False
        for unit in order[:np.count_nonzero(seen)]:
            old, twice = own[unit], pairs[unit, unit]
            out, into = after[unit].copy(), before[unit].copy()
            out[old] -= twice
            into[old] -= twice
            steps[old] -= out
            steps[:, old] -= into
            steps[old, old] -= twice

            known, diagonal = _entropy(steps), steps.diagonal()
            gain = (_entropy(steps + out) - known).sum(1) + (_entropy(steps + into[:, None]) - known).sum(0)
            gain += _entropy(diagonal + out + into + twice) + _entropy(diagonal)
            gain -= _entropy(diagonal + out) + _entropy(diagonal + into)
            for total, more in ((steps.sum(1) + into, out.sum() + twice), (steps.sum(0) + out, into.sum() + twice)):
                gain -= _entropy(total + more) - _entropy(total)
            new = int(gain.argmax())
            new = new if gain[new] > gain[old] + 1e-9 else old

            steps[new] += out
            steps[:, new] += into
            steps[new, new] += twice
            if new != old:
                own[unit], moved = new, True
                for table, counts in ((after, pairs[:, unit]), (before, pairs[unit])):
                    table[:, old] -= counts
                    table[:, new] += counts
        if not moved:
            break
    return own


def move_words(word: np.ndarray, slot: np.ndarray, times: np.ndarray, own: np.ndarray, steps: np.ndarray,
               block: int = 8192) -> np.ndarray:
    """The class of every word after each has moved once to where the corpus is likeliest.

    ``own`` is the class of every word so far and ``steps`` how often class ``a`` stands
    before class ``b``. ``word``, ascending, has class ``slot`` after it, or class
    ``slot - classes`` before it, ``times`` times. All words move at once, each as if the
    others stayed; words with nothing around them stay, and none moves to an empty class,
    where all would meet.
    """
    classes, own = len(steps), own.copy()
    # Row s: what a word with slot s adds to in each class.
    cells = np.concatenate([steps.T, steps])
    sums = np.stack([steps.sum(1), steps.sum(0)])
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    ends = np.append(starts[1:], len(word))

    def gain(cell: np.ndarray, n: np.ndarray, home: np.ndarray) -> np.ndarray:
        """What each class gains by n more; the home class has them already."""
        rows, n = np.arange(len(n)), n.astype(float)
        more = _entropy(cell + n[:, None]) - _entropy(cell)
        there = cell[rows, home]
        more[rows, home] = _entropy(there) - _entropy(np.maximum(there - n, 0))
        return more

    at = 0
    while at < len(starts):
        # Whole words, as many as fit a block.
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + block, "right")))
        rows, first = slice(starts[at], ends[stop - 1]), starts[at:stop] - starts[at]
        moved, n, after = word[starts[at:stop]], times[rows], slot[rows] < classes
        total = np.add.reduceat(gain(cells[slot[rows]], n, own[word[rows]]), first)
        for side, part in enumerate((after, ~after)):
            total -= gain(np.broadcast_to(sums[side], total.shape), np.add.reduceat(n * part, first), own[moved])
        total[:, ~sums.any(0)] = -np.inf
        best, kept = total.argmax(1), total[np.arange(len(moved)), own[moved]]
        own[moved] = np.where(total.max(1) > kept + 1e-9, best, own[moved])
        at = stop
    return own


def class_steps(pairs: np.ndarray, own: np.ndarray, tokens: np.ndarray, words: np.ndarray,
                prior: float = 5.0) -> np.ndarray:
    """log10 of what a word's count is multiplied by after each class, for each class of the word.

    ``tokens`` and ``words`` are the tokens and different words of each unit. A word
    seen n times has the probability ``(n + ADDED) * 10 ** steps[class before, class]``.
    Over all words seen and one unseen word of each class these add up to 1. ``prior``
    is how many steps the classes' overall shares count for.
    """
    classes = int(own.max(initial=0)) + 1
    member = np.eye(classes)[own]
    seen = member.T @ pairs @ member
    mass = member.T @ (tokens + ADDED * words) + ADDED
    chance = (seen + prior * mass / mass.sum()) / (seen.sum(1, keepdims=True) + prior)
    return np.log10(chance) - np.log10(mass)
