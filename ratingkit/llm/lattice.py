"""The N best ways to cut a word into pieces, by A* search backwards from its end.

A forward Viterbi pass gives the best score that reaches each position. Going
backwards, that score is exactly what is still to be gained, so the search
opens no path that is not among the best.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np

from .shingles import mix

Edge = tuple[int, float, tuple[int, ...]]  # start, score and ids of a piece


def edges_into(word: str, pieces: dict[str, tuple[float, tuple[int, ...]]], longest: int,
               unknown) -> list[list[Edge]]:
    """For each position, the pieces that end there; a character without a piece gets ``unknown``."""
    edges: list[list[Edge]] = [[]]
    for end in range(1, len(word) + 1):
        found = [(start, *pieces[word[start:end]]) for start in range(max(0, end - longest), end)
                 if word[start:end] in pieces]
        if word[end - 1] not in pieces:
            found.append((end - 1, *unknown(word[end - 1])))
        edges.append(found)
    return edges


def best_scores(edges: list[list[Edge]]) -> list[float]:
    """The best score that reaches each position."""
    best = [0.0]
    for found in edges[1:]:
        best.append(max(best[start] + score for start, score, _ in found))
    return best


def best_cut(word: str, pieces: dict[str, tuple[float, tuple[int, ...]]], longest: int,
             unknown) -> tuple[list[int], float, float]:
    """Ids and score of the best cut and the score of the second best, without keeping all edges."""
    best, second, back = [0.0], [float("-inf")], [None]
    for end in range(1, len(word) + 1):
        first, other, through = float("-inf"), float("-inf"), None
        for start in range(end - longest if end > longest else 0, end):
            piece = pieces.get(word[start:end])
            if piece is None:
                if start < end - 1 or word[start] in pieces:
                    continue
                piece = unknown(word[start])
            reached = best[start] + piece[0]
            if reached > first:
                other = first
                first, through = reached, (start, piece[1])
            elif reached > other:
                other = reached
            if second[start] + piece[0] > other:
                other = second[start] + piece[0]
        best.append(first)
        second.append(other)
        back.append(through)
    ids, end = [], len(word)
    while end:
        end, own = back[end]
        ids.extend(reversed(own))
    return ids[::-1], best[-1], second[-1]


class PieceScores:
    """Scores of the best and second best cuts of many words at a time.

    Pieces are found by a rolling hash of their characters, so that one step
    handles all words that are long enough.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, pieces: dict[str, tuple[float, tuple[int, ...]]], longest: int, unknown: float):
        self.longest, self.unknown = longest, unknown
        self.powers = np.array([pow(self.BASE, k, 2**64) for k in range(longest + 1)], np.uint64)
        hashes = np.array([sum(int(c) * pow(self.BASE, k, 2**64) for k, c in enumerate(self._characters(p)[::-1]))
                           % 2**64 for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array([s for s, _ in pieces.values()])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    @staticmethod
    def _characters(text: str) -> np.ndarray:
        return mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1))

    def _found(self, hashes: np.ndarray) -> np.ndarray:
        """The score of the piece with each hash, or minus infinity."""
        out = np.full(hashes.shape, -np.inf)
        at = np.nonzero(self.maybe[hashes >> np.uint64(44)])
        places = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        out[at] = np.where(self.hashes[places] == hashes[at], self.scores[places], -np.inf)
        return out

    def best_two(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per word, the scores of its best and second best cut; words of similar length cost least."""
        lengths = np.array(list(map(len, words)))
        width = int(lengths.max())
        chars = self._characters("".join(w.ljust(width) for w in words)).reshape(len(words), width).T
        rolled = np.zeros((width + 1, len(words)), np.uint64)
        best = np.zeros((width + 1, len(words)))
        second = np.full((width + 1, len(words)), -np.inf)
        for end in range(1, width + 1):
            rolled[end] = rolled[end - 1] * self.powers[1] + chars[end - 1]
            start = max(0, end - self.longest)
            scores = self._found(rolled[end] - rolled[start:end] * self.powers[end - start:0:-1, None])
            scores[-1] = np.where(np.isinf(scores[-1]), self.unknown, scores[-1])
            reached, columns = best[start:end] + scores, np.arange(len(words))
            first = reached.argmax(axis=0)
            best[end] = reached[first, columns]
            reached[first, columns] = -np.inf
            second[end] = np.maximum(reached.max(axis=0), (second[start:end] + scores).max(axis=0))
        return best[lengths, np.arange(len(words))], second[lengths, np.arange(len(words))]


def merged_cut(word: str, ranks: dict[str, float]) -> list[str]:
    """The pieces left once neighbours have been merged, lowest rank first, then from the left."""
    ends, befores = list(range(1, len(word) + 1)), list(range(-1, len(word)))
    queue: list[tuple[float, int, int, int]] = []

    def offer(start: int) -> None:
        middle = ends[start]
        if middle < len(word) and (rank := ranks.get(word[start:ends[middle]])) is not None:
            heapq.heappush(queue, (rank, start, middle, ends[middle]))

    for start in range(len(word)):
        offer(start)
    while queue:
        _, start, middle, end = heapq.heappop(queue)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], befores[end] = end, 0, start
        offer(start)
        if start:
            offer(befores[start])
    return [word[start:end] for start, end in enumerate(ends) if end]


def best_cuts(edges: list[list[Edge]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """Up to ``n`` different cuts with their scores, best first."""
    best, tie, out = best_scores(edges), count(), []
    queue = [(0.0, len(edges) - 1, next(tie), 0.0, ())]
    while queue and len(out) < n:
        _, end, _, behind, path = heapq.heappop(queue)
        if not end:
            ids: list[int] = []
            while path:
                own, path = path
                ids.extend(own)
            out.append((behind, tuple(ids)))
            continue
        for start, score, own in edges[end]:
            # Of equally good paths the one closest to the word's start goes on, so ties do not pile up.
            lost = round(best[-1] - (best[start] + score + behind), 6)
            heapq.heappush(queue, (lost, start, next(tie), score + behind, (own, path)))
    return out
