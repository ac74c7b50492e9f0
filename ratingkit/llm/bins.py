"""Bin completion: packing counted lengths into as few bins as the search can find.

Works on how often each length occurs, not on single items, so its input is
never larger than the capacity, however many items there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator


class _Stock:
    """How many items of each length are left, with the lengths in order."""

    def __init__(self, counts: dict[int, int]):
        self.left = {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.left)

    def take(self, filling: tuple[int, ...], times: int) -> None:
        for n in filling:
            self.left[n] = self.left.get(n, 0) - times
            if not self.left[n]:
                del self.left[n]
                del self.lengths[bisect_left(self.lengths, n)]
            elif self.left[n] == -times:
                insort(self.lengths, n)

    def times(self, filling: tuple[int, ...]) -> int:
        return min(self.left[n] // filling.count(n) for n in set(filling))

    def completions(self, filling: tuple[int, ...], room: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Waste and lengths of the fillings that begin so and leave no room for another item.

        An item that fills the room exactly dominates all other ways to fill
        it; else the longer items are tried first, which is best fit.
        """
        if not room or self.left.get(room, 0) > filling[1:].count(room) + (filling[0] == room):
            yield 0, filling + (room,) * bool(room)
            return
        at, full = bisect_right(self.lengths, min(room, filling[-1])) - 1, True
        while at >= 0:
            n = self.lengths[at]
            if self.left[n] > filling.count(n):
                full = False
                yield from self.completions(filling + (n,), room - n)
            at -= 1
        if full:
            yield room, filling


def pack_lengths(counts: dict[int, int], capacity: int, choices: int = 60,
                 effort: int = 5000) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many bins get each, for lengths from 1 to ``capacity``.

    Each step fills bins around the longest length left. It looks at the first
    ``choices`` fillings and keeps the three with the least waste as branches;
    half of the bins that a filling could fill get it at a time, so the last
    items are placed one by one. A branch is cut once its waste shows that it
    needs as many bins as the best packing so far, which at first is the best
    fit. The search ends at the lower bound, or after ``effort`` further steps;
    the packing is then valid but perhaps not the smallest.
    """
    total = sum(n * c for n, c in counts.items())
    least = max(-(-total // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))

    def options(stock: _Stock, width: int, branches: int) -> list[tuple[int, tuple[int, ...]]]:
        longest = stock.lengths[-1]
        found = []
        for option in stock.completions((longest,), capacity - longest):
            found.append(option)
            if not option[0] or len(found) == width:
                break
        return sorted(found, key=lambda x: x[0])[:branches][::-1]

    stock, best = _Stock(counts), []
    while stock.lengths:
        _, filling = options(stock, 1, 1)[0]
        best.append((filling, stock.times(filling)))
        stock.take(*best[-1])
    size = sum(times for _, times in best)

    stock, plan, used, waste, steps, dived = _Stock(counts), [], 0, 0, 0, False
    open_ = [options(stock, choices, 3)] if counts and stock.lengths else []
    while open_ and size > least and (steps < effort or not dived):
        steps += dived
        if open_[-1]:
            lost, filling = open_[-1].pop()
            times = (stock.times(filling) + 1) // 2
            if waste + lost * times > (size - 1) * capacity - total:
                times = 1
                if waste + lost > (size - 1) * capacity - total:
                    continue
            stock.take(filling, times)
            plan.append((filling, times, lost))
            used, waste = used + times, waste + lost * times
            if stock.lengths:
                open_.append(options(stock, choices, 3))
                continue
            if used < size:
                best, size = [(f, t) for f, t, _ in plan], used
            open_.append([])
        else:
            dived = True
            open_.pop()
            if plan:
                filling, times, lost = plan.pop()
                stock.take(filling, -times)
                used, waste = used - times, waste - lost * times
    return best
