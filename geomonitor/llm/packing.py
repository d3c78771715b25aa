"""Plan for packing pieces of known lengths into sequences of a fixed capacity.

The plan works on the number of pieces of each length, never on single pieces, so its size
depends on the capacity alone. First, the gap that a long piece leaves is filled exactly: by one
piece, by a pair or by three whose lengths add up to it, as often as all of them are available.
What finds no exact complement goes, longest first, where it leaves the smallest gap.
"""

from __future__ import annotations

import numpy as np


def _complement(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """Available lengths, up to three, that add up to ``gap``; ``free`` counts pieces by length."""
    if free[gap]:
        return (gap,)
    there = free[:gap + 1] > 0

    def pair(total: int) -> tuple[int, int] | None:
        low = np.arange(1, total // 2 + 1)
        both = there[low] & there[total - low]
        if total % 2 == 0 and total and free[total // 2] < 2:
            both[-1] = False
        found = np.flatnonzero(both)
        return (int(total - low[found[0]]), int(low[found[0]])) if len(found) else None

    if gap >= 2 and (two := pair(gap)):
        return two
    for first in np.flatnonzero(there[:gap - 1])[::-1].tolist():
        if first * 3 < gap:
            break
        two = pair(gap - first)
        if two and free[first] >= 1 + two.count(first) and (two[0] != two[1] or free[two[0]] >= 2 + (first == two[0])):
            return (first, *two)
    return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Sequences to build from ``counts[length]`` pieces: ``([(length, pieces), ...], how often)``."""
    free = np.zeros(capacity + 1, np.int64)
    free[:len(counts)] = counts
    rest = np.zeros_like(free)
    plan: list[tuple[list[tuple[int, int]], int]] = []
    for length in range(capacity, 0, -1):
        while free[length]:
            gap = capacity - length
            free[length] -= 1
            others = _complement(free, gap) if gap else ()
            free[length] += 1
            if others is None:
                rest[length] = free[length]
                free[length] = 0
                break
            used = (length, *others)
            times = min(int(free[x]) // used.count(x) for x in set(used))
            for x in used:
                free[x] -= times
            plan.append(([(x, used.count(x)) for x in dict.fromkeys(used)], times))
    # Best fit by decreasing length: open sequences are kept by the gap they have left.
    open_by_gap: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}
    for length in np.flatnonzero(rest)[::-1].tolist():
        left = int(rest[length])
        while left:
            gap = min((g for g in open_by_gap if g >= length), default=capacity)
            content, times = open_by_gap[gap].pop() if gap in open_by_gap else ([], left)
            each = min(gap // length, left)
            filled = min(times, left // each)
            if times > filled and content:
                open_by_gap[gap].append((content, times - filled))
            elif gap in open_by_gap and not open_by_gap[gap]:
                del open_by_gap[gap]
            open_by_gap.setdefault(gap - each * length, []).append(([*content, (length, each)], filled))
            left -= each * filled
    return plan + [group for groups in open_by_gap.values() for group in groups]


def seats(plan: list[tuple[list[tuple[int, int]], int]]) -> np.ndarray:
    """Where the pieces of each length go, as rows sorted by length and first piece.

    Columns: length, number of the first piece of that length, pieces per sequence, first
    sequence, offset of the first piece in a sequence.
    """
    rows, taken, sequence = [], {}, 0
    for content, times in plan:
        offset = 0
        for length, pieces in content:
            first = taken.get(length, 0)
            rows.append((length, first, pieces, sequence, offset))
            taken[length] = first + pieces * times
            offset += length * pieces
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def seat(table: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with the given lengths and numbers (from 0 per length)."""
    order = lambda a, b: a.astype(np.uint64) << np.uint64(48) | b.astype(np.uint64)
    row = table[np.searchsorted(order(table[:, 0], table[:, 1]), order(length, number), side="right") - 1]
    turn, place = np.divmod(number - row[:, 1], row[:, 2])
    return row[:, 3] + turn, row[:, 4] + place * length
