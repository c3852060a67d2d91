"""Suffix array by groups of suffixes with a common Lyndon prefix."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in lexicographic order.

    First, suffixes are grouped by their longest Lyndon prefix. Groups start with equal
    first symbols and are taken from the highest down. A taken suffix extends the prefix of
    the nearest suffix before it that is in a lower group, which its pointer leads to. In
    each lower group the extended suffixes move behind the others, the more often extended
    the further. Then the order follows from the groups alone: going up, each suffix lets
    those whose Lyndon prefix ends where it begins take the next place in their group.
    """
    size = len(text)
    symbols = np.array(list(text), int)
    order = np.argsort(symbols, kind="stable")
    firsts = np.searchsorted(symbols[order], symbols)
    place = np.empty(size, int)
    place[order] = np.arange(size)
    order, place, group = order.tolist(), place.tolist(), firsts.tolist()
    members = np.bincount(firsts, minlength=size).tolist()
    before = [-1] * size

    high = size
    while high:
        low = group[order[high - 1]]
        extended: dict[int, int] = {}
        for suffix in sorted(order[low:high]):
            lower = suffix - 1
            while lower >= 0 and group[lower] >= low:
                lower = before[lower]
            before[suffix] = lower
            if lower >= 0:
                extended[lower] = extended.get(lower, 0) + 1
        rank = sorted(extended, key=lambda suffix: (group[suffix], extended[suffix]), reverse=True)
        last, times, end = -1, 0, 0
        moved: list[tuple[int, int]] = []
        for suffix in rank:
            own = group[suffix]
            if own != last:
                last, times, end = own, 0, own + members[own]
            end -= 1
            members[own] -= 1
            other, hole = order[end], place[suffix]
            order[end], place[suffix], order[hole], place[other] = suffix, end, other, hole
            if extended[suffix] != times:
                times = extended[suffix]
                moved.append((end, 1))
            else:
                moved[-1] = (end, moved[-1][1] + 1)
        for start, count in moved:
            members[start] = count
            for at in range(start, start + count):
                group[order[at]] = start
        high = low

    free = list(range(size))
    placed = [False] * size
    result = [0] * size
    for at in range(-1, size):
        suffix = (size if at < 0 else result[at]) - 1
        while suffix >= 0 and not placed[suffix]:
            start = group[suffix]
            result[free[start]] = suffix
            free[start] += 1
            placed[suffix] = True
            suffix = before[suffix]
    return result
