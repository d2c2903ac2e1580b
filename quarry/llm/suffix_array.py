"""Suffix arrays by induced sorting, and the repeats that they show."""

from __future__ import annotations

import numpy as np

# Above so many different symbols, sorting by doubled prefixes is faster than going bucket by bucket.
BUCKETS = 1024


def by_doubling(symbols: np.ndarray) -> np.ndarray:
    """The suffix array by sorting prefixes of 1, 2, 4, ... symbols until all differ."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:max(0, n - width)] = rank[width:] + 1
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        changed = np.concatenate([[0], pair[order][1:] != pair[order][:-1]])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(changed)
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        width *= 2


def is_smaller(symbols: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is larger than the empty suffix."""
    n = len(symbols)
    rises = np.concatenate([symbols[:-1] < symbols[1:], [False]])
    differs = np.concatenate([symbols[:-1] != symbols[1:], [True]])
    # In a run of equal symbols, what follows the run decides for all of it.
    deciding = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    return rises[deciding]


def induce(symbols: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The order of all suffixes from that of the ``leftmost`` smaller ones.

    ``starts`` has the first place of each symbol's bucket and the total. Larger suffixes are placed
    by going through the buckets upwards, each sorted suffix giving the place of the one before it in the
    text; smaller ones likewise downwards. Whole buckets move at once, in waves where a symbol repeats.
    """
    n, kinds = len(symbols), len(starts) - 1
    order = np.full(n, -1, dtype=np.int64)

    def scatter(before: np.ndarray, free: np.ndarray, step: int) -> None:
        """Append suffixes, in the order given, to their buckets' free ends."""
        symbol = symbols[before]
        grouped = np.argsort(symbol, kind="stable")
        count = np.bincount(symbol, minlength=kinds)
        within = np.arange(len(before)) - np.repeat(np.cumsum(count) - count, count)
        order[free[symbol[grouped]] + step * within] = before[grouped]
        free += step * count

    seeds = np.split(leftmost, np.cumsum(np.bincount(symbols[leftmost], minlength=kinds))[:-1])
    heads = starts[:-1].copy()
    scatter(np.array([n - 1]), heads, 1)
    for c in range(kinds):
        done = starts[c]
        while done < heads[c]:
            wave, done = order[done:heads[c]], heads[c]
            before = wave[wave > 0] - 1
            scatter(before[~smaller[before]], heads, 1)
        before = seeds[c][seeds[c] > 0] - 1
        scatter(before[~smaller[before]], heads, 1)
    tails = starts[1:] - 1
    for c in range(kinds - 1, -1, -1):
        done = starts[c + 1] - 1
        while done > tails[c]:
            wave, done = order[tails[c] + 1:done + 1][::-1], tails[c]
            before = wave[wave > 0] - 1
            scatter(before[smaller[before]], tails, -1)
        before = order[starts[c]:heads[c]][::-1]
        before = before[before > 0] - 1
        scatter(before[smaller[before]], tails, -1)
    return order


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``symbols`` (whole numbers from 0) in sorted order."""
    n = len(symbols)
    kinds = int(symbols.max()) + 1 if n else 0
    if n < 64 or kinds > BUCKETS:
        return by_doubling(symbols)
    smaller = is_smaller(symbols)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=kinds))])
    if len(leftmost) > 1:
        # Any order by first symbol sorts the substrings between leftmost smaller suffixes when induced.
        roughly = leftmost[np.argsort(symbols[leftmost], kind="stable")]
        order = induce(symbols, smaller, roughly, starts)
        chosen = np.zeros(n, dtype=bool)
        chosen[leftmost] = True
        order = order[chosen[order]]
        ends = np.full(n, n)
        ends[leftmost[:-1]] = leftmost[1:] + 1
        names = np.zeros(n, dtype=np.int64)
        names[order] = np.cumsum(np.concatenate([[False], ~same_pieces(symbols, order, ends[order])]))
        leftmost = leftmost[suffix_array(names[leftmost])]
    return induce(symbols, smaller, leftmost, starts)


def same_pieces(symbols: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each piece ``begins[i]:ends[i]`` equals the next; the piece up to the text's end equals none."""
    a, b, size = begins[:-1], begins[1:], ends[:-1] - begins[:-1]
    same = (size == ends[1:] - b) & (ends[:-1] < len(symbols)) & (ends[1:] < len(symbols))
    open_, k = np.flatnonzero(same), 0
    while len(open_):
        open_ = open_[size[open_] > k]
        equal = symbols[a[open_] + k] == symbols[b[open_] + k]
        same[open_[~equal]] = False
        open_, k = open_[equal], k + 1
    return same


def first_occurrences(text: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """For each of ``windows`` (sorted places in a byte array), the first of them with the same ``width`` bytes.

    Common prefixes are taken in text order: each window is compared with its predecessor in the suffix
    array eight bytes at a time, and only windows that still agree go on.
    """
    order = suffix_array(text)
    wanted = np.zeros(len(text), dtype=bool)
    wanted[windows] = True
    order = order[wanted[order]]
    eight = np.zeros(len(text), dtype=np.uint64)
    padded = np.concatenate([text, np.zeros(8, dtype=text.dtype)]).astype(np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | padded[i:i + len(text)]
    before = np.full(len(text), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    repeats = windows[before[windows] >= 0]
    for k in [*range(0, width - 8, 8), width - 8]:
        repeats = repeats[eight[repeats + k] == eight[before[repeats] + k]]
    repeated = np.zeros(len(text), dtype=bool)
    repeated[repeats] = True
    if not len(order):
        return windows
    group_starts = np.flatnonzero(~repeated[order])
    first = np.empty(len(text), dtype=np.int64)
    first[order] = np.repeat(np.minimum.reduceat(order, group_starts), np.diff(np.append(group_starts, len(order))))
    return first[windows]
