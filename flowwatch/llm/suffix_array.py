"""Suffix arrays by induced sorting, in NumPy passes over whole buckets.

Suffixes are classed as smaller or larger than their right neighbour. The substrings between
leftmost-smaller positions are sorted and named, pairs of names are sorted and named again until
they tell all suffixes apart up to the wanted depth, and two linear passes induce the order of all
suffixes from them.
"""

from __future__ import annotations

import numpy as np


def _classes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a symbol later."""
    # A run of equal symbols takes the class of its last one.
    last = np.where(np.append(text[:-1] != text[1:], True), np.arange(len(text)), len(text))
    last = np.minimum.accumulate(last[::-1])[::-1]
    return np.append(text[:-1] < text[1:], True)[last]


def _place(array: np.ndarray, free: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray, step: int) -> None:
    """Puts suffixes, in order, into the next free places of their symbols' buckets."""
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=len(free))
    ranks = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    array[np.repeat(free, counts) + step * ranks] = suffixes[order]
    free += step * counts


def _induce(text: np.ndarray, smaller: np.ndarray, bounds: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from that of the leftmost-smaller ones."""
    array = np.full(len(text), -1, np.int64)
    heads, tails = bounds[:-1].copy(), bounds[1:] - 1
    symbols = text[leftmost]
    by_symbol = np.split(leftmost[np.argsort(symbols, kind="stable")], np.cumsum(np.bincount(symbols, minlength=len(heads)))[:-1])
    for c in range(len(heads)):  # larger suffixes, in the order of what follows their first symbol
        done = bounds[c]
        while True:
            if done < heads[c]:
                now, done = array[done:heads[c]].copy(), heads[c]
            elif by_symbol[c] is not None:
                now, by_symbol[c] = by_symbol[c], None
            else:
                break
            before = now[now > 0] - 1
            before = before[~smaller[before]]
            if len(before):
                _place(array, heads, text[before], before, 1)
    for c in reversed(range(len(heads))):  # smaller suffixes, from the largest down
        done = bounds[c + 1] - 1
        larger = heads[c] - 1
        while True:
            if done > tails[c]:
                now, done = array[tails[c] + 1:done + 1][::-1].copy(), tails[c]
            elif larger is not None:
                now, larger = array[bounds[c]:larger + 1][::-1], None
            else:
                break
            before = now[now > 0] - 1
            before = before[smaller[before]]
            if len(before):
                _place(array, tails, text[before], before, -1)
    array[0] = len(text) - 1  # the end follows from nothing
    return array


def _names(text: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rank of each substring from one start to the next, equal for equal ones, by place in the text."""
    lengths = np.diff(starts, append=len(text) - 1) + 1
    number = np.empty(len(text), np.int64)
    number[starts] = np.arange(len(starts))
    place = number[order]
    left, right = place[:-1], place[1:]
    differs = lengths[left] != lengths[right]
    open_ = np.flatnonzero(~differs)
    at = 0
    while len(open_):
        a, b = left[open_], right[open_]
        other = text[starts[a] + at] != text[starts[b] + at]
        differs[open_[other]] = True
        at += 1
        open_ = open_[~other & (lengths[a] > at)]
    names = np.empty(len(starts), np.int64)
    names[place] = np.concatenate([[0], np.cumsum(differs)])
    return names


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix positions of small non-negative integers, sorted by at least their first `depth` symbols.

    The text must end with a zero, which stands for the end, and have no other.
    """
    smaller = _classes(text)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text))])
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(starts):
        return np.argsort(text, kind="stable")
    induced = _induce(text, smaller, bounds, starts)
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    names = _names(text, starts, induced[is_start[induced]])
    covered = 2  # a name spans at least so many symbols
    span = 1
    while covered < depth and names.max() + 1 < len(names):
        after = np.zeros_like(names)
        after[:-span] = names[span:] + 1
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
        covered, span = covered * 2, span * 2
    return _induce(text, smaller, bounds, starts[np.argsort(names, kind="stable")])
