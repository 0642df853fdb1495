"""Suffix arrays by induced sorting, in array operations.

A suffix is S-type if it is smaller than the next one, else L-type; an S-type
suffix after an L-type one is leftmost-smaller (LMS). LMS suffixes are sorted
recursively by what lies between them; the order of all others is induced from
theirs in two passes over the symbols. Each pass handles a whole bucket at once,
so its steps number as the symbols and their longest run, not as the text.
"""

from __future__ import annotations

import numpy as np


def suffix_types(codes: np.ndarray) -> np.ndarray:
    """True for S-type suffixes. The last symbol, the smallest of all, is S-type."""
    n = len(codes)
    rises = np.zeros(n, dtype="int8")
    rises[:-1] = np.sign(codes[1:].astype("int32") - codes[:-1])
    rises[-1] = 1
    deciding = np.where(rises != 0, np.arange(n), n - 1)
    deciding = np.minimum.accumulate(deciding[::-1])[::-1]
    return rises[deciding] > 0


def sort_recursively(names: np.ndarray, reach: int, limit: int) -> np.ndarray:
    """Ranks of the suffixes of ``names`` by their first ``limit`` names; ``names`` rank the first ``reach``."""
    if reach >= limit or names.max(initial=0) + 1 == len(names):
        return names
    after = np.zeros(len(names), dtype="int64")
    after[:-reach] = names[reach:] + 1
    _, ranks = np.unique(names * (len(names) + 1) + after, return_inverse=True)
    return sort_recursively(ranks, 2 * reach, limit)


def _name_lms(codes: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Rank of every LMS substring: the symbols from one LMS position to the next.

    Where one substring is the start of another, it is the larger: its last
    symbol is S-type, and the other goes on with a smaller one.
    """
    ends = np.append(lms[1:], lms[-1])
    names, offset = np.zeros(len(lms), dtype="int64"), 0
    open_ones = np.arange(len(lms))
    while len(open_ones):  # four symbols at a time, for the names that more than one substring has
        word = np.zeros(len(open_ones), dtype="int64")
        for i in range(offset, offset + 4):
            at = lms[open_ones] + i
            symbol = codes[np.minimum(at, len(codes) - 1)] + (at < len(codes) - 1).astype("int64")
            word = word * 512 + np.where(at <= ends[open_ones], symbol, 511)
        order = np.lexsort((word, names[open_ones]))
        old, new = names[open_ones][order], word[order]
        starts = np.concatenate([[True], (old[1:] != old[:-1]) | (new[1:] != new[:-1])])
        first_of_old = np.concatenate([[True], old[1:] != old[:-1]])
        place = np.arange(len(order))
        base = place[first_of_old][np.cumsum(first_of_old) - 1]
        begin = place[starts][np.cumsum(starts) - 1]
        names[open_ones[order]] = old + begin - base  # names leave room for as many as share them
        size = np.diff(np.append(np.flatnonzero(starts), len(order)))[np.cumsum(starts) - 1]
        offset += 4
        open_ones = open_ones[order[size > 1]]
        open_ones = open_ones[lms[open_ones] + offset <= ends[open_ones] + 1]  # its end has not been seen yet
    return np.unique(names, return_inverse=True)[1]


def _deal(buckets: list[list[np.ndarray]], codes: np.ndarray, suffixes: np.ndarray) -> None:
    symbols = codes[suffixes]
    order = np.argsort(symbols, kind="stable")
    symbols, suffixes = symbols[order], suffixes[order]
    cuts = np.flatnonzero(np.diff(symbols)) + 1
    for part in np.split(suffixes, cuts):
        if len(part):
            buckets[codes[part[0]]].append(part)


def _induce(codes: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], upwards: bool) -> list[np.ndarray]:
    """Place the ``wanted`` suffixes in their buckets, in scanning order, from those scanned before them."""
    buckets: list[list[np.ndarray]] = [[] for _ in seeds]
    done: list[np.ndarray] = [np.zeros(0, dtype="int64")] * len(seeds)
    for symbol in range(len(seeds)) if upwards else range(len(seeds) - 1, -1, -1):
        wave = np.concatenate(buckets[symbol]) if buckets[symbol] else done[symbol]
        placed = []
        while len(wave):
            placed.append(wave)
            before = wave[wave > 0] - 1
            before = before[wanted[before]]
            same = codes[before] == symbol
            _deal(buckets, codes, before[~same])
            wave = before[same]
        before = seeds[symbol][seeds[symbol] > 0] - 1
        _deal(buckets, codes, before[wanted[before] & (codes[before] != symbol)])
        if placed:
            done[symbol] = np.concatenate(placed)
    return done


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``codes`` in the order of their first ``depth`` symbols at least; the last symbol must be 0."""
    rising = suffix_types(codes)
    lms = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    symbols = int(codes.max()) + 1
    ranks = sort_recursively(_name_lms(codes, lms), 1, depth)
    ordered = lms[np.argsort(ranks, kind="stable")]
    seeds = [np.zeros(0, dtype="int64")] * symbols
    dealt: list[list[np.ndarray]] = [[] for _ in seeds]
    _deal(dealt, codes, ordered)
    larger = _induce(codes, ~rising, [np.concatenate(d) if d else s for d, s in zip(dealt, seeds)], upwards=True)
    smaller = _induce(codes, rising, [bucket[::-1] for bucket in larger], upwards=False)
    smaller[0] = np.append(smaller[0], len(codes) - 1)
    return np.concatenate([part for up, down in zip(larger, smaller) for part in (up, down[::-1])])


def permuted_common_prefixes(codes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For every suffix, in text order: symbols that it shares with the one before it in the array, up to the next 0.

    Where a suffix and its neighbour follow the same symbol, the value is that of
    the suffix before minus one, so only the others are compared.
    """
    n = len(codes)
    neighbour = np.full(n, -1)
    neighbour[suffixes[1:]] = suffixes[:-1]
    follows = np.zeros(n, dtype=bool)
    follows[1:] = (neighbour[1:] > 0) & (codes[:-1] == codes[neighbour[1:] - 1]) & (codes[:-1] > 0)
    compared = np.flatnonzero(~follows)
    shared = np.zeros(n, dtype="int64")
    live, length = compared[neighbour[compared] >= 0], 0
    while len(live):
        symbol = codes[live + length]
        live = live[(symbol > 0) & (symbol == codes[neighbour[live] + length])]
        shared[live] += 1
        length += 1
    source = compared[np.cumsum(~follows) - 1]
    return np.maximum(shared[source] - (np.arange(n) - source), 0)
