"""Suffix arrays by induced sorting, and the common prefixes of neighbours, with whole-array steps.

Suffixes are S-type if smaller than the next one, else L-type. Leftmost S-type (LMS)
positions cut the text into substrings. Sorting those induces the order of all others in
two sweeps over the buckets of equal first characters. If substrings repeat, their names form
a shorter text that is sorted first. All suffixes of a bucket are handled at once, with
array operations.
"""

from __future__ import annotations

import numpy as np


def _sweep(text: np.ndarray, seeds: list[np.ndarray], smaller_next: np.ndarray, chars: int, down: bool) -> list[np.ndarray]:
    """Induce L-type suffixes (upwards) or S-type suffixes (`down`) from the seeds of each bucket.

    Each suffix in order passes its place on to the suffix one character longer. Downwards,
    buckets are filled from their ends, so their parts are kept in reverse.
    """
    parts: list[list[np.ndarray]] = [[] for _ in range(chars)]

    def induced(order: np.ndarray) -> np.ndarray:
        before = order[order > 0] - 1
        return before[smaller_next[before] == down]

    def deal(found: np.ndarray) -> None:
        if len(found):
            first = text[found]
            turn = np.argsort(first, kind="stable")
            found, first = found[turn], first[turn]
            cuts = np.flatnonzero(np.diff(first)) + 1
            for piece, char in zip(np.split(found, cuts), first[np.concatenate([[0], cuts])]):
                parts[char].append(piece)

    for char in range(chars - 1, -1, -1) if down else range(chars):
        at = 0
        while at < len(parts[char]):
            wave = np.concatenate(parts[char][at:])
            at = len(parts[char])
            deal(induced(wave))
        if len(seeds[char]):
            deal(induced(seeds[char][::-1] if down else seeds[char]))
    return [np.concatenate(p) if p else np.zeros(0, dtype=np.int64) for p in parts]


def _induce(text: np.ndarray, smaller_next: np.ndarray, lms: np.ndarray, chars: int) -> np.ndarray:
    """Order of all suffixes, given the LMS positions in (any known) order."""
    turn = np.argsort(text[lms], kind="stable")
    seeds = np.split(lms[turn], np.searchsorted(text[lms][turn], np.arange(1, chars)))
    larger = _sweep(text, seeds, smaller_next, chars, down=False)
    smaller = _sweep(text, larger, smaller_next, chars, down=True)
    smaller[0] = np.array([len(text) - 1])  # the end of the text, which nothing induces
    return np.concatenate([part for c in range(chars) for part in (larger[c], smaller[c][::-1])])


def suffix_array(text: np.ndarray, chars: int) -> np.ndarray:
    """Start positions of all suffixes in order. `text` ends with its only 0; values are below `chars`."""
    n = len(text)
    if n < 3:
        return np.arange(n - 1, -1, -1)
    # A suffix compares with the next one like its first character with the next different one.
    change = np.flatnonzero(np.diff(text))
    run_end = change[np.searchsorted(change, np.arange(n - 1))]
    smaller_next = np.append(text[run_end] < text[run_end + 1], True)
    lms = np.flatnonzero(smaller_next[1:] & ~smaller_next[:-1]) + 1
    order = _induce(text, smaller_next, lms, chars)
    is_lms = np.zeros(n, dtype=bool)
    is_lms[lms] = True
    by_substring = order[is_lms[order]]
    names = np.empty(n, dtype=np.int64)
    names[by_substring] = np.cumsum(np.append(False, ~_same_substrings(text, lms, by_substring)))
    short = names[lms]
    if short.max() + 1 < len(lms):
        by_substring = lms[_order_of_names(short)]
    return _induce(text, smaller_next, by_substring, chars)


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the shorter text, whose characters are the substrings' names.

    Each pass sorts by a name and the name that follows it, which names strings twice as long,
    until all names differ. Only names that are still shared are sorted again.
    """
    n, reach = len(names), 1
    rank = np.searchsorted(np.sort(names), names)
    while True:
        size = np.bincount(rank, minlength=n)
        shared = np.flatnonzero(size[rank] > 1)
        if not len(shared):
            return np.argsort(rank)
        after = np.append(rank, np.full(reach, -1))[shared + reach] + 1
        key = rank[shared] * (n + 1) + after
        turn = np.argsort(key, kind="stable")
        ordered, place = key[turn], np.arange(len(key))
        new = np.append(True, ordered[1:] != ordered[:-1])
        group = np.append(True, rank[shared][turn][1:] != rank[shared][turn][:-1])
        # A name's place is the number of smaller ones: its old place, and those before it in its group.
        since = place - np.maximum.accumulate(np.where(group, place, 0))
        start = np.maximum.accumulate(np.where(new, since, 0) + np.where(new, np.cumsum(group) * n, 0)) % n
        rank = rank.copy()
        rank[shared[turn]] = rank[shared[turn]] + start
        reach *= 2


def _same_substrings(text: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each LMS substring in `order` equals the one before it."""
    length = np.empty(len(text), dtype=np.int64)
    length[lms] = np.diff(np.append(lms, len(text) - 1)) + 1
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    active, offset = np.flatnonzero(same), 0
    while len(active):
        equal = text[a[active] + offset] == text[b[active] + offset]
        same[active[~equal]] = False
        offset += 1
        active = active[equal]
        active = active[length[a[active]] > offset]
    return same


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of the text, how much its suffix shares with the one before it in order.

    In text order, that length drops by one from a position to the next if the characters before
    the position and before its neighbour are equal. So only the other positions are compared.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    heads = np.flatnonzero(np.append(True, text[:-1] != text[before[1:] - 1]) | (before <= 0))
    shared = np.zeros(len(heads), dtype=np.int64)
    active, offset = np.flatnonzero(before[heads] >= 0), 0
    while len(active):
        a, b = heads[active] + offset, before[heads[active]] + offset
        inside = np.maximum(a, b) < n
        active = active[inside][text[a[inside]] == text[b[inside]]]
        offset += 1
        shared[active] = offset
    run = np.searchsorted(heads, np.arange(n), side="right") - 1
    return np.maximum(shared[run] - (np.arange(n) - heads[run]), 0)
