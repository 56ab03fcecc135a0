"""Suffix arrays and common prefixes in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Where suffixes start, sorted by their first ``depth`` bytes at least.

    Larsson and Sadakane's refinement: suffixes sorted by h bytes are sorted by 2h
    through the ranks of the suffixes h further on, and only groups that are still
    tied are sorted again.
    """
    n = len(data)
    # Nine bits a byte, so that the end of the data sorts before a zero byte.
    padded = np.append(data.astype("u8") + np.uint64(1), np.zeros(6, "u8"))
    key = np.zeros(n, "u8")
    for i in range(7):
        key = key << np.uint64(9) | padded[i:n + i]
    order = np.argsort(key, kind="stable")
    slots, sorted_keys, h = np.arange(n), key[order], 7
    rank = np.empty(n, "i8")
    tied = order
    while True:
        opens = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        rank[tied] = slots[np.maximum.accumulate(np.where(opens, np.arange(len(slots)), 0))]
        single = opens & np.append(opens[1:], True)
        slots, tied = slots[~single], tied[~single]
        if not len(slots) or h >= depth:
            return order
        beyond = tied + h
        follow = np.where(beyond < n, rank[np.minimum(beyond, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + follow
        by = np.argsort(key, kind="stable")
        tied, sorted_keys = tied[by], key[by]
        order[slots] = tied
        h *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in ``order``, how many bytes its suffix shares with the one before, up to ``most``.

    As Kasai's method has it, the suffix one further on shares one byte less with
    its own neighbour, at least.  Where both neighbours move on together it is just
    one less, so bytes are compared only where a match begins.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    i = np.arange(n)
    goes_on = np.zeros(n, bool)
    goes_on[1:] = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (data[:-1] == data[before[:-1]])
    begins = np.flatnonzero(~goes_on & (before >= 0))
    # Over the whole match, of which no more than ``most`` bytes past its last start count.
    ends = np.append(np.flatnonzero(~goes_on)[1:], n)[np.searchsorted(np.flatnonzero(~goes_on), begins)]
    limit = ends - begins + most
    shared = np.zeros(len(begins), "i8")
    words = np.append(data, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(words, 8)
    going = np.arange(len(begins))
    shared[:] = ends - begins - 1  # these bytes are equal, or the starts would not move on together
    while len(going):
        a, b = begins[going] + shared[going], before[begins[going]] + shared[going]
        inside = np.maximum(a, b) < n
        equal = np.zeros((len(going), 8), bool)
        equal[inside] = words[a[inside]] == words[b[inside]]
        run = np.where(equal.all(axis=1), 8, equal.argmin(axis=1))
        run = np.minimum(run, np.maximum(0, n - np.maximum(a, b)))
        shared[going] += run
        going = going[(run == 8) & (shared[going] < limit[going])]
    reach = np.zeros(n, "i8")
    reach[begins] = shared
    first = np.maximum.accumulate(np.where(goes_on, 0, i))
    lengths = np.where(before >= 0, reach[first] - (i - first), 0)
    return np.minimum(lengths, most)[order]
