"""Suffix arrays by induced sorting, a bucket at a time in numpy.

Suffixes are classified by whether they sort before (S) or after (L) the next
one. The order of the leftmost S suffixes of each run induces that of all
others in one scan per type. A scan takes each first byte's bucket as a whole:
the suffixes before those in it are appended to their own buckets in order, and
the ones that fall into the same bucket make the next wave.
"""

from __future__ import annotations

import numpy as np


def smaller_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix sorts before the next one; the last never does."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    rises = np.append(text[changes] < text[changes + 1], False)
    return np.repeat(rises, np.diff(changes, prepend=-1, append=len(text) - 1))


def words_of(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros after the end."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(text) + 1, dtype="<u8", buffer=padded, strides=(1,))


def refine(rank: np.ndarray, compared: int) -> np.ndarray:
    """Ranks after comparing twice as many names; equal ranks are one less than the place of the group's first."""
    tied = np.bincount(rank)[rank] > 1
    at = np.flatnonzero(tied)
    after = np.zeros(len(at), dtype=np.int64)
    inside = at + compared < len(rank)
    after[inside] = rank[at[inside] + compared] + 1
    keys = rank[at] * (len(rank) + 1) + after
    order = np.argsort(keys)
    keys, at = keys[order], at[order]
    group = rank[at]
    place = np.arange(len(at))
    new_group = np.append(True, group[1:] != group[:-1])
    new_key = np.append(True, keys[1:] != keys[:-1])
    refined = rank.copy()
    refined[at] = group + np.maximum.accumulate(np.where(new_key, place, 0)) - np.maximum.accumulate(np.where(new_group, place, 0))
    return refined


def append_to_buckets(array: np.ndarray, fill: np.ndarray, step: int, first: np.ndarray, suffixes: np.ndarray) -> None:
    """Put ``suffixes`` in order into the buckets of their first bytes; ``fill`` moves by ``step`` for each."""
    order = np.argsort(first, kind="stable")
    counts = np.bincount(first, minlength=256)
    inside = np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
    array[np.repeat(fill, counts) + step * inside] = suffixes[order]
    fill += step * counts


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The suffix array that the order of the ``leftmost`` smaller suffixes induces."""
    n = len(text)
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    heads = ends - counts
    array = np.full(n, -1, dtype=np.int32)
    seeds = np.bincount(text[leftmost], minlength=256)
    append_to_buckets(array, ends - seeds, 1, text[leftmost], leftmost)

    def before(suffixes: np.ndarray, kind: bool) -> np.ndarray:
        previous = suffixes[suffixes > 0] - 1
        return previous[smaller[previous] == kind]

    fill = heads.copy()
    append_to_buckets(array, fill, 1, text[n - 1:], np.array([n - 1], dtype=np.int32))
    used = np.flatnonzero(counts)
    for byte in used:
        done = heads[byte]
        while done < fill[byte]:
            wave = array[done:fill[byte]]
            done = fill[byte]
            found = before(wave, False)
            append_to_buckets(array, fill, 1, text[found], found)
        found = before(array[ends[byte] - seeds[byte]:ends[byte]], False)
        append_to_buckets(array, fill, 1, text[found], found)
    larger_ends, fill = fill, ends - 1
    for byte in used[::-1]:
        done = ends[byte] - 1
        while done > fill[byte]:
            wave = array[fill[byte] + 1:done + 1][::-1]
            done = fill[byte]
            found = before(wave, True)
            append_to_buckets(array, fill, -1, text[found], found)
        found = before(array[heads[byte]:larger_ends[byte]][::-1], True)
        append_to_buckets(array, fill, -1, text[found], found)
    return array


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of the bytes ``text`` sorted by at least their first ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    smaller = smaller_types(text)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(leftmost) < 2:
        return induce(text, smaller, leftmost)
    # One scan sorts the substrings from each leftmost suffix to the next; equal ones get one name.
    rough = induce(text, smaller, leftmost)
    is_leftmost = np.zeros(n, dtype=bool)
    is_leftmost[leftmost] = True
    rough = rough[is_leftmost[rough]]
    following = np.full(n, n, dtype=np.int64)
    following[leftmost[:-1]] = leftmost[1:]
    lengths = np.minimum(following[rough] + 1, n) - rough
    same = lengths[1:] == lengths[:-1]
    words = words_of(text)
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
    check, offset = np.flatnonzero(same), 0
    while len(check):
        left = np.minimum(lengths[1:][check] - offset, 8)
        differ = (words[rough[1:][check] + offset] ^ words[rough[:-1][check] + offset]) & masks[left]
        same[check[differ != 0]] = False
        offset += 8
        check = check[(differ == 0) & (lengths[1:][check] > offset)]
    names = np.zeros(n, dtype=np.int64)
    place = np.arange(len(rough))
    names[rough] = np.maximum.accumulate(np.where(np.append(False, same), 0, place))
    # The suffixes are sorted by their sequences of names: each round doubles how many names are compared.
    rank, compared = names[leftmost], 1
    while 2 * compared <= depth + 2 and np.bincount(rank).max() > 1:
        rank = refine(rank, compared)
        compared *= 2
    return induce(text, smaller, leftmost[np.argsort(rank, kind="stable")])


def common_prefixes(text: np.ndarray, array: np.ndarray, depth: int) -> np.ndarray:
    """Permuted common prefixes up to ``depth``: True at a suffix that shares ``depth`` bytes with the one sorted before it."""
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[array[1:]] = array[:-1]
    words = words_of(text)
    at = np.flatnonzero((before >= 0) & (np.arange(n) + depth <= n) & (before + depth <= n))
    # Eight bytes at a time; the last step overlaps the one before it.
    for offset in [*range(0, depth - 7, 8), depth - 8]:
        at = at[words[at + offset] == words[before[at] + offset]]
    shared = np.zeros(n, dtype=bool)
    shared[at] = True
    return shared
