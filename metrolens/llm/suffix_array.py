"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them."""

from __future__ import annotations

import numpy as np

#: Up to so many symbols, whole buckets are induced at once.
SMALL_ALPHABET = 300


def _induce_buckets(s: np.ndarray, small: np.ndarray, ends: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Sort all suffixes, given the sorted leftmost-smaller ones, bucket by bucket.

    ``small[i]``: suffix i is smaller than the next. ``ends[c]``: first place after symbol c."""
    n, symbols = len(s), len(ends)
    starts = np.append(0, ends[:-1])
    out = np.full(n, -1, np.int64)

    def induced(found: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray]:
        before = found[found > 0] - 1
        before = before[small[before] == kind]
        return before, s[before]

    by_symbol = np.split(lms, np.searchsorted(s[lms], np.arange(1, symbols)))
    head = starts.copy()

    def append(found: np.ndarray) -> None:
        before, c = induced(found, False)
        order = np.argsort(c, kind="stable")
        before, c = before[order], c[order]
        n_of = np.bincount(c, minlength=symbols)
        out[head[c] + np.arange(len(c)) - (np.cumsum(n_of) - n_of)[c]] = before
        head[:] += n_of

    # The last suffix is larger than the empty one, which is the smallest of all.
    out[head[s[-1]]] = n - 1
    head[s[-1]] += 1
    for c in range(symbols):
        done = starts[c]
        while done < head[c]:
            new = out[done : head[c]]
            done = head[c]
            append(new)
        if len(by_symbol[c]):
            append(by_symbol[c])
    large_end = head.copy()
    tail = ends.copy()

    def prepend(found: np.ndarray) -> None:
        before, c = induced(found, True)
        order = np.argsort(c, kind="stable")
        before, c = before[order], c[order]
        n_of = np.bincount(c, minlength=symbols)
        out[tail[c] - 1 - np.arange(len(c)) + (np.cumsum(n_of) - n_of)[c]] = before
        tail[:] -= n_of

    for c in range(symbols - 1, -1, -1):
        done = ends[c]
        while done > tail[c]:
            new = out[tail[c] : done][::-1].copy()
            done = tail[c]
            prepend(new)
        if large_end[c] > starts[c]:
            prepend(out[starts[c] : large_end[c]][::-1].copy())
    return out


def _induce_each(s: np.ndarray, small: np.ndarray, ends: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """The same, one suffix after another, for large alphabets."""
    n, text = len(s), s.tolist()

    def symbols_before(kind: bool) -> list[int]:
        """By position the symbol before it, -1 where there is none or its suffix is of the other kind."""
        return [-1, *np.where(small[:-1] == kind, s[:-1], -1).tolist(), -1]

    # The last entry stands for places that are still empty.
    out, tail = [n] * n, ends.tolist()
    for i in lms[::-1].tolist():
        tail[text[i]] -= 1
        out[tail[text[i]]] = i
    before, head = symbols_before(False), [0, *ends[:-1].tolist()]
    out[head[text[-1]]] = n - 1
    head[text[-1]] += 1
    # Places filled on the way are still ahead, and so get their turn.
    for i in out:
        c = before[i]
        if c >= 0:
            out[head[c]] = i - 1
            head[c] += 1
    before, tail = symbols_before(True), ends.tolist()
    for i in reversed(out):
        c = before[i]
        if c >= 0:
            tail[c] -= 1
            out[tail[c]] = i - 1
    return np.array(out, np.int64)


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``s`` (numbers from 0) in ascending order; a
    suffix comes before those it begins."""
    n = len(s)
    if n < 2:
        return np.arange(n)
    # A suffix is smaller than the next if its first symbol is, or its first other one.
    differs = np.append(np.flatnonzero(s[1:] != s[:-1]), n - 1)
    at = differs[np.searchsorted(differs, np.arange(n))]
    small = np.append(s[at[:-1]] < s[np.minimum(at[:-1] + 1, n - 1)], False)
    small[at == n - 1] = False
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    ends = np.cumsum(np.bincount(s))
    induce = _induce_buckets if len(ends) <= SMALL_ALPHABET else _induce_each
    if not len(lms):
        return induce(s, small, ends, lms)
    # First sort by leading symbol alone: inducing puts the substrings up to the next one in order.
    rough = induce(s, small, ends, lms[np.argsort(s[lms], kind="stable")])
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    rough = rough[is_lms[rough]]
    length = np.zeros(n, np.int64)
    length[lms] = np.append(np.diff(lms) + 1, n + 1 - lms[-1])
    a, b = rough[:-1], rough[1:]
    same = length[a] == length[b]
    open_, k = np.flatnonzero(same), 0
    while len(open_):
        open_ = open_[k < length[a[open_]]]
        beyond = np.maximum(a[open_], b[open_]) + k >= n
        equal = ~beyond & (s[np.minimum(a[open_] + k, n - 1)] == s[np.minimum(b[open_] + k, n - 1)])
        same[open_[~equal]] = False
        open_, k = open_[equal], k + 1
    names = np.zeros(n, np.int64)
    names[rough] = np.append(0, np.cumsum(~same))
    reduced = names[lms]
    order = np.argsort(reduced) if same.sum() == 0 else suffix_array(reduced)
    return induce(s, small, ends, lms[order])


def common_prefixes(s: np.ndarray, suffixes: np.ndarray, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position of the bytes ``s`` the suffix before it in order (-1 for the first) and the
    length of their common prefix, which ends at a byte ``stop``.

    Where the same byte precedes both, the prefix is that of the position before, shorter
    by one, so just the others are compared."""
    n = len(s)
    before = np.full(n, -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    first = np.append(True, (before[1:] <= 0) | (s[:-1] != s[before[1:] - 1]) | (s[:-1] == stop))
    # Eight bytes at a time; the padding ends every comparison.
    padded = np.append(s, np.full(16, stop, np.uint8))
    words = np.ndarray((n + 8,), "<u8", padded, strides=(1,))
    heads = np.flatnonzero(first & (before >= 0))
    length, open_ = np.zeros(n, np.int64), heads
    while len(open_):
        i, j = open_ + length[open_], before[open_] + length[open_]
        open_ = open_[(i < n) & (j < n)]
        i, j = open_ + length[open_], before[open_] + length[open_]
        x = words[i] ^ words[j]
        # A stop byte counts as a difference.
        y = words[i] ^ np.uint64(int.from_bytes(bytes([stop]) * 8, "little"))
        zero = (y - np.uint64(0x0101010101010101)) & ~y & np.uint64(0x8080808080808080)
        x |= zero
        low = x & (~x + np.uint64(1))
        more = np.where(x == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
        length[open_] += more
        open_ = open_[x == 0]
    head = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    return before, np.maximum(0, length[head] - (np.arange(n) - head))
