"""Suffix arrays by induced sorting, in numpy.

Suffixes are of type S if smaller than the next one, else L.  The order of the
leftmost S suffixes of each run decides all others: walking the array upwards
places the L suffixes, walking it downwards the S suffixes.  Here a whole bucket
of suffixes with one first symbol is walked at a time, which numpy does fast.
"""

from __future__ import annotations

import numpy as np

from streamloom.llm.flatbytes import SpanHasher

#: With more symbols than this, buckets are too small to be worth walking.
MOST_SYMBOLS = 1024


def s_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last symbol is the smallest, and S."""
    step = np.sign(np.diff(text.astype(np.int64)))
    decided = np.where(step != 0, np.arange(len(step)), len(step))
    decided = np.minimum.accumulate(decided[::-1])[::-1]  # equal symbols are of the type of the last of their run
    return np.append(np.append(step, 1)[decided] > 0, True)


def _scatter(order: np.ndarray, place: np.ndarray, text: np.ndarray, suffixes: np.ndarray, way: int) -> None:
    """Put suffixes, in order, at the next free place of their bucket, and move the places on."""
    symbol = text[suffixes]
    by = np.argsort(symbol, kind="stable")
    symbol, suffixes = symbol[by], suffixes[by]
    n = np.bincount(symbol, minlength=len(place))
    within = np.arange(len(symbol)) - (np.cumsum(n) - n)[symbol]
    order[place[symbol] + way * within] = suffixes
    place += way * n


def induce(text: np.ndarray, is_s: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given the leftmost S suffixes in order."""
    size = np.bincount(text)
    stop = np.cumsum(size)
    start = stop - size
    order = np.full(len(text), -1, np.int64)
    _scatter(order, stop - 1, text, leftmost[::-1], -1)
    seeds = np.bincount(text[leftmost], minlength=len(size))
    for up in (True, False):
        place = start.copy() if up else stop - 1
        way = 1 if up else -1
        for c in np.flatnonzero(size) if up else np.flatnonzero(size)[::-1]:
            done = start[c] if up else stop[c] - 1
            while place[c] != done:  # suffixes placed by this bucket itself come into it too
                now = order[done : place[c]] if up else order[place[c] + 1 : done + 1][::-1]
                done = place[c]
                _push(order, place, text, is_s, now, up, way)
            now = order[stop[c] - seeds[c] : stop[c]] if up else order[start[c] : start[c] + larger[c]][::-1]
            _push(order, place, text, is_s, now, up, way)
        if up:
            larger = place - start  # L suffixes of each bucket
    return order


def _push(order, place, text, is_s, now, up, way) -> None:
    """Place the suffixes one symbol longer than those just walked, if of the type that this walk places."""
    longer = now[now > 0] - 1
    longer = longer[is_s[longer] != up]
    if len(longer):
        _scatter(order, place, text, longer, way)


def _by_doubling(text: np.ndarray) -> np.ndarray:
    rank, width, n = text.astype(np.int64), 1, len(text)
    while True:
        after = np.append(rank[width:], np.full(min(width, n), -1)) + 1
        key = rank * (rank.max() + 2) + after
        order = np.argsort(key, kind="stable")
        name = np.append(0, np.cumsum(np.diff(key[order]) != 0))
        if name[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = name
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of each suffix, in order.  text holds whole numbers and ends with its only 0."""
    if len(text) < 3 or text.max() > MOST_SYMBOLS:
        return _by_doubling(text)
    is_s = s_types(text)
    leftmost = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    order = induce(text, is_s, leftmost)
    # the walk has sorted the stretches from one leftmost S suffix to the next; equal ones get one name
    rank_of = np.full(len(text), -1, np.int64)
    rank_of[leftmost] = np.arange(len(leftmost))
    ranked = rank_of[order]
    ranked = ranked[ranked >= 0]
    stops = np.append(leftmost[1:] + 1, len(text))
    stretch = SpanHasher(text).spans(leftmost, stops)[ranked]
    length = (stops - leftmost)[ranked]
    name = np.append(0, np.cumsum((np.diff(stretch.view(np.int64)) != 0) | (np.diff(length) != 0)))
    if name[-1] < len(leftmost) - 1:
        named = np.empty(len(leftmost), np.int64)
        named[ranked] = name
        ranked = suffix_array(named)
    return induce(text, is_s, leftmost[ranked])


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """By position, how many symbols each suffix shares with the one before it in order, up to limit."""
    n = len(text)
    hasher = SpanHasher(np.concatenate([text, np.zeros(limit, text.dtype)]))
    before = np.full(n, n - 1)
    before[order[1:]] = order[:-1]
    here, shared = np.arange(n), np.zeros(n, np.int64)
    step = 1 << (limit.bit_length() - 1)
    while step:
        fits = np.flatnonzero(shared + step <= limit)
        a, b = here[fits] + shared[fits], before[fits] + shared[fits]
        ok = np.maximum(a, b) + step <= n
        fits, a, b = fits[ok], a[ok], b[ok]
        shared[fits[hasher.spans(a, a + step) == hasher.spans(b, b + step)]] += step
        step >>= 1
    shared[order[0]] = 0
    return shared
