"""Suffix arrays by induced sorting, written for whole arrays at a time.

A suffix is of type S if it is smaller than the suffix after it, else of type L;
an S suffix after an L suffix is leftmost-smaller.  Once the leftmost-smaller
suffixes are in order, two passes over the buckets of first symbols place all
others.
"""

from __future__ import annotations

import numpy as np

# Base of the polynomial hashes; odd, so that no symbol loses its weight.
_BASE = 0x5851F42D4C957F2D


class PrefixHashes:
    """Hashes of any part of a text of symbols, from its prefix sums."""

    def __init__(self, text: np.ndarray):
        symbols = np.random.default_rng(9).integers(1, 2**63, int(text.max(initial=0)) + 1, np.uint64)
        self.powers = np.full(len(text) + 1, _BASE, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols[text] * self.powers[:-1])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal for equal parts, wherever they stand."""
        return (self.sums[end] - self.sums[start]) * self.powers[len(self.powers) - 1 - start]


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True for suffixes of type S; the last one counts as such."""
    rises = np.append(text[:-1] < text[1:], True)
    differs = np.append(text[:-1] != text[1:], True)
    # Inside a run of equal symbols the end of the run decides.
    place = np.where(differs, np.arange(len(text)), len(text))
    return rises[np.minimum.accumulate(place[::-1])[::-1]]


def _place(array: np.ndarray, free: np.ndarray, step: int, found: np.ndarray, symbols: np.ndarray) -> None:
    """Put ``found``, in order, into the buckets of their ``symbols``, where
    ``free`` holds the next place of each bucket and ``step`` the direction."""
    order = np.argsort(symbols, kind="stable")
    symbols = symbols[order]
    used = np.bincount(symbols, minlength=len(free))
    within = np.arange(len(order)) - (np.cumsum(used) - used)[symbols]
    array[free[symbols] + step * within] = found[order]
    free += step * used


def _induce(text: np.ndarray, smaller: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from that of the leftmost-smaller ones."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    array = np.full(len(text), -1, np.int64)
    tails = ends - 1
    _place(array, tails, -1, ordered[::-1], text[ordered[::-1]])
    heads = starts.copy()
    for symbol in np.flatnonzero(sizes):
        done = starts[symbol]
        while True:  # suffixes of type L, then those they lead to in this bucket
            block, done = array[done:heads[symbol]], heads[symbol]
            if not len(block):
                break
            before = block[block > 0] - 1
            before = before[~smaller[before]]
            _place(array, heads, 1, before, text[before])
        before = array[tails[symbol] + 1:ends[symbol]] - 1
        before = before[before >= 0]
        _place(array, heads, 1, before, text[before])
    tails = ends - 1
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = ends[symbol]
        while True:
            block, done = array[tails[symbol] + 1:done][::-1], tails[symbol] + 1
            if not len(block):
                break
            before = block[block > 0] - 1
            before = before[smaller[before]]
            _place(array, tails, -1, before, text[before])
        before = array[starts[symbol]:heads[symbol]][::-1]
        before = before[before > 0] - 1
        before = before[smaller[before]]
        _place(array, tails, -1, before, text[before])
    return array


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes of the reduced text by their first ``depth`` names.
    It has nearly as many symbols as places, too many for buckets, so ranks are
    doubled instead: each round looks twice as far."""
    rank, width = names, 1
    while width < depth and rank.max() + 1 < len(rank):
        pair = rank * (len(rank) + 1)
        pair[:-width] += rank[width:] + 1
        rank = np.unique(pair, return_inverse=True)[1]
        width *= 2
    return np.argsort(rank, kind="stable")


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The start of every suffix of ``text`` (small non-negative integers, the
    last one smaller than all others), in order of at least their first
    ``depth`` symbols."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    array = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    found = array[is_leftmost[array]]
    # Name the substrings from each leftmost-smaller suffix up to the next.
    ends = np.append(leftmost[1:] + 1, len(text))
    place = np.empty(len(text), np.int64)
    place[leftmost] = np.arange(len(leftmost))
    content = PrefixHashes(text).of(leftmost, ends)[place[found]]
    length = (ends - leftmost)[place[found]]
    names = np.empty(len(leftmost), np.int64)
    names[place[found]] = np.cumsum(np.append(False, (content[1:] != content[:-1]) | (length[1:] != length[:-1])))
    return _induce(text, smaller, leftmost[_order_names(names, depth)])


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts``, whether its next ``length`` symbols stand
    anywhere else in ``text`` too.

    Common prefixes are taken in text order: each suffix is compared with the
    one before it in the suffix array, as far as ``length``.
    """
    array = suffix_array(text, length)
    before = np.full(len(text), -1, np.int64)
    before[array[1:]] = array[:-1]
    hashes = PrefixHashes(text)
    previous = before[starts]
    fits = (previous >= 0) & (previous + length <= len(text))
    reaches = np.zeros(len(text), bool)
    own, other = starts[fits], previous[fits]
    reaches[own] = hashes.of(own, own + length) == hashes.of(other, other + length)
    shared = reaches.copy()
    shared[before[reaches]] = True
    return shared[starts]
