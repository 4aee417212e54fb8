"""Content-defined anchors: places that equal stretches of text have in common."""

from __future__ import annotations

import numpy as np

from mentionflow.llm.words import mix, window_hashes

#: Bytes that an anchor's hash covers.
WIDTH = 48


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every stretch of `length` bytes within a text, the anchor in it, as runs of neighbouring stretches.

    Returns the first and last start of each run, the position of its anchor and the anchor's hash.
    The anchor is the place in the stretch whose WIDTH bytes have the smallest hash, so equal
    stretches have it at the same distance from their start.
    """
    hashes = window_hashes(data, WIDTH)
    places = length - WIDTH + 1
    if len(hashes) < places:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    bits = np.uint64(max(1, len(data).bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= places:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(hashes) - places + 1], least[places - size :])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.append(True, at[1:] != at[:-1])
    inside = np.zeros(len(at) + 1, np.int8)
    sizes = np.diff(bounds)
    first, last = bounds[:-1][sizes >= length], bounds[1:][sizes >= length] - length + 1
    np.add.at(inside, first, 1)
    np.add.at(inside, last, -1)
    valid = np.cumsum(inside[:-1]).astype(bool)
    new |= np.append(True, valid[1:] != valid[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at)) - 1
    keep = valid[begin]
    begin, end = begin[keep], end[keep]
    return begin, end, at[begin], mix(hashes[at[begin]])  # small hashes, spread over all values again
