"""Suffix arrays by induced sorting, a byte value at a time."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of `data` in lexicographic order.

    `data` holds bytes of which only the last is 0. Suffixes are small (S) or large (L) beside the one
    that follows. The order of leftmost small ones induces that of all others in linear time.
    """
    n = len(data)
    if n < 2:
        return np.arange(n)
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    rises = np.append(data[change[:-1]] < data[change[:-1] + 1], True)
    small = np.repeat(rises, np.diff(np.append(-1, change)))
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    ordered = _induce(data, small, leftmost)
    marks = np.full(n, -1, np.int64)
    marks[leftmost] = np.arange(len(leftmost))
    marks = marks[ordered]
    names = _names(data, leftmost, marks[marks >= 0])
    return _induce(data, small, leftmost[_order(names)])


def _induce(data: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Suffixes ordered by the given order of leftmost small ones: large ones from the left, then small ones from the right."""
    seeds = _by_value(data, leftmost)
    large: list[list[np.ndarray]] = [[] for _ in range(256)]
    for value in range(256):
        done = 0
        while done < len(large[value]):  # suffixes found here may lead to more with the same first byte
            wave = large[value][done:]
            done = len(large[value])
            _place(data, small, np.concatenate(wave), False, large)
        if value in seeds:
            _place(data, small, seeds[value], False, large)
    found: list[list[np.ndarray]] = [[] for _ in range(256)]
    for value in range(255, -1, -1):
        done = 0
        while done < len(found[value]):
            wave = found[value][done:]
            done = len(found[value])
            _place(data, small, np.concatenate(wave), True, found)
        if large[value]:
            _place(data, small, np.concatenate(large[value])[::-1], True, found)
    parts = [np.array([len(data) - 1])]
    for value in range(1, 256):
        parts += large[value]
        parts += [part[::-1] for part in reversed(found[value])]
    return np.concatenate(parts)


def _by_value(data: np.ndarray, at: np.ndarray) -> dict[int, np.ndarray]:
    """Positions by the byte there, in their given order."""
    values = data[at]
    order = np.argsort(values, kind="stable")
    cuts = np.append(0, np.cumsum(np.bincount(values, minlength=256)))
    return {int(v): at[order[cuts[v] : cuts[v + 1]]] for v in np.flatnonzero(np.diff(cuts))}


def _place(data: np.ndarray, small: np.ndarray, at: np.ndarray, kind: bool, buckets: list[list[np.ndarray]]) -> None:
    """Put the suffixes one byte longer than those at `at` into their buckets if they are of the wanted kind."""
    longer = at[at > 0] - 1
    for value, part in _by_value(data, longer[small[longer] == kind]).items():
        buckets[value].append(part)


def _names(data: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """A number for each stretch from one leftmost small suffix to the next, equal for equal stretches and ordered like them."""
    from mentionflow.llm.words import mix, powers, prefix_sums

    ends = np.append(leftmost[1:] + 1, len(data))
    sums = prefix_sums(data)
    hashes = mix((sums[ends] - sums[leftmost]) * powers(len(data))[1][leftmost]) + (ends - leftmost).astype(np.uint64)
    names = np.empty(len(leftmost), np.int64)
    names[order] = np.cumsum(np.append(0, hashes[order][1:] != hashes[order][:-1]))
    return names


def _order(names: np.ndarray) -> np.ndarray:
    """Suffix order of a string of numbers: ever longer prefixes are ranked by those of half their length.

    Only suffixes whose prefixes still tie are sorted again.
    """
    n, reach = len(names), 1
    order = np.argsort(names, kind="stable")
    rank = np.searchsorted(names[order], names)
    while True:
        ranked = rank[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return order
        at = order[tied]
        following = np.where(at + reach < n, rank[np.minimum(at + reach, n - 1)] + 1, 0)
        keys = rank[at] * (n + 1) + following
        inner = np.argsort(keys, kind="stable")
        order[tied] = at[inner]
        keys = keys[inner]
        first = np.append(True, keys[1:] != keys[:-1])
        rank[at[inner]] = tied[first][np.cumsum(first) - 1]
        reach *= 2


def repeated_stretches(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of `length` bytes that also start elsewhere in these texts.

    Two equal stretches are neighbours in the suffix array or have only equal ones between them, so
    each suffix is compared with the one before it; the results are permuted to text order.
    """
    from mentionflow.llm.words import window_hashes

    if not texts:
        return []
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    data = np.append(np.where(data == 255, data, data + 1), np.uint8(0)).astype(np.uint8)
    order = suffix_array(data)
    windows = window_hashes(data, length)
    whole = np.append(order < len(windows), False)
    a, b = order[:-1], order[1:]
    same = whole[:-2] & whole[1:-1]
    same[same] = windows[a[same]] == windows[b[same]]
    again = np.zeros(len(data), bool)
    again[a[same]] = again[b[same]] = True
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return [np.flatnonzero(again[s : max(s, s + len(t) - length + 1)]) for s, t in zip(starts, texts)]
