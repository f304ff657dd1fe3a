"""Suffix arrays by induced sorting, and permuted common prefixes."""

from __future__ import annotations

import numpy as np

def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last character, unique and smallest, counts as rising."""
    n = len(text)
    change = np.flatnonzero(text[:-1] != text[1:])
    rising = np.zeros(n, dtype=bool)
    rising[change] = text[change] < text[change + 1]
    # Equal neighbours go the way of the next change.
    following = np.searchsorted(change, np.arange(n - 1))
    rising[:-1] = rising[change[following]]
    rising[-1] = True
    return rising


def _split(positions: np.ndarray, text: np.ndarray, parts: list[list[np.ndarray]]) -> None:
    """Append positions to the parts of their characters, in order."""
    if len(positions):
        order = np.argsort(text[positions], kind="stable")
        positions = positions[order]
        characters = text[positions]
        cuts = np.flatnonzero(characters[1:] != characters[:-1]) + 1
        for part, c in zip(np.split(positions, cuts), characters[np.concatenate([[0], cuts])].tolist()):
            parts[c].append(part)


def _induce(text: np.ndarray, rising: np.ndarray, minima: np.ndarray, alphabet: int) -> np.ndarray:
    """All suffixes in order, from the order of the local minima."""
    none = np.zeros(0, dtype=np.int64)

    def bucket(parts: list[np.ndarray], c: int, up: bool) -> np.ndarray:
        """The character's suffixes of one kind, with those that runs of the character add in turn."""
        found = [np.concatenate(parts)] if parts else []
        while found and len(found[-1]):
            before = found[-1] - 1
            before = before[before >= 0]
            found.append(before[(text[before] == c) & (rising[before] == up)])
        return np.concatenate(found) if found else none

    def induced(scanned: np.ndarray, c: int, up: bool) -> np.ndarray:
        before = scanned - 1
        before = before[before >= 0]
        return before[(rising[before] == up) & (text[before] != c)]

    low: list[list[np.ndarray]] = [[] for _ in range(alphabet)]
    _split(minima, text, low)
    falling_parts: list[list[np.ndarray]] = [[] for _ in range(alphabet)]
    falling = []
    for c in range(alphabet):
        falling.append(bucket(falling_parts[c], c, False))
        scanned = np.concatenate([falling[c], *low[c]])
        if len(scanned):
            _split(induced(scanned, c, False), text, falling_parts)
    rising_parts: list[list[np.ndarray]] = [[] for _ in range(alphabet)]
    rising_parts[text[-1]].append(np.array([len(text) - 1]))
    out = []
    for c in range(alphabet - 1, -1, -1):
        last_first = bucket(rising_parts[c], c, True)
        out += [last_first, falling[c][::-1]]
        scanned = np.concatenate(out[-2:])
        if len(scanned):
            _split(induced(scanned, c, True), text, rising_parts)
    return np.concatenate(out)[::-1]


def _order_by_doubling(names: np.ndarray) -> np.ndarray:
    """All suffixes of a string that ends with its only 0, comparing twice as many names in each pass."""
    n, length = len(names), 1
    while True:
        key = names * (n + 1)
        key[:n - length] += names[length:] + 1
        order = np.argsort(key)
        names = np.empty(n, dtype=np.int64)
        names[order] = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
        if names[order[-1]] == n - 1:
            return order
        length *= 2


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, at most ``most``."""
    length = np.zeros(len(a), dtype=np.int64)
    active = np.flatnonzero(most > 0)
    while len(active):
        same = text[a[active] + length[active]] == text[b[active] + length[active]]
        active = active[same]
        length[active] += 1
        active = active[length[active] < most[active]]
    return length


def suffix_array(text: np.ndarray, alphabet: int) -> np.ndarray:
    """Positions of all suffixes in order.

    ``text`` holds numbers below ``alphabet``, at most 65,536, and ends with its only
    0.  Suffixes are classified by whether the next one is larger.  The substrings
    between local minima are sorted by induction and named in order.  The suffixes of
    the string of names, a third as long, are sorted in turn; they give the order of
    the minima, from which the order of all suffixes is induced.
    """
    text = text.astype(np.uint16)
    if len(text) == 1:
        return np.zeros(1, dtype=np.int64)
    rising = _rising(text)
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    order = _induce(text, rising, minima, alphabet)
    is_minimum = np.zeros(len(text), dtype=bool)
    is_minimum[minima] = True
    order = order[is_minimum[order]]
    span = np.zeros(len(text), dtype=np.int64)
    span[minima] = np.diff(minima, append=len(text) - 1) + 1
    a, b = order[:-1], order[1:]
    most = np.where(span[a] == span[b], span[a], 0)
    new = np.concatenate([[True], (most == 0) | (common_prefixes(text, a, b, most) < most)])
    if not new.all():
        names = np.zeros(len(text), dtype=np.int64)
        names[order] = np.cumsum(new) - 1
        order = minima[_order_by_doubling(names[minima])]
    return _induce(text, rising, order, alphabet)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, least: int = 1) -> np.ndarray:
    """For each position, how much its suffix has in common with the one before it in order.

    Values below ``least`` may come out as 0.

    Where the characters before both suffixes agree, the value is one less than that
    of the position before, so only the others are compared.
    """
    before = np.full(len(text), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(len(text))
    has = before >= 0
    follows = has.copy()
    follows[1:] &= has[:-1] & (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    follows[0] = False
    start = np.flatnonzero(has & ~follows)
    # Values only fall from a start on, so one that is too small is of no use; most show in a few characters.
    last = len(text) - 1
    for place in {least - 1, least // 2, least // 4, least // 8}:
        start = start[text[np.minimum(start + place, last)] == text[np.minimum(before[start] + place, last)]]
    # The unique last character ends every comparison in time.
    length = np.zeros(len(text), dtype=np.int64)
    length[start] = common_prefixes(text, start, before[start], np.full(len(start), len(text)))
    reach = np.maximum.accumulate(np.where(follows, 0, length + at))
    return np.where(has, np.maximum(reach - at, 0), 0)
