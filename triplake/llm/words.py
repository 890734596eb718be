"""Hashes of the words of many texts at once, for use inside Arrow functions.

A text is handled as its UTF-8 bytes.  Every word gets a 64-bit hash of its
bytes (A-Z taken as a-z); runs of words are hashed from the word hashes.  The
work is a handful of numpy passes over about a megabyte of text at a time, so
memory follows the longest text, not the size of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def _byte_class(separators: bytes) -> np.ndarray:
    """Which of the 256 byte values belong to words."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


# Words between white space: space and the control characters 9 to 13.
SPACED = _byte_class(bytes([0x20, *range(0x09, 0x0E)]))
# Runs of ASCII letters and digits and of anything beyond ASCII.
ALPHANUMERIC = _byte_class(
    bytes(b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha()))
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result (one to one)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


# What a byte adds to a hash: as it is, or with A-Z taken as a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED = EXACT.copy()
FOLDED[ord("A") : ord("Z") + 1] = EXACT[ord("a") : ord("z") + 1]

_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n, kept between calls."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, WINDOW_BYTES + WINDOW_BYTES // 8)
        for name, step in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, step, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]]
    return buffer, starts - starts[0]


def hash_words(
    data: np.ndarray, starts: np.ndarray, inside: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and where the words of each text begin.

    ``starts`` has one more entry than there are texts; so has the result.
    """
    hashes: list[np.ndarray] = []
    places: list[np.ndarray] = []
    for low, high in windows(data, starts, inside):
        begin, end = word_spans(data, starts, inside, low, high)
        if len(begin):
            hashes.append(hash_spans(data[low:high], begin, end, FOLDED))
            places.append(begin + low)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), starts)


def word_spans(
    data: np.ndarray, starts: np.ndarray, inside: np.ndarray, low: int, high: int
) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every word in data[low:high], counted from ``low``."""
    word = inside[data[low:high]]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    a, b = np.searchsorted(starts, (low, high))
    cuts = starts[a:b] - low
    first[cuts] = word[cuts]
    cuts = cuts[cuts > 0] - 1
    last[cuts] = word[cuts]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(
    part: np.ndarray, begin: np.ndarray, end: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """The hash of each stretch part[begin:end]."""
    up, down = powers(len(part))
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(values[part] * up[: len(part)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def windows(
    data: np.ndarray, starts: np.ndarray, inside: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Stretches of about WINDOW_BYTES that end where no word goes on."""
    low = 0
    while low < len(data):
        high = min(low + WINDOW_BYTES, len(data))
        while high < len(data):
            step = data[high : high + WINDOW_BYTES]
            gaps = np.flatnonzero(~inside[step])
            text_end = starts[np.searchsorted(starts, high)]
            gap = high + int(gaps[0]) if len(gaps) else high + len(step)
            stop = min(gap, int(text_end))
            done = len(gaps) or text_end <= high + len(step)
            high = stop
            if done:
                break
        yield low, high
        low = high


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + hashes[i : i + count]
    return mix(total)


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """Distinct runs of a text's words, sorted; a shorter text is one run."""
    if len(hashes) == 0:
        return hashes
    found = np.sort(runs(hashes, min(length, len(hashes))))
    return found[np.append(True, found[1:] != found[:-1])]


class WordMemory:
    """What a function returned for each distinct word, by the word's hash.

    Natural text repeats its words, so slow work per word (a tokenizer, a
    pattern) is done once for each distinct one.  ``compute`` takes a list of
    byte strings and returns one array of numbers for each.  At ``limit`` words,
    or four times as many numbers, the memory starts afresh, which bounds it and
    changes no result.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], limit: int = 2_000_000):
        self._compute = compute
        self._limit = limit
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._slots = np.zeros(0, np.int64)
        self._bounds = np.zeros(1, np.int64)
        self._values = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        results = self._compute(words)
        sizes = np.fromiter(map(len, results), np.int64, len(results))
        values = np.fromiter(chain.from_iterable(results), np.uint32, int(sizes.sum()))
        place = np.searchsorted(self._keys, keys)
        slots = np.arange(len(keys)) + len(self._keys)
        self._keys = np.insert(self._keys, place, keys)
        self._slots = np.insert(self._slots, place, slots)
        self._bounds = np.append(self._bounds, self._bounds[-1] + np.cumsum(sizes))
        self._values = np.append(self._values, values)

    def _find(self, part: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The slot of each stretch part[begin:end]."""
        keys, first, back = np.unique(
            hash_spans(part, begin, end, EXACT), return_index=True, return_inverse=True
        )
        if len(self._keys) + len(keys) > self._limit or len(self._values) > 4 * self._limit:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        if not known.all():
            new = first[~known]
            raw = part.tobytes()
            self._learn(
                keys[~known], [raw[a:b] for a, b in zip(begin[new], end[new], strict=True)]
            )
            at = np.searchsorted(self._keys, keys)
        return self._slots[at][back]

    def sizes(self, part: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many numbers each stretch has."""
        slots = self._find(part, begin, end)
        return self._bounds[slots + 1] - self._bounds[slots]

    def values(
        self, part: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all stretches, one after the other, and how many each has."""
        slots = self._find(part, begin, end)
        low = self._bounds[slots]
        sizes = self._bounds[slots + 1] - low
        shift = np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        return self._values[np.arange(len(shift)) + shift], sizes
