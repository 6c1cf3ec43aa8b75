"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

The Python steps of this package read Arrow batches. They look at all texts of
a batch together: a word is a pair of byte positions in the shared buffer, and
a word's value is a 64-bit hash. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Texts are worked on in runs of about so many bytes, which bounds a worker's memory.
RUN_BYTES = 2 << 20

IN_WORD = np.ones(256, bool)
IN_WORD[list(WHITE_SPACE)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def runs(texts: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts; null texts are empty.

    A text longer than ``run_bytes`` is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the words: maximal runs of bytes that ``in_word`` marks.

    ``breaks`` marks further positions at which a word ends and the next begins.
    """
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if breaks is not None:
        edge[breaks] = True
    joined = inside[1:] & inside[:-1] & ~edge[1:-1]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~joined
    ends[:-1] &= ~joined
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


#: Powers of an odd number modulo 2**64 and of its inverse: the first ``POWERS`` ones, and every ``POWERS``-th.
POWERS = 1 << 16


@lru_cache(maxsize=2)
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(POWERS - 1, x, np.uint64))) for x in (base, pow(base, POWERS, 1 << 64)))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, wherever in ``data`` it lies."""
    sums = np.zeros(len(data) + 1, np.uint64)
    near, far = _powers(int(_STEP))
    for i in range(0, len(data), POWERS):
        part = data[i : i + POWERS]
        np.multiply(_BYTE_VALUE[part], near[: len(part)] * far[i // POWERS], out=sums[i + 1 : i + 1 + len(part)])
    np.cumsum(sums, out=sums)
    near, far = _powers(pow(int(_STEP), -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * near[starts % POWERS] * far[starts // POWERS] + (ends - starts).astype(np.uint64))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; all others stay."""
    return data | (((data >= 65) & (data <= 90)).view(np.uint8) << 5)


class WordTable:
    """Turns words into lists of numbers, asking ``convert`` for each distinct word once.

    ``convert`` takes a list of words as bytes and returns one array of numbers for
    each. The table starts anew when it holds ``limit`` words, which bounds its memory.
    """

    def __init__(self, convert, limit: int = 2_000_000) -> None:
        self.convert, self.limit, self.age = convert, limit, 0
        self._clear()

    def _clear(self) -> None:
        self.age += 1
        self.keys, self.of_key = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # all words, by hash
        self.near_keys, self.of_near = np.zeros(1 << 20, np.uint64), np.zeros(1 << 20, np.int32)  # one word for each low part of a hash
        self.starts, self.pool = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        found, first, of = np.unique(wanted, return_index=True, return_inverse=True)
        if len(self.keys) + len(found) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, found)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != found) if len(self.keys) else np.arange(len(found))
        if len(new):
            numbers = self.convert([data[a:b].tobytes() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
            added = np.arange(len(self.keys), len(self.keys) + len(new), dtype=np.int32)
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.fromiter(map(len, numbers), np.int64, len(new))))
            self.pool = np.concatenate([self.pool, *numbers], dtype=np.int32)
            self.keys, self.of_key = np.insert(self.keys, at[new], found[new]), np.insert(self.of_key, at[new], added)
            at = np.searchsorted(self.keys, found)
        return self.of_key[at][of]

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words' numbers in one array, and how many each word has."""
        wanted = hashes(data, starts, ends)
        slots = (wanted & np.uint64(len(self.near_keys) - 1)).astype(np.int64)
        at, far = self.of_near[slots], np.flatnonzero(self.near_keys[slots] != wanted)
        if len(far):
            age = self.age
            found = self._look_up(data, starts[far], ends[far], wanted[far])
            if self.age > age and len(far) < len(wanted):  # it started anew, so places found before no longer hold
                return self(data, starts, ends)
            at[far] = found
            self.near_keys[slots[far]], self.of_near[slots[far]] = wanted[far], found
        sizes = self.starts[at + 1] - self.starts[at]
        places = np.arange(int(sizes.sum())) + np.repeat(self.starts[at] - (np.cumsum(sizes) - sizes), sizes)
        return self.pool[places], sizes
