"""Words of whole text columns as 64-bit hashes, computed over Arrow buffers without a loop per word.

A word's hash is a polynomial over its bytes modulo 2**64, read off one running sum per slice of texts.
Two different words of a corpus with ten million distinct words share a hash with a chance of about 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_table(kept) -> np.ndarray:
    return np.array([kept(b) for b in range(256)])


#: Bytes of words: anything but ASCII white space.
SPACED = _byte_table(lambda b: b != 32 and not 9 <= b <= 13)
#: Bytes of words: ASCII letters and digits, and everything beyond ASCII.
ALNUM = _byte_table(lambda b: b >= 128 or chr(b).isalnum())

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
_VALUE = mix((np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)))[_LOWER]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... for n places at least, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


class Words(NamedTuple):
    """Words of some texts: ``first[i]:first[i + 1]`` are those of text i, ``start`` and ``end`` their bytes."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    running: np.ndarray

    def heads(self, n: int) -> np.ndarray:
        """Hashes of the words cut to their first n bytes."""
        end = np.minimum(self.start + n, self.end)
        return mix((self.running[end] - self.running[self.start]) * _power(_INVERSE, len(self.data) + 1)[self.start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins in it, with the end last. NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8)[offsets[0]:offsets[-1]] if whole and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes of text, or one longer text."""
    if not batch.num_rows:
        return
    offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def hashed_words(texts: pa.Array, kept: np.ndarray = SPACED) -> Words:
    """Split texts into maximal runs of ``kept`` bytes and hash each run with A-Z in lower case."""
    data, offsets = text_bytes(texts)
    inside = kept[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * _power(_BASE, len(data) + 1)[:len(data)], out=running[1:])
    hashes = mix((running[end] - running[start]) * _power(_INVERSE, len(data) + 1)[start])
    return Words(hashes, np.searchsorted(start, offsets), start, end, data, offsets, running)


class Lookup:
    """Places of 64-bit keys in a list of distinct ones, found by the keys' first bits."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        bits = len(keys).bit_length() + 2
        self.shift = np.uint64(64 - bits)
        self.keys = np.append(keys[self.order], np.uint64(0))
        self.start = np.append(np.searchsorted(keys[self.order], np.arange(1 << bits, dtype=np.uint64) << self.shift), len(keys))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        out = np.full(len(keys), -1)
        cell = keys >> self.shift
        at, end = self.start[cell], self.start[cell + np.uint64(1)]
        left = np.flatnonzero(at < end)
        at, end = at[left], end[left]
        while len(left):
            hit = self.keys[at] == keys[left]
            out[left[hit]] = self.order[at[hit]]
            more = ~hit & (at + 1 < end)
            left, at, end = left[more], at[more] + 1, end[more]
        return out


def groups(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Rows of equal ``key`` as one table each, from batches in which such rows follow each other."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k) for k in key]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            values = c.to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
        now = tuple(c[0].as_py() for c in columns)
        if held and now != last:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-2]))
        last = tuple(c[-1].as_py() for c in columns)
    if held:
        yield pa.Table.from_batches(held)
