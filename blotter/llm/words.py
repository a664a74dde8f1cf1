"""Words and word-sequence fingerprints of whole Arrow text columns, as numpy arrays.

A text column arrives in a task as one byte buffer with offsets. The functions
here find and fingerprint all its words at once, so the cost per word is a few
nanoseconds and no Python string is made. Fingerprints are 64 bits wide and the
same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Text bytes handled at once; a longer single text is handled alone.
SLICE_BYTES = 4 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_PLACE_VALUE = _rng.integers(1, 2**63, 1 << 12, dtype=np.uint64) * U64(2) + U64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (every output bit depends on all input bits)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    x ^= x >> U64(33)
    return x


def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of the ordered pairs (a, b)."""
    return mix(a * U64(0x9E3779B97F4A7C15) + (b ^ (b >> U64(29))) * U64(0xD6E8FEB86659FD93))


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches holding at most SLICE_BYTES of text (or one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


class Words:
    """All words of a text column: runs of bytes other than ASCII white space,
    or other than those that ``between`` marks.

    ``start`` and ``end`` are byte positions in ``data``; the words of row ``r``
    are ``first[r]`` to ``first[r + 1]``. NULL texts have no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        texts = pa.concat_arrays([texts]) if texts.offset else texts
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        if lower:
            self.data = _LOWER[self.data]
        self.offsets = offsets - offsets[0]
        solid = ~between[self.data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins[inner] = solid[inner]
        ends[inner - 1] = solid[inner - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def fingerprints(self) -> np.ndarray:
        """One value per word, equal for equal words."""
        if not len(self):
            return np.zeros(0, U64)
        length = self.end - self.start
        total = int(length.sum())
        begin = np.cumsum(length) - length
        inside = np.arange(total) - np.repeat(begin, length)
        values = _BYTE_VALUE[self.data[inside + np.repeat(self.start, length)]]
        values *= _PLACE_VALUE[inside & (len(_PLACE_VALUE) - 1)] + (inside >> 12).astype(U64)
        return mix(np.add.reduceat(values, begin) + length.astype(U64))


def runs(values: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of all runs of n consecutive values, in order.

    Built by doubling: a run of n is a run of the largest power of two below n
    joined with the run of the same length that ends where it ends.
    """
    if len(values) < n:
        return np.zeros(0, U64)
    size = 1
    while size * 2 <= n:
        values = join(values[:-size], values[size:])
        size *= 2
    if size < n:
        values = join(values[: len(values) - (n - size)], values[n - size :])
    return values


def within_rows(first: np.ndarray, n: int) -> np.ndarray:
    """Which runs of n words lie in one row, given the rows' first words."""
    inside = np.ones(max(int(first[-1]) - n + 1, 0), bool)
    for back in range(1, n):
        at = first[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


def distinct(lists: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct strings of a list column, which of them each entry is, and
    where each row's entries start (with the end of the last)."""
    offsets = lists.offsets.to_numpy()
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), offsets - offsets[0]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of several stretches, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets; 0 where there are none."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]
