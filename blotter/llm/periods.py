"""Stretches of text that repeat with a short period: the same words over and over.

A run is a longest stretch in which words one period apart are equal, at least
four periods and six words long. Runs are found by internal pattern matching.
Word sequences are cut into dyadic blocks of 4, 8, 16, ... words, every half
block. If a block lies in a run with a period below its length, its next
occurrence is exactly one period further on. That occurrence is looked up in the
neighbouring window by a range successor query: the block's occurrences are one
stretch of the suffix array, over which a wavelet tree stands. Blocks that go on
from each other with the same difference form one progression, and its difference
is the candidate period; comparing words then gives the run's exact ends.

All documents of a batch are searched together, as one sequence with a different
end mark after each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.words import Words, gather, slices

#: A run has at least this many periods and this many words.
MIN_PERIODS, MIN_WORDS = 4, 6


class WaveletTree:
    """Range successor queries over an array of non-negative integers.

    One level per bit, from the highest; each level keeps how many zero bits come
    before every place, and the next level holds the numbers with a zero bit first.
    """

    def __init__(self, values: np.ndarray):
        self.bits = max(int(values.max(initial=0)).bit_length(), 1)
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]).astype(np.int32))
            values = np.concatenate([values[~one], values[one]])

    def _count_below(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the values in [left, right) are below ``limit``."""
        count = np.zeros(len(left), np.int64)
        for level, zeros in enumerate(self.zeros):
            one = (limit >> (self.bits - 1 - level) & 1).astype(bool)
            a, b = zeros[left], zeros[right]
            count += np.where(one, b - a, 0)
            left = np.where(one, zeros[-1] + left - a, a)
            right = np.where(one, zeros[-1] + right - b, b)
        return count

    def successor(self, left: np.ndarray, right: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value in [left, right) that is at least ``least``; -1 if none."""
        over = least >> self.bits > 0
        rank = self._count_below(left, right, np.where(over, 0, least))
        found = ~over & (rank < right - left)
        left, right, rank = left[found], right[found], rank[found]
        value = np.zeros(len(rank), np.int64)
        for level, zeros in enumerate(self.zeros):
            a, b = zeros[left], zeros[right]
            one = rank >= b - a
            value = value << 1 | one
            rank = np.where(one, rank - (b - a), rank)
            left = np.where(one, zeros[-1] + left - a, a)
            right = np.where(one, zeros[-1] + right - b, b)
        result = np.full(len(least), -1, np.int64)
        result[found] = value
        return result


def _regroup(order: np.ndarray, rank: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the listed suffixes within their groups by ``key``.

    ``rank`` is where a suffix's group begins in the suffix array. Returns the
    new order and, in that order, where the new, smaller groups begin.
    """
    if not len(order):
        return order, rank
    by = np.lexsort((key, rank))
    order, rank, key = order[by], rank[by], key[by]
    new_group = np.r_[True, rank[1:] != rank[:-1]]
    new_key = new_group | np.r_[True, key[1:] != key[:-1]]
    at = np.arange(len(order))
    begin = np.maximum.accumulate(np.where(new_group, at, 0))
    return order, rank + np.maximum.accumulate(np.where(new_key, at, 0)) - begin


def _candidates(symbols: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions and differences of blocks whose next occurrence is less than a block away.

    The suffix array is sorted by doubling. Suffixes whose first ``size`` words
    occur only once are settled and leave; the others in a group of equal ones
    are the occurrences that a block of this size has.
    """
    n = len(symbols)
    rank = np.full(n + 1, -1, np.int64)
    suffixes = np.zeros(n, np.int64)
    asked = np.zeros(n, bool)
    place = np.arange(n)
    order, begin = _regroup(place, np.zeros(n, np.int64), symbols)
    size, queries = 1, []
    while len(order):
        rank[order] = begin
        suffixes[place] = order
        length = np.diff(np.flatnonzero(np.r_[True, begin[1:] != begin[:-1], True]))
        length = np.repeat(length, length)
        shared = length > 1
        order, begin, length, place = order[shared], begin[shared], length[shared], place[shared]
        if size >= 4:
            if size == 4:
                asked[place] = True
            block = order % (size // 2) == 0
            queries.append((size, order[block], begin[block], length[block]))
        order, begin = _regroup(order, begin, rank[order + size])
        size *= 2
    # the tree holds only suffixes that share their first four words with another
    dense = np.concatenate([[0], np.cumsum(asked)])
    tree = WaveletTree(suffixes[asked])
    found = []
    for size, at, begin, length in queries:
        left = dense[begin]
        following = tree.successor(left, left + length, at + 1)
        period = following - at
        # smaller periods belong to smaller blocks
        good = (following >= 0) & (period < size) & ((period >= size // 2) | (size == 4))
        at, period = at[good], period[good]
        by = np.argsort(at)
        at, period = at[by], period[by]
        goes_on = np.zeros(len(at), bool)
        goes_on[1:] = (np.diff(at) == size // 2) & (np.diff(period) == 0)
        found.append((at[~goes_on], period[~goes_on]))
    return found


def _equal_until(symbols: np.ndarray, at: int, period: int, step: int) -> int:
    """From ``at`` on (or back, for step -1), how many words equal those one period later."""
    count, width = 0, 64
    while True:
        a = at + step * count
        if step > 0:
            x, y = symbols[a : a + width], symbols[a + period : a + period + width]
            x = x[: len(y)]
        else:
            low = max(a - width + 1, 0)
            x, y = symbols[low : a + 1][::-1], symbols[low + period : a + 1 + period][::-1]
        other = np.flatnonzero(x != y)
        if len(other):
            return count + int(other[0])
        count += len(x)
        if len(x) < width:
            return count
        width *= 2


def find_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of integers, by start, then period.

    The last integer must occur nowhere else.
    """
    runs = set()
    for at, period in _candidates(symbols):
        reached: dict[int, int] = {}
        for p, q in zip(at.tolist(), period.tolist()):
            if reached.get(q, -1) >= p:
                continue  # in the run just found
            after = _equal_until(symbols, p, q, 1)
            before = _equal_until(symbols, p - 1, q, -1) if p else 0
            reached[q] = p + after
            length = before + after + q
            if length >= max(MIN_WORDS, MIN_PERIODS * q):
                runs.add((p - before, length, q))
    return sorted(runs)


class _Runs:
    """The runs of every text of an Arrow column, and the words that repeat an earlier period."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts)
        _, names = np.unique(words.fingerprints(), return_inverse=True)
        # each text is followed by a mark that occurs nowhere else
        rows = len(texts)
        symbols = np.empty(len(words) + rows, np.int64)
        row = np.repeat(np.arange(rows), words.counts())
        symbols[np.arange(len(words)) + row] = names
        ends = words.first[1:] + np.arange(rows)
        symbols[ends] = len(words) + np.arange(rows)
        self.of_row: list[list[tuple[int, int, int]]] = [[] for _ in range(rows)]
        self.repeated = np.zeros(len(words), bool)
        for start, length, period in find_runs(symbols):
            r = int(np.searchsorted(ends, start))
            first = int(words.first[r])
            start -= r
            self.of_row[r].append((start - first, length, period))
            self.repeated[start + period : start + length] = True


def document_runs(documents: DataFrame) -> DataFrame:
    """doc_id and runs, a list of (start, length, period) counted in words from 0.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    characters other than ASCII white space. NULL and empty texts have no runs;
    repeated rows stay; an empty table gives an empty result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in slices(batches, "text"):
            runs = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in _Runs(batch.column(1)).of_row]
            yield pa.record_batch([batch.column(0), pa.array(runs, kind)], names=["doc_id", "runs"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>"
    return documents.select("doc_id", "text").mapInArrow(find, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: its runs in short, and digests of the runs and of the text without repeats.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (1000 times
    length by period, rounded down) of the run with most periods, NULL if there is
    none; runs_sha256 over every run's ``start,length,period`` line;
    collapsed_sha256 over the words, joined by spaces, after each run is cut to its
    first period. Input as for :func:`document_runs`.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _Runs(batch.column(1))
            words, kept = found.words, np.flatnonzero(~found.repeated)
            # each kept word with one byte more, which becomes the space
            length = words.end[kept] - words.start[kept] + 1
            data = np.append(words.data, np.uint8(0x20))[gather(words.start[kept], length)]
            ends = np.cumsum(length)
            data[ends - 1] = 0x20
            cut = np.concatenate([[0], ends])[np.searchsorted(kept, words.first)].tolist()
            raw = memoryview(data.tobytes())
            rows = []
            for runs, a, b in zip(found.of_row, cut, cut[1:]):
                best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
                listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
                rows.append(
                    (
                        len(runs),
                        *best,
                        1000 * best[1] // best[2] if runs else None,
                        hashlib.sha256(listed.encode()).hexdigest(),
                        hashlib.sha256(raw[a : max(a, b - 1)]).hexdigest(),
                    )
                )
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                names=["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, n_runs long, start long, length long, period long, exponent_milli long,"
        " runs_sha256 string, collapsed_sha256 string"
    )
    return documents.select("doc_id", "text").mapInArrow(report, schema)
