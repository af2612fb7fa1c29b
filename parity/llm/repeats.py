"""Finding stretches of a text that repeat with a fixed period, and collapsing them.

A run is a stretch of words with smallest period ``q`` that cannot be extended. For every
period, pairs of words one period apart are taken on a grid whose steps grow with the
period, so some pair falls into every run; how far both sides of a pair agree, forwards
and backwards, gives the run's ends.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parity.llm.batches import in_slices

# Any difference of two positions modulo 13 is that of two of these residues.
MODULUS, COVER = 13, (0, 1, 3, 9)
GRID_POINTS = 2_000_000
RUNS = "array<struct<start:long,length:long,period:long>>"


def _few_equal(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many words agree from i and j on, up to ``most`` (below the modulus)."""
    equal, going = np.zeros(len(i), dtype=np.int64), np.ones(len(i), dtype=bool)
    for k in range(MODULUS):
        going = going & (k < most)
        going[going] = words[i[going] + k] == words[j[going] + k]
        equal += going
    return equal


class Agreement:
    """Answers how many words agree from two positions of one sequence on.

    Only suffixes at positions of the difference cover are sorted, by doubling the length
    that their ranks stand for. Any two positions reach such suffixes within a few words.
    """

    def __init__(self, words: np.ndarray) -> None:
        last = words.max(initial=0) + 1
        self.words = np.concatenate([words, np.arange(last, last + 3 * MODULUS)]).astype(np.int32)
        at = np.arange(len(words) + MODULUS)
        at = at[np.isin(at % MODULUS, COVER)]
        self.sample = np.full(len(self.words), len(at))
        self.sample[at] = np.arange(len(at))
        windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.words, MODULUS)[at])
        ranks = [np.unique(windows.view(f"V{4 * MODULUS}").ravel(), return_inverse=True)[1]]
        reach = MODULUS
        while ranks[-1].max() < len(at) - 1:
            ranks.append(np.unique(ranks[-1] * (len(at) + 1) + self._later(ranks[-1], at + reach), return_inverse=True)[1])
            reach *= 2
        self.rank = ranks[-1]
        order = at[np.argsort(self.rank)]
        i, j = order[:-1].copy(), order[1:].copy()
        for level in reversed(ranks[:-1]):
            reach //= 2
            same = self._later(level, i) == self._later(level, j)
            i[same] += reach
            j[same] += reach
        shared = i - order[:-1] + _few_equal(self.words, i, j, MODULUS)
        # Row k holds the least of 2**k neighbours each.
        self.least = [shared]
        while 2 ** len(self.least) <= len(shared):
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))
        self.shift = np.zeros(MODULUS, dtype=np.int64)
        for a in COVER:
            for b in COVER:
                self.shift[(a - b) % MODULUS] = a

    def _later(self, ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks, from 1, of the suffixes at these positions; 0 behind the end."""
        return np.append(ranks + 1, 0)[self.sample[np.minimum(at, len(self.sample) - 1)]]

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        ahead = (self.shift[(i - j) % MODULUS] - i) % MODULUS
        equal = _few_equal(self.words, i, j, ahead)
        open_ = np.flatnonzero(equal == ahead)
        a, b = (self.rank[self.sample[x[open_] + ahead[open_]]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        size = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(size):
            some = size == k
            equal[open_[some]] += np.minimum(self.least[k][low[some]], self.least[k][high[some] - 2**k])
        return equal


def _grid(starts: np.ndarray, lengths: np.ndarray, step: int):
    """Pairs (position, period) for all texts, in bounded pieces."""
    periods = lengths // 3
    text = np.repeat(np.arange(len(lengths)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    apart = np.maximum(period, step)
    points = (lengths[text] - period - 1) // apart + 1
    ends = np.cumsum(points)
    begin = 0
    while begin < len(text):
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] - points[begin] + GRID_POINTS, "right")))
        some = points[begin:end]
        number = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
        yield np.repeat(starts[text[begin:end]], some) + number * np.repeat(apart[begin:end], some), np.repeat(period[begin:end], some)
        begin = end


def runs_of(texts: list[np.ndarray], least_words: int = 24) -> list[np.ndarray]:
    """For each sequence of word numbers its runs as rows ``start, length, period``, by start, then period.

    A run has at least ``least_words`` words and three periods.
    """
    few = max(1, least_words // 3)
    lengths = np.array([len(x) if len(x) >= least_words else 0 for x in texts], dtype=np.int64)
    none = np.empty((0, 3), dtype=np.int64)
    if not lengths.any():
        return [none] * len(texts)
    starts = np.cumsum(lengths + 1) - lengths - 1
    # A number of its own behind each text keeps runs from crossing its end.
    own = -1 - np.arange(len(texts))
    words = np.concatenate([part for x, n, end in zip(texts, lengths, own) for part in (x[:n], [end])]).astype(np.int64)
    padded = np.append(words, np.full(few, own[-1] - 1))
    hits = []
    for i, period in _grid(starts, lengths, few):
        # In every run, some pair of the grid is followed by at least this many equal words.
        for k in range(few):
            same = padded[i + k] == padded[i + period + k]
            i, period = i[same], period[same]
        hits.append((i, period))
    if not sum(len(i) for i, _ in hits):
        return [none] * len(texts)
    # Only texts with such pairs need the sorted suffixes.
    text = [np.searchsorted(starts, i, "right") - 1 for i, _ in hits]
    kept = np.unique(np.concatenate(text))
    inside = np.isin(np.repeat(np.arange(len(texts)), lengths + 1), kept)
    moved = np.cumsum(inside) - 1
    words = np.unique(words[inside], return_inverse=True)[1]
    forwards, backwards = Agreement(words), Agreement(words[::-1])
    found = []
    for i, period in hits:
        i = moved[i]
        back = backwards(len(words) - i, len(words) - i - period)
        length = back + period + forwards(i, i + period)
        long = length >= np.maximum(least_words, 3 * period)
        found.append(np.unique(np.column_stack([i - back, length, period])[long], axis=0))
    rows = np.unique(np.concatenate(found), axis=0)
    # The same stretch also has the multiples of its smallest period.
    first = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]
    rows = rows[first]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    begins = moved[starts[kept]]
    which = np.searchsorted(begins, rows[:, 0], "right") - 1
    rows[:, 0] -= begins[which]
    out = [none] * len(texts)
    for k in np.unique(which):
        out[kept[k]] = rows[which == k]
    return out


def find_runs(docs: DataFrame, least_words: int = 24, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with each whole text's periodic runs, and the text without their repeats.

    Words are what ASCII blanks separate, numbered from 0. A word is left out of
    ``collapsed`` if any run holds it after that run's first period; the others are
    joined by one space. A null or empty text has no runs and collapses to an empty one.
    Existing columns of the two names are replaced.
    """
    docs = docs.drop(runs, collapsed)
    at = docs.columns.index(text)
    row = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        split = [(x or "").encode().split() for x in batch.column(at).to_pylist()]
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        found = runs_of([np.fromiter(map(numbers.__getitem__, x), np.int64, len(x)) for x in split], least_words)
        left = []
        for words, rows in zip(split, found):
            if len(rows):
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, rows[:, 0] + rows[:, 2], 1)
                np.add.at(change, rows[:, 0] + rows[:, 1], -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            left.append(b" ".join(words).decode())
        every = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
        items = pa.StructArray.from_arrays([pa.array(c) for c in every.T], fields=list(row))
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        return pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, items), pa.array(left, pa.string())],
                                          [*batch.schema.names, runs, collapsed])

    return docs.mapInArrow(in_slices(work), docs.selectExpr("*", f"cast(null as {RUNS}) as `{runs}`", f"'' as `{collapsed}`").schema)
