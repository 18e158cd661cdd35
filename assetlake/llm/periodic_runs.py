"""Runs of words that repeat with a fixed period, and texts without them.

Broken crawls and looping generators leave passages such as one sentence a
hundred times over.  A run is a stretch of words in which words a period apart
are equal, as long as possible, and several periods long.

A run of three periods or more holds two neighbouring points of the grid
0, p, 2p, ... for its period p, so it is enough to ask, for every period, how
far the words from each grid point on equal those a period later.  All grids
together have n log n points.  Each such question (a longest common extension)
takes constant time, on suffixes sorted by a difference cover: of every
``MODULUS`` positions only those in ``COVER`` are sorted, and from any two
positions the same small number of steps leads to two sorted ones.  So a few
words are compared, then the least common prefix between the two ranks is
looked up.

Texts are taken together up to ``CHUNK`` words; a separate mark after each
keeps runs within their text.

Defined results: NULL and empty texts have no runs and an empty collapsed text;
repeated rows have equal results; an empty table gives an empty result; other
columns stay, and one named like the result is replaced.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every remainder is a difference of two of these, modulo MODULUS.
MODULUS, COVER = 13, (0, 1, 3, 9)
#: Words whose suffixes are sorted together; longer texts are taken alone.
CHUNK = 50_000
#: Grid points looked at together.
POINTS = 100_000

_slot = np.full(MODULUS, -1)
_slot[list(COVER)] = range(len(COVER))
#: Steps from two positions, by their remainders, to the next two in the cover.
_STEPS = np.array(
    [[next(d for d in range(MODULUS) if _slot[(a + d) % MODULUS] >= 0 <= _slot[(b + d) % MODULUS]) for b in range(MODULUS)] for a in range(MODULUS)]
)


class CommonExtension:
    """How many words are equal from two positions on, for arrays of positions.

    ``codes`` are numbered words, none of them negative.  Its last one must
    occur nowhere else.
    """

    def __init__(self, codes: np.ndarray):
        size = -(-len(codes) // MODULUS) * MODULUS + 2 * MODULUS
        self.codes = np.concatenate([codes, -np.arange(1, size - len(codes) + 1)]).astype(np.int32)
        places = (np.arange(0, size - MODULUS, MODULUS)[:, None] + np.array(COVER)).ravel()
        ranks = [self._first_ranks(places)]
        while ranks[-1].max() < len(places) - 1:
            step = len(COVER) << len(ranks) - 1
            later = np.append(ranks[-1][step:] + 1, np.zeros(min(step, len(places)), np.int64))
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + later, return_inverse=True)[1])
        self.rank = ranks.pop()
        order = np.argsort(self.rank)
        self.least = [self._shared(order[:-1], order[1:], ranks, places)]
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _first_ranks(self, places: np.ndarray) -> np.ndarray:
        """Ranks of the first MODULUS words; any order of words will do."""
        rows = np.lib.stride_tricks.sliding_window_view(self.codes, MODULUS)[places]
        return np.unique(np.ascontiguousarray(rows).view(f"V{4 * MODULUS}").ravel(), return_inverse=True)[1].astype(np.int64)

    def _shared(self, a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """Common words of neighbours in the sorted order, longest steps first."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            held = ranks[level]
            same = held[np.minimum(a, len(held) - 1)] == held[np.minimum(b, len(held) - 1)]
            same &= (a < len(held)) & (b < len(held))
            total += same * (MODULUS << level)
            a, b = a + same * (len(COVER) << level), b + same * (len(COVER) << level)
        first, second = (places[np.minimum(x, len(places) - 1)] for x in (a, b))
        going = np.ones(len(a), bool)
        for t in range(MODULUS):
            going &= self.codes[first + t] == self.codes[second + t]
            total += going
        return total.astype(np.int32)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        steps = _STEPS[i % MODULUS, j % MODULUS]
        found, going = steps.copy(), np.ones(len(i), bool)
        for t in range(steps.max(initial=0)):
            differ = going & (t < steps) & (self.codes[i + t] != self.codes[j + t])
            found[differ] = t
            going &= ~differ
        a, b = (i + steps)[going], (j + steps)[going]
        a, b = (self.rank[x // MODULUS * len(COVER) + _slot[x % MODULUS]] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        shared = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            shared[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        found[going] += shared
        return found


def grid_points(sizes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods at which a run of three periods can be met, in
    texts with ``sizes`` words from ``starts`` on."""
    periods = sizes // 3
    period = np.arange(periods.sum()) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    start, size = np.repeat(starts, periods), np.repeat(sizes, periods)
    counts = (size - 1) // period - 1
    ends = np.cumsum(counts)
    at = 0
    while at < len(counts):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + POINTS, "right")))
        many = counts[at:until]
        step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        p = np.repeat(period[at:until], many)
        yield np.repeat(start[at:until], many) + step * p, p
        at = until


def runs_of(codes: np.ndarray, sizes: np.ndarray, least_words: int, least_times: int) -> np.ndarray:
    """Rows of (start, end, period), in order, of every run in texts that lie
    one after another in ``codes``, each followed by a mark of its own."""
    starts = np.cumsum(sizes + 1) - sizes - 1
    places, periods = [], []
    for i, p in grid_points(np.where(sizes >= least_words, sizes, 0), starts):
        # A run that is met first at i goes on for more than a period after i + p.
        at = np.flatnonzero(codes[i] == codes[i + p])
        at = at[(codes[i[at] + 1] == codes[i[at] + p[at] + 1]) & (codes[i[at] + p[at]] == codes[i[at] + 2 * p[at]])]
        places.append(i[at])
        periods.append(p[at])
    i, p = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (places, periods))
    if not len(i):
        return np.empty((0, 3), np.int64)
    # Only the texts in which something was met need sorted suffixes.
    text = np.searchsorted(starts, i, "right") - 1
    met = np.unique(text)
    new_starts = np.zeros(len(sizes), np.int64)
    new_starts[met] = np.cumsum(sizes[met] + 1) - sizes[met] - 1
    held = np.repeat(np.isin(np.arange(len(sizes)), met), sizes + 1)
    extension, shift = CommonExtension(codes[held]), starts - new_starts

    found = []
    for at in range(0, len(i), POINTS):
        q, number = p[at : at + POINTS], text[at : at + POINTS]
        place = i[at : at + POINTS] - shift[number]
        equal = extension(place, place + q)
        far = equal > q
        place, q, number, equal = place[far], q[far], number[far], equal[far]
        first = place - q < new_starts[number]
        inner = ~first
        first[inner] = extension(place[inner] - q[inner], place[inner]) < q[inner]
        place, q, number, equal = place[first], q[first], number[first], equal[first]
        low, high = np.maximum(place - q + 1, new_starts[number]), place.copy()
        while (low < high).any():
            middle = (low + high) // 2
            reaches = extension(middle, middle + q) >= place - middle
            high, low = np.where(reaches, middle, high), np.where(reaches, low, middle + 1)
        end = place + q + equal
        long = end - low >= np.maximum(least_words, least_times * q)
        found.append(np.stack([low + shift[number], end + shift[number], q], axis=1)[long])
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    # A multiple of a period gives the same stretch again.
    shortest = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]
    rows = rows[shortest]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words outside of runs and each run's first period."""
    if runs:
        gone = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            gone[start + period] += 1
            gone[start + length] -= 1
        words = [w for w, over in zip(words, np.cumsum(gone).tolist()) if not over]
    return b" ".join(words).decode()


def _chunks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if held and size + len(words) > CHUNK:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def collapse_runs(
    docs: DataFrame, text_col: str = "text", result_col: str = "periodic", least_words: int = 24, least_times: int = 3
) -> DataFrame:
    """Add ``result_col`` to ``docs``: every run of the text's words in order
    (``runs``: start, length and shortest period in words), and the text
    without their repetitions, words joined by single spaces (``collapsed``).

    A run has ``least_words`` words or more and ``least_times`` periods or
    more.  Words are what stands between ASCII white space.
    """
    if least_times < 3 or least_words < 3:
        raise ValueError("only runs of at least three words and three periods are searched")

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for chunk in _chunks(texts):
            numbers: dict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in chunk]
            marks = [np.array([len(numbers) + k]) for k in range(len(chunk))]
            codes = np.concatenate([part for pair in zip(coded, marks) for part in pair])
            sizes = np.array([len(c) for c in coded])
            starts = np.cumsum(sizes + 1) - sizes - 1
            runs = [[] for _ in chunk]
            for start, end, period in runs_of(codes, sizes, least_words, least_times).tolist():
                number = int(np.searchsorted(starts, start, "right")) - 1
                runs[number].append((start - int(starts[number]), end - start, period))
            rows.extend(([dict(zip(("start", "length", "period"), r)) for r in own], _collapsed(words, own)) for own, words in zip(runs, chunk))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn(result_col, found(F.col(text_col)))
