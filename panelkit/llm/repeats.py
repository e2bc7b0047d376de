"""Stretches of a text that repeat the same words over and over, found on a grammar of the text.

Re-Pair replaces frequent pairs of neighbouring symbols by new symbols until every
text is a single one.  A repeating stretch lies across the middle of some
symbol's text.  So each symbol is searched around its middle once, however often
it occurs; what is found is carried over to all its places, and pieces of longer
stretches are dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.llm.text import by_bytes, scramble

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
BYTES_AT_ONCE = 1_500_000
CELLS_AT_ONCE = 1 << 20
SCHEMA = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


@dataclass
class Symbols:
    """Where the symbols of a grammar occur: first word, first word of the second half, and end of each place."""

    name: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def re_pair(words: np.ndarray, lengths: np.ndarray) -> Symbols:
    """Every place of every symbol of at least ``LEAST_WORDS`` words.

    ``words`` holds small numbers, all texts end to end.  Each round replaces,
    all at once, the pairs that are more frequent than those they overlap with.
    """
    lengths = lengths[lengths > 0]
    symbol, start = words.astype(np.uint64), np.arange(len(words))
    end = start + 1
    last = np.zeros(len(words), bool)
    last[np.cumsum(lengths) - 1] = True
    named, places = int(words.max(initial=0)) + 1, []
    while len(symbol) > len(lengths):
        inside = np.flatnonzero(~last)
        pairs, number, often = np.unique(symbol[inside] << np.uint64(32) | symbol[inside + 1], return_inverse=True, return_counts=True)
        rank = np.zeros(len(symbol) + 2, np.uint64)  # frequency, then a hash; 0 at the end of a text
        rank[inside + 1] = (often.astype(np.uint64) << np.uint64(40) | scramble(pairs) >> np.uint64(24))[number]
        here, place = rank[1:-1], np.arange(len(symbol))
        # In a row of equal pairs (a a a a) every other one is taken.
        opens = np.maximum.accumulate(np.where(here != rank[:-2], place, 0))
        taken = ~last & (here >= rank[:-2]) & (here >= rank[2:]) & ((place - opens) % 2 == 0)
        first = np.flatnonzero(taken)
        symbol[first] = named + number[taken[inside]]
        named += len(pairs)
        middle = start[first + 1]
        end[first], last[first] = end[first + 1], last[first + 1]
        long = end[first] - start[first] >= LEAST_WORDS
        places.append((symbol[first][long], start[first][long], middle[long], end[first][long]))
        stay = np.ones(len(symbol), bool)
        stay[first + 1] = False
        symbol, start, end, last = symbol[stay], start[stay], end[stay], last[stay]
    return Symbols(*(np.concatenate(x) for x in zip(*places, strict=True))) if places else Symbols(*np.zeros((4, 0), np.int64))


class Stretches:
    """Compares stretches of words by the hashes of 1, 2, 4, ... words from each position."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.hashes = [scramble(words.astype(np.uint64) + np.uint64(1))]
        while 1 << len(self.hashes) <= longest:
            half, size = self.hashes[-1], 1 << len(self.hashes) - 1
            joined = half.copy()  # entries near the end are never read
            joined[:-size] = scramble(half[:-size] * np.uint64(0x9E3779B97F4A7C15) + half[size:])
            self.hashes.append(joined)

    def ahead(self, a: np.ndarray, b: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, where ``a < b``, up to ``end``."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.hashes) - 1, -1, -1):
            fits = np.flatnonzero(b + same + (1 << k) <= end)
            at = same[fits]
            same[fits[self.hashes[k][a[fits] + at] == self.hashes[k][b[fits] + at]]] += 1 << k
        return same

    def behind(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, where ``a < b``, down to ``start``."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.hashes) - 1, -1, -1):
            fits = np.flatnonzero(a - same - (1 << k) >= start)
            at = same[fits] + (1 << k)
            same[fits[self.hashes[k][a[fits] - at] == self.hashes[k][b[fits] - at]]] += 1 << k
        return same


def crossing_runs(words: np.ndarray, s: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbol's index, start, end and smallest period of every run across a symbol's middle, within the symbol.

    At least half of such a run lies on one side of the middle.  There a
    stretch of half a period at the middle comes again one period away, which
    leaves few periods to look at.
    """
    sizes = s.end - s.start
    text = Stretches(words, int(sizes.max(initial=1)))
    owners, firsts, periods = [], [], []
    for k in range(2, len(text.hashes)):
        same = 1 << k
        steps = np.arange(1 if k == 2 else 2 * same, 4 * same)
        large = np.flatnonzero(sizes >= max(LEAST_WORDS, LEAST_PERIODS * steps[0]))
        for i in range(0, len(large), max(1, CELLS_AT_ONCE // len(steps))):
            some = large[i : i + max(1, CELLS_AT_ONCE // len(steps))]
            middle = s.middle[some]
            for here, there in ((middle, middle[:, None] + steps), (middle - same, middle[:, None] - same - steps)):
                inside = (there >= s.start[some, None]) & (there + same <= s.end[some, None]) & (here >= s.start[some])[:, None]
                at = text.hashes[k]
                row, step = np.nonzero(inside & (at[np.clip(there, 0, len(at) - 1)] == at[here][:, None]))
                owners.append(some[row])
                periods.append(steps[step])
                firsts.append(np.where(there[row, step] > here[row], middle[row], middle[row] - steps[step]))
    if not owners:
        return (np.zeros(0, np.int64),) * 4
    owner, first, period = np.concatenate(owners), np.concatenate(firsts), np.concatenate(periods)
    held = first >= s.start[owner]
    owner, first, period = owner[held], first[held], period[held]
    start = first - text.behind(first, first + period, s.start[owner])
    end = first + period + text.ahead(first, first + period, s.end[owner])
    runs = (end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)) & (start < s.middle[owner]) & (end > s.middle[owner])
    owner, start, end, period = owner[runs], start[runs], end[runs], period[runs]
    # A multiple of the smallest period gives the same stretch.
    order = np.lexsort((period, end, start, owner))
    owner, start, end, period = owner[order], start[order], end[order], period[order]
    new = np.ones(len(owner), bool)
    new[1:] = (np.diff(owner) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)
    return owner[new], start[new], end[new], period[new]


def find_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and period; texts lie end to end."""
    places = re_pair(words, lengths)
    _, first, number = np.unique(places.name, return_index=True, return_inverse=True)
    owner, start, end, period = crossing_runs(words, Symbols(places.name[first], places.start[first], places.middle[first], places.end[first]))
    # Carry each run over to all places of its symbol.
    order = np.argsort(number, kind="stable")
    often = np.bincount(number, minlength=len(first))
    copies = often[owner]
    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    place = order[np.repeat((np.cumsum(often) - often)[owner], copies) + nth]
    moved = places.start[place] - np.repeat(places.start[first][owner], copies)
    start, end, period = np.repeat(start, copies) + moved, np.repeat(end, copies) + moved, np.repeat(period, copies)
    # Drop what lies inside another run of the same period: pieces cut off at a symbol's ends.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(words) + 1))
    whole = np.ones(len(start), bool)
    whole[1:] = (end + period * (len(words) + 1))[1:] > reach[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _examine(texts: list[bytes | None]) -> pa.Array:
    parts = [t.split() if t else [] for t in texts]  # bytes are split at ASCII white space only
    number: dict[bytes, int] = defaultdict(count().__next__)
    lengths = np.array([len(p) for p in parts], np.int64)
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(parts)), np.int64, int(lengths.sum()))
    start, end, period = find_runs(words, lengths)
    begin = np.append(0, np.cumsum(lengths))
    text = np.searchsorted(begin, start, side="right") - 1
    change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
    kept = np.cumsum(change)[:-1] == 0
    changed = set(text.tolist())
    collapsed = [b" ".join(compress(p, kept[begin[i] : begin[i + 1]].tolist()) if i in changed else p) for i, p in enumerate(parts)]
    runs = pa.StructArray.from_arrays([pa.array(start - begin[text]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    offsets = pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=len(texts)))), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, runs), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def repeats_of(text_col: str) -> Column:
    """``struct<runs, collapsed>`` of a text column.

    ``runs`` lists ``start``, ``length`` and smallest ``period`` of every
    stretch of at least 24 words and 3 periods that no neighbouring word extends,
    in words, by start, then period.  Words are separated by ASCII white space and
    counted from 0.  ``collapsed`` is the text with one period left of every run and
    single spaces between words.  A null or empty text has no runs and an
    empty ``collapsed``.
    """

    @F.arrow_udf(SCHEMA)
    def repeats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_bytes(texts, _examine, BYTES_AT_ONCE)

    return repeats(text_col)
