"""Repeating stretches against a search of all periods."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm import repeats


def every_run(words):
    """All runs, by trying every period in growing order."""
    found = {}
    words = np.unique(np.array(words, object), return_inverse=True)[1] if words else np.zeros(0, int)
    for period in range(1, len(words) // 3 + 1):
        breaks = np.flatnonzero(np.concatenate([[True], words[:-period] != words[period:], [True]]))
        size = np.diff(breaks) - 1 + period
        for k in np.flatnonzero(size >= max(24, 3 * period)).tolist():
            found.setdefault((int(breaks[k]), int(breaks[k] + size[k])), period)
    return sorted((a, b, p) for (a, b), p in found.items())


def _found(texts):
    words = np.array([w for t in texts for w in t], np.int64)
    return sorted(zip(*(x.tolist() for x in repeats.find_runs(words, np.array([len(t) for t in texts], np.int64))), strict=True))


def _expected(texts):
    begin = np.cumsum([0, *map(len, texts)])
    return sorted((a + b, e + b, p) for t, b in zip(texts, begin.tolist(), strict=False) for a, e, p in every_run(t))


@st.composite
def looped(draw):
    """Words of a small alphabet in which some blocks are repeated."""
    blocks = draw(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=12), st.integers(1, 12)), max_size=6))
    return [w for block, times in blocks for w in block * times]


@settings(max_examples=300, deadline=None)
@given(st.lists(looped(), max_size=4))
def test_runs_equal_those_of_all_periods(texts):
    assert _found(texts) == _expected(texts)


def test_long_periods_and_repeated_texts():
    rng = np.random.default_rng(5)
    texts = []
    for period in (1, 2, 3, 7, 8, 15, 16, 17, 40, 129, 300):
        block = rng.integers(0, 5000, period).tolist()
        texts.append(rng.integers(0, 5000, 50).tolist() + (block * 40)[: max(24, 3 * period) + 5] + rng.integers(0, 5000, 31).tolist())
        texts.append((block * 40)[: max(24, 3 * period) - 1])
    texts += texts[:6] + [[], [1]]
    assert _found(texts) == _expected(texts)
    assert len(_found(texts)) == 14


def test_texts(spark):
    line = "buy now "
    rows = [
        (1, "start " + line * 12 + "end", 7), (2, line * 11 + "buy", 7), (3, None, 7), (4, "", 7), (5, " \t ", 7), (6, "one two  three\x0bfour", 7),
        (1, "x " * 30, 7),
    ]
    docs = spark.createDataFrame(rows, "id int, text string, runs int")
    found = docs.select("id", repeats.repeats_of("text").alias("r")).select("id", "r.*").collect()
    assert [[tuple(run) for run in r.runs] for r in found] == [[(1, 24, 2)], [], [], [], [], [], [(0, 30, 1)]]
    assert [r.collapsed for r in found] == ["start buy now end", (line * 11 + "buy").strip(), "", "", "", "one two three four", "x"]
    assert docs.limit(0).select(repeats.repeats_of("text")).count() == 0


@pytest.mark.parametrize("length", [60_000])
def test_a_long_text_of_one_word_is_one_run(length):
    assert _found([[3] * length]) == [(0, length, 1)]
