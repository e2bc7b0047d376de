"""Properties checked on generated panels and event logs (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelkit.operators import favourites as FV
from panelkit.operators import metrics as M
from panelkit.operators.reconcile import upsert_panel
from panelkit.sources.schemas import FAVOURITE_EVENTS, REVENUE_STORE
from tests.oracle import rows_of_spark

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.integers(min_value=-5, max_value=10_000).map(lambda v: Decimal(v))


@st.composite
def panels(draw, gaps=True):
    rows = []
    for code in draw(st.lists(st.sampled_from(["0050", "1101", "2330", "700001"]), min_size=1, max_size=3, unique=True)):
        start = draw(st.integers(min_value=0, max_value=24))
        n = draw(st.integers(min_value=1, max_value=30))
        months = range(start, start + n)
        if gaps:
            months = [m for m in months if draw(st.booleans()) or m == start]
        for m in months:
            rows.append((f"{2020 + m // 12}-{m % 12 + 1:02d}", code, "名", "sii", draw(amounts), None, None))
    return rows


def frame(spark, rows, schema=REVENUE_STORE, parts=1):
    return spark.createDataFrame(rows, schema).repartition(parts)


def same(a, b):
    return sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


@SETTINGS
@given(rows=panels(), parts=st.integers(min_value=1, max_value=5))
def test_metrics_ignore_order_and_partitioning(spark, rows, parts):
    a = M.compute_metrics(frame(spark, rows))
    b = M.compute_metrics(frame(spark, list(reversed(rows)), parts=parts))
    assert same(a, b)


@SETTINGS
@given(rows=panels(gaps=False))
def test_modes_agree_without_gaps(spark, rows):
    cols = ["code", "date", "mom", "yoy", "ma3", "ttm", "ttm_yoy", "record"]
    a = M.compute_metrics(frame(spark, rows)).select(*cols)
    b = M.compute_metrics(frame(spark, rows), mode="calendar").select(*cols)
    assert same(a, b)


@SETTINGS
@given(old=panels(), new=panels())
def test_upsert_is_idempotent_and_new_rows_win(spark, old, new):
    store, batch = frame(spark, old), frame(spark, new)
    once = upsert_panel(store, batch)
    assert same(upsert_panel(once, batch), once)
    keys = {(r[0], r[1]) for r in new}
    kept = {(r["date"], r["code"]): r["revenue"] for r in once.collect()}
    assert all(kept[(r[0], r[1])] == r[4] for r in new)
    assert len(kept) == len(keys | {(r[0], r[1]) for r in old})


@st.composite
def event_logs(draw):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    events = []
    for i in range(draw(st.integers(min_value=1, max_value=40))):
        t = base + dt.timedelta(hours=draw(st.integers(min_value=0, max_value=50)))
        code = draw(st.sampled_from(["1101", "2330", None]))
        late = dt.timedelta(hours=draw(st.integers(min_value=0, max_value=72)))
        events.append((i, draw(st.integers(min_value=1, max_value=4)), code,
                       draw(st.sampled_from(["add", "remove"])), t, t + late))
    return events


@SETTINGS
@given(events=event_logs(), seed=st.randoms())
def test_favourites_ignore_arrival_order_and_redelivery(spark, events, seed):
    shuffled = list(events) + [events[0]] * 2
    seed.shuffle(shuffled)
    a = FV.current_favourites(frame(spark, events, FAVOURITE_EVENTS))
    b = FV.current_favourites(frame(spark, shuffled, FAVOURITE_EVENTS, parts=3))
    assert same(a, b)
