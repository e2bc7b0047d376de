"""Edge cases of the metric rules, on small panels built here."""

from __future__ import annotations

from decimal import Decimal

import pytest

from panelkit.operators import metrics as M
from panelkit.operators import reports as R
from panelkit.sources.schemas import REVENUE_STORE


def panel(spark, rows, code="1101"):
    data = [(d, code, "名", "sii", None if v is None else Decimal(str(v)), "N", "S") for d, v in rows]
    return spark.createDataFrame(data, REVENUE_STORE)


def by_date(df, col):
    return {r["date"]: r[col] for r in df.collect()}


def test_rows_versus_calendar_after_a_gap(spark):
    p = panel(spark, [("2024-01", 100), ("2024-03", 150)])
    assert by_date(M.compute_metrics(p), "mom")["2024-03"] == pytest.approx(50.0)
    assert by_date(M.compute_metrics(p, mode="calendar"), "mom")["2024-03"] is None


def test_rolling_windows_need_full_frames(spark):
    p = panel(spark, [("2024-01", 10), ("2024-02", 20), ("2024-03", 30)])
    ma3 = by_date(M.compute_metrics(p), "ma3")
    assert ma3 == {"2024-01": None, "2024-02": None, "2024-03": 20.0}
    assert set(by_date(M.compute_metrics(p), "ttm").values()) == {None}


def test_first_rows_and_ties_are_records(spark):
    p = panel(spark, [("2024-01", 10), ("2024-02", 10), ("2024-03", 9), ("2024-04", 11)])
    rec = by_date(M.compute_metrics(p), "record")
    assert [rec[d] for d in sorted(rec)] == [True, True, False, True]


def test_ytd_growth_sums_whatever_months_exist(spark):
    rows = [(f"{y}-{m:02d}", 100) for y, m in [(2018, 12)] + [(2019, m) for m in range(1, 13)]]
    p = panel(spark, rows)
    assert by_date(M.compute_metrics(p), "cum_yoy")["2019-12"] == pytest.approx(1100.0)
    assert by_date(M.ytd_growth_complete(p), "cum_yoy")["2019-12"] is None


def test_ytd_growth_complete_when_both_years_full(spark):
    rows = [(f"{y}-{m:02d}", 100 if y == 2018 else 150) for y in (2018, 2019) for m in range(1, 13)]
    out = {r["date"]: r for r in M.ytd_growth_complete(panel(spark, rows)).collect()}
    assert out["2019-06"]["cum_yoy"] == pytest.approx(50.0)
    assert out["2019-06"]["cum_prev"] == Decimal("600.000")


def test_zero_base_gives_null(spark):
    p = panel(spark, [("2024-01", 0), ("2024-02", 5), ("2024-03", 0)])
    mom = by_date(M.compute_metrics(p), "mom")
    assert [mom[d] for d in sorted(mom)] == [None, None, -100.0]


def test_ttm_growth_first_defined_on_row_24(spark):
    rows = [(f"{2020 + i // 12}-{i % 12 + 1:02d}", 100 + i) for i in range(24)]
    m = by_date(M.compute_metrics(panel(spark, rows[:23])), "ttm_yoy")
    assert set(m.values()) == {None}
    m = by_date(M.compute_metrics(panel(spark, rows)), "ttm_yoy")
    assert [d for d, v in m.items() if v is not None] == ["2021-12"]


def test_null_revenue_propagates(spark):
    p = panel(spark, [("2024-01", 10), ("2024-02", None), ("2024-03", 30)])
    assert set(by_date(M.compute_metrics(p), "mom").values()) == {None}


def test_codes_are_text(spark):
    p = panel(spark, [("2024-01", 10)], code="0050").unionByName(panel(spark, [("2024-01", 20)], code="50"))
    assert sorted(r["code"] for r in M.compute_metrics(p).collect()) == ["0050", "50"]


def test_export_rounding_is_half_even(spark):
    p = panel(spark, [("2024-01", 2.5), ("2024-02", 3.5)])
    series = R.entity_series(M.compute_metrics(p)).collect()[0]
    assert series["revenue"] == [2, 4]


def test_slice_falls_back_to_whole_history(spark):
    p = panel(spark, [("2020-01", 1), ("2020-02", 2)])
    assert R.slice_series(M.compute_metrics(p), start="2024-01").count() == 2


def test_signed_percent_text(spark):
    df = spark.createDataFrame([(0.0,), (None,), (12.34,), (-3.21,)], "v double")
    got = [r[0] for r in df.select(R.signed_percent("v")).collect()]
    assert got == ["0.0%", "–", "+12.3%", "-3.2%"]
