"""Reporting cutoff and month spines."""

from __future__ import annotations

import datetime as dt

from panelkit.functions.calendar import month_spine, reporting_cutoff, reporting_cutoff_col


def test_cutoff_turns_on_the_due_day(spark):
    assert reporting_cutoff("2026-01-09") == "2025-11"
    assert reporting_cutoff("2026-01-10") == "2025-12"
    assert reporting_cutoff("2026-07-09") == "2026-05"
    days = [dt.date(2026, 1, 9), dt.date(2026, 1, 10), dt.date(2026, 3, 31), dt.date(2024, 2, 29)]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in days], "d date").select(reporting_cutoff_col("d")).collect()]
    assert got == [reporting_cutoff(d) for d in days]


def test_month_spine(spark):
    assert [r["date"] for r in month_spine(spark, "2024-11", "2025-02").collect()] == [
        "2024-11", "2024-12", "2025-01", "2025-02"]
    assert month_spine(spark, "2025-02", "2024-11").count() == 0
