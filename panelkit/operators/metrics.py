"""Growth metrics per company and month.

The panel is one row per ``(code, date)`` with a ``revenue`` amount.  All
metrics are window functions partitioned by ``code``: Spark shuffles the
panel once on ``code`` and evaluates every window over that one
partitioning (the year-to-date window is partitioned by ``code`` and
``year``, which the same hash partitioning already satisfies).  A company's
series gains twelve rows a year, so window partitions stay small.

Two alignments are offered:

* ``rows`` (default) counts stored rows: "12 back" is the twelfth earlier
  stored row, whatever month it is.  This is how the published dashboard
  numbers are defined.
* ``calendar`` counts months: "12 back" is the same month a year earlier,
  and a metric is NULL when a month it needs has no row.

Precondition: ``(code, date)`` is unique and ``revenue`` is not NULL; the
``validate_store`` job checks it.  NULL revenue propagates into the metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import growth, month_index, month_of, year_of

METRIC_COLUMNS = [
    "code", "date", "revenue", "mom", "yoy", "ma3", "ttm", "ttm_yoy", "record",
    "year", "month", "cum", "cum_prev", "cum_yoy",
]


def _by_rows() -> Window:
    return Window.partitionBy("code").orderBy("date")


def _by_months() -> Window:
    return Window.partitionBy("code").orderBy("month_index")


def _full_mean(value: str, frame: Window, n: int) -> Column:
    """Mean over a frame of ``n`` rows, NULL until the frame is full."""
    return F.when(
        F.count(value).over(frame) == n, F.sum(value).over(frame).cast("double") / F.lit(float(n))
    )


def _full_sum(value: str, frame: Window, n: int) -> Column:
    return F.when(F.count(value).over(frame) == n, F.sum(value).over(frame))


def with_period_parts(panel: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``month_index`` from the ``YYYY-MM`` date."""
    return panel.withColumns(
        {"year": year_of("date"), "month": month_of("date"), "month_index": month_index("date")}
    )


def compute_metrics(panel: DataFrame, mode: str = "rows") -> DataFrame:
    """MoM, YoY, 3-month mean, TTM, TTM YoY, record flag and year-to-date growth.

    ``mode`` is ``"rows"`` or ``"calendar"`` (see the module docstring).  The
    year-to-date sum ``cum`` and its prior-year value ``cum_prev`` are always
    calendar-aligned: ``cum_prev`` is ``cum`` of the same month a year
    earlier, NULL when that month has no row.
    """
    if mode not in ("rows", "calendar"):
        raise ValueError(f"mode must be 'rows' or 'calendar', not {mode!r}")
    df = with_period_parts(panel)
    rows, months = _by_rows(), _by_months()
    if mode == "rows":
        prev1 = F.lag("revenue", 1).over(rows)
        prev12 = F.lag("revenue", 12).over(rows)
        f3, f12 = rows.rowsBetween(-2, 0), rows.rowsBetween(-11, 0)
    else:
        prev1 = F.max("revenue").over(months.rangeBetween(-1, -1))
        prev12 = F.max("revenue").over(months.rangeBetween(-12, -12))
        f3, f12 = months.rangeBetween(-2, 0), months.rangeBetween(-11, 0)
    ytd = Window.partitionBy("code", "year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns(
        {
            "mom": growth("revenue", prev1),
            "yoy": growth("revenue", prev12),
            "ma3": _full_mean("revenue", f3, 3),
            "ttm": _full_sum("revenue", f12, 12),
            "record": F.col("revenue")
            >= F.max("revenue").over(rows.rowsBetween(Window.unboundedPreceding, 0)),
            "cum": F.sum("revenue").over(ytd),
        }
    )
    if mode == "rows":
        ttm12 = F.lag("ttm", 12).over(rows)
    else:
        ttm12 = F.max("ttm").over(months.rangeBetween(-12, -12))
    df = df.withColumns(
        {
            "ttm_yoy": growth("ttm", ttm12),
            "cum_prev": F.max("cum").over(months.rangeBetween(-12, -12)),
        }
    )
    df = df.withColumn("cum_yoy", growth("cum", "cum_prev"))
    return df.select(*METRIC_COLUMNS, *[c for c in panel.columns if c not in METRIC_COLUMNS])


def ytd_growth_complete(panel: DataFrame) -> DataFrame:
    """Year-to-date growth reported only when both years are complete so far.

    ``cum`` sums the stored months of the year up to this one; ``cum_prev`` is
    the same sum a year earlier, NULL unless every month from January to this
    month was stored that year; ``cum_yoy`` is NULL unless both years have
    every month from January.
    """
    df = with_period_parts(panel)
    ytd = Window.partitionBy("code", "year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({"cum": F.sum("revenue").over(ytd), "stored": F.count(F.lit(1)).over(ytd)})
    back = _by_months().rangeBetween(-12, -12)
    df = df.withColumns(
        {
            "cum_prev_any": F.max("cum").over(back),
            "stored_prev": F.max("stored").over(back),
        }
    )
    complete_prev = F.col("stored_prev") == F.col("month")
    complete_now = F.col("stored") == F.col("month")
    df = df.withColumn("cum_prev", F.when(complete_prev, F.col("cum_prev_any")))
    df = df.withColumn("cum_yoy", F.when(complete_now, growth("cum", "cum_prev")))
    return df.select("code", "date", "cum", "cum_prev", "cum_yoy")
