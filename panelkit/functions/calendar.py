"""Month calendar helpers: reporting cutoff and month spines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import col_of, month_text

# Monthly revenue is due by the 10th of the following month.
DUE_DAY = 10


def parse_day(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def reporting_cutoff(as_of: str | _dt.date, due_day: int = DUE_DAY) -> str:
    """Latest month whose filings are due on ``as_of`` as ``YYYY-MM``.

    From the due day onward that is the previous month, before it the month
    before that.
    """
    day = parse_day(as_of)
    # Months counted from year 0, with January as the first of its twelve.
    this_month = 12 * day.year + day.month - 1
    year, month = divmod(this_month - 1 - (day.day < due_day), 12)
    return f"{year:04d}-{month + 1:02d}"


def month_spine(spark: SparkSession, start: str, end: str, name: str = "date") -> DataFrame:
    """One row per month from ``start`` to ``end`` (``YYYY-MM``, inclusive).

    A start after the end gives no rows.  The spine is generated on the
    executors with ``sequence``; it never passes through the driver.
    """
    s, e = F.to_date(F.lit(start + "-01")), F.to_date(F.lit(end + "-01"))
    months = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    return (
        spark.range(1)
        .select(F.explode(months).alias("period"))
        .select(month_text("period").alias(name), "period")
    )


def reporting_cutoff_col(day: str | Column) -> Column:
    """Column form of :func:`reporting_cutoff` for a DATE column: the latest month due, as ``YYYY-MM``."""
    d = col_of(day)
    back = F.when(F.dayofmonth(d) >= DUE_DAY, F.lit(-1)).otherwise(F.lit(-2))
    return month_text(F.add_months(F.trunc(d, "MM"), back))
