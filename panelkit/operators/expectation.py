"""What a company's earlier months led one to expect of a month's revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import growth, month_index

LEAST_HISTORY = 24
#: Growth over a year is taken from this many months before the one estimated.
GROWTH_MONTHS = 6


def revenue_surprise(panel: DataFrame) -> DataFrame:
    """``(date, code, revenue, expected, surprise)`` for rows with ``LEAST_HISTORY`` earlier rows of their company.

    ``expected`` is the revenue of the same month a year earlier, which has
    the season in it, times the growth of the last ``GROWTH_MONTHS`` months over
    their own months a year earlier, for the same number of days (29 February).
    Where one of these isn't positive or has no row, it is the mean of the
    last twelve rows.  Only earlier months of the company itself are used.
    ``surprise`` is the difference in percent, null if 0 was expected.
    """
    series = Window.partitionBy("code").orderBy("mi")

    def months(first: int, last: int) -> Window:
        return series.rangeBetween(first, last)

    rows = panel.select("date", "code", "revenue", month_index("date").alias("mi"), F.col("revenue").cast("double").alias("r"))
    rows = rows.where("mi is not null and code is not null")
    rows = rows.withColumns({
        "year_ago": F.avg("r").over(months(-12, -12)),
        "earlier": F.count(F.lit(1)).over(months(Window.unboundedPreceding, -1)),
        "usual": F.avg("r").over(series.rowsBetween(-12, -1)),
    })
    both = F.col("year_ago").isNotNull() & F.col("r").isNotNull()
    recent = months(-GROWTH_MONTHS, -1)
    rows = rows.withColumns({"now": F.sum(F.when(both, F.col("r"))).over(recent), "then": F.sum(F.when(both, F.col("year_ago"))).over(recent)})
    day = F.to_date(F.concat("date", F.lit("-01")))
    days = F.dayofmonth(F.last_day(day)) / F.dayofmonth(F.last_day(F.add_months(day, -12)))
    seasonal = F.when((F.col("year_ago") > 0) & (F.col("now") > 0) & (F.col("then") > 0), F.col("year_ago") * F.col("now") / F.col("then") * days)
    rows = rows.where(F.col("earlier") >= LEAST_HISTORY).withColumn("expected", F.coalesce(seasonal, "usual", F.lit(0.0)))
    return rows.select("date", "code", "revenue", "expected", growth("revenue", "expected").alias("surprise"))
