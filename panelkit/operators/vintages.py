"""What filings state about each company-month, when it was known, and what it can fill in.

A filing states the revenue of its own month, of the month before and of the
same month a year earlier.  A company-month is thus stated up to three times,
at most once by each later filing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import month_text, to_amount
from panelkit.operators.reconcile import STORE_COLUMNS, enrich_entities, prefer_otc

RECOVERED_COLUMNS = [*STORE_COLUMNS, "stated_period"]


def statements(filings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(code, period, months_later, stated_period, revenue, *keep)``: every revenue figure in ``filings``.

    ``filings`` have the columns of the filing details.  Of a company's
    filings for one month on two markets, the one on an ``otc`` market counts.
    Figures that are no plain number are left out.
    """
    def of(months: int, revenue: Column) -> Column:
        return F.struct(F.lit(months).alias("months_later"), F.add_months("stated_period", -months).alias("period"), revenue.alias("revenue"))

    figures = F.array(of(0, F.col("revenue")), of(1, to_amount("rev_prev_month")), of(12, to_amount("rev_last_year")))
    one = prefer_otc(filings, ("code", "period")).withColumnRenamed("period", "stated_period")
    stated = one.select("code", "stated_period", *keep, F.explode(figures).alias("s"))
    return stated.select("code", "s.period", "s.months_later", "stated_period", "s.revenue", *keep).where(F.col("revenue").isNotNull())


def revenue_vintages(filings: DataFrame) -> DataFrame:
    """Each company-month's revenue as it was known over time, one row per span in which it stays equal.

    ``filings`` also have ``landed``, the time from which a filing was known;
    those without one are left out.  Of the filings known at a time, the one
    for the latest month decides, so an old filing that lands late changes nothing.
    ``known_to`` is exclusive, and null for the figure that still holds.
    """
    series = Window.partitionBy("code", "period").orderBy("landed")
    so_far = series.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.max(F.struct("stated_period", "revenue")).over(so_far)
    stated = statements(filings.where(F.col("landed").isNotNull()), ("landed",)).withColumn("known", known)
    changed = ~F.col("known.revenue").eqNullSafe(F.lag("known.revenue").over(series))
    spans = stated.withColumn("changed", changed).where("changed")
    return spans.select(
        "code", "period", F.col("landed").alias("known_from"), F.lead("landed").over(series).alias("known_to"),
        "known.revenue", "known.stated_period",
    )


def recover_revenue(panel: DataFrame, gaps: DataFrame, filings: DataFrame, watch_dim: DataFrame) -> DataFrame:
    """``panel`` and a row for each of the ``gaps`` (``date, code``) that some filing states.

    The company's own filing for the month comes first, then the next month's,
    then that of a year later.  ``stated_period`` is the month of the
    filing used, and null for the rows of ``panel``, which stay as they are.
    """
    first = F.min_by(F.struct("name_zh", "market", "revenue", "stated_period"), "months_later").alias("f")
    figures = statements(filings, ("name_zh", "market")).groupBy(month_text("period").alias("date"), "code").agg(first)
    filled = enrich_entities(gaps.join(figures, ["date", "code"]).select("date", "code", "f.*"), watch_dim)
    stored = panel.select(*STORE_COLUMNS, F.lit(None).cast("date").alias("stated_period"))
    return stored.unionByName(filled.select(*RECOVERED_COLUMNS))
