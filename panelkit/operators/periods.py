"""Calendar coverage of the stored panel: missing months and holes in series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.calendar import month_spine
from panelkit.functions.columns import month_index, month_text


def stored_months(panel: DataFrame) -> DataFrame:
    return panel.select("date").distinct()


def missing_periods(spark: SparkSession, panel: DataFrame, start: str, cutoff: str) -> DataFrame:
    """Months from ``start`` to ``cutoff`` in which no code has a stored row.

    A month counts as complete once any company has it.
    """
    spine = month_spine(spark, start, cutoff).select("date")
    return spine.join(stored_months(panel), "date", "left_anti")


def entity_months(codes: DataFrame, start: str, cutoff: str) -> DataFrame:
    """Every ``(date, code)`` from ``start`` to ``cutoff`` for each row of ``codes``.

    Each code row generates its own months with ``sequence``; no cross join.
    """
    s, e = F.to_date(F.lit(start + "-01")), F.to_date(F.lit(cutoff + "-01"))
    months = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    return codes.select("code", F.explode(months).alias("period")).select(
        month_text("period").alias("date"), "code"
    )


def missing_entity_periods(panel: DataFrame, codes: DataFrame, start: str, cutoff: str) -> DataFrame:
    """Company-months the store lacks for the given codes."""
    wanted = entity_months(codes.select("code").distinct(), start, cutoff)
    return wanted.join(panel.select("date", "code"), ["date", "code"], "left_anti")


def entity_gaps(panel: DataFrame) -> DataFrame:
    """Holes inside each code's stored series: consecutive stored months more than one apart."""
    w = Window.partitionBy("code").orderBy("date")
    df = panel.select("code", "date", month_index("date").alias("mi"))
    df = df.withColumn("prev", F.lag("mi").over(w)).where(F.col("mi") - F.col("prev") > 1)

    def text(mi):
        return F.format_string("%04d-%02d", F.floor(mi / 12).cast("int"), (F.pmod(mi, F.lit(12)) + 1).cast("int"))

    return df.select(
        "code",
        text(F.col("prev") + 1).alias("gap_start"),
        text(F.col("mi") - 1).alias("gap_end"),
        (F.col("mi") - F.col("prev") - 1).cast("int").alias("months"),
    )


def previous_month(text_col):
    """``YYYY-MM`` of the month before a ``YYYY-MM`` column."""
    return F.date_format(F.add_months(F.to_date(F.concat(text_col, F.lit("-01"))), -1), "yyyy-MM")
