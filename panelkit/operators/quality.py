"""Checks of the stored panel and of the watchlist against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import CODE_PATTERN, MONTH_PATTERN
from panelkit.operators.periods import previous_month
from panelkit.operators.reports import latest_value


class StoreValidationError(ValueError):
    """The stored panel breaks the metric jobs' precondition."""


def validate_store(panel: DataFrame) -> DataFrame:
    """One row per stored row and problem: duplicate key, bad date, bad code, NULL revenue.

    Duplicate keys are found with a grouped count (combined map-side, so a
    hot key costs one partial row per task) joined back to the rows.
    """
    dup_keys = (
        panel.groupBy("date", "code")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("date", "code", F.lit(True).alias("dup"))
    )
    rows = panel.join(dup_keys, ["date", "code"], "left")
    problems = F.array(
        F.when(F.col("dup"), F.lit("duplicate_key")),
        F.when(~F.coalesce(F.col("date").rlike(MONTH_PATTERN), F.lit(False)), F.lit("bad_date")),
        F.when(~F.coalesce(F.col("code").rlike(CODE_PATTERN), F.lit(False)), F.lit("bad_code")),
        F.when(F.col("revenue").isNull(), F.lit("null_revenue")),
    )
    return rows.select("date", "code", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))


def watchlist_reconciliation(watch_dim: DataFrame, panel: DataFrame) -> DataFrame:
    """Watched codes without stored data and stored codes no longer watched."""
    stored = panel.groupBy("code").agg(F.count(F.lit(1)).alias("stored_months"), F.max("date").alias("last_date"))
    watched = watch_dim.select("code", F.lit(True).alias("w"))
    both = watched.join(stored.withColumn("s", F.lit(True)), "code", "full")
    in_w, in_s = F.coalesce("w", F.lit(False)), F.coalesce("s", F.lit(False))
    return both.select(
        "code",
        in_w.alias("in_watchlist"),
        in_s.alias("in_store"),
        F.coalesce("stored_months", F.lit(0)).cast("bigint").alias("stored_months"),
        "last_date",
        F.when(~in_s, F.lit("never_stored")).when(~in_w, F.lit("unwatched")).otherwise(F.lit("ok")).alias("status"),
    )


def late_filers(panel: DataFrame, watch_dim: DataFrame) -> DataFrame:
    """Watched codes that filed the month before the latest stored month but not the latest."""
    latest = latest_value(panel)
    prev = previous_month(latest)
    at_prev = panel.where(F.col("date") == prev).select("code", F.col("revenue").alias("prev_revenue"))
    at_latest = panel.where(F.col("date") == latest).select("code")
    return (
        at_prev.join(watch_dim.select("code"), "code", "left_semi")
        .join(at_latest, "code", "left_anti")
        .select("code", "prev_revenue")
    )
