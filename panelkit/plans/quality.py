"""Jobs checking the store, the watchlist and calendar coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.calendar import reporting_cutoff
from panelkit.operators import periods as P
from panelkit.operators import quality as Q
from panelkit.operators.reconcile import watchlist_dimension as _watch_dim
from panelkit.sources.catalog import read_table

# Defaults of the monthly refresh: backfill start and the run date.
DEFAULT_START = "2019-01"
DEFAULT_AS_OF = "2026-07-09"


def watch_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _watch_dim(read_table(spark, tables_dir, "watchlist"))


def watchlist_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watchlist as a company dimension, latest entry per code winning."""
    return watch_dim(spark, tables_dir)


def validate_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_store(read_table(spark, tables_dir, "revenue_store"))


def entity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.entity_gaps(read_table(spark, tables_dir, "revenue_store"))


def watchlist_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.watchlist_reconciliation(watch_dim(spark, tables_dir), read_table(spark, tables_dir, "revenue_store"))


def late_filers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_filers(read_table(spark, tables_dir, "revenue_store"), watch_dim(spark, tables_dir))


def missing_periods(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Months from ``start`` to the reporting cutoff with no stored row at all."""
    panel = read_table(spark, tables_dir, "revenue_store", missing_ok=True)
    return P.missing_periods(spark, panel, start, reporting_cutoff(as_of))


def missing_entity_periods(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Watched company-months from ``start`` to the cutoff that the store lacks."""
    panel = read_table(spark, tables_dir, "revenue_store", missing_ok=True)
    codes = read_table(spark, tables_dir, "watchlist").select("code")
    return P.missing_entity_periods(panel, codes, start, reporting_cutoff(as_of))
