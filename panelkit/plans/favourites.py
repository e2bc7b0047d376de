"""Jobs over the dashboard favourite events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import favourites as F_
from panelkit.operators.reports import rank_by_size
from panelkit.sources.catalog import read_table
from panelkit.sources.sinks import write_table
from panelkit.sources.workspace import run_dir


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "favourite_events")


def clean_favourite_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean event log and a quarantine of events without a company.

    Returns the clean log as written.
    """
    ev = events(spark, tables_dir)
    base = run_dir(spark, "clean_favourite_events", out_dir, tables_dir)
    write_table(F_.clean_events(ev), base + "/clean")
    write_table(F_.events_without_company(ev), base + "/quarantine")
    return spark.read.parquet(base + "/clean")


def current_favourites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return F_.current_favourites(events(spark, tables_dir))


def favourite_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return F_.favourite_popularity(F_.current_favourites(events(spark, tables_dir)))


def favourite_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    sizes = rank_by_size(read_table(spark, tables_dir, "revenue_store"))
    return F_.favourite_entities(F_.current_favourites(events(spark, tables_dir)), sizes)


def approx_favourite_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return F_.approx_reach(events(spark, tables_dir))


def heavy_hitter_companies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return F_.heavy_hitters(events(spark, tables_dir), k=k)
