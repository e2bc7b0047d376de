"""Jobs that use what later filings state about earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import filings as Fi
from panelkit.operators import vintages as V
from panelkit.plans.filing_ingest import ingest_filings, pages_of
from panelkit.plans.quality import DEFAULT_AS_OF, DEFAULT_START, missing_entity_periods, watch_dim
from panelkit.sources.catalog import read_table
from panelkit.sources.sinks import write_store
from panelkit.sources.workspace import run_dir


def revenue_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue as it was known at any time, for backtests that must not look ahead.

    A filing is known from the time its page landed (the first time, if the page landed more than once).
    """
    pages = pages_of(spark, tables_dir)
    filings = ingest_filings(pages, details=True)
    landed = pages.groupBy("path").agg(F.min("fetched_at").alias("landed"))
    details = Fi.filing_details(filings.join(landed, "path"), "landed")
    return V.revenue_vintages(details)


def recover_missing_revenue(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The store with late or lost company-months filled in from the filings that state them.

    It is written to ``<out_dir>/store``, which report jobs take as ``store_path``.
    """
    path = run_dir(spark, "recover_missing_revenue", out_dir, tables_dir) + "/store"
    gaps = missing_entity_periods(spark, tables_dir, start, as_of)
    details = Fi.filing_details(ingest_filings(pages_of(spark, tables_dir), details=True))
    panel = read_table(spark, tables_dir, "revenue_store")
    write_store(V.recover_revenue(panel, gaps, details, watch_dim(spark, tables_dir)), path)
    return spark.read.parquet(path).select(*V.RECOVERED_COLUMNS)
