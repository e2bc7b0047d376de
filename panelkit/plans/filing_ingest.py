"""Jobs over the landed filing pages: ingest, its quarantine reports and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.calendar import reporting_cutoff
from panelkit.functions.columns import month_text
from panelkit.operators import filings as Fi
from panelkit.operators.periods import missing_periods
from panelkit.operators.reconcile import prefer_otc, watchlist_dimension
from panelkit.plans.api_ingest import ingest_api
from panelkit.sources.catalog import read_table
from panelkit.sources.sinks import write_table
from panelkit.sources.workspace import ensure_checkpoint_dir, run_dir

DEFAULT_AS_OF = "2026-07-09"
DEFAULT_START = "2019-01"


def pages_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "filing_pages")


def _pinned(df: DataFrame) -> DataFrame:
    """Checkpoint a result that several branches reuse, so pages are parsed once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def filing_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every HTML table row of every usable page, as raw text cells."""
    rows = Fi.table_rows(pages_of(spark, tables_dir))
    return rows.select("path", "host_rank", "market", "period", "suffix", "table_idx", "row_idx",
                       F.col("all_th").alias("is_header"), "header_rows", "cells")


def ingest_filings(pages: DataFrame, details: bool = False) -> DataFrame:
    return Fi.ingest_pages(pages, details)


def ingest_filing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One revenue figure per company, month and market from the preferred host."""
    return ingest_filings(pages_of(spark, tables_dir)).select(*Fi.INGEST_COLUMNS)


def filing_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest keeping every reported column, typed."""
    return Fi.filing_details(ingest_filings(pages_of(spark, tables_dir), details=True))


def page_rejections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pages that contribute no filing rows, with a reason; written to a quarantine folder."""
    pages = pages_of(spark, tables_dir)
    rejected = Fi.page_rejections(pages, _pinned(Fi.checked_rows(pages)))
    path = run_dir(spark, "page_rejections", out_dir, tables_dir) + "/quarantine"
    write_table(rejected, path)
    return spark.read.parquet(path)


def _chosen_body(pages: DataFrame) -> DataFrame:
    checked = Fi.checked_rows(pages).where("is_body")
    return _pinned(Fi.on_chosen_pages(checked))


def filing_row_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dropped body rows of the chosen pages with their reason, written beside the clean rows."""
    chosen = _chosen_body(pages_of(spark, tables_dir))
    base = run_dir(spark, "filing_row_quarantine", out_dir, tables_dir)
    write_table(Fi.first_filings(chosen).select(*Fi.INGEST_COLUMNS), base + "/clean")
    write_table(Fi.row_quarantine(chosen), base + "/quarantine")
    return spark.read.parquet(base + "/quarantine")


def duplicate_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = Fi.on_chosen_pages(Fi.checked_rows(pages_of(spark, tables_dir)).where("is_body"))
    return Fi.duplicate_filings(chosen)


def mirror_fallback_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the mirror host was needed: pages landed, chosen host and filings per page key."""
    pages = pages_of(spark, tables_dir)
    checked = _pinned(Fi.checked_rows(pages).where("is_body"))
    filings = Fi.first_filings(Fi.on_chosen_pages(checked))
    return Fi.mirror_fallback(pages, checked, filings)


def market_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fi.market_moves(ingest_filings(pages_of(spark, tables_dir)))


def monthly_filing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fi.monthly_counts(ingest_filings(pages_of(spark, tables_dir)))


def page_revenue(filings: DataFrame) -> DataFrame:
    """Filed revenue per ``(date, code)``; a code on two markets keeps the ``otc`` row."""
    rows = filings.select(month_text("period").alias("date"), "code", "market", "name_zh", "revenue")
    return prefer_otc(rows)


def revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored company-months whose revenue differs from what the pages now show."""
    pages = page_revenue(ingest_filings(pages_of(spark, tables_dir))).select(
        "date", "code", F.col("revenue").alias("page_revenue")
    )
    store = read_table(spark, tables_dir, "revenue_store").select("date", "code", F.col("revenue").alias("stored_revenue"))
    return (
        store.join(pages, ["date", "code"])
        .where(F.col("stored_revenue") != F.col("page_revenue"))
        .select("date", "code", "stored_revenue", "page_revenue",
                (F.col("page_revenue") - F.col("stored_revenue")).cast("decimal(20,3)").alias("diff"))
    )


def reported_growth_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported YoY on the pages against YoY recomputed from the stored panel."""
    details = Fi.filing_details(ingest_filings(pages_of(spark, tables_dir), details=True)).where(F.col("yoy_pct").isNotNull())
    details = details.select(
        month_text("period").alias("date"),
        month_text(F.add_months("period", -12)).alias("prev_date"),
        "code", "market", "yoy_pct",
    )
    store = read_table(spark, tables_dir, "revenue_store").select("date", "code", "revenue")
    now = store.withColumnRenamed("revenue", "rev")
    before = store.select(F.col("date").alias("prev_date"), "code", F.col("revenue").alias("rev_prev"))
    joined = details.join(now, ["date", "code"]).join(before, ["prev_date", "code"])
    stored_yoy = F.when(
        F.col("rev_prev") != 0,
        (F.col("rev").cast("double") / F.col("rev_prev").cast("double") - F.lit(1.0)) * F.lit(100.0),
    )
    return joined.select("date", "code", "market", "yoy_pct", stored_yoy.alias("stored_yoy")).withColumn(
        "diff", F.col("yoy_pct") - F.col("stored_yoy")
    )


def source_reconciliation(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Company-months where the API and the pages disagree by at least one thousand NTD."""
    pages = page_revenue(ingest_filings(pages_of(spark, tables_dir))).select(
        "date", "code", F.col("revenue").alias("page_revenue")
    )
    watch = watchlist_dimension(read_table(spark, tables_dir, "watchlist"))
    api = ingest_api(read_table(spark, tables_dir, "api_responses"), watch, reporting_cutoff(as_of)).select(
        "date", "code", F.col("revenue").alias("api_revenue")
    )
    diff = (F.col("api_revenue") - F.col("page_revenue")).cast("decimal(20,3)")
    return (
        pages.join(api, ["date", "code"])
        .withColumn("diff", diff)
        .where(F.abs("diff") >= 1)
        .select("date", "code", "page_revenue", "api_revenue", "diff")
    )


def source_manifest(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = "2026-05"
) -> DataFrame:
    """Every filing file expected for a month range, and whether it has landed.

    The hosts are a scalar subquery (one array), so each market row can
    generate its files without a cross join.
    """
    hosts = read_table(spark, tables_dir, "mirror_hosts").select(F.collect_list(F.struct("host_rank", "host"))).scalar()
    markets = read_table(spark, tables_dir, "watchlist").select("market").distinct()
    s, e = F.to_date(F.lit(start + "-01")), F.to_date(F.lit(end + "-01"))
    seq = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    files = (
        markets.select("market", F.explode(seq).alias("period"))
        .select("market", "period", F.explode(hosts).alias("h"))
        .select("market", "period", "h.host_rank", "h.host", F.explode(F.array(F.lit(0), F.lit(1))).alias("suffix"))
    )
    path = F.concat(
        "host", F.lit("/filings/monthly/"), "market", F.lit("/rev_"),
        (F.year("period") - 1911).cast("string"), F.lit("_"), F.month("period").cast("string"),
        F.lit("_"), F.col("suffix").cast("string"), F.lit(".html"),
    )
    files = files.withColumn("path", path)
    landed = pages_of(spark, tables_dir).select("path").distinct().withColumn("landed", F.lit(True))
    return files.join(landed, "path", "left").select(
        "path", "host_rank", "market", "period", F.col("suffix").cast("int"), F.coalesce("landed", F.lit(False)).alias("landed")
    )


def ingest_coverage(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """For each target month: watched codes found on pages and in the API, and coverage."""
    cutoff = reporting_cutoff(as_of)
    store = read_table(spark, tables_dir, "revenue_store", missing_ok=True)
    targets = missing_periods(spark, store, start, cutoff)
    watch = watchlist_dimension(read_table(spark, tables_dir, "watchlist"))
    pages = Fi.pages_in_months(pages_of(spark, tables_dir), targets)
    filings = ingest_filings(pages).select(month_text("period").alias("date"), "code")
    page_codes = filings.join(watch.select("code"), "code", "left_semi").groupBy("date").agg(
        F.count_distinct("code").alias("page_codes")
    )
    api = ingest_api(read_table(spark, tables_dir, "api_responses"), watch, cutoff)
    api_codes = api.groupBy("date").agg(F.count_distinct("code").alias("api_codes"))
    out = targets.join(page_codes, "date", "left").join(api_codes, "date", "left")
    pc, ac = F.coalesce("page_codes", F.lit(0)), F.coalesce("api_codes", F.lit(0))
    return out.select("date", pc.alias("page_codes"), ac.alias("api_codes"), ((pc > 0) | (ac > 0)).alias("covered"))


def restated_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-months whose filed revenue a later filing restates."""
    return Fi.restated_revenue(_pinned(filing_details(spark, tables_dir)))
