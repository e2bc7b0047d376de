"""Jobs over the stored panel: metrics, console report and dashboard tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import expectation
from panelkit.operators import metrics as M
from panelkit.operators import reports as R
from panelkit.operators.favourites import current_favourites
from panelkit.sources.catalog import read_table
from panelkit.sources.sinks import write_json_lines, write_table
from panelkit.sources.versions import read_store
from panelkit.sources.workspace import run_dir


def store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The stored panel: the store at ``store_path``, as a refresh saved it, else the table.

    Every report job takes ``store_path``.  Analysis fails when the store is missing.
    """
    return read_store(spark, store_path) if store_path else read_table(spark, tables_dir, "revenue_store")


def metrics_of(
    spark: SparkSession,
    tables_dir: str,
    mode: str = "rows",
    metrics_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Metrics of the stored panel with its stored attributes.

    With ``metrics_path`` (the table :func:`compute_metrics` saved) the saved
    metrics are joined back to the store's attributes instead of being
    recomputed; they must have been saved from the same store.
    """
    if metrics_path is None:
        return M.compute_metrics(store(spark, tables_dir, store_path), mode=mode)
    attrs = store(spark, tables_dir, store_path).select("code", "date", "name_zh", "market", "name_ko", "sector")
    return spark.read.parquet(metrics_path).join(attrs, ["code", "date"])


def compute_metrics(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, store_path: str | None = None,
) -> DataFrame:
    """Metrics for every stored row, saved once as a table for the report jobs.

    Returns the saved table; report jobs accept its path as ``metrics_path``.
    """
    metrics = metrics_of(spark, tables_dir, store_path=store_path).select(*M.METRIC_COLUMNS)
    path = run_dir(spark, "compute_metrics", out_dir, tables_dir) + "/metrics"
    write_table(metrics, path)
    return spark.read.parquet(path)


def compute_metrics_calendar(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Metrics aligned to calendar months, so a gap never compares the wrong month."""
    m = metrics_of(spark, tables_dir, mode="calendar", store_path=store_path)
    return m.select("code", "date", "mom", "yoy", "ma3", "ttm", "ttm_yoy", "record")


def ytd_growth_complete(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    return M.ytd_growth_complete(store(spark, tables_dir, store_path))


def yoy_report(
    spark: SparkSession, tables_dir: str, metrics_path: str | None = None, store_path: str | None = None,
) -> DataFrame:
    """Console growth report: companies at the latest month ranked by YoY."""
    return R.yoy_report(metrics_of(spark, tables_dir, metrics_path=metrics_path, store_path=store_path))


def yoy_report_calendar(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The console growth report with calendar-aligned growth.

    A company whose series has a gap is ranked on the revenue of the same
    month a year earlier (NULL when that month is not stored), never on an
    unrelated earlier row.
    """
    return R.yoy_report(metrics_of(spark, tables_dir, mode="calendar", store_path=store_path))


def record_highs(
    spark: SparkSession, tables_dir: str, metrics_path: str | None = None, store_path: str | None = None,
) -> DataFrame:
    """Companies that set an all-time revenue high in the table's latest month."""
    return R.record_highs(metrics_of(spark, tables_dir, metrics_path=metrics_path, store_path=store_path))


def kpi_summary(
    spark: SparkSession, tables_dir: str, metrics_path: str | None = None, store_path: str | None = None,
) -> DataFrame:
    return R.kpi_summary(metrics_of(spark, tables_dir, metrics_path=metrics_path, store_path=store_path))


def freshness_flags(
    spark: SparkSession, tables_dir: str, metrics_path: str | None = None, store_path: str | None = None,
) -> DataFrame:
    return R.freshness_flags(metrics_of(spark, tables_dir, metrics_path=metrics_path, store_path=store_path))


def recent_periods(
    spark: SparkSession,
    tables_dir: str,
    n: int = 24,
    metrics_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    return R.recent_periods(metrics_of(spark, tables_dir, metrics_path=metrics_path, store_path=store_path), n=n)


def rank_by_size(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    return R.rank_by_size(store(spark, tables_dir, store_path))


def classify_sector(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    return R.classify_sector(store(spark, tables_dir, store_path))


def sector_groups(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    return R.sector_groups(store(spark, tables_dir, store_path))


def sidebar(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Favourites of every user and the shared sector groups, with names, freshness and growth."""
    starred = current_favourites(read_table(spark, tables_dir, "favourite_events"))
    return R.sidebar(metrics_of(spark, tables_dir, store_path=store_path), starred)


def sector_growth(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    return R.sector_growth(store(spark, tables_dir, store_path))


def slice_series(
    spark: SparkSession, tables_dir: str, codes: list[str] | None = None, start: str = "2024-01",
    metrics_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    return R.slice_series(metrics_of(spark, tables_dir, metrics_path=metrics_path, store_path=store_path), codes=codes, start=start)


def rescale_units(
    spark: SparkSession,
    tables_dir: str,
    unit: str = "b",
    metrics_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    return R.rescale_units(metrics_of(spark, tables_dir, metrics_path=metrics_path, store_path=store_path), unit=unit)


def report_columns(
    spark: SparkSession, tables_dir: str, metrics_path: str | None = None, store_path: str | None = None,
) -> DataFrame:
    return R.report_columns(metrics_of(spark, tables_dir, metrics_path=metrics_path, store_path=store_path))


def seasonality_matrix(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    return R.seasonality_matrix(store(spark, tables_dir, store_path))


def available_years(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    return R.available_years(store(spark, tables_dir, store_path))


def panel_summary(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    return R.panel_summary(store(spark, tables_dir, store_path))


def payload_metadata(
    spark: SparkSession, tables_dir: str, generated_at: _dt.datetime | None = None, store_path: str | None = None,
) -> DataFrame:
    """The dashboard payload's metadata row: generation time in Seoul, unit, latest month, company count.

    ``generated_at`` (naive UTC) defaults to the time of the run; pass it to
    get a reproducible row.  Only the store's months and codes are read.
    """
    when = generated_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return R.payload_metadata(store(spark, tables_dir, store_path).select("date", "code"), when)


def export_dashboard_payload(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    generated_at: _dt.datetime | None = None,
    metrics_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Dashboard payload: one JSON line per company plus a metadata file.

    ``generated_at`` (UTC) defaults to the time of the run.
    """
    metrics = metrics_of(spark, tables_dir, metrics_path=metrics_path, store_path=store_path)
    payload = R.dashboard_payload(metrics)
    when = generated_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    base = run_dir(spark, "export_dashboard_payload", out_dir, tables_dir)
    write_json_lines(payload, base + "/companies")
    write_json_lines(R.payload_metadata(metrics, when).coalesce(1), base + "/metadata")
    return spark.read.schema(payload.schema).json(base + "/companies")


def revenue_surprise(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """How far each month's revenue lies from what the company's earlier months led one to expect."""
    return expectation.revenue_surprise(store(spark, tables_dir, store_path))
